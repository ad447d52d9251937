"""Request-log records, retention and the log reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.requests import distinct_lines

RETENTION_DAYS = 14


def log_records(api: DataFrame) -> DataFrame:
    """One log record per proxied request (POST lines, repeats once).

    Level ``info`` / message ``API Request`` for a 2xx status, otherwise
    ``error`` / ``API Error`` (a timeout has no status). The record is
    stamped when the answer went out: arrival plus the response time.
    """
    lines = distinct_lines(api.filter(F.col("method") == "POST"))
    ok = F.coalesce((F.col("status") >= 200) & (F.col("status") <= 299), F.lit(False))
    logged_at = F.timestamp_micros(F.unix_micros("received_at")
                                   + F.coalesce(F.col("duration_ms"), F.lit(0)) * 1000)
    return lines.select(
        "request_id",
        F.to_date(logged_at).alias("log_date"),
        logged_at.alias("logged_at"),
        F.when(ok, "info").otherwise("error").alias("level"),
        F.when(ok, "API Request").otherwise("API Error").alias("message"),
        "method",
        F.substring_index(F.col("path"), "/", -1).alias("path_segment"),
        "status",
        F.col("duration_ms").alias("response_time_ms"),
        F.col("body").alias("request_body"),
        "user_agent",
        F.col("client_ip").alias("ip_address"),
    )


def retain(records: DataFrame, as_of: datetime.date, days: int = RETENTION_DAYS) -> DataFrame:
    """Records newer than ``days`` days before ``as_of`` (a partition filter
    on ``log_date``, so expired day folders are never read)."""
    cutoff = as_of - datetime.timedelta(days=days)
    return records.filter(F.col("log_date") > F.lit(cutoff))


def daily_endpoint_summary(records: DataFrame) -> DataFrame:
    """Per day and endpoint: records, errors, timeouts and mean response time."""
    return (records.groupBy("log_date", "path_segment")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("level") == "error", 1).otherwise(0)).cast("long").alias("errors"),
                 F.sum(F.when(F.col("status").isNull(), 1).otherwise(0)).cast("long").alias("timeouts"),
                 F.avg("response_time_ms").alias("mean_response_ms")))


def endpoint_latency_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day and endpoint: exact count and approximate median and p95
    response time (rank error at most 1/accuracy of the group)."""
    timed = records.filter(F.col("response_time_ms").isNotNull())
    q = F.percentile_approx("response_time_ms", [0.5, 0.95], accuracy)
    return (timed.groupBy("log_date", "path_segment")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("log_date", "path_segment", "requests",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p95_ms")))


def daily_distinct_clients(api: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct client addresses and browsers."""
    return (api.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.approx_count_distinct("client_ip", rsd).cast("long").alias("clients"),
                 F.approx_count_distinct("browser_id", rsd).cast("long").alias("browsers")))
