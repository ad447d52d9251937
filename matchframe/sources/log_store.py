"""The request-log table: gzip JSON lines in one folder per day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.request_log import retain
from matchframe.schemas import REQUEST_LOG

# Upper bound of records per output file, standing in for a byte cap per file.
MAX_RECORDS_PER_FILE = 100_000
# Timestamps are written with microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_log(records: DataFrame, path: str, mode: str = "append",
              max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Append records as gzip JSON lines partitioned by ``log_date``.

    Records are clustered by day first so each task writes few day folders; a
    large day is split over several tasks.
    """
    (records.select(*REQUEST_LOG.fieldNames()).hint("rebalance", F.col("log_date"))
     .write.mode(mode).partitionBy("log_date")
     .option("compression", "gzip").option("maxRecordsPerFile", max_records_per_file)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .json(path))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log with its explicit schema (``log_date`` from the folders)."""
    return (spark.read.schema(REQUEST_LOG)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .json(path).select(*REQUEST_LOG.fieldNames()))


def retain_log(spark: SparkSession, path: str, out_path: str, as_of: datetime.date) -> None:
    """Copy the unexpired day folders of a log into a new log table.

    Only partitions newer than the retention cutoff are listed and read; the
    source folder is left as it is.
    """
    kept = retain(read_log(spark, path), as_of)
    write_log(kept, out_path, mode="errorifexists")
