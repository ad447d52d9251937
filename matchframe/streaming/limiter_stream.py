"""Both rate limiters over the request log read as a stream, with bounded
lateness.

A line is late when it arrives more than 15 minutes (by ``received_at``)
behind the latest line before it; late lines are labelled ``late`` and never
judged. Every other judged line must be decided exactly as the batch
limiter decides over the non-late lines, whatever the micro-batch sizes, so
a line is decided only once no later non-late line can precede it: when it
is older than the running maximum minus the lateness bound. Until then it
waits in a buffer.

State lives in tables versioned by micro-batch id under ``state_dir``:

* ``watermark``: the running maximum arrival time;
* ``buffer``: judged lines not yet final;
* ``keys``: each active key's limiter state (idle keys are dropped);

and decisions go to ``out_dir/batch_id=<id>``. A micro-batch reads the
newest state older than itself and overwrites only its own folders, so a
batch replayed after a restart produces the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType,
)

from matchframe.operators import limiters
from matchframe.streaming.request_streams import request_stream

LATENESS_MS = 15 * 60 * 1000
ID_BUCKET = 1 << 16

LATE, ADMITTED, REJECTED = "late", "admitted", "rejected"

PENDING = StructType([StructField("request_id", LongType()), StructField("k1", StringType()),
                      StructField("k2", StringType()), StructField("t", LongType())])
KEY_STATE = StructType([StructField("k1", StringType()), StructField("k2", StringType()),
                        StructField("count", IntegerType()), StructField("last", LongType()),
                        StructField("recent", ArrayType(LongType()))])
DECISION = StructType([StructField("request_id", LongType()), StructField("decision", StringType())])
WATERMARK = StructType([StructField("max_t", LongType())])
# What deciding yields: decisions, and the new state of keys (without a request_id).
STEP_OUT = StructType(DECISION.fields + KEY_STATE.fields)
STEP_ARROW = pa.schema([("request_id", pa.int64()), ("decision", pa.string()), ("k1", pa.string()), ("k2", pa.string()),
                        ("count", pa.int32()), ("last", pa.int64()), ("recent", pa.list_(pa.int64()))])


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str) -> list[int]:
    jpath, fs = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _latest_before(spark: SparkSession, state_dir: str, batch_id: int) -> int | None:
    done = [v for v in _versions(spark, f"{state_dir}/keys") if v < batch_id]
    return done[-1] if done else None


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def judged_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Lines a limiter judges, as (request_id, k1, k2, t, received_at)."""
    if kind == limiters.TTL_COUNTER:
        picked = lines.filter(F.col("method") == "POST").select(
            "request_id", "received_at", F.col("client_ip").alias("k1"), F.col("path").alias("k2"))
    else:
        picked = lines.filter((F.col("method") == "POST") & F.col("browser_id").isNotNull()).select(
            "request_id", "received_at", F.col("browser_id").alias("k1"), F.col("path").alias("k2"))
    return picked.withColumn("t", F.unix_micros("received_at"))


def prior_maximum(lines: DataFrame, carried: int | None) -> DataFrame:
    """Add ``_prior``: the latest arrival among lines with a smaller request
    id (this batch's and, through ``carried``, all earlier batches').

    Computed per request-id bucket and combined with the maxima of earlier
    buckets, so no single partition holds the whole batch.
    """
    t = F.unix_micros("received_at")
    rows = lines.withColumn("_t", t).withColumn("_b", F.floor(F.col("request_id") / ID_BUCKET))
    in_bucket = F.max("_t").over(Window.partitionBy("_b").orderBy("request_id")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    buckets = (rows.groupBy("_b").agg(F.max("_t").alias("_bmax"))
               .withColumn("_before", F.max("_bmax").over(
                   Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_b", "_before"))
    prior = F.greatest(F.col("_in"), F.col("_before"), F.lit(carried).cast("long"))
    return (rows.withColumn("_in", in_bucket).join(F.broadcast(buckets), "_b")
            .withColumn("_prior", prior).drop("_in", "_before", "_b", "_t"))


def _step_batches(kind: str, limit_t: int | None, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide requests sorted by key and time, each key's saved state before
    them. A key's new state follows its requests, unless it is idle at ``limit_t``."""
    key, limiter = None, None

    def new_state() -> list[dict]:
        if limiter is None or (limit_t is not None and limiter.idle_at(limit_t)):
            return []
        count, last, recent = limiter.state()
        return [{"k1": key[0], "k2": key[1], "count": count, "last": last, "recent": recent}]

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if (row["k1"], row["k2"]) != key:
                out += new_state()
                key, limiter = (row["k1"], row["k2"]), limiters.new_limiter(kind)
            if row["request_id"] is None:
                limiter = limiters.new_limiter(kind, row["count"], row["last"], row["recent"])
            else:
                out.append({"request_id": row["request_id"], "decision": ADMITTED if limiter.offer(row["t"]) else REJECTED})
        yield pa.RecordBatch.from_pylist(out, schema=STEP_ARROW)
    yield pa.RecordBatch.from_pylist(new_state(), schema=STEP_ARROW)


def _decide(final_rows: DataFrame, states: DataFrame, kind: str, limit_t: int | None):
    """Decisions on the rows and the new key states. A key's rows are streamed
    through its task in order, never held together."""
    keyed = final_rows.select(*PENDING.fieldNames()).unionByName(states, allowMissingColumns=True)
    ordered = keyed.repartition("k1", "k2").sortWithinPartitions(
        "k1", "k2", F.col("request_id").isNotNull(), "t", "request_id")
    stepped = ordered.mapInArrow(lambda batches: _step_batches(kind, limit_t, batches), STEP_OUT).persist()
    decisions = stepped.filter(F.col("request_id").isNotNull()).select(*DECISION.fieldNames())
    new_states = stepped.filter(F.col("request_id").isNull()).select(*KEY_STATE.fieldNames())
    return decisions, new_states, stepped


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, kind: str, state_dir: str,
                  out_dir: str) -> None:
    """One micro-batch: lateness, buffering, decisions and the new state.

    Batch n writes version 2n, and an end of input after it version 2n + 1. A
    batch reads only versions before its own, so a replay decides the same.
    """
    version = 2 * batch_id
    prev = _latest_before(spark, state_dir, version)
    if prev is None:
        carried, buffer, states = None, _empty(spark, PENDING), _empty(spark, KEY_STATE)
    else:
        carried = _read(spark, f"{state_dir}/watermark/batch_id={prev}", WATERMARK).first()["max_t"]
        buffer = _read(spark, f"{state_dir}/buffer/batch_id={prev}", PENDING)
        states = _read(spark, f"{state_dir}/keys/batch_id={prev}", KEY_STATE)
    cached = batch.distinct().persist()
    lines = cached
    bounds = lines.agg(F.min("request_id").alias("lo"), F.max("request_id").alias("hi"),
                       F.max(F.unix_micros("received_at")).alias("top")).first()
    if bounds["lo"] is not None and _versions(spark, out_dir):
        seen = (spark.read.schema(DECISION).parquet(out_dir)
                .filter(F.col("batch_id") < version)
                .filter(F.col("request_id").between(bounds["lo"], bounds["hi"])).select("request_id"))
        lines = lines.join(seen.unionByName(buffer.select("request_id")), "request_id", "left_anti")
    lateness = LATENESS_MS * 1000
    flagged = prior_maximum(lines, carried).withColumn(
        "_late", F.coalesce(F.unix_micros("received_at") < F.col("_prior") - F.lit(lateness), F.lit(False)))
    judged = judged_lines(flagged, kind).join(flagged.select("request_id", "_late"), "request_id")
    late = judged.filter(F.col("_late")).select("request_id", F.lit(LATE).alias("decision"))
    known = [v for v in (carried, bounds["top"]) if v is not None]
    top = max(known) if known else None
    limit_t = None if top is None else top - lateness
    pending = buffer.unionByName(judged.filter(~F.col("_late")).select(*PENDING.fieldNames()))
    if limit_t is None:
        final_rows, kept = pending.limit(0), pending
    else:
        final_rows, kept = pending.filter(F.col("t") < limit_t), pending.filter(F.col("t") >= limit_t)
    decisions, new_states, stepped = _decide(final_rows, states, kind, limit_t)
    decisions.unionByName(late).write.mode("overwrite").parquet(f"{out_dir}/batch_id={version}")
    late.agg(F.count(F.lit(1)).alias("late_lines")).write.mode("overwrite").parquet(
        f"{state_dir}/late_counts/batch_id={version}")
    kept.write.mode("overwrite").parquet(f"{state_dir}/buffer/batch_id={version}")
    spark.createDataFrame([(top,)], WATERMARK).write.mode("overwrite").parquet(
        f"{state_dir}/watermark/batch_id={version}")
    new_states.write.mode("overwrite").parquet(f"{state_dir}/keys/batch_id={version}")
    stepped.unpersist()
    cached.unpersist()


def finish(spark: SparkSession, kind: str, state_dir: str, out_dir: str) -> None:
    """End of input: decide every buffered line (no later line can precede it)
    and save what input that comes after all starts from."""
    prev = _latest_before(spark, state_dir, 1 << 62)
    if prev is None or prev % 2:
        return
    version = prev + 1
    buffer = _read(spark, f"{state_dir}/buffer/batch_id={prev}", PENDING)
    states = _read(spark, f"{state_dir}/keys/batch_id={prev}", KEY_STATE)
    decisions, new_states, stepped = _decide(buffer, states, kind, None)
    decisions.write.mode("overwrite").parquet(f"{out_dir}/batch_id={version}")
    _empty(spark, PENDING).write.mode("overwrite").parquet(f"{state_dir}/buffer/batch_id={version}")
    _read(spark, f"{state_dir}/watermark/batch_id={prev}", WATERMARK).write.mode("overwrite").parquet(
        f"{state_dir}/watermark/batch_id={version}")
    new_states.write.mode("overwrite").parquet(f"{state_dir}/keys/batch_id={version}")
    stepped.unpersist()


def start_limiter_stream(spark: SparkSession, source_dir: str, kind: str, state_dir: str, out_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the limiter stream over the request-log folder (stops when the
    available files are processed)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, kind, state_dir, out_dir)
    return (request_stream(spark, source_dir, max_files_per_trigger).writeStream
            .queryName(f"limiter_{kind}").option("checkpointLocation", checkpoint)
            .foreachBatch(handle).trigger(availableNow=True).start())


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(DECISION).parquet(out_dir).select("request_id", "decision")
