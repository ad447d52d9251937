"""The two request rate limiters, applied to a request table.

Both decide each request from the decisions before it on the same key, so
within a key the work is sequential. Two facts keep it parallel and bounded:

* After a quiet gap longer than the 60 s window both limiters are back in
  their initial state. Each key's timeline is therefore cut into sessions at
  such gaps and sessions are decided independently, so one client sending a
  large share of all requests is spread over many tasks.
* Within a session the decision needs only a counter and a time (expiring
  counter) or at most ten times (sliding log), so a session is streamed in
  order through Arrow batches and never held whole.

Sessions are found with windows over (key, minute bucket) and one carry
window over the per-bucket summary, whose size is bounded by time span, not
by request volume.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchframe.operators.requests import distinct_lines

WINDOW_MS = 60_000
BURST = 10  # the expiring counter admits while the count is not above this
SLIDING_LIMIT = 10  # admitted requests allowed within any window

TTL_COUNTER = "ttl_counter"
SLIDING_LOG = "sliding_log"

DECISIONS = T.StructType([T.StructField("request_id", T.LongType()),
                          T.StructField("admitted", T.BooleanType())])


def ttl_requests(api: DataFrame) -> DataFrame:
    """Requests judged by the proxy's counter: POST lines keyed by client and path."""
    lines = distinct_lines(api.filter(F.col("method") == "POST"))
    return lines.select("request_id", "received_at", F.col("client_ip").alias("k1"),
                        F.col("path").alias("k2"))


def sliding_requests(api: DataFrame) -> DataFrame:
    """Requests judged by the browser's limiter: POST lines with a browser,
    keyed by browser and path."""
    lines = distinct_lines(api.filter((F.col("method") == "POST") & F.col("browser_id").isNotNull()))
    return lines.select("request_id", "received_at", F.col("browser_id").alias("k1"),
                        F.col("path").alias("k2"))


def with_sessions(requests: DataFrame, gap_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``t`` (epoch microseconds) and the session start ``s_t, s_id``.

    A request starts a session when the previous request of its key is more
    than ``gap_ms`` earlier (or there is none).
    """
    gap = gap_ms * 1000
    keys = ["k1", "k2"]
    rows = (requests.withColumn("t", F.unix_micros("received_at"))
            .withColumn("_b", F.floor(F.col("t") / F.lit(gap)).cast("long")))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("t", "request_id")
    last_in_bucket = rows.groupBy(*keys, "_b").agg(F.max("t").alias("_prev_last"))
    previous = last_in_bucket.select(*keys, (F.col("_b") + 1).alias("_b"), "_prev_last")
    # With buckets as wide as the gap, a predecessor within the gap lies in
    # the same bucket or the one before it.
    flagged = (rows.withColumn("_prev", F.lag("t").over(in_bucket))
               .join(previous, keys + ["_b"], "left")
               .withColumn("_prev", F.coalesce("_prev", "_prev_last"))
               .withColumn("_start", F.col("_prev").isNull() | (F.col("t") - F.col("_prev") > F.lit(gap))))
    start_struct = F.when(F.col("_start"), F.struct(F.col("t").alias("st"), F.col("request_id").alias("sid")))
    carry = (flagged.groupBy(*keys, "_b").agg(F.max(start_struct).alias("_last_start"))
             .withColumn("_carried", F.last("_last_start", ignorenulls=True).over(
                 Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
             .select(*keys, "_b", "_carried"))
    running = F.last(start_struct, ignorenulls=True).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    return (flagged.withColumn("_run", running)
            .join(carry, keys + ["_b"], "left")
            .withColumn("_s", F.coalesce("_run", "_carried"))
            .select("request_id", "k1", "k2", "t", F.col("_s.st").alias("s_t"),
                    F.col("_s.sid").alias("s_id")))


class TtlCounter:
    """The proxy's expiring counter for one key (times in microseconds)."""

    def __init__(self, count: int = 0, last: int | None = None):
        self.count, self.last = count, last

    def offer(self, t: int) -> bool:
        if self.last is not None and t - self.last > WINDOW_MS * 1000:
            self.count = 0
        if self.count > BURST:
            return False
        self.count += 1
        self.last = t
        return True

    def idle_at(self, t: int) -> bool:
        """True when a request at ``t`` or later would find a fresh counter."""
        return self.last is None or t - self.last > WINDOW_MS * 1000

    def state(self) -> tuple:
        return self.count, self.last, []


class SlidingLog:
    """The browser's sliding log for one key (times in microseconds)."""

    def __init__(self, recent: list | None = None):
        self.recent = deque(recent or [])

    def offer(self, t: int) -> bool:
        while self.recent and t - self.recent[0] >= WINDOW_MS * 1000:
            self.recent.popleft()
        if len(self.recent) < SLIDING_LIMIT:
            self.recent.append(t)
            return True
        return False

    def idle_at(self, t: int) -> bool:
        return all(t - r >= WINDOW_MS * 1000 for r in self.recent)

    def state(self) -> tuple:
        return 0, None, list(self.recent)


def new_limiter(kind: str, count: int = 0, last: int | None = None, recent: list | None = None):
    return TtlCounter(count, last) if kind == TTL_COUNTER else SlidingLog(recent)


def _decide_batches(kind: str, batches):
    """Decide requests sorted by (session, t, request_id), carrying state
    across Arrow batches of one partition."""
    current, limiter = None, None
    for batch in batches:
        cols = batch.to_pydict()
        ids = cols["request_id"]
        admitted = []
        for i in range(len(ids)):
            session = (cols["k1"][i], cols["k2"][i], cols["s_t"][i], cols["s_id"][i])
            if session != current:
                current, limiter = session, new_limiter(kind)
            admitted.append(limiter.offer(cols["t"][i]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(admitted, pa.bool_())],
            ["request_id", "admitted"])


def decide(sessions: DataFrame, kind: str) -> DataFrame:
    """``request_id, admitted`` for requests with their sessions."""
    ordered = (sessions.repartition("k1", "k2", "s_t", "s_id")
               .sortWithinPartitions("k1", "k2", "s_t", "s_id", "t", "request_id"))
    return ordered.mapInArrow(lambda it: _decide_batches(kind, it), DECISIONS)


def admit_ttl_counter(api: DataFrame) -> DataFrame:
    """The proxy's per-client, per-path expiring counter: a request is
    rejected while more than ten were admitted since the counter last
    expired; an admission restarts the 60 s expiry."""
    return decide(with_sessions(ttl_requests(api)), TTL_COUNTER)


def admit_sliding_log(api: DataFrame) -> DataFrame:
    """The browser's per-endpoint sliding log: admitted when fewer than ten
    admitted requests of the key are under 60 s old."""
    return decide(with_sessions(sliding_requests(api)), SLIDING_LOG)


def limiter_rejection_summary(api: DataFrame) -> DataFrame:
    """Per client and UTC day: POST requests and rejections by each limiter
    (each applied alone to all of its requests)."""
    lines = distinct_lines(api.filter(F.col("method") == "POST")).select(
        "request_id", "client_ip", F.to_date("received_at").alias("day"))
    ttl = admit_ttl_counter(api).select("request_id", (~F.col("admitted")).alias("_ttl_rej"))
    sliding = admit_sliding_log(api).select("request_id", (~F.col("admitted")).alias("_sl_rej"))
    return (lines.join(ttl, "request_id", "left").join(sliding, "request_id", "left")
            .groupBy("client_ip", "day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("_ttl_rej"), 1).otherwise(0)).cast("long").alias("ttl_rejected"),
                 F.sum(F.when(F.col("_sl_rej"), 1).otherwise(0)).cast("long").alias("sliding_rejected")))
