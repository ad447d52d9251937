"""Which browser requests the browser's answer cache would have served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.requests import distinct_lines

CACHE_KEY = ["browser_id", "path", "body"]


def reuse_answers(api: DataFrame) -> DataFrame:
    """``request_id, cached_from``: the earliest earlier status-200 request
    with the same browser, path and exact body, or null.

    Answers never expire and errors are never cached, so the source of a
    cache hit is always the key's first successful request: one aggregate per
    key and an equi-join, no ordered scan of a key's history.
    """
    lines = distinct_lines(api.filter((F.col("method") == "POST") & F.col("browser_id").isNotNull()
                                      & F.col("body").isNotNull()))
    lines = lines.select("request_id", "received_at", "status", *CACHE_KEY)
    first_ok = (lines.filter(F.col("status") == 200).groupBy(*CACHE_KEY)
                .agg(F.min(F.struct("received_at", "request_id")).alias("_first")))
    earlier = ((F.col("_first.received_at") < F.col("received_at"))
               | ((F.col("_first.received_at") == F.col("received_at"))
                  & (F.col("_first.request_id") < F.col("request_id"))))
    return (lines.join(first_ok, CACHE_KEY, "left")
            .select("request_id", F.when(earlier, F.col("_first.request_id")).alias("cached_from")))
