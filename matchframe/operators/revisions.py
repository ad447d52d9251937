"""Versions of matches on pages that were fetched more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCH = ["event_id", "source_match_id"]
# A change in one of these makes a new version.
SHOWN = ["match_date", "player1", "player2", "sets1", "sets2"]


def match_revisions(extracted: DataFrame) -> DataFrame:
    """``event_id, source_match_id, valid_from, valid_to`` and what the page showed
    of the match in that time, from ``page_matches`` rows with ``fetched_at``.

    The last version has no ``valid_to``. Of copies fetched at the same time the
    last one on the last page counts. Matches without an id are left out.
    """
    place = F.struct("page_seq", "pos")
    copies = extracted.filter(F.col("source_match_id").isNotNull()).groupBy(*MATCH, "fetched_at").agg(
        F.max_by(F.struct(*SHOWN), place).alias("shown"))
    in_order = Window.partitionBy(*MATCH).orderBy("fetched_at")
    before = F.lag(F.struct(F.lit(True).alias("exists"), "shown")).over(in_order)
    changes = copies.withColumn("before", before).filter(
        F.col("before").isNull() | ~F.col("before.shown").eqNullSafe(F.col("shown")))
    return changes.select(*MATCH, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"), "shown.*")
