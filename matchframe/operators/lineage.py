"""What becomes of every stored raw match row on its way to the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.keys import surface_id
from matchframe.operators import clean as clean_ops
from matchframe.operators.matches import validate_raw_matches, with_match_key
from matchframe.sources.staging import stage


def trace_raw_matches(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """``seq, match_id, fate`` for every raw row; ``clean`` is the cleaned history.

    ``fate`` names the first step that removes the row: ``missing_field`` or
    ``bad_score`` (validation), ``repeated`` (a later copy of a match, whatever
    becomes of the first), ``yearless_event``, ``before_cutoff`` or
    ``no_surface``; else it is ``model_row``.
    """
    rows = with_match_key(validate_raw_matches(raw)).select("seq", "match_id", "event_id", "match_date", "reason")
    rows = stage(rows, "raw-keys")
    valid = rows.filter(F.col("reason").isNull())
    firsts = valid.groupBy("match_id").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("first"))
    rows = stage(rows.join(firsts, "seq", "left"), "raw-first-copies")
    titles = clean_ops.yearless_titles(clean_ops.complete_match_date(rows.filter("first"))).withColumn("yearless", F.lit(True))
    cleaned = clean.select("seq", F.lit(True).alias("cleaned"), surface_id(F.col("court_surface")).alias("surface_id"))
    fate = (F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(F.col("first").isNull(), "repeated")
            .when(F.col("yearless"), "yearless_event")
            .when(F.col("cleaned").isNull(), "before_cutoff")
            .when(F.col("surface_id").isNull(), "no_surface")
            .otherwise("model_row"))
    return rows.join(titles, "event_id", "left").join(cleaned, "seq", "left").select("seq", "match_id", fate.alias("fate"))
