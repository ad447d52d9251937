"""Intermediate tables written once and read back.

Writing a stage as Parquet under the shared checkpoint folder cuts its
lineage (a lost executor never forces a recompute from the raw input), and,
unlike an RDD checkpoint, later readers still get column pruning and filter
pushdown. Match keys are hex digits, which zstd packs to half their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchframe.session import scratch_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and return
    the DataFrame read back from it."""
    spark = df.sparkSession
    path = scratch_path(spark, f"stage/{name}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
