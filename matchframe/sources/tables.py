"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matchframe.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# What match history, features and models are made from.
HISTORY_TABLES = ("raw_matches", "surface_lookup")


def input_fingerprint(spark: SparkSession, tables_dir: str, names: Iterable[str] = HISTORY_TABLES) -> str:
    """Identity of input tables: their paths, sizes and modification times."""
    parts = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        parts.append(f"{fs.makeQualified(path).toString()}|{fs.getContentSummary(path).getLength()}"
                     f"|{fs.getFileStatus(path).getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


# The id columns that input tables can be spread by.
SPREAD_KEYS = {
    "raw_matches": "seq",
    "result_pages": "page_seq",
    "archive_pages": "page_seq",
    "api_requests": "request_id",
    "player_searches": "search_id",
}
# A session setting: spread input tables over so many tasks as they are read.
# For small tables in one row group, which one task would read and parse. Unset,
# tables are read in their own splits, without a shuffle.
INPUT_PARTITIONS = "spark.matchframe.inputPartitions"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table with its declared schema (no inference)."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    if partitions and name in SPREAD_KEYS:
        return df.repartition(int(partitions), SPREAD_KEYS[name])
    return df


def read_raw_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_matches")


def read_surface_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "surface_lookup")


def read_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_requests")


def read_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_pages")


def read_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_pages")


def read_player_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "player_searches")
