"""Stored tables: the clean history, the exported players, surfaces and model
tables, and the append-only match store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.keys import SURFACE_IDS
from matchframe.schemas import CLEAN_MATCHES, MATCHES, MODEL_ROWS, PLAYERS, SURFACES

# CSV options that keep every character of a name: no white-space trimming,
# RFC 4180 quoting with doubled quotes.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
# Names may span lines. (Files read so can't be split: only for small tables.)
CSV_READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table folder exists (any Hadoop file system)."""
    return _exists(spark, path)


def write_clean_matches(clean: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the clean history as Parquet partitioned by season, so season
    filters prune whole folders. Each task writes its rows of every season, so
    the history is not shuffled once more."""
    (clean.select(*CLEAN_MATCHES.fieldNames()).write.mode(mode).option("compression", "zstd")
     .partitionBy("match_year").parquet(path))


def read_clean_matches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_MATCHES).parquet(path).select(*CLEAN_MATCHES.fieldNames())


def write_players(players: DataFrame, path: str) -> None:
    """Write the players table as a header CSV, always overwriting."""
    players.select(*PLAYERS.fieldNames()).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_players(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported players table with its explicit schema."""
    return spark.read.schema(PLAYERS).options(**CSV_READ_OPTIONS).csv(path)


def surfaces_table(spark: SparkSession) -> DataFrame:
    """The three-row surface dimension."""
    return spark.createDataFrame(list(SURFACE_IDS), SURFACES)


def write_surfaces(spark: SparkSession, path: str) -> None:
    """Write the surface dimension only when it is absent."""
    surfaces_table(spark).coalesce(1).write.mode("ignore").options(**CSV_OPTIONS).csv(path)


def read_surfaces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SURFACES).options(**CSV_READ_OPTIONS).csv(path)


def write_model_rows(model: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the model table as packed CSV; by default an existing table is never
    replaced."""
    model.select(*MODEL_ROWS.fieldNames()).write.mode(mode).options(**CSV_OPTIONS).option("compression", "gzip").csv(path)


def read_model_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_ROWS).options(**CSV_OPTIONS).csv(path)


def read_match_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MATCHES).parquet(path).select(*MATCHES.fieldNames())


def create_match_store(spark: SparkSession, path: str) -> None:
    """Create an empty match store when none exists."""
    if not _exists(spark, path):
        spark.createDataFrame([], MATCHES).write.mode("ignore").parquet(path)


def append_new_matches(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Insert match rows whose key is not yet stored; stored rows never change.

    Within the batch only the first copy (smallest seq) of a key is a
    candidate. The candidates are anti-joined with the stored keys and
    appended, so replaying a batch appends nothing. Safe for one writer at a
    time. Returns the appended rows.
    """
    from matchframe.operators.matches import MATCH_COLUMNS, first_copies
    from matchframe.session import checkpoint_root
    checkpoint_root(spark)
    create_match_store(spark, path)
    stored_keys = read_match_store(spark, path).select("match_id")
    fresh = (first_copies(batch.select(*MATCH_COLUMNS))
             .join(stored_keys, "match_id", "left_anti")
             .select(*MATCH_COLUMNS))
    # Materialise the rows to add before touching the store, so the append
    # does not read the folder it is writing to.
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh


def stored_key_count(spark: SparkSession, path: str) -> int:
    return read_match_store(spark, path).select(F.countDistinct("match_id")).first()[0]
