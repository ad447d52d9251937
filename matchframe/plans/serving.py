"""Publishing the tables the serving jobs read, and loading them back.

A release is one folder holding the clean history by season and the players
table (Parquet), and the exports: players, surfaces and model rows as CSV with a
header. All come from one match history, so serving never mixes versions. A
release is published once for its inputs and never written again.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.text import js_trim
from matchframe.operators import clean as clean_ops
from matchframe.operators import features
from matchframe.schemas import PLAYERS
from matchframe.sources import store


@dataclass
class Release:
    path: str
    clean: DataFrame
    players: DataFrame
    model: DataFrame


def publish_model_tables(spark: SparkSession, history: DataFrame, lookup: DataFrame, path: str) -> Release:
    """Clean the history, derive players and model rows, and write them
    under ``path``, the model rows last; returns what was written."""
    store.write_clean_matches(clean_ops.clean_matches(history, lookup), f"{path}/clean_matches")
    clean = store.read_clean_matches(spark, f"{path}/clean_matches")
    features.player_index(clean).write.parquet(f"{path}/players")
    players = spark.read.schema(PLAYERS).parquet(f"{path}/players")
    store.write_players(players, f"{path}/exports/players")
    store.write_surfaces(spark, f"{path}/exports/surfaces")
    store.write_model_rows(features.prepare_model_table(clean, players), f"{path}/exports/model_rows")
    return load_release(spark, path)


def load_release(spark: SparkSession, path: str) -> Release:
    """Load a published release with explicit schemas."""
    return Release(path=path, clean=store.read_clean_matches(spark, f"{path}/clean_matches"),
                   players=spark.read.schema(PLAYERS).parquet(f"{path}/players"),
                   model=store.read_model_rows(spark, f"{path}/exports/model_rows"))


def find_release(spark: SparkSession, root: str, last: str = "exports/model_rows") -> tuple[str, bool]:
    """The folder under ``root`` of the first finished release, and True; or a
    new folder for one, and False. What a broken run has left is passed over.
    ``last`` is the table that is written last."""
    for number in itertools.count():
        path = f"{root}/{number}"
        if store.table_exists(spark, f"{path}/{last}/_SUCCESS"):
            return path, True
        if not store.table_exists(spark, path):
            return path, False


def web_players(players: DataFrame) -> DataFrame:
    """Players as the web app loads them: trimmed name and a lower-case search name."""
    name = js_trim(F.col("player"))
    return players.select(name.alias("player"), "player_id", "total_wins", F.lower(name).alias("search_name"))
