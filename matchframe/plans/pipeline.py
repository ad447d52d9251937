"""The batch pipeline as composable stages over a folder of input tables.

Each stage is lazy: it returns a DataFrame plan and leaves execution to the
caller, so Catalyst sees the whole chain (pruned columns, pushed filters).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import clean as clean_ops
from matchframe.operators import features, matches
from matchframe.sources import tables
from matchframe.sources.staging import stage


def match_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated match table built from the stored raw match rows."""
    return matches.build_match_history(tables.read_raw_matches(spark, tables_dir))


def staged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match table written once and read back, for plans that read it
    more than once. Keys, winners and losers follow from the rest and are not stored."""
    return matches.with_results(stage(matches.first_scraped(tables.read_raw_matches(spark, tables_dir)), "match_history"))


def cleaned_history(spark: SparkSession, tables_dir: str, cutoff: int = clean_ops.DEFAULT_MIN_YEAR,
                    history: DataFrame | None = None) -> DataFrame:
    """Cleaned match history (dates, yearless events, seasons, names, surfaces)."""
    history = staged_history(spark, tables_dir) if history is None else history
    return clean_ops.clean_matches(history, tables.read_surface_lookup(spark, tables_dir), cutoff)


@dataclass
class ModelTables:
    """The tables the serving jobs read: players and model rows."""

    clean: DataFrame
    players: DataFrame
    model: DataFrame


def model_tables(spark: SparkSession, tables_dir: str, history: DataFrame | None = None) -> ModelTables:
    """Players table and model table derived from the cleaned history.

    The cleaned history feeds the player ids, the head-to-head sums and the
    model rows, and the players table feeds two joins, so both are stored
    once and read back rather than recomputed per use.
    """
    clean = stage(cleaned_history(spark, tables_dir, history=history), "clean_matches")
    players = stage(features.player_index(clean), "players")
    model = features.prepare_model_table(clean, players)
    return ModelTables(clean=clean, players=players, model=model)
