"""Features as they stood before each match, free of its own and later results.

A player's or pair's results are first summed by day, so that a running total
over days is a short window however many matches they played. They meet per pair
and day, so each match is joined back only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.keys import match_day, surface_id, unpacked_key
from matchframe.operators.features import _by_pair
from matchframe.sources.staging import stage


def _before_each_day(results: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, match_day`` and the sum of ``value`` over all earlier days."""
    earlier = Window.partitionBy(*keys).orderBy("match_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = results.groupBy(*keys, "match_day").agg(F.sum(value).alias(value))
    return daily.withColumn(value, F.coalesce(F.sum(value).over(earlier), F.lit(0)).cast("long"))


def _known(value: Column) -> Column:
    return F.when(F.col("match_day").isNotNull(), F.coalesce(value, F.lit(0))).cast("long")


def past_only_features(clean: DataFrame, players: DataFrame) -> DataFrame:
    """One row per cleaned match on a known surface: ``match_id, match_day,
    player1_id, player2_id, target, wins_player1, wins_player2, head_to_head,
    surface_id``.

    Win totals and head-to-head count the matches of earlier days, on any
    surface. Matches of the same day or without a day never count; a match
    without a day has null in all three.
    """
    ids = lambda side: players.select(F.col("player").alias(side), F.col("player_id").alias(f"{side}_id"))
    games = stage(
        _by_pair(clean).select("match_id", match_day(F.col("match_date")).alias("match_day"), "low", "high", "target", "sign",
                               surface_id(F.col("court_surface")).alias("surface_id"))
        .join(ids("low"), "low").join(ids("high"), "high").drop("low", "high")
        .withColumnsRenamed({"low_id": "low", "high_id": "high"}), "dated-matches")
    low_first = F.col("sign") >= 0
    dated = games.filter(F.col("match_day").isNotNull())

    low_won = F.when(low_first, F.col("target")).otherwise(1 - F.col("target"))
    seats = dated.select("match_day", F.inline(F.array(
        F.struct(F.col("low").alias("player_id"), low_won.alias("wins")),
        F.struct(F.col("high").alias("player_id"), (1 - low_won).alias("wins")))))
    wins = stage(_before_each_day(seats, ["player_id"], "wins"), "wins-before")
    of = lambda side: wins.select(F.col("player_id").alias(side), "match_day", F.col("wins").alias(f"{side}_wins"))
    days = (_before_each_day(dated.select("low", "high", "match_day", (F.col("sign") * F.col("target")).alias("lead")), ["low", "high"], "lead")
            .join(of("low"), ["low", "match_day"]).join(of("high"), ["high", "match_day"]))

    rows = games.filter(F.col("surface_id").isNotNull()).join(days, ["low", "high", "match_day"], "left")
    by_seat = lambda first, second: F.when(low_first, F.col(first)).otherwise(F.col(second))
    return rows.select(
        unpacked_key(F.col("match_id")).alias("match_id"), "match_day", by_seat("low", "high").alias("player1_id"),
        by_seat("high", "low").alias("player2_id"), "target", _known(by_seat("low_wins", "high_wins")).alias("wins_player1"),
        _known(by_seat("high_wins", "low_wins")).alias("wins_player2"), _known(F.col("sign") * F.col("lead")).alias("head_to_head"), "surface_id")
