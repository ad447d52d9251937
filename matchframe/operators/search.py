"""Player search suggestions and the weekly most-suggested report.

A suggestion is "the first five players by id whose name contains the
term". Rather than testing every (term, player) pair, the substrings of a name
that are as long as some term are looked up among the distinct terms typed. The
first players of each term are kept by a window group limit, which Spark applies
before the shuffle, so a term that most names contain costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.text import js_trim

LEAST_TERM = 2
SUGGESTIONS = 5
TOP_PLAYERS = 10


def search_names(players: DataFrame) -> DataFrame:
    """Players as the web app loads them: trimmed name, lower-case search name."""
    trimmed = js_trim(F.col("player"))
    return players.select("player_id", trimmed.alias("player"), F.lower(trimmed).alias("search_name"),
                          "total_wins")


def _substrings(name: Column, lengths: Column) -> Column:
    """All distinct substrings of a name that have one of these lengths."""
    def of_length(length: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(name) - length + 1),
                           lambda start: F.substring(name, start, length))
    return F.array_distinct(F.flatten(F.transform(F.filter(lengths, lambda length: length <= F.length(name)), of_length)))


def suggestions_per_term(terms: DataFrame, players: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """``term, rank, player_id, player, total_wins``: the first ``k`` players
    by id whose search name contains the lower-cased term (terms of at least
    two characters)."""
    names = search_names(players)
    typed = terms.filter(F.length("term") >= LEAST_TERM).select("term", F.lower("term").alias("lowered")).distinct()
    lengths = typed.agg(F.collect_set(F.length("lowered"))).scalar()
    parts = names.select("player_id", "search_name", lengths.alias("lengths")).select(
        "player_id", F.explode(_substrings(F.col("search_name"), F.col("lengths"))).alias("lowered"))
    found = parts.join(typed.select("lowered").distinct(), "lowered", "left_semi")
    rank = F.row_number().over(Window.partitionBy("lowered").orderBy("player_id"))
    first = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return typed.join(first, "lowered").join(names, "player_id").select(
        "term", F.col("rank").cast("int").alias("rank"), "player_id", "player", "total_wins")


def suggest_players(searches: DataFrame, players: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """``search_id, rank, player, total_wins`` for every typed search."""
    per_term = suggestions_per_term(searches.select("term"), players, k)
    return (searches.select("search_id", "term").join(per_term, "term")
            .select("search_id", "rank", "player", "total_wins"))


def top_searched_players(searches: DataFrame, suggestions: DataFrame, k: int = TOP_PLAYERS) -> DataFrame:
    """Per Monday-starting UTC week: the ``k`` players with the most
    suggestion rows, ties by name."""
    weekly = (suggestions.join(searches.select("search_id", "typed_at"), "search_id")
              .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("typed_at"))))
              .groupBy("week_start", "player").agg(F.count(F.lit(1)).alias("suggestions")))
    rank = F.row_number().over(Window.partitionBy("week_start")
                               .orderBy(F.col("suggestions").desc(), F.col("player")))
    return (weekly.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("week_start", F.col("rank").cast("int").alias("rank"), "player", "suggestions"))
