"""What results say about players: streaks, leads in a circle, and strengths."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT, Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.keys import match_day
from matchframe.sources.staging import stage

PAIR = ["low_id", "high_id"]


def win_streaks(clean: DataFrame, players: DataFrame) -> DataFrame:
    """``player_id, player, longest_wins, first_day, last_day, current_wins`` for
    every player: the longest run of match days without a loss (the earliest of
    equals), and the run that holds the last match day.

    Matches are summed by player and day first, so the most active player is no
    more than a list of days. Matches without a day are left out.
    """
    sides = clean.select(match_day(F.col("match_date")).alias("day"), F.inline(F.array(
        F.struct(F.col("winner").alias("player"), F.lit(1).alias("won")), F.struct(F.col("loser").alias("player"), F.lit(0).alias("won")))))
    days = sides.filter(F.col("day").isNotNull()).groupBy("player", "day").agg(
        F.sum("won").alias("wins"), (F.min("won") == 0).alias("lost"))
    in_order = Window.partitionBy("player").orderBy("day")
    days = days.withColumn("losses", F.sum(F.col("lost").cast("int")).over(in_order))
    # A day with a loss begins a group of its own number, in which only later days count.
    runs = days.groupBy("player", "losses").agg(
        F.coalesce(F.sum(F.when(~F.col("lost"), F.col("wins"))), F.lit(0)).alias("wins"),
        F.min(F.when(~F.col("lost"), F.col("day"))).alias("first_day"), F.max(F.when(~F.col("lost"), F.col("day"))).alias("last_day"))
    best = F.max_by(F.struct("wins", "first_day", "last_day"), F.struct("wins", (-F.unix_date("first_day")).alias("earlier")))
    found = runs.groupBy("player").agg(best.alias("best"), F.max_by("wins", "losses").alias("current_wins"))
    wins = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return players.select("player_id", "player").join(found, "player", "left").select(
        "player_id", "player", wins(F.col("best.wins")).alias("longest_wins"), "best.first_day", "best.last_day",
        wins(F.col("current_wins")).alias("current_wins"))


def pair_results(clean: DataFrame, players: DataFrame) -> DataFrame:
    """``low_id, high_id, low_wins, high_wins`` for every two players who met."""
    ids = lambda side: players.select(F.col("player").alias(side), F.col("player_id").alias(f"{side}_id"))
    counted = clean.filter("winner != loser").groupBy("winner", "loser").agg(F.count("*").alias("wins"))
    named = counted.join(ids("winner"), "winner").join(ids("loser"), "loser")
    won_by_low = F.col("winner_id") < F.col("loser_id")
    return named.groupBy(F.least("winner_id", "loser_id").alias("low_id"), F.greatest("winner_id", "loser_id").alias("high_id")).agg(
        F.sum(F.when(won_by_low, F.col("wins")).otherwise(0)).alias("low_wins"),
        F.sum(F.when(won_by_low, 0).otherwise(F.col("wins"))).alias("high_wins"))


def dominance_cycles(pairs: DataFrame) -> DataFrame:
    """``a_id, b_id, c_id, matches, smallest_lead``: players of whom a leads b, b
    leads c and c leads a, a having the smallest id.

    Each pair is listed at the one of the two with fewer rivals, and triangles are
    closed from there. So a player with very many rivals starts few of them.
    """
    leads = stage(pairs.filter("low_wins != high_wins").select(
        *PAIR, (F.col("low_wins") - F.col("high_wins")).alias("lead"), (F.col("low_wins") + F.col("high_wins")).alias("matches")), "leads")
    rivals = leads.select(F.explode(F.array(*PAIR)).alias("id")).groupBy("id").agg(F.count("*").alias("rivals"))
    of = lambda name: rivals.select(F.col("id").alias(name), F.struct("rivals", "id").alias(f"{name}_order"))
    ordered = leads.join(of("low_id"), "low_id").join(of("high_id"), "high_id")
    low_first = F.col("low_id_order") < F.col("high_id_order")
    # From the one with fewer rivals: by how much it leads the other.
    edges = stage(ordered.select(
        F.when(low_first, F.col("low_id")).otherwise(F.col("high_id")).alias("from"),
        F.when(low_first, F.col("high_id")).otherwise(F.col("low_id")).alias("to"),
        F.when(low_first, F.col("lead")).otherwise(-F.col("lead")).alias("lead"), "matches"), "rivals")
    # Of the two rivals of x, x leads y and z leads x; then y has to lead z.
    ahead = edges.filter("lead > 0").select(F.col("from").alias("x"), F.col("to").alias("y"), F.col("lead").alias("xy"), F.col("matches").alias("m1"))
    behind = edges.filter("lead < 0").select(F.col("from").alias("x"), F.col("to").alias("z"), (-F.col("lead")).alias("zx"), F.col("matches").alias("m2"))
    closing = leads.select(
        F.when(F.col("lead") > 0, F.col("low_id")).otherwise(F.col("high_id")).alias("y"),
        F.when(F.col("lead") > 0, F.col("high_id")).otherwise(F.col("low_id")).alias("z"), F.abs("lead").alias("yz"), F.col("matches").alias("m3"))
    cycles = ahead.join(behind, "x").join(closing, ["y", "z"])
    smallest = F.least("x", "y", "z")
    turned = lambda first, second, third: F.when(F.col("x") == smallest, F.col(first)).when(F.col("y") == smallest, F.col(second)).otherwise(F.col(third))
    return cycles.select(smallest.alias("a_id"), turned("y", "z", "x").alias("b_id"), turned("z", "x", "y").alias("c_id"),
                         (F.col("m1") + F.col("m2") + F.col("m3")).alias("matches"), F.least("xy", "yz", "zx").alias("smallest_lead"))


def player_strengths(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """``player_id, strength`` for every player: the strengths that make all results
    most likely, less half the sum of their squares, when the chance to win is the
    logistic function of the difference.

    That is a logistic regression on vectors with 1 at one player and -1 at the
    other. The model is one number per player, which the driver can hold.
    """
    spark = pairs.sparkSession
    # Every win is seen from both sides, so that both labels are there.
    seen = [F.struct(F.col(first).alias("first_id"), F.col(second).alias("second_id"), F.lit(label).alias("label"), (F.col(wins) / 2).alias("weight"))
            for won, lost, wins in (("low_id", "high_id", "low_wins"), ("high_id", "low_id", "high_wins"))
            for first, second, label in ((won, lost, 1.0), (lost, won, 0.0))]
    rows = stage(pairs.select(F.inline(F.array(*seen))).filter("weight > 0"), "results")
    size = (players.agg(F.max("player_id")).first()[0] or 0) + 1
    total = rows.agg(F.sum("weight")).first()[0]
    if not total:
        return players.select("player_id", F.lit(0.0).alias("strength"))

    @F.udf(VectorUDT())
    def difference(first: int, second: int):
        return Vectors.sparse(size, {first: 1.0, second: -1.0})

    # The library divides the results' part of the sum by their weight, but not the squares.
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=1 / total, tol=1e-9, maxIter=1000, weightCol="weight").fit(
        rows.select(difference("first_id", "second_id").alias("features"), "label", "weight"))
    strengths = spark.createDataFrame(enumerate(fitted.coefficients.toArray().tolist()), "player_id long, strength double")
    return players.select("player_id").join(strengths, "player_id")


def expected_results(requested: DataFrame, pairs: DataFrame, strengths: DataFrame) -> DataFrame:
    """``player1_id, player2_id, probability, expected_winner_id`` for the requested
    pairs (``player1_id, player2_id`` in any order) that never met."""
    asked = requested.filter("player1_id != player2_id").select(
        F.least("player1_id", "player2_id").alias("low_id"), F.greatest("player1_id", "player2_id").alias("high_id")).distinct()
    of = lambda name: strengths.select(F.col("player_id").alias(name), F.col("strength").alias(f"{name}_strength"))
    never = asked.join(pairs, PAIR, "left_anti").join(of("low_id"), "low_id").join(of("high_id"), "high_id")
    probability = 1 / (1 + F.exp(F.col("high_id_strength") - F.col("low_id_strength")))
    return never.select(F.col("low_id").alias("player1_id"), F.col("high_id").alias("player2_id"), probability.alias("probability")).withColumn(
        "expected_winner_id", F.when(F.col("probability") >= 0.5, F.col("player1_id")).otherwise(F.col("player2_id")))
