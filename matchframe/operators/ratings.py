"""Player ratings by whom they beat.

Every player hands their rating on to those who beat them, in proportion to the
matches lost to each, so a win over a strong opponent counts more than one over
a weak one. Who never lost shares their rating among all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matchframe.sources.staging import stage

# The part of a rating that is handed on; the rest is shared equally by all.
DAMPING = 0.85
# How far a rating may be from the exact one, as a share of it.
TOLERANCE = 5e-4


def loss_shares(clean: DataFrame, players: DataFrame) -> DataFrame:
    """``loser_id, winner_id, share``: the share of a player's lost matches that
    each opponent won."""
    ids = lambda role: players.select(F.col("player").alias(role), F.col("player_id").alias(f"{role}_id"))
    lost = clean.groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("matches"))
    lost = stage(lost.join(ids("winner"), "winner").join(ids("loser"), "loser").select("loser_id", "winner_id", "matches"), "losses")
    totals = lost.groupBy("loser_id").agg(F.sum("matches").alias("total"))
    return lost.join(totals, "loser_id").select("loser_id", "winner_id", (F.col("matches") / F.col("total")).alias("share"))


def rate_players(clean: DataFrame, players: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``player_id, player, rating``; the ratings add up to 1.

    Ratings are handed on until none can be further from the exact solution than
    ``tolerance`` times itself. Each step is written to the checkpoint folder. No
    players give no rows.
    """
    shares = stage(loss_shares(clean, players), "loss-shares")
    losers = shares.select(F.col("loser_id").alias("player_id"), F.lit(True).alias("lost")).distinct()
    count = players.count()
    if not count:
        return players.select("player_id", "player", F.lit(0.0).alias("rating"))
    least = (1 - damping) / count
    ratings = players.select("player_id", "player").join(losers, "player_id", "left").select(
        "player_id", "player", F.coalesce("lost", F.lit(False)).alias("lost"), F.lit(1.0 / count).alias("rating"),
        F.lit(1.0).alias("change"))
    while True:
        step = Observation()
        ratings = stage(ratings.observe(
            step, F.sum(F.when(F.col("lost"), 0.0).otherwise(F.col("rating"))).alias("unbeaten"), F.sum("rating").alias("total"),
            F.max("rating").alias("highest"), F.max("change").alias("change")), "ratings")
        state = step.get
        # Of a change that is a share c of all ratings, the next step passes on a
        # share of c * (1 - least / highest) at most; this is the sum of all steps.
        if state["change"] * state["highest"] / least <= tolerance:
            return ratings.select("player_id", "player", (F.col("rating") / state["total"]).alias("rating"))
        # A broadcast would take all ratings through the driver in every step.
        handed = ratings.withColumnRenamed("player_id", "loser_id").hint("shuffle_hash").join(shares, "loser_id").groupBy(
            F.col("winner_id").alias("player_id")).agg(F.sum(F.col("rating") * F.col("share")).alias("handed"))
        rating = least + damping * (F.coalesce("handed", F.lit(0.0)) + state["unbeaten"] / count)
        ratings = ratings.join(handed.hint("shuffle_hash"), "player_id", "left").select(
            "player_id", "player", "lost", rating.alias("rating"), (F.abs(rating - F.col("rating")) / rating).alias("change"))
