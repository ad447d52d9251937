"""An honest test of the forest: fit it on earlier seasons, score the latest, and
turn scores into chances that match what happened."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import model
from matchframe.session import scratch_path
from matchframe.sources.staging import stage

TEST_SHARE = 0.2
# Scores are told apart to a ten-thousandth when they are calibrated.
SCORE_STEPS = 10_000


def first_test_season(sizes: dict[int, int], share: float = TEST_SHARE) -> int:
    """The first of the fewest latest seasons that hold ``share`` of all rows."""
    held = 0
    for season in sorted(sizes, reverse=True):
        held += sizes[season]
        if held >= share * sum(sizes.values()):
            return season
    raise ValueError("no seasons")


@dataclass
class Backtest:
    """A forest fitted on earlier seasons and what it says of the latest ones."""

    path: str
    train_rows: int
    # season, match_id, target and score: the chance that player 1 wins, or null without earlier seasons.
    tested: DataFrame


def run_backtest(features: DataFrame, path: str, num_trees: int = model.NUM_TREES) -> Backtest:
    """Fit and save a forest on the earlier seasons, score the test seasons, and
    write both under ``path``, the scores last.

    ``features`` are rows of features as they stood before each match; those
    without a day are left out.
    """
    spark = features.sparkSession
    rows = stage(features.filter(F.col("match_day").isNotNull()).select(
        F.year("match_day").alias("season"), "match_id", "target", "player1_id", "player2_id", "head_to_head", "surface_id",
        F.col("wins_player1").alias("total_wins_player1"), F.col("wins_player2").alias("total_wins_player2")), "backtest-rows")
    sizes = {row["season"]: row["count"] for row in rows.groupBy("season").count().collect()}  # one per year
    first = first_test_season(sizes) if sizes else 0
    train_rows = sum(size for season, size in sizes.items() if season < first)
    test = rows.filter(F.col("season") >= first)
    tested = test.select("season", "match_id", "target", F.lit(None).cast("double").alias("score"))
    if train_rows:
        parts = model.fit_forest_parts(rows.filter(F.col("season") < first), f"{path}/forest", num_trees)
        scored = model.score_parts(parts, test, ["match_id"], scratch_path(spark, "backtest-scores"))
        tested = test.select("season", "match_id", "target").join(
            scored.select("match_id", F.col("probability").alias("score")), "match_id").select(*tested.columns)
    tested.withColumn("train_rows", F.lit(train_rows).cast("long")).write.parquet(f"{path}/scores")
    return load_backtest(spark, path)


def load_backtest(spark: SparkSession, path: str) -> Backtest:
    tested = spark.read.parquet(f"{path}/scores")
    return Backtest(path, (tested.agg(F.max("train_rows")).first()[0] or 0), tested.drop("train_rows"))


def season_accuracy(backtest: Backtest) -> DataFrame:
    """Per test season: ``season, train_rows, test_rows, correct, accuracy``.

    Without an earlier season to train on, ``correct`` and ``accuracy`` are null.
    No rows give no seasons.
    """
    correct = F.sum(((F.col("score") > 0.5).cast("int") == F.col("target")).cast("long"))
    return backtest.tested.groupBy("season").agg(
        F.lit(backtest.train_rows).cast("long").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), correct.alias("correct"),
        (correct / F.count(F.lit(1))).alias("accuracy"))


def calibrated_predictions(backtest: Backtest) -> DataFrame:
    """``match_id, season, score, probability`` for the latest test season:
    probabilities that match how often players of such scores won in the other
    test seasons, never falling as the score rises.

    The calibration is saved beside the forest. It is null if there is no other
    test season, or no forest.
    """
    seasons = sorted(row["season"] for row in backtest.tested.select("season").distinct().collect())
    judged = backtest.tested.filter(F.col("season") == (seasons[-1] if seasons else None)).select("match_id", "season", "score")
    if len(seasons) < 2 or not backtest.train_rows:
        return judged.withColumn("probability", F.lit(None).cast("double"))
    # At most SCORE_STEPS rows, however many matches teach.
    known = backtest.tested.filter(F.col("season") < seasons[-1]).groupBy(
        (F.round(F.col("score") * SCORE_STEPS) / SCORE_STEPS).alias("score")).agg(
        F.avg("target").alias("won"), F.count("*").cast("double").alias("matches"))
    fitted = IsotonicRegression(featuresCol="score", labelCol="won", weightCol="matches", predictionCol="probability").fit(known)
    path = f"{backtest.path}/calibration-{uuid.uuid4().hex}"
    fitted.save(path)
    return IsotonicRegressionModel.load(path).transform(judged)
