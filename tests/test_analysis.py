"""The analysis jobs against SQL statements, plain counts and exact solutions."""

import datetime

import numpy as np
import pytest

from matchframe.operators import crawl, ratings
from matchframe.plans import analysis_sql, backtest, jobs
from matchframe.session import scratch_path
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (jobs.trace_raw_matches, analysis_sql.TRACE_RAW_MATCHES_SQL),
    (jobs.past_only_features, analysis_sql.PAST_ONLY_FEATURES_SQL),
    (jobs.unify_player_records, analysis_sql.UNIFY_PLAYER_RECORDS_SQL),
])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_agree_with_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_ratings_solve_their_equation(spark, small_dir):
    release = jobs._release(spark, small_dir)
    players = {row["player"]: row["player_id"] - 1 for row in release.players.collect()}
    lost = np.zeros((len(players), len(players)))
    for row in release.clean.select("winner", "loser").collect():
        lost[players[row["winner"]], players[row["loser"]]] += 1
    totals = lost.sum(axis=0)
    handed = np.where(totals > 0, lost / np.maximum(totals, 1), 1 / len(players))
    exact = np.linalg.solve(np.eye(len(players)) - 0.85 * handed, np.full(len(players), 0.15 / len(players)))
    got = jobs.rate_players(spark, small_dir).collect()
    assert len(got) == len(players) and abs(sum(row["rating"] for row in got) - 1) < 1e-9
    for row in got:
        assert abs(row["rating"] / exact[row["player_id"] - 1] - 1) < 1e-3


def test_ratings_of_one_pair_and_of_nobody(spark):
    players = spark.createDataFrame([("A", 1, 1), ("B", 2, 0)], "player string, player_id long, total_wins long")
    clean = spark.createDataFrame([("A", "B")], "winner string, loser string")
    got = {row["player"]: row["rating"] for row in ratings.rate_players(clean, players).collect()}
    # b = 0.075 + 0.425 a and a + b = 1
    assert got["A"] == pytest.approx(0.925 / 1.425, rel=1e-3) and got["B"] == pytest.approx(0.5 / 1.425, rel=1e-3)
    assert ratings.rate_players(clean.limit(0), players.limit(0)).count() == 0


def test_ratings_do_not_pass_through_the_driver(spark):
    players = spark.createDataFrame([("A", 1, 1), ("B", 2, 0)], "player string, player_id long, total_wins long")
    plans, stage = [], ratings.stage

    def noted(df, name):
        if name == "ratings":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ratings, "stage", noted)
        ratings.rate_players(spark.createDataFrame([("A", "B")], "winner string, loser string"), players)
    # The first step only sets all ratings to the same value.
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans[1:])


def test_seasons_by_state_of_their_pages(spark):
    day = lambda n: datetime.datetime(2026, 1, n)
    links = spark.createDataFrame([("a/",), ("a/",), ("b/",), ("c/",)], "season_link string")
    fetched = spark.createDataFrame([
        ("a/", day(1), "no_html"), ("a/", day(2), None), ("a/?page=2", day(3), None), ("a/", day(4), "no_title"),
        ("b/", day(1), None), ("b/?page=2?x", day(2), "no_html"), ("d/", day(1), None), ("c", day(1), None),
    ], "url string, fetched_at timestamp, reason string")
    got = {tuple(row) for row in crawl.crawl_backlog(links, fetched).collect()}
    assert got == {("a/", 2, 0, day(4), "done"), ("b/", 2, 1, day(2), "failed"), ("c/", 0, 0, None, "missing")}


def test_backtest_learns_from_earlier_seasons_only(spark):
    # The more successful player wins, but for the last season, where nobody learns from it.
    rows = [(f"{year}-{i}", datetime.date(year, 5, 1), 1, 2, int((i % 2 == 0) == (year < 2023)), 9 * (i % 2 == 0), 9 * (i % 2), 0, 1)
            for year in range(2018, 2024) for i in range(40)]
    features = spark.createDataFrame(rows, "match_id string, match_day date, player1_id long, player2_id long, target int, "
                                           "wins_player1 long, wins_player2 long, head_to_head long, surface_id int")
    def run(chosen):
        return backtest.run_backtest(chosen, scratch_path(spark, "test-backtest"), num_trees=5)

    got = {row["season"]: tuple(row)[1:] for row in backtest.season_accuracy(run(features)).collect()}
    assert got == {2022: (160, 40, 40, 1.0), 2023: (160, 40, 0, 0.0)}
    calibrated = backtest.calibrated_predictions(run(features)).collect()
    assert {row["season"] for row in calibrated} == {2023} and len(calibrated) == 40
    assert all(row["probability"] == pytest.approx(float(row["score"] > 0.5), abs=0.01) for row in calibrated)
    alone = run(features.filter("year(match_day) = 2020"))
    assert [tuple(row) for row in backtest.season_accuracy(alone).collect()] == [(2020, 0, 40, None, None)]
    assert {tuple(row)[1:] for row in backtest.calibrated_predictions(alone).collect()} == {(2020, None, None)}
    nothing = run(features.limit(0))
    assert backtest.season_accuracy(nothing).count() == 0 == backtest.calibrated_predictions(nothing).count()
