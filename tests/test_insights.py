"""Visits, revisions and rivalries against SQL statements and plain versions."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.operators import clean, revisions, rivalries, search, visits
from matchframe.plans import insight_sql, jobs
from tests.compare import assert_same, duck, rows_of


@pytest.mark.parametrize("job, sql", [
    (jobs.requests_after_search, insight_sql.REQUESTS_AFTER_SEARCH_SQL),
    (jobs.requests_in_outages, insight_sql.REQUESTS_IN_OUTAGES_SQL),
    (jobs.players_searched_together, insight_sql.PLAYERS_SEARCHED_TOGETHER_SQL),
    (jobs.returning_clients, insight_sql.RETURNING_CLIENTS_SQL),
    (jobs.win_streaks, insight_sql.WIN_STREAKS_SQL),
    (jobs.correction_impact, insight_sql.CORRECTION_IMPACT_SQL),
    (jobs.dominance_cycles, insight_sql.DOMINANCE_CYCLES_SQL),
])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_agree_with_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_outages_of_made_up_requests(spark):
    """Ends that touch, requests longer than an outage, hours and days apart."""
    draw = random.Random(1)
    start = datetime.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        at = start + datetime.timedelta(seconds=draw.choice([60, 300, 3600]) * draw.randrange(500))
        lasts = draw.choice([None, -5, 0, 1000, 300_000, 3_600_000, 200_000_000, 1 << 55 if i % 100 == 0 else 0])
        rows.append((i, draw.choice("ab"), "client", at, draw.choice([200, 404, 500, None]) if draw.random() < 0.2 else 200, lasts))
    api = spark.createDataFrame(rows, "request_id long, path string, client_ip string, received_at timestamp, status int, duration_ms long")
    expected = set()
    for path in "ab":
        failures = sorted(row[3] for row in rows if row[1] == path and (row[4] is None or row[4] >= 500))
        groups = [[failures[0]]]
        for at in failures[1:]:
            if at - groups[-1][-1] > datetime.timedelta(minutes=5):
                groups.append([])
            groups[-1].append(at)
        for first, last in [(group[0], group[-1]) for group in groups if len(group) >= 3]:
            for row in rows:
                ended = row[3] + datetime.timedelta(milliseconds=min(max(row[5] or 0, 0), 10 ** 12))
                if row[1] == path and row[3] <= last and ended >= first:
                    expected.add((row[0], first, last))
    got = [tuple(row)[:3] for row in visits.requests_in_outages(api).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


def test_clients_of_batches_in_any_order(spark):
    """Summaries of batches that share days; many clients, so that sketches estimate."""
    lines = spark.range(400_000).selectExpr(
        "cast(id % 150000 AS string) AS client_ip", "timestamp'2026-01-01' + make_dt_interval(cast(id / 100000 AS int)) AS received_at")
    batches = [visits.summarise_clients(lines.filter(f"hash(client_ip) % 2 {sign} 0")) for sign in ("!=", "=")]
    got = {row["day"].day: (row["clients"], row["returning"]) for row in visits.returning_clients(batches[0].unionByName(batches[1])).collect()}
    # Days hold clients 0-99999, 100000-49999, 50000-149999 and 0-99999 of 150000.
    for day, exact in {1: (100_000, 100_000), 2: (100_000, 100_000), 3: (100_000, 50_000), 4: (100_000, 0)}.items():
        assert all(abs(found - known) <= 0.02 * 100_000 for found, known in zip(got[day], exact))


def test_revisions(spark):
    at = lambda hour: datetime.datetime(2026, 1, 1, hour)
    shown = lambda score, date="01.01.": (date, "A", "B", score, "0")
    rows = [("E", "g_1", at(1), 1, 1, *shown("1")), ("E", "g_1", at(2), 2, 1, *shown("1")), ("E", "g_1", at(3), 3, 1, *shown(None)),
            ("E", "g_1", at(4), 4, 1, *shown(None)), ("E", "g_1", at(5), 5, 1, *shown("9")), ("E", "g_1", at(5), 5, 2, *shown("1")),
            ("E", "g_2", at(1), 1, 2, *shown("2")), ("F", "g_1", at(1), 6, 1, *shown("1")), ("E", None, at(1), 1, 3, *shown("1"))]
    extracted = spark.createDataFrame(rows, "event_id string, source_match_id string, fetched_at timestamp, page_seq long, pos int, "
                                            "match_date string, player1 string, player2 string, sets1 string, sets2 string")
    got = sorted((row[0], row[1], row[2].hour, row[3] and row[3].hour, row["sets1"]) for row in revisions.match_revisions(extracted).collect())
    assert got == [("E", "g_1", 1, 3, "1"), ("E", "g_1", 3, 5, None), ("E", "g_1", 5, None, "1"), ("E", "g_2", 1, None, "2"), ("F", "g_1", 1, None, "1")]


def test_revisions_of_all_pages(spark, small_dir):
    """Every match on the pages has its versions in a chain without gaps."""
    found = jobs.match_revisions(spark, small_dir).collect()
    extracted = jobs.extract_matches(spark, small_dir).filter("source_match_id IS NOT NULL").select("event_id", "source_match_id").distinct().count()
    chains = {}
    for row in sorted(found, key=lambda row: row["valid_from"]):
        chains.setdefault(tuple(row)[:2], []).append(row)
    assert len(chains) == extracted < len(found)
    for chain in chains.values():
        assert [row["valid_to"] for row in chain] == [row["valid_from"] for row in chain[1:]] + [None]
        assert all(tuple(a)[4:] != tuple(b)[4:] for a, b in zip(chain, chain[1:]))


def plain_strengths(results, count):
    """Newton's method on the whole matrix."""
    strengths = np.zeros(count)
    for _ in range(50):
        gradient, curvature = -strengths.copy(), np.eye(count)
        for winner, loser in results:
            lost = 1 / (1 + math.exp(strengths[winner] - strengths[loser]))
            gradient[winner] += lost
            gradient[loser] -= lost
            for a, b, sign in ((winner, winner, 1), (loser, loser, 1), (winner, loser, -1), (loser, winner, -1)):
                curvature[a, b] += sign * lost * (1 - lost)
        strengths += np.linalg.solve(curvature, gradient)
    return strengths


def test_strengths(spark, small_dir):
    release = jobs._release(spark, small_dir)
    ids = {row["player"]: row["player_id"] for row in release.players.collect()}
    results = [(ids[row["winner"]], ids[row["loser"]]) for row in release.clean.filter("winner != loser").select("winner", "loser").collect()]
    exact = plain_strengths(results, len(ids) + 1)
    strengths = rivalries.player_strengths(rivalries.pair_results(release.clean, release.players), release.players)
    got = {row["player_id"]: row["strength"] for row in strengths.collect()}
    assert got.keys() == set(ids.values()) and max(abs(got[i] - exact[i]) for i in got) < 1e-3
    met = {tuple(sorted(pair)) for pair in results}
    resolved = jobs.resolve_player(spark, small_dir).filter("field != 'player' AND player_id IS NOT NULL").collect()
    asked = {}
    for row in resolved:
        asked.setdefault(row["request_id"], []).append(row["player_id"])
    expected = {tuple(sorted(pair)) for pair in asked.values() if len(set(pair)) == 2} - met
    rows = jobs.expected_results(spark, small_dir).collect()
    assert {(row["player1_id"], row["player2_id"]) for row in rows} == expected and len(rows) == len(expected)
    for row in rows:
        chance = 1 / (1 + math.exp(exact[row["player2_id"]] - exact[row["player1_id"]]))
        assert row["probability"] == pytest.approx(chance, rel=0.01)
        assert row["expected_winner_id"] == (row["player1_id"] if row["probability"] >= 0.5 else row["player2_id"])


def test_strengths_of_one_result_and_of_none(spark):
    players = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "player string, player_id long")
    for winner, loser in (("A", "B"), ("B", "A")):
        pairs = rivalries.pair_results(spark.createDataFrame([(winner, loser)], "winner string, loser string"), players)
        got = {row["player_id"]: row["strength"] for row in rivalries.player_strengths(pairs, players).collect()}
        exact = plain_strengths([(1, 2) if winner == "A" else (2, 1)], 4)
        assert max(abs(got[i] - exact[i]) for i in got) < 1e-4
    nobody = rivalries.player_strengths(pairs.limit(0), players).collect()
    assert {row["strength"] for row in nobody} == {0.0} and rows_of(rivalries.dominance_cycles(pairs)) == []


def test_long_names_and_titles(spark):
    """Names and titles of 10,000 characters, made up for the test."""
    players = spark.createDataFrame([("x" * 10_000 + "Novak", 1, 0), ("Novak J.", 2, 5)], "player string, player_id long, total_wins long")
    terms = spark.createDataFrame([("novak",), ("xn",), ("j" * 12_000,)], "term string")
    got = {(row["term"], row["player_id"]) for row in search.suggestions_per_term(terms, players).collect()}
    assert got == {("novak", 1), ("novak", 2), ("xn", 1)}
    titles = spark.createDataFrame([("ATP Rome " * 1000 + "ATP Paris Masters 2020",), ("ATP Paris",), ("Rome",)], "event_id string")
    names = spark.createDataFrame([("Paris",), ("Paris Masters",), ("Rome",)], "event_name string")
    assert [row["event_name"] for row in clean.assign_event_name(titles, names).orderBy(F.length("event_id").desc()).collect()] == ["Paris Masters", "Paris", None]
