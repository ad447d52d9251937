"""Changes of players' statistics by run, against the statistics of each run alone."""

import os

import pytest
from pyspark.sql import functions as F

from matchframe.operators import stats_changes
from matchframe.plans import jobs
from matchframe.plans.history_sql import PLAYER_STATS_SQL
from tests.compare import duck, rows_of, sql_rows


def stats_up_to(tables_dir, last_seq):
    con = duck(tables_dir)
    path = os.path.join(tables_dir, "raw_matches.parquet")
    con.execute(f"CREATE OR REPLACE VIEW raw_matches AS SELECT * FROM read_parquet('{path}') WHERE seq <= {last_seq}")
    return {row[0]: row[1:] for row in sql_rows(con, PLAYER_STATS_SQL)}


def test_changes_lead_to_the_state_of_each_run(spark, small_dir, tmp_path):
    stored = str(tmp_path / "state")
    changes = sorted(jobs.stats_changes_by_run(spark, small_dir, stored).collect(), key=lambda row: row["run_id"])
    runs = duck(small_dir).execute(f"""SELECT run_id, coalesce(max(last_seq) OVER (ORDER BY run_id), -1)
        FROM read_parquet('{small_dir}/ingest_runs.parquet') ORDER BY run_id""").fetchall()
    state, expected = {}, {}
    for run_id, last_seq in runs:
        before, expected = expected, stats_up_to(small_dir, last_seq)
        found = {row["player"]: tuple(row)[2:] for row in changes if row["run_id"] == run_id}
        want = {player: ("changed" if player in before else "new", *values) for player, values in expected.items()
                if before.get(player) != values}
        want |= {player: ("removed", None, None, None) for player in before.keys() - expected.keys()}
        assert found == want, run_id
    assert {row[0]: row[1:] for row in rows_of(spark.read.parquet(stored))} == expected
    assert sum(row["change"] == "changed" for row in changes) > 100


def raw(seq, title, match, date, player1, player2, sets1=2, sets2=0):
    return seq, title, match, date, player1, None, player2, None, str(sets1), str(sets2)


@pytest.fixture
def made_up(spark, tmp_path):
    """Made-up matches: a title that loses its matches, an event named later, a late
    and a repeated match, a player against himself."""
    rows = [
        raw(1, "ATP Rome Masters, Clay", "a", "2020-01.02. 10:00", "A", "B"),
        raw(2, "Final of ATP Rome 2021", "b", "01.02. 10:00", "A", "C"),
        raw(3, "ATP Rome Masters, Clay", "c", "01.02. 10:00", "D", "B"),
        raw(4, "ATP Rome Masters 2022", "d", "01.02. 10:00", "C", "A"),
        raw(5, "ATP Rome 2021", "e", "01.02. 10:00", "C", "A", 0, 2),
        raw(6, "ATP Rome 2021", "e", "01.02. 10:00", "A", "C", 0, 2),
        raw(7, "ATP Paris 2009", "f", "01.02. 10:00", "E", "A"),
        raw(8, "x ATP Rome Masters", "g", "2021-01.02. 10:00", "B", "B"),
        raw(9, "ATP Rome 2021", "h", "01.02. 10:00", "F", "A"),
    ]
    schema = ("seq long, event_id string, source_match_id string, match_date string, player1 string, player1_country string, "
              "player2 string, player2_country string, sets1 string, sets2 string")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "raw_matches.parquet"))
    spark.createDataFrame([("Rome", "Clay"), ("Rome Masters", "Grass")], "event_name string, court_surface string").write.parquet(
        str(tmp_path / "surface_lookup.parquet"))
    return str(tmp_path)


def test_no_runs(spark, made_up):
    spark.createDataFrame([], "run_id long, last_seq long").write.parquet(f"{made_up}/ingest_runs.parquet")
    assert jobs.stats_changes_by_run(spark, made_up).count() == 0


def test_lasting_facts_are_not_cut_into_nights(spark, monkeypatch):
    """Made-up facts, some of which end: every state against a plain count. Those that hold to the end need no blocks."""
    facts = [("a", 1, 16, 5), ("a", 3, 7, 2), ("a", 3, 16, 9), ("b", 2, 4, 1), ("c", 5, 16, 3), ("c", 5, 16, 4)]
    table = spark.createDataFrame(facts, "key string, since int, until int, value int").withColumn("least", F.col("value"))
    states = stats_changes.states_by_night(table, ["key"], 4, value=F.sum, least=F.min).collect()
    assert {(row["key"], row["since"]) for row in states} == {(key, night) for key, since, until, _ in facts for night in (since, until) if night < 16}
    for row in states:
        held = [value for key, since, until, value in facts if key == row["key"] and since <= row["since"] < until]
        assert (row["value"], row["least"]) == ((sum(held), min(held)) if held else (None, None))
    monkeypatch.setattr(stats_changes, "_blocks", lambda bits: F.array().cast("array<int>"))
    lasting = stats_changes.states_by_night(table.filter("until = 16"), ["key"], 4, value=F.sum)
    assert {(row["key"], row["since"], row["value"]) for row in lasting.collect()} == {("a", 1, 5), ("a", 3, 14), ("c", 5, 7)}
