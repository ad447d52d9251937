"""Published model tables: written once for their inputs, and loaded afterwards."""

import pytest
from pyspark.errors import AnalysisException

from matchframe.plans import jobs, serving
from matchframe.sources import store, tables


def test_a_finished_release_is_loaded_and_a_broken_one_passed_over(spark, tmp_path):
    root = str(tmp_path / "releases")
    assert serving.find_release(spark, root) == (f"{root}/0", False)
    # A run that broke before its model rows were there.
    store.write_surfaces(spark, f"{root}/0/exports/surfaces")
    assert serving.find_release(spark, root) == (f"{root}/1", False)
    store.write_surfaces(spark, f"{root}/1/exports/model_rows")
    assert serving.find_release(spark, root) == (f"{root}/1", True)


def test_inputs_have_releases_of_their_own(spark, small_dir, odd_dir):
    small, odd = jobs._release(spark, small_dir), jobs._release(spark, odd_dir)
    assert small.path != odd.path
    before = sorted(map(tuple, small.players.collect()))
    assert jobs._release(spark, small_dir).path == small.path
    assert sorted(map(tuple, jobs._release(spark, small_dir).players.collect())) == before


def test_changed_code_publishes_anew(spark, odd_dir, monkeypatch):
    before = jobs._release(spark, odd_dir).path
    monkeypatch.setattr(jobs, "code_fingerprint", lambda: "changed")
    changed = jobs._release(spark, odd_dir)
    assert changed.path != before and changed.players.count() > 0


def test_exports_keep_overwrite_or_refuse(spark, tmp_path, small_dir):
    release = jobs._release(spark, small_dir)
    players, surfaces = str(tmp_path / "players"), str(tmp_path / "surfaces")
    store.write_players(release.players, players)
    store.write_players(release.players.limit(1), players)
    assert store.read_players(spark, players).count() == 1
    store.write_surfaces(spark, surfaces)
    files = sorted((tmp_path / "surfaces").iterdir())
    store.write_surfaces(spark, surfaces)
    assert sorted((tmp_path / "surfaces").iterdir()) == files
    with pytest.raises(AnalysisException):
        store.write_model_rows(release.model, f"{release.path}/exports/model_rows")


def test_input_tables_are_spread_only_on_request(spark, small_dir):
    own = tables.read_raw_matches(spark, small_dir)
    assert "Exchange" not in own._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(tables.INPUT_PARTITIONS, "5")
    try:
        spread = tables.read_raw_matches(spark, small_dir)
        assert "Exchange" in spread._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, own.collect()), key=repr)
    finally:
        spark.conf.unset(tables.INPUT_PARTITIONS)


def test_seasons_are_written_without_a_shuffle(spark, small_dir, tmp_path):
    clean = jobs._release(spark, small_dir).clean
    spark.sparkContext.setJobGroup("seasons", "write the clean history")
    store.write_clean_matches(clean, str(tmp_path / "clean"))
    spark.sparkContext.setJobGroup("other", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("seasons") for stage in tracker.getJobInfo(job).stageIds]
    assert len(stages) == 1
    assert store.read_clean_matches(spark, str(tmp_path / "clean")).exceptAll(clean).isEmpty()
