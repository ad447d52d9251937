"""Shard assignment: stability, weights and slot numbers."""

from collections import Counter

import pytest

from matchframe.llm import jobs, sharding


def test_every_row_has_a_shard_and_slots_have_no_gap(make_documents, odd_rows):
    df = make_documents(odd_rows * 20)
    rows = sharding.number_slots(sharding.assign_shards(df, ["doc_id"], sharding.equal_shards(4))).collect()
    assert len(rows) == len(odd_rows) * 20
    slots = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    for shard, numbers in slots.items():
        assert 0 <= shard < 4
        assert sorted(numbers) == list(range(len(numbers)))
    shards_of = {}
    for row in rows:
        shards_of.setdefault(row["doc_id"], set()).add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_of.values())


def test_weights_and_changes_of_the_shards(spark):
    keys = spark.range(20_000)
    def placed(shards):
        return {row["id"]: row["shard"] for row in sharding.assign_shards(keys, ["id"], shards).collect()}
    before = placed({0: 1, 1: 1, 2: 2})
    counts = Counter(before.values())
    assert counts[0] == pytest.approx(5_000, rel=0.06) and counts[2] == pytest.approx(10_000, rel=0.04)
    added = placed({0: 1, 1: 1, 2: 2, 7: 1})
    assert {added[key] for key in added if added[key] != before[key]} == {7}
    removed = placed({0: 1, 2: 2})
    assert all(removed[key] == before[key] for key in before if before[key] != 1)


def test_bad_weights_are_refused():
    with pytest.raises(ValueError):
        sharding.rendezvous_shard([], {})
    with pytest.raises(ValueError):
        sharding.rendezvous_shard([], {0: 0.0})


def test_empty_table(make_documents):
    df = sharding.assign_shards(make_documents([]), ["doc_id"], sharding.equal_shards(2))
    assert sharding.number_slots(df).count() == 0


def test_job(spark, odd_dir):
    rows = jobs.shard_documents(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert all(row["grown_shard"] in (row["shard"], 16) for row in rows)
    assert min(row["size"] for row in rows) >= 1
