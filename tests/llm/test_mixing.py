"""Mixtures: targets, exact block totals, the drawn words and repeatability."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.llm import jobs, mixing


def plain_targets(sources, cap=3):
    """Share the total by weight; give what is over the caps to the others."""
    total, level = sum(size for _, size in sources), 0.0
    capped = set()
    while True:
        rest = total - sum(cap * sources[i][1] for i in capped)
        weight = sum(w for i, (w, _) in enumerate(sources) if i not in capped)
        level = rest / weight if weight else 0.0
        over = {i for i, (w, size) in enumerate(sources) if i not in capped and w * level > cap * size}
        if not over:
            return [cap * size if i in capped else w * level for i, (w, size) in enumerate(sources)]
        capped |= over


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    draw = random.Random(seed)
    sources = [(draw.choice([1, 2, 3]), draw.choice([0, 1, 10, 100, 10_000])) for _ in range(12)]
    df = spark.createDataFrame([(f"s{i:02}", float(w), size) for i, (w, size) in enumerate(sources)],
                               "source string, weight double, source_size long")
    got = [row["target"] for row in mixing.source_targets(df, 3).orderBy("source").collect()]
    assert got == pytest.approx(plain_targets(sources))


def test_hypergeometric_follows_its_distribution(spark):
    good, pool, draws = 60, 200, 50
    drawn = spark.range(2000).select(mixing.hypergeometric(*[F.lit(n).cast("long") for n in (good, pool, draws)],
                                                           (F.col("id") + 0.5) / 2000).alias("n")).toPandas()["n"]
    sample = np.random.default_rng(0).hypergeometric(good, pool - good, draws, 200_000)
    for share in (0.05, 0.25, 0.5, 0.75, 0.95):
        assert abs(np.quantile(drawn, share) - np.quantile(sample, share)) <= 1
    assert drawn.mean() == pytest.approx(draws * good / pool, abs=0.05)


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_splitting_tree_keeps_every_total(spark, shards):
    blocks = [0, 1, 7, 500, 4000]
    df = spark.createDataFrame(list(enumerate(blocks)), "position int, blocks long")
    rows = mixing.split_blocks(df, shards, 3).collect()
    assert [sum(row["blocks"] for row in rows if row["position"] == i) for i in range(len(blocks))] == blocks
    sizes = [sum(row["blocks"] for row in rows if row["shard"] == shard) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= max(shards - 1, 0).bit_length()


def documents(make_documents, n=3000):
    draw = random.Random(1)
    sizes = {"big": n, "small": n // 30, "mid": n // 4, None: n // 10}
    rows = [(source, "w " * draw.randint(1, 40)) for source, count in sizes.items() for _ in range(count)]
    return make_documents([(i, text, source) for i, (source, text) in enumerate(rows)])


def words():
    return F.regexp_count("text", F.lit("w"))


def test_sources_come_near_their_targets(make_documents):
    df = documents(make_documents)
    taken = mixing.take_documents(df, mixing.repeating_weights(df), words(), ["doc_id"], 8)
    rows = taken.collect()
    assert len(rows) == df.count() and {len(row["copies"]) for row in rows} <= {0, 1, 2, 3}
    for source in {row["source"] for row in rows}:
        mine = [row for row in rows if row["source"] == source]
        assert sum(row["size"] for row in mine) == mine[0]["source_size"]
        assert abs(sum(row["size"] * len(row["copies"]) for row in mine) - mine[0]["target"]) <= 20
    shards = [sum(row["size"] * row["copies"].count(shard) for row in rows) for shard in range(8)]
    assert max(shards) - min(shards) < 0.03 * sum(shards)


def test_reruns_and_partitions_do_not_change_the_mix(make_documents):
    df = documents(make_documents, 600)
    def drawn(source):
        taken = mixing.take_documents(source, mixing.repeating_weights(source), words(), ["doc_id"], 4)
        return sorted((row["doc_id"], sorted(row["copies"])) for row in taken.collect())
    assert drawn(df) == drawn(df.repartition(7))


def test_drawn_rows_repeat_as_planned(make_documents):
    df = documents(make_documents, 300)
    weights = mixing.repeating_weights(df)
    mixed = mixing.draw_mixture(df, weights, words(), ["doc_id"], 4)
    assert mixed.columns == df.columns
    planned = mixing.take_documents(df, weights, words(), ["doc_id"], 4).agg(F.sum(F.size("copies"))).first()[0]
    assert mixed.count() == planned


def test_odd_rows_and_empty_table(make_documents, odd_rows):
    for rows in (odd_rows, [], [(1, None), (2, "")]):
        df = make_documents(rows)
        taken = mixing.take_documents(df, mixing.repeating_weights(df), words(), ["doc_id"], 4).collect()
        assert len(taken) == len(rows)


def test_job(spark, odd_dir):
    rows = jobs.mix_documents(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in rows)
