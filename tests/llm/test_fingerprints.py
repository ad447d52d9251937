"""Fingerprints estimate the shingles that texts share."""

import random

import pytest
from pyspark.sql import functions as F

from matchframe.llm.fingerprints import BINS, fingerprint, likeness


def shared_share(one, other, size=5):
    """The exact share of shingles in common."""
    sets = []
    for text in (one, other):
        words = (text or "").split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if any(sets) else 1.0


def compare(spark, pairs):
    df = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, one string, other string")
    prints = df.select("i", fingerprint(F.col("one")).alias("one"), fingerprint(F.col("other")).alias("other"))
    return prints.select("one", "other", likeness(F.col("one"), F.col("other")).alias("near")).orderBy("i").collect()


@pytest.mark.parametrize("size", [6, 40, 300, 3000])
def test_likeness(spark, size):
    """Unbiased for short and long texts, and close for single pairs of long ones."""
    draw = random.Random(size)
    pairs = []
    for i in range(400):
        words = [f"w{draw.randrange(10 ** 9)}" for _ in range(size)]
        changed = words[:int(size * draw.random()) if i % 4 else 0]
        pairs.append((" ".join(words), " ".join(changed + [f"v{draw.randrange(10 ** 9)}" for _ in range(size - len(changed))])))
    errors = [row["near"] - shared_share(*pair) for row, pair in zip(compare(spark, pairs), pairs)]
    assert abs(sum(errors) / len(errors)) < 0.025
    if size > 100:
        assert max(map(abs, errors)) < 0.17


def test_odd_texts(spark, odd_rows):
    texts = [text for _, text in odd_rows]
    for row, text in zip(compare(spark, [(text, text) for text in texts]), texts):
        assert row["one"] == row["other"] and len(row["one"]) == (BINS if (text or "").split() else 0) and row["near"] == 1
    none, some = compare(spark, [(None, " \n"), ("", "a word")])
    assert none["near"] == 1 and some["near"] == 0


def test_only_spark_functions(spark):
    plan = spark.createDataFrame([("a",)], "text string").select(fingerprint(F.col("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan
