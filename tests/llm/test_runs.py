"""Periodic runs against a search through all periods."""

import itertools
import random

import numpy as np

from matchframe.llm import runs


def plain_runs(words):
    """(start, length, period) of every run, found by comparing words."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        alike = [words[i] == words[i + period] for i in range(len(words) - period)]
        at = 0
        for same, group in itertools.groupby(alike):
            size = len(list(group))
            if same and size + period >= max(6, 4 * period):
                found.setdefault((at, size + period), period)
            at += size
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def plain_collapsed(words, found):
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def periodic_text(draw, size):
    """Made-up words from a small vocabulary, some stretches repeated."""
    words = []
    vocabulary = draw.choice([1, 2, 3, 6])
    while len(words) < size:
        piece = [f"w{draw.randrange(vocabulary)}" for _ in range(draw.randint(1, 14))]
        words += piece * draw.choice([1, 1, 3, 4, 9])
    return words


def test_every_two_places_reach_samples():
    distances = {(a - b) % runs.COVER_MODULUS for a in runs.COVER for b in runs.COVER}
    assert distances == set(range(runs.COVER_MODULUS)) and runs.STEPS.max() < runs.COVER_MODULUS


def test_common_lengths():
    draw = random.Random(4)
    sequence = np.array([draw.randrange(2) for _ in range(150)] * 3 + [7], np.int32)
    pairs = [(i, j) for i, j in itertools.product(range(0, 451, 3), range(451)) if i != j]
    one, other = np.array(pairs).T
    plain = [next(n for n in range(451) if sequence[i + n] != sequence[j + n]) if max(i, j) < 450 else 0 for i, j in pairs]
    assert runs.CommonLengths(sequence)(one, other).tolist() == plain


def test_runs(spark, make_documents, monkeypatch):
    draw = random.Random(8)
    texts = [periodic_text(draw, draw.randrange(200)) for _ in range(300)] + [["a"] * 500, ["a", "b"] * 400 + ["a"]]
    monkeypatch.setattr(runs, "PORTION", 500)
    for words, (found, collapsed) in zip(texts, runs.chunk_runs([[w.encode() for w in words] for words in texts])):
        assert found == plain_runs(words)
        assert collapsed == plain_collapsed(words, found)
    rows = runs.find_runs(make_documents([(i, "\t".join(words)) for i, words in enumerate(texts)])).collect()
    assert {row["doc_id"]: [tuple(run) for run in row["runs"]] for row in rows} == {i: plain_runs(words) for i, words in enumerate(texts)}


def test_odd_input(make_documents, odd_rows):
    df = make_documents(odd_rows).withColumnRenamed("size", "Runs")
    found = runs.find_runs(df).collect()
    expected = {(doc_id, text): plain_runs((text or "").split()) if len(text or "") < 1000 else [(0, 30_000, 1)] for doc_id, text in odd_rows}
    assert len(found) == len(odd_rows)
    for row in found:
        assert [tuple(run) for run in row["runs"]] == expected[row["doc_id"], row["text"]]
        assert row["collapsed"] == ("word end" if row["doc_id"] == 5 else " ".join((row["text"] or "").split()))
    assert runs.find_runs(make_documents([])).count() == 0
