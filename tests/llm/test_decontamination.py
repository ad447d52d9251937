"""Benchmark passages against a plain search of every window in every text."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from matchframe.llm import decontamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def search(documents, items, size=10):
    """(doc_id, n_words, n_hit, sorted items) for each document."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    lengths = {len(window) for window in windows}
    found = []
    for doc_id, text in documents:
        words, hit, held = words_of(text), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if items_here := windows.get(tuple(words[i:i + length])):
                    hit |= set(range(i, i + length))
                    held |= items_here
        found.append((doc_id, len(words), len(hit), tuple(sorted(held))))
    return sorted(found, key=repr)


def report_rows(df):
    return sorted(((row["doc_id"], row["n_words"], row["n_hit"], tuple(row["items"])) for row in df.collect()), key=repr)


ITEMS = [(1, "The quick brown fox jumps over the lazy dog and then it sleeps"), (2, "short item"), (10, "The quick, brown fox"),
         (3, None), (4, "..."), (2, "short item")]
TEXTS = [(1, "x THE quick-brown fox jumps over the lazy dog and then it sleeps, a short item"), (2, "a quick brown fox"),
         (3, "short short item item short item"), (4, "É short ITEM é")]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_against_plain_search(make_documents, odd_rows, benchmark):
    rows = TEXTS + odd_rows + [(9, "lazy " * 3000 + "short item " * 1500 + TEXTS[0][1])]
    assert report_rows(decontamination.contamination_report(make_documents(rows), benchmark)) == search(rows, ITEMS)


def test_blocks_of_a_large_benchmark_give_the_same(make_documents, benchmark):
    whole = decontamination.benchmark_hits(make_documents(TEXTS), benchmark)
    blocks = decontamination.benchmark_hits(make_documents(TEXTS), benchmark, block_bytes=200)
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, blocks.collect()))


def test_removal_of_documents_and_spans(make_documents, odd_rows, benchmark):
    df = make_documents(TEXTS + odd_rows)
    kept = decontamination.remove_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert kept.count() == len(odd_rows) + 1  # the second text has no whole item
    cut = {row["doc_id"]: row["text"] for row in decontamination.remove_spans(make_documents(TEXTS), benchmark).collect()}
    assert cut == {1: "x a ", 2: "a quick brown fox", 3: "short item ", 4: "É é"}


def test_empty_tables(make_documents, benchmark):
    assert decontamination.contamination_report(make_documents([]), benchmark).count() == 0
    none = benchmark.filter("item_id < 0")
    assert report_rows(decontamination.contamination_report(make_documents([(1, "a b")]), none)) == [(1, 2, 0, ())]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_against_plain_search(spark, request, tables):
    folder = request.getfixturevalue(tables)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").filter(F.col("item_id").isNotNull()).select("item_id", "text").collect()
    wanted = [(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, n, h, i in search(documents, items)]
    got = jobs.find_contamination(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(wanted, key=repr)
