"""Benchmark decontamination: find and remove test passages in training text.

The benchmark's n-grams are normalised, grouped and broadcast as a hash table.
A bitmap of their first words tells which token windows of a document are worth
a probe; those are looked up by their full words, so the lookup verifies the
hit. Only the hits leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.words import ascii_lower, whole_text
from matchframe.sources.staging import stage

# After lower-casing, a word is a run of a-z, 0-9 and non-ASCII characters.
# (Naming the characters in a word is much faster than naming the others.)
WORD = r"[0-9a-z\x80-\x{10FFFF}]+"
# The same runs in a text that still has its capitals.
CASED_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
WINDOW = 10
# Documents are scanned in pieces of so many words, to bound a task's memory.
PIECE_WORDS = 2048
# A broadcast table holds at most so many bytes of n-grams; a larger benchmark
# is looked up block by block.
BLOCK_BYTES = 64 << 20
# So many words of a window are looked up in the bitmap, which has 2^BITMAP_BITS bits.
LEAD_WORDS = 3
BITMAP_BITS = 20


def word_list(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(whole_text(text)), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(whole_text(text), F.lit(CASED_WORD)).cast("long")


def _windows(words: Column, length: Column) -> Column:
    """All runs of ``length`` consecutive words, each joined by spaces."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(F.size(words) >= length,
                  F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " ")))


def _lead_bit(words: Column, start: Column, length: Column) -> Column:
    """The bitmap's bit for a window, from its first words. (A slice of the words
    would take several times as long.)"""
    lead = [F.when(length > i, F.get(words, start + (i - 1))) for i in range(1, LEAD_WORDS)]
    return F.shiftrightunsigned(F.xxhash64(F.get(words, start - 1), *lead), 64 - BITMAP_BITS)


def _lead_bitmap(grams: DataFrame) -> Column:
    """The bits of all n-grams, 64 to a number, as a constant array."""
    bit = grams.select(_lead_bit(F.split("gram", " "), F.lit(1), F.col("length")).alias("bit"))
    cells = bit.groupBy(F.shiftright("bit", 6).cast("int").alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("bits"))
    numbers = dict.fromkeys(range(1 << (BITMAP_BITS - 6)), 0) | {row["cell"]: row["bits"] for row in cells.collect()}
    return F.split(F.lit(",".join(map(str, numbers.values()))), ",").cast("array<bigint>")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct n-gram: ``gram``, its ``length`` in words and the
    ``items`` that hold it. An item with fewer words than ``window`` is one
    n-gram; an item without words has none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), word_list(F.col("text")).alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).filter("length > 0")
    grams = items.select("item", "length", F.explode(_windows(F.col("words"), F.col("length"))).alias("gram"))
    return grams.groupBy("gram").agg(F.first("length").alias("length"), F.collect_set("item").alias("items"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that hold a benchmark n-gram.

    Returns ``doc_id, text_hash`` (together they identify a row's content),
    ``found`` (the word ranges of the hits, ``begin`` to ``end``, end exclusive,
    in order), ``n_hit`` (words in any of them) and ``items`` (sorted item ids).
    Documents without a hit are absent; a null text has no words.
    """
    grams = stage(benchmark_windows(benchmark, window), "benchmark-grams")
    size = F.sum(F.octet_length("gram") + 24 * F.size("items") + 64)
    held = grams.agg(size.alias("bytes"), F.collect_set("length").alias("lengths")).first()
    lengths = sorted(held["lengths"]) or [window]
    blocks = max(1, -(-(held["bytes"] or 0) // block_bytes))

    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_list(F.col("text")).alias("words"))
    begins = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE_WORDS))
    pieces = docs.select("doc_id", "text_hash", F.explode(F.transform(begins, lambda b: F.struct(
        b.alias("begin"), F.slice("words", b + 1, PIECE_WORDS + max(lengths) - 1).alias("words")))).alias("piece"))
    pieces = pieces.select("doc_id", "text_hash", "piece.begin", "piece.words",
                           F.explode(F.array(*map(F.lit, lengths))).alias("length"))

    hits = None
    for block in range(blocks):
        part = grams.filter(F.pmod(F.xxhash64("gram"), F.lit(blocks)) == block)
        bitmap = _lead_bitmap(part)

        def worth_a_probe(start: Column) -> Column:
            bit = _lead_bit(F.col("words"), start, F.col("length"))
            cell = F.get(bitmap, F.shiftright(bit, 6).cast("int"))
            return F.getbit(cell, (bit % 64).cast("int")) == 1

        starts = F.filter(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1), worth_a_probe)
        windows = pieces.filter(F.size("words") >= F.col("length")).select(
            "doc_id", "text_hash", "length", F.explode(F.transform(starts, lambda start: F.struct(
                (F.col("begin") + start - 1).alias("begin"),
                F.array_join(F.slice("words", start, F.col("length")), " ").alias("gram")))).alias("window")).select(
            "doc_id", "text_hash", "length", "window.begin", "window.gram")
        found = windows.join(F.broadcast(part.select("gram", "items")), "gram")
        hits = found if hits is None else hits.unionByName(found)
    per_document = hits.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("begin", (F.col("begin") + F.col("length")).alias("end")))).alias("found"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # A hit adds the words that no earlier hit has covered.
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate("found", nothing, lambda done, hit: F.struct(
        F.greatest(done["end"], hit["end"]).alias("end"),
        (done["words"] + F.greatest(hit["end"] - F.greatest(done["end"], hit["begin"]), F.lit(0))).alias("words")))
    return per_document.select("doc_id", "text_hash", "found", covered["words"].alias("n_hit"), "items")


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: ``doc_id, n_words, n_hit`` and the ``items`` found.

    Every input row gives one row, repeated rows too; null texts and texts
    without words have zero words and no hit.
    """
    hits = benchmark_hits(documents, benchmark, window)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("n_words"))
    return rows.join(hits, _same_document(rows, hits), "left").select(
        rows["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every document that holds a benchmark n-gram; keep the others and
    all their columns as they are, repeated rows included."""
    hits = benchmark_hits(documents, benchmark, window).select("doc_id", "text_hash")
    same = documents["doc_id"].eqNullSafe(hits["doc_id"]) & (F.xxhash64(documents["text"]) == hits["text_hash"])
    return documents.join(hits, same, "left_anti")


def remove_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut the benchmark passages out of the texts and keep every document.

    A hit word goes together with what separates it from the next word; all
    other characters and columns stay.
    """
    hits = benchmark_hits(documents, benchmark, window).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), F.col("found").alias("hit_spans"))
    same = documents["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(documents["text"]) == hits["hit_hash"])
    words = F.regexp_extract_all(documents["text"], F.lit(CASED_WORD), F.lit(0))
    between = F.split(documents["text"], CASED_WORD, -1)

    def kept(word: Column, i: Column) -> Column:
        hit = F.exists(hits["hit_spans"], lambda span: (i >= span["begin"]) & (i < span["end"]))
        return F.when(hit, "").otherwise(F.concat(word, F.get(between, i + 1)))

    cleaned = F.concat(F.get(between, F.lit(0)), F.array_join(F.transform(words, kept), ""))
    text = F.when(hits["hit_spans"].isNull(), documents["text"]).otherwise(cleaned).alias("text")
    return documents.join(hits, same, "left").select(
        *[text if name == "text" else documents[name] for name in documents.columns])
