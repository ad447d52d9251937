"""Near-duplicate detection with SimHash and covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each decided by the majority of its shingles'
hashes. To find all pairs of fingerprints within a radius, every fingerprint is
put into 2^(radius+1) - 1 tables, under masks built so that whichever ``radius``
bits differ, one mask hides them all: such a pair always meets in some table.
Copies are one fingerprint, and what meets in a table yields a spanning forest
of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.components import connected_components
from matchframe.sources.staging import stage

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Shingles are hashed and counted in pieces of so many.
PIECE_SHINGLES = 1 << 15
# A table's entry with more fingerprints than this is compared in blocks of so many.
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, as an unsigned number.

    Words stand between ASCII white space, A to Z lower-cased. A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0. A
    bit is 1 if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate(([0], ends[:len(last) - 1] + 1))
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(last), PIECE_SHINGLES):
        spans = zip(first[at:at + PIECE_SHINGLES].tolist(), last[at:at + PIECE_SHINGLES].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a (signed) long."""
    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(text, shingle_words) for text in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return signed(text)


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks such that any ``radius`` bits are all outside one of them.

    Each bit position gets a binary vector of radius+1 digits, and the mask of a
    non-zero vector v has the positions whose vectors have an odd product with v.
    ``radius`` positions give as many linear equations in radius+1 unknowns, so
    some v is orthogonal to them all. Vectors are dealt evenly, so that each mask
    keeps about half the bits.
    """
    size = 1 << (radius + 1)
    vectors = [1 + position % (size - 1) for position in range(bits)]
    return [sum(1 << position for position, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
            for v in range(1, size)]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def _forest(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links between numbers within ``radius`` bits that keep them as connected
    as all their links would."""
    rest = values
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            for found in rest[near]:
                yield at, found
                front.append(found)
            rest = rest[~near]


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between distinct numbers in the column ``fingerprint``.

    Numbers that differ in at most ``radius`` bits end up connected, others are
    never linked. A table entry that many fingerprints share is cut into blocks,
    and every pair of blocks is compared by a task of its own.
    """
    masks = F.array(*[F.lit(_signed(mask)) for mask in covering_masks(radius)])
    entries = fingerprints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    shared = entries.groupBy("table", "key").agg(F.count("*").alias("size")).filter("size > 1")
    met = entries.join(shared, ["table", "key"]).withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
    met = met.withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = met.select("fingerprint", "table", "key", "own", other.alias("other")).select(
        "fingerprint", F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("task"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"task": np.zeros(0, np.int64), "fingerprint": np.zeros(0, np.int64)})
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            whole = rows["task"].searchsorted(rows["task"].iloc[-1]) if len(rows) else 0
            yield links(rows.iloc[:whole])
            held = rows.iloc[whole:]
        yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        tasks, values = rows["task"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        cuts = np.flatnonzero(np.diff(tasks)) + 1
        found = [pair for group in np.split(values, cuts) for pair in _forest(group, radius)]
        return pd.DataFrame(np.array(found, np.uint64).view(np.int64).reshape(-1, 2), columns=["a", "b"])

    ordered = dealt.repartition("task").sortWithinPartitions("task").select("task", "fingerprint")
    return ordered.mapInPandas(compare, "a bigint, b bigint").distinct()


def near_duplicates(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per distinct ``fingerprint``, the ``component`` it belongs to: the smallest
    fingerprint (as a signed number) that links lead to, itself included."""
    distinct = stage(fingerprints.select("fingerprint").distinct(), "fingerprints")
    components = connected_components(link_fingerprints(distinct, radius))
    return distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def label_documents(documents: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest doc_id among the documents that links lead
    to, the row's own included (null if none of them has one). Null and empty
    texts have fingerprint 0 and link like any other.
    """
    rows = stage(documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
                 "document-fingerprints")
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    classes = smallest.join(near_duplicates(rows, radius), "fingerprint")
    heads = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = classes.select("fingerprint", "component").join(heads, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of every group of near duplicates, with all its columns.

    The one with the smallest doc_id stays (null last), then the smallest hash of
    its text; of repeated rows one stays.
    """
    # Equal for repeated rows alone; a struct also compares null ids.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = stage(documents.select(key.alias("key"), fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
                 "document-fingerprints")
    first = F.min(F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key"))["key"]
    smallest = rows.groupBy("fingerprint").agg(first.alias("key"))
    groups = smallest.join(near_duplicates(rows, radius), "fingerprint").groupBy("component")
    heads = groups.agg(F.min(F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key"))["key"].alias("document_key"))
    keyed = documents.select(F.struct("*").alias("document"), key.alias("document_key"))
    kept = keyed.join(stage(heads.select("document_key"), "kept-documents"), "document_key", "left_semi")
    return kept.dropDuplicates(["document_key"]).select("document.*")
