"""Document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once. The hash's first bits choose one of 256
bins, and each bin keeps its smallest hash. An empty bin borrows from another
one that it finds by trying bins in an order of its own (optimal densification),
so a fingerprint is complete however short the text. Of every bin four bits are
kept: one hexadecimal digit. The share of equal digits, less what chance makes
equal, estimates how many shingles two texts share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchframe.llm.words import SPACED_WORD, whole_text

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
# The bits that don't choose the bin, all set.
BIN_END = (1 << 64 - BIN_BITS) - 1
# The share of digits that are equal by chance.
CHANCE = 1 / 16
# An empty bin tries so many others before it looks at all that are not empty.
TRIES = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A hash of every run of so many words; a shorter text is one shingle, one
    without words has none. Words stand between ASCII white space."""
    words = F.transform(F.regexp_extract_all(whole_text(text), F.lit(SPACED_WORD), F.lit(0)), lambda word: F.xxhash64(word))

    def shingles(hashed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashed) - shingle_words, F.lit(0)))
        shingle = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashed, i + n) for n in range(shingle_words)]))
        return F.when(F.size(hashed) > 0, shingle).otherwise(F.array().cast("array<bigint>"))

    return _with(words, shingles)


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BIN_BITS)


def _bin_minima(hashes: Column) -> Column:
    """The smallest hash of every bin, in one order for all texts; null for an
    empty bin. (The largest number that a bin can hold marks its end.)"""
    ends = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                       lambda i: F.shiftleft(i.cast("bigint"), 64 - BIN_BITS).bitwiseOR(F.lit(BIN_END)))
    ordered = F.sort_array(F.concat(hashes, ends))
    first = _with(ordered, lambda held: F.filter(held, lambda value, i: (i == 0) | (_bin(value) != _bin(F.get(held, i - 1)))))
    return F.transform(first, lambda value: F.when(value.bitwiseAND(F.lit(BIN_END)) != BIN_END, value))


def _digits(minima: Column, filled: Column) -> Column:
    def digit(value: Column, i: Column) -> Column:
        tried = [F.get(minima, _bin(F.xxhash64(i, F.lit(attempt))).cast("int")) for attempt in range(TRIES)]
        # Flipping the same bits in all bins' numbers puts the bins into another order.
        flips = F.shiftleft(F.xxhash64(i), 64 - BIN_BITS)
        nearest = F.array_min(F.transform(filled, lambda other: other.bitwiseXOR(flips))).bitwiseXOR(flips)
        # Hashed with the bin, since several bins may hold the same number.
        return F.hex(F.shiftrightunsigned(F.xxhash64(F.coalesce(value, *tried, nearest), i), 60))

    return F.when(F.size(filled) > 0, F.concat_ws("", F.transform(minima, digit))).otherwise("")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text: 256 hexadecimal digits, or none if the text is
    null or has no words. Equal texts have equal fingerprints; word order within
    a shingle and letter case count, repeated shingles don't."""
    minima = _bin_minima(shingle_hashes(text, shingle_words))
    return F.lower(_with(minima, lambda held: _with(F.array_compact(held), lambda filled: _digits(held, filled))))


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of shingles that two texts have in common, 0 to 1, from
    their fingerprints. Texts without words are alike, and unlike all others."""
    same = F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b)
    share = F.size(F.filter(F.slice(same, 1, BINS), lambda equal: equal)) / BINS
    corrected = F.greatest((share - CHANCE) / (1 - CHANCE), F.lit(0.0))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(corrected)
