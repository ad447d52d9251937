"""Periodic runs: stretches of words that repeat themselves several times over.

A run with period p is long enough to hold two places p apart, the first of them
on a grid of step 2p, from which the text goes on alike for more than p words.
So looking at the grid points of every period finds all runs; they are n/2p for
a period, and their number grows with n log n over all periods.

How long two places go on alike is answered without reading the words. Only the
suffixes at a difference cover's places are sorted: any two places reach two
such samples after the same few words, which are compared one by one, and the
common length of the samples is the least one between neighbours in sorted
order, looked up in a table of minima.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every distance modulo 31 is the difference of two of these numbers.
COVER_MODULUS = 31
COVER = (1, 5, 11, 24, 25, 27)
# A run repeats its period at least so often and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
# Texts are searched together up to so many words; a longer one by itself.
CHUNK_WORDS = 1 << 17
# Grid points are looked at in portions of about so many.
PORTION = 1 << 20

RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _steps_to_samples() -> np.ndarray:
    """For two places modulo COVER_MODULUS, after how many words both are samples."""
    steps = np.full((COVER_MODULUS, COVER_MODULUS), COVER_MODULUS, np.int32)
    places = np.arange(COVER_MODULUS)
    for step in range(COVER_MODULUS - 1, -1, -1):
        sampled = np.isin((places + step) % COVER_MODULUS, COVER)
        steps[np.ix_(sampled, sampled)] = step
    return steps


STEPS = _steps_to_samples()


class CommonLengths:
    """Answers how many elements two places of a sequence have in common from
    there on. The last element must occur nowhere else."""

    def __init__(self, sequence: np.ndarray):
        self.sequence = sequence
        places = np.arange(len(sequence))
        samples = places[np.isin(places % COVER_MODULUS, COVER)]
        # The number of the sample at a place, and a last one for all that lies beyond the end.
        self.number = np.full(len(sequence) + 1, len(samples), np.int32)
        self.number[samples] = np.arange(len(samples))
        padded = np.concatenate([sequence, np.full(COVER_MODULUS, -1, sequence.dtype)])
        blocks = np.lib.stride_tricks.sliding_window_view(padded, COVER_MODULUS)
        self.order = np.zeros(len(samples), np.int32)  # each sample's place among the sorted ones
        if len(samples):
            levels = self._rank(samples, np.ascontiguousarray(blocks[samples], dtype=">i4"))
            by_rank = np.argsort(levels[-1][:-1])
            self.order[by_rank] = np.arange(len(samples))
            self.minima = [self._neighbour_lengths(samples[by_rank], levels, blocks)]
            while (width := 1 << len(self.minima)) <= len(samples) - 1:
                last = self.minima[-1]
                self.minima.append(np.minimum(last[:-width // 2], last[width // 2:]))

    def _rank(self, samples: np.ndarray, blocks: np.ndarray) -> list[np.ndarray]:
        """The samples' ranks by their first 1, 2, 4, ... blocks of words, until
        all differ. A last rank stands for what lies beyond the end."""
        rows = blocks.view(np.dtype((np.void, blocks.itemsize * COVER_MODULUS))).ravel()
        rank = np.unique(rows, return_inverse=True)[1]
        levels, step = [np.append(rank, -1).astype(np.int32)], COVER_MODULUS
        while levels[-1].max() < len(samples) - 1:
            following = levels[-1][self._sample_at(samples + step)]
            pairs = levels[-1][:-1].astype(np.int64) * (len(samples) + 1) + following + 1
            levels.append(np.append(np.unique(pairs, return_inverse=True)[1], -1).astype(np.int32))
            step *= 2
        return levels

    def _sample_at(self, places: np.ndarray) -> np.ndarray:
        return self.number[np.minimum(places, len(self.sequence))]

    def _neighbour_lengths(self, places: np.ndarray, levels: list[np.ndarray], blocks: np.ndarray) -> np.ndarray:
        """What neighbours in sorted order have in common."""
        one, other = places[:-1].copy(), places[1:].copy()
        for level in range(len(levels) - 1, -1, -1):
            alike = levels[level][self._sample_at(one)] == levels[level][self._sample_at(other)]
            one[alike] += COVER_MODULUS << level
            other[alike] += COVER_MODULUS << level
        differing = blocks[one] != blocks[other]
        return (one - places[:-1] + differing.argmax(axis=1)).astype(np.int32)

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The common lengths of pairs of different places."""
        steps = STEPS[one % COVER_MODULUS, other % COVER_MODULUS]
        lengths = np.zeros(len(one), np.int64)
        alike = np.arange(len(one))
        sampled = []
        for step in range(COVER_MODULUS):
            there = steps[alike] == step
            sampled.append(alike[there])
            alike = alike[~there]
            alike = alike[self.sequence[one[alike] + step] == self.sequence[other[alike] + step]]
            if not len(alike):
                break
            lengths[alike] = step + 1
        reached = np.concatenate(sampled)
        if len(reached):
            first = self.order[self.number[one[reached] + steps[reached]]]
            second = self.order[self.number[other[reached] + steps[reached]]]
            lengths[reached] += self._least_between(np.minimum(first, second), np.maximum(first, second))
        return lengths

    def _least_between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        width = np.frexp(high - low)[1] - 1
        least = np.zeros(len(low), np.int64)
        for level in np.unique(width):
            at = width == level
            minima = self.minima[level]
            least[at] = np.minimum(minima[low[at]], minima[high[at] - (1 << int(level))])
        return least


def _grid_points(begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Portions of (place, period, begin of its text) for every text and period."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_REPEATS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (sizes[text] - 1) // (2 * period)
    portion = np.cumsum(points) // PORTION
    for at in np.split(np.arange(len(text)), np.flatnonzero(np.diff(portion)) + 1):
        count = points[at]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        begin, p = np.repeat(begins[text[at]], count), np.repeat(period[at], count)
        yield begin + 2 * p * step, p, begin


def sequence_runs(sequence: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of (start, end, period) of all runs, in order of start and period.

    ``sequence`` holds several texts, each followed by an element found nowhere else.
    """
    common = CommonLengths(sequence)
    found = [np.zeros((0, 3), np.int64)]
    for place, period, begin in _grid_points(begins, sizes):
        alike = sequence[place] == sequence[place + period]
        place, period, begin = place[alike], period[alike], begin[alike]
        ahead = common(place, place + period)
        repeats = ahead > period
        place, period, begin, ahead = place[repeats], period[repeats], begin[repeats], ahead[repeats]
        # Only a run's first grid point counts; it has fewer than 2p of its words before it.
        earlier = np.maximum(place - 2 * period, begin)
        first = (place - earlier < 2 * period) | (common(earlier, earlier + period) < 2 * period)
        place, period, begin, ahead = place[first], period[first], begin[first], ahead[first]
        low, high = np.zeros(len(place), np.int64), np.minimum(2 * period - 1, place - begin)
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = place - middle
            alike = common(back, back + period) >= middle
            low, high = np.where(alike, middle, low), np.where(alike, high, middle - 1)
        start, end = place - low, place + period + ahead
        whole = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([start, end, period], axis=1)[whole])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also repeats with the multiples of its period.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if chunk and size + len(words) > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    if chunk:
        yield chunk


def chunk_runs(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """For each list of words its runs (start, length, period), and the text
    with only the first period of each run left."""
    sizes = np.array([len(words) for words in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    ends = begins + sizes
    words = np.empty(ends[-1] + 1, object)
    for begin, end, listed in zip(begins, ends, texts):
        words[begin:end] = listed
        words[end] = b""
    sequence = pd.factorize(words)[0].astype(np.int32)
    sequence[ends] = len(words) + np.arange(len(texts))
    runs = sequence_runs(sequence, begins, sizes)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], np.append(begins, len(words)))
    for i, (begin, end) in enumerate(zip(begins, ends)):
        own = [(int(start - begin), int(stop - start), int(period)) for start, stop, period in runs[cuts[i]:cuts[i + 1]]]
        left = words[begin:end][kept[begin:end]] if own else texts[i]
        yield own, b" ".join(left).decode("utf-8", "surrogatepass")


def find_runs(documents: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row with a ``text``.

    ``runs`` has the start, length and smallest period of each maximal stretch of
    words that repeats its period at least four times and has at least six words,
    counted in words from 0, in order of start and period. ``collapsed`` is the
    text without what a run repeats after its first period, its words joined by
    single spaces. Words stand between ASCII white space and are compared exactly.

    Null, empty and blank texts have no runs and an empty ``collapsed``; repeated
    rows stay; columns that are already called so are replaced. A text's memory
    grows with its length; no row needs any other.
    """
    @F.pandas_udf(f"runs {RUN_TYPE}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([
            ([{"start": start, "length": length, "period": period} for start, length, period in runs], collapsed)
            for chunk in _chunks(texts) for runs, collapsed in chunk_runs(chunk)], columns=["runs", "collapsed"])

    kept = [name for name in documents.columns if name.lower() not in ("runs", "collapsed")]
    packed = documents.select(F.struct(*kept).alias("row"), search("text").alias("found"))
    return packed.select("row.*", "found.runs", "found.collapsed")
