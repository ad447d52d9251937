"""A toxicity classifier on bags of subwords.

A text is the bag of its words' character n-grams. Each n-gram has a small
vector; their average goes through a linear softmax, and vectors and softmax
are trained together. A misspelling or an unknown inflection shares most of its
n-grams with words the model has seen, and so their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.sources.staging import stage

GRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 19
# Texts are read in pieces of so many characters, to bound memory.
PIECE_CHARS = 1 << 18
# The model is fitted on at most so many labelled documents.
TRAINING_DOCUMENTS = 8000
# The softmax takes so much smaller steps than the vectors.
SOFTMAX_STEP = 0.0005


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams, in pieces, repeats included.

    Words are lower-cased and stand between spaces; an n-gram may hold a space
    only at an end, so it never spans two words.
    """
    points = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    longest = max(GRAM_LENGTHS)
    for begin in range(0, max(len(points) - 2, 0), PIECE_CHARS):
        piece = points[begin:begin + PIECE_CHARS + longest - 1]
        space = piece == 32
        hashed = piece.astype(np.uint64)
        broken = np.zeros(len(piece), bool)
        found = []
        for n in range(2, longest + 1):
            if len(piece) < n:
                break
            hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + piece[n - 1:]
            broken = broken[:-1] | space[n - 2:-1] if n > 2 else broken[:-1]
            if n in GRAM_LENGTHS:
                # The n-grams that start in the overlap belong to the next piece.
                whole = hashed[:PIECE_CHARS][~broken[:PIECE_CHARS]]
                mixed = (whole ^ (whole >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * n)
                found.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        if found:
            yield np.concatenate(found)


def text_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text, in order, and the share of each. However
    long the text, there are no more of them than buckets."""
    ids, counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
    for piece in gram_buckets(text or ""):
        found, times = np.unique(piece, return_counts=True)
        both, places = np.unique(np.concatenate([ids, found]), return_inverse=True)
        sums = np.zeros(len(both), np.int64)
        np.add.at(sums, places, np.concatenate([counts, times]))
        ids, counts = both, sums
    return ids, (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class SubwordModel:
    """``weights`` holds, per bucket, what its vector adds to the log odds."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; a text without n-grams gets that of
        the bias alone."""
        total, count = 0.0, 0
        for buckets in gram_buckets(text or ""):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + self.bias, -30, 30))))


@dataclass
class Training:
    """Bucket vectors and the softmax above them, trained together."""

    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    @classmethod
    def begin(cls, dimensions: int, seed: int) -> Training:
        random = np.random.default_rng(seed)
        return cls(np.zeros((1 << BUCKET_BITS, dimensions), np.float32),
                   random.normal(0, 1, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32))

    def learn(self, ids: np.ndarray, shares: np.ndarray, label: int, step: float) -> None:
        """One step of gradient descent on the bag of one text."""
        mean = shares @ self.vectors[ids]
        logits = mean @ self.softmax + self.bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        self.vectors[ids] -= step * shares[:, None] * (self.softmax @ error)
        self.softmax -= step * SOFTMAX_STEP * np.outer(mean, error)
        self.bias -= step * SOFTMAX_STEP * error

    def model(self) -> SubwordModel:
        odds = self.softmax[:, 1] - self.softmax[:, 0]
        return SubwordModel(self.vectors @ odds, float(self.bias[1] - self.bias[0]))


def _epoch(bags: DataFrame, before: Training, epoch: int, step: float) -> Training:
    """Show every bag to the model once. They are stored in random order, and each
    batch of them is mixed anew.

    One task reads the stored bags as a stream, so its memory depends neither on
    their number nor on the length of the texts; only the model comes back.
    """
    shared = bags.sparkSession.sparkContext.broadcast(before)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training = Training(shared.value.vectors.copy(), shared.value.softmax.copy(), shared.value.bias.copy())
        random = np.random.default_rng(epoch)
        for batch in batches:
            ids, shares, toxic = (batch.column(name) for name in ("ids", "shares", "toxic"))
            for i in random.permutation(batch.num_rows).tolist():
                training.learn(np.frombuffer(ids[i].as_buffer(), np.int32), np.frombuffer(shares[i].as_buffer(), np.float32),
                               toxic[i].as_py(), step)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part.tobytes()]) for part in (training.vectors, training.softmax, training.bias)], ["vectors", "softmax", "bias"])

    learned = bags.coalesce(1).mapInArrow(learn, "vectors binary, softmax binary, bias binary").first()
    shared.destroy()
    return Training(np.frombuffer(learned["vectors"], np.float32).reshape(before.vectors.shape),
                    np.frombuffer(learned["softmax"], np.float32).reshape(before.softmax.shape),
                    np.frombuffer(learned["bias"], np.float32))


def fit_on_labels(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, dimensions: int = 4,
                  epochs: int = 6, rate: float = 100.0, seed: int = 0) -> SubwordModel:
    """Fit a model on a random sample of at most ``most`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either
    are left out, and repeated ones count once. Which are drawn depends on their
    ids alone. A repeated document is learned as often as it is there, but no more
    than ``most`` texts are. One class alone, or no text at all, gives a model
    that always answers with the share of label 1 (one half without any).
    """
    @F.pandas_udf("ids binary, shares binary")
    def bag(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[part.tobytes() for part in text_bag(text)] for text in texts], columns=["ids", "shares"])

    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().distinct()
    drawn = stage(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most), "toxicity-sample")
    bags = drawn.join(documents.select("doc_id", "text"), "doc_id").select("doc_id", "toxic", bag("text").alias("bag"))
    mixed = bags.select("doc_id", "toxic", "bag.*").limit(most).repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id", "toxic", "ids"), "doc_id", "toxic", "ids", "shares")
    bags = stage(mixed.select("ids", "shares", "toxic"), "toxicity-bags")
    counts = dict(bags.groupBy("toxic").agg(F.count("*")).collect())
    if len(counts) < 2:
        share = np.clip(next(iter(counts), 0.5), 1e-6, 1 - 1e-6)
        return SubwordModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    training = Training.begin(dimensions, seed)
    for epoch in range(epochs):
        training = _epoch(bags, training, epoch, rate * (1 - epoch / epochs))
    return training.model()


def score_documents(documents: DataFrame, model: SubwordModel, column: str = "score") -> DataFrame:
    """Add each text's probability of being toxic, from its text alone.

    Null and empty texts are scored too; a column already called ``column`` is
    replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype("float64")

    return documents.withColumn(column, score("text"))
