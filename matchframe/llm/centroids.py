"""Clustering around centroids, exact in whole numbers, that skips most distances.

Each vector remembers its nearest centroid, the second nearest, and bounds of its
distances to the nearest and to all others. While the first bound stays below the
second, however far the centroids have moved, the vector stays where it is. Else
the search starts from the closer of the two remembered centroids c. Others are
tried in order of their distance from c, and only within a ball: a centroid that
far from c can't be closer than the second nearest. With every better one found
the ball shrinks. What is left to compare is compared in whole numbers, so
results don't depend on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.session import scratch_path

# Bounds are rounded numbers; so much of a bound is not relied on.
SLACK = 1e-9
# Squared distances of up to 64 such components fit a long; so do their sums.
LARGEST_COMPONENT = 1 << 27

STATE_TYPE = "vec_id bigint, vector array<bigint>, cluster int, second int, upper double, lower double"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    difference = vectors - centroids
    return np.einsum("ij,ij->i", difference, difference)


class Search:
    """Finds the nearest of some centroids for vectors; of equals the first."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray | None = None):
        """``moved`` tells how far each centroid is from where it was before."""
        self.centroids = centroids
        self.gaps = np.sqrt([squared_distances(centroids, centroid) for centroid in centroids])
        self.order = np.argsort(self.gaps, axis=1, kind="stable")
        self.moved = np.zeros(len(centroids)) if moved is None else moved
        others = np.where(np.eye(len(centroids), dtype=bool), 0, self.moved)
        self.others_moved = others.max(axis=1)

    def update(self, vectors: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring what is remembered of the vectors up to date, in place."""
        upper += self.moved[nearest]
        lower -= self.others_moved[nearest]
        unsure = np.flatnonzero(upper >= lower * (1 - SLACK))
        upper[unsure] = np.sqrt(squared_distances(vectors[unsure], self.centroids[nearest[unsure]]))
        unsure = unsure[upper[unsure] >= lower[unsure] * (1 - SLACK)]
        # Start from the closer of the two centroids.
        numbers = np.stack([nearest[unsure], second[unsure]])
        distances = np.stack([squared_distances(vectors[unsure], self.centroids[row]) for row in numbers])
        swapped = (distances[1] < distances[0]) | (distances[1] == distances[0]) & (numbers[1] < numbers[0])
        numbers[:, swapped], distances[:, swapped] = numbers[::-1, swapped], distances[::-1, swapped]
        for start in np.unique(numbers[0]):
            at = numbers[0] == start
            numbers[:, at], distances[:, at] = self._search(vectors[unsure[at]], start, numbers[:, at], distances[:, at])
        nearest[unsure], second[unsure] = numbers
        upper[unsure] = np.sqrt(distances[0])
        lower[unsure] = np.sqrt(distances[1]) if len(self.centroids) > 1 else np.inf

    def _search(self, vectors: np.ndarray, start: int, numbers: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two nearest centroids and their squared distances, from two to start with."""
        radius = np.sqrt(distances[0])
        within = np.arange(len(vectors))
        for number in self.order[start]:
            ball = radius[within] + np.sqrt(distances[1, within])
            within = within[self.gaps[start, number] <= ball * (1 + SLACK)]
            if not len(within):
                break
            found = squared_distances(vectors[within], self.centroids[number])
            for place in (1, 0):
                held, held_number = distances[place, within], numbers[place, within]
                closer = (found < held) | (found == held) & (number < held_number)
                closer &= numbers[0, within] != number
                at = within[closer]
                if place == 0:
                    distances[1, at], numbers[1, at] = distances[0, at], numbers[0, at]
                distances[place, at], numbers[place, at] = found[closer], number
        return numbers, distances


def _search_batches(search: Search, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        remembered = [np.array(batch.column(name)) for name in ("cluster", "second", "upper", "lower")]
        if batch.num_rows:
            search.update(vectors, *remembered)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), *map(pa.array, remembered)],
                                         ["vec_id", "vector", "cluster", "second", "upper", "lower"])


class _Rounds:
    """The table of vectors with what they remember, written anew in each round.
    A lost executor repeats a part of one round at most."""

    def __init__(self, table: DataFrame):
        self.spark, self.path, self.table = table.sparkSession, None, table

    def advance(self, search: Search) -> None:
        before, self.path = self.path, scratch_path(self.spark, "clusters")
        self.table.mapInArrow(lambda batches: _search_batches(search, batches), STATE_TYPE).write.parquet(self.path)
        self.table = self.spark.read.schema(STATE_TYPE).parquet(self.path)
        if before is not None:  # written by the last round of this run
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def means(self, centroids: np.ndarray) -> np.ndarray:
        """The floors of the clusters' means; an empty cluster keeps its centroid."""
        cells = self.table.select("cluster", F.posexplode("vector").alias("place", "component"))
        cells = cells.groupBy("cluster", "place").agg(F.sum("component").alias("total"), F.count("*").alias("size"))
        means = centroids.copy()
        for cell in cells.collect():  # as many as all centroids have components
            means[cell["cluster"], cell["place"]] = cell["total"] // cell["size"]
        return means


def cluster_vectors(vectors: DataFrame, start: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Cluster the rows of ``vec_id, vector`` around centroids, first those of ``start``.

    In each round every vector goes to the nearest centroid (the first of equals),
    then centroids become the componentwise floor of their vectors' mean; at last
    vectors are assigned once more. Returns ``vec_id, vector, cluster, distance``
    (squared, to the final centroid) and the final centroids.

    ``vector`` holds whole numbers of at most 2^27, as many as each centroid and
    none null; others raise an error. Null ids and repeated rows stay as they are,
    further columns are left out. Without any centroid, cluster and distance are null.
    """
    if not start:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("cluster", "int"), ("distance", "bigint"))]
        return vectors.select("vec_id", "vector", *nothing), []
    centroids = np.array(start, np.int64).reshape(len(start), -1)
    fits = (F.size("vector") == centroids.shape[1]) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST_COMPONENT))
    checked = F.when(F.coalesce(fits, F.lit(False)), F.col("vector")).otherwise(
        F.raise_error(F.lit("a vector has another length than the centroids, a null or a too large component")))
    state = _Rounds(vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), checked.alias("vector"), F.lit(0).alias("cluster"),
        F.lit(min(1, len(start) - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")))
    search = Search(centroids)
    for _ in range(rounds):
        state.advance(search)
        means = state.means(centroids)
        search, centroids = Search(means, np.sqrt(squared_distances(means, centroids))), means
    state.advance(search)
    named = vectors.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<bigint>")
    squares = F.zip_with("vector", "centroid", lambda a, b: (a - b) * (a - b))
    distance = F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)
    return (state.table.join(F.broadcast(named), "cluster").select("vec_id", "vector", "cluster", distance.alias("distance")),
            centroids.tolist())
