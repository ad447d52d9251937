"""Clusters against a plain search through all centroids."""

import hashlib
import random

import numpy as np
import pytest

from matchframe.llm import jobs
from matchframe.llm.centroids import Search, cluster_vectors, squared_distances


def plain_clusters(vectors, centroids, rounds):
    """(cluster, squared distance) of every vector, and the centroids; in Python's whole numbers."""
    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids] for vector in vectors]
        return [(row.index(min(row)), min(row)) for row in distances]

    for _ in range(rounds):
        groups = {}
        for vector, (cluster, _) in zip(vectors, assign()):
            groups.setdefault(cluster, []).append(vector)
        centroids = [[sum(column) // len(groups[i]) for column in zip(*groups[i])] if i in groups else centroid
                     for i, centroid in enumerate(centroids)]
    return assign(), centroids


@pytest.mark.parametrize("count", [1, 2, 9, 40])
def test_remembered_bounds_stay_right(count):
    """Nearest, second nearest and bounds after many moves, with many equal distances."""
    draw = np.random.default_rng(count)
    vectors = draw.integers(-4, 5, (3000, 3))
    centroids = draw.integers(-4, 5, (count, 3))
    nearest, second = np.zeros(3000, np.int32), np.full(3000, min(1, count - 1), np.int32)
    upper, lower = np.full(3000, np.inf), np.zeros(3000)
    moved = None
    for _ in range(12):
        Search(centroids, moved).update(vectors, nearest, second, upper, lower)
        distances = np.stack([squared_distances(vectors, centroid) for centroid in centroids], axis=1)
        assert (nearest == distances.argmin(axis=1)).all()
        assert (np.sqrt(distances.min(axis=1)) <= upper * (1 + 1e-12)).all()
        distances[np.arange(3000), nearest] = 1 << 40
        assert count == 1 or (np.sqrt(distances.min(axis=1)) >= lower * (1 - 1e-12)).all()
        following = centroids + draw.integers(-1, 2, centroids.shape) * (draw.random((count, 1)) < 0.4)
        moved, centroids = np.sqrt(squared_distances(following, centroids)), following


def test_clusters(spark):
    draw = random.Random(6)
    vectors = [[draw.randrange(-9, 10) for _ in range(4)] for _ in range(400)] + [[1, 2, 3, 4]] * 150
    start = vectors[:5] + vectors[:1] + [[500] * 4]  # one twice, one that stays empty
    rows = [(None if i % 50 == 0 else i // 2, vector, "extra") for i, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<bigint>, cluster string")
    clustered, centroids = cluster_vectors(df, start, 6)
    expected, plain_centroids = plain_clusters(vectors, start, 6)
    assert centroids == plain_centroids
    assert sorted(map(repr, map(tuple, clustered.collect()))) == sorted(
        repr((row[0], row[1], *found)) for row, found in zip(rows, expected))


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert cluster_vectors(df, [], 3)[0].count() == 0
    assert cluster_vectors(df, [[1, 2]], 3)[1] == [[1, 2]]


def test_other_vectors_are_refused(spark):
    for vector in ([1], [1, None], None, [1, 1 << 40]):
        df = spark.createDataFrame([(1, vector)], "vec_id long, vector array<bigint>")
        with pytest.raises(Exception, match="another length"):
            cluster_vectors(df, [[1, 2]], 1)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = [row for row in spark.read.parquet(f"{tables}/embeddings.parquet").collect()
            if row["embedding"] is not None and len(row["embedding"]) == 64 and np.isfinite(np.array(row["embedding"], float)).all()]
    vectors = [[int(np.floor(1024 * x)) for x in row["embedding"]] for row in rows]
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i]['vec_id']}".encode()).hexdigest())
    expected, centroids = plain_clusters(vectors, [vectors[i] for i in order[:8]], 10)
    sums = [sum(distance for cluster, distance in expected if cluster == i) for i in range(8)]
    hashes = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    assert sorted(map(tuple, jobs.cluster_embeddings(spark, tables).collect())) == sorted(
        (row["vec_id"], cluster, distance, sums[cluster], sum(sums), hashes[cluster]) for row, (cluster, distance) in zip(rows, expected))
