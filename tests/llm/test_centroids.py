"""Nearest centroids against comparing all pairs, and clustering against a plain loop."""

import hashlib
import math
import random

import numpy as np
import pytest

from strata.llm.centroids import cluster, nearest, whole_vectors


def plainly_nearest(vector, centroids):
    distances = [sum((int(x) - int(c)) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids]
    return distances.index(min(distances)), min(distances)


@pytest.mark.parametrize("k,size,spread", [(1, 3, 5), (40, 64, 300), (7, 2, 4), (40, 5, 2), (12, 3, 1000)])
def test_same_as_all_pairs(k, size, spread):
    rng = np.random.default_rng(k * size)
    centroids, vectors = (rng.integers(-spread, spread, (n, size)) for n in (k, 300))
    found = list(zip(*map(np.ndarray.tolist, nearest(vectors, centroids))))
    assert found == [plainly_nearest(v, centroids) for v in vectors]


def plain_clusters(rows, k, rounds, seed):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(plainly_nearest(v, centroids)[0], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, *plainly_nearest(v, centroids)) for i, v in kept), centroids


def test_clusters_and_odd_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.5, 0.0, 2.0]) + rng.gauss(0, 0.3) for _ in range(4)]) for i in range(400)]
    rows += rows[:30] + [(500, None), (501, []), (502, [1.0, None, 0.0, 0.0]), (503, [float("nan"), 0.0, 0.0, 0.0]),
                         (504, [float("inf"), 0.0, 0.0, 0.0]), (505, [1.0] * 5), (506, [0.0] * 4), (507, [0.0] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "key bigint, v array<double>, id string").repartition(5)
    found, centroids = cluster(whole_vectors(table, "key", "v", 4, 256), k=9, rounds=3, seed=2)
    expected, means = plain_clusters(rows, 9, 3, 2)
    assert sorted(map(tuple, found.collect())) == expected and centroids.tolist() == means


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "key bigint, v array<float>")
    found, centroids = cluster(whole_vectors(rows, "key", "v", 2, 1), k=5, rounds=2)
    assert [(r.cluster, r.distance) for r in found.collect()] == [(0, 0), (0, 0)] and len(centroids) == 2
    found, centroids = cluster(whole_vectors(rows, "key", "v", 3, 1), k=5, rounds=2)
    assert found.collect() == [] and len(centroids) == 0
