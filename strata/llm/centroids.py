"""Clustering by nearest centroid, found with the threshold algorithm.

For each dimension the centroids are sorted by their value there. A vector walks each of these
lists outwards from its own value, so that the nearest values come first, and measures its
exact distance to every centroid that it meets. A centroid not yet met is in no dimension
nearer than where that dimension's walk stands. Once these gaps alone, squared and summed,
exceed the best exact distance, no other centroid can be as near, and the walk ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

LARGEST = 1 << 20  # components beyond it would let sums of squares leave 64 bits
ROWS = 8192  # vectors that walk at a time
FAR = np.iinfo(np.int64).max


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, size: int, scale: int) -> DataFrame:
    """Vectors of exactly ``size`` components as whole numbers ``floor(scale * x)``: id, vector.

    Rows whose vector is null, has another length, or has a component that is null, not finite
    or larger than 2**20 once scaled, are left out. Rows that repeat, and null ids, stay.
    """
    scaled = F.transform(vector_column, lambda x: F.lit(scale) * x.cast("double"))
    usable = F.forall("_scaled", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (rows.where(F.size(vector_column) == size).select(F.col(id_column).alias("id"), scaled.alias("_scaled"))
            .where(usable).select("id", F.transform("_scaled", lambda x: F.floor(x).cast("int")).alias("vector")))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids come first in the order of a seeded hash."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = vectors.orderBy(name, "vector").limit(k).select("vector").collect()
    return np.array([row.vector for row in chosen], np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one of a tie, and its squared distance."""
    k, size = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable").T
    values = np.take_along_axis(centroids.T, order, 1)
    best, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), FAR)
    walking, met = np.arange(len(vectors)), np.zeros((len(vectors), k), bool)
    above = np.stack([np.searchsorted(values[d], vectors[:, d]) for d in range(size)], 1)
    below, dimension = above - 1, np.arange(size)
    for _ in range(k):
        here = vectors[walking]
        down = np.where(below >= 0, here - values[dimension, np.maximum(below, 0)], FAR)
        up = np.where(above < k, values[dimension, np.minimum(above, k - 1)] - here, FAR)
        lower = down <= up
        reached = order[dimension, np.where(lower, below, np.minimum(above, k - 1))]
        below, above = below - lower, above + ~lower

        new = np.zeros((len(walking), k), bool)
        new[np.arange(len(walking))[:, None], reached] = True
        new &= ~met[walking]
        met[walking] |= new
        for centroid in range(k):
            rows = np.flatnonzero(new[:, centroid])
            exact = np.square(here[rows] - centroids[centroid]).sum(1)
            mine = walking[rows]
            nearer = (exact < distance[mine]) | ((exact == distance[mine]) & (centroid < best[mine]))
            best[mine[nearer]], distance[mine[nearer]] = centroid, exact[nearer]
        open_ = np.square(np.minimum(down, up)).sum(1) <= distance[walking]
        walking, below, above = walking[open_], below[open_], above[open_]
        if not len(walking):
            break
    return best, distance


def _pieces(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            vectors = part.column(1).flatten().to_numpy().astype(np.int64).reshape(len(part), -1)
            yield part.column(0), vectors, *nearest(vectors, centroids)


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector's nearest centroid: id, cluster, distance (squared)."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _pieces(batches, shared.value):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(run, f"id {kind}, cluster int, distance bigint")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of their vectors, rounded down; an empty one stays.

    Each task adds up its vectors per centroid, so one row per task and centroid is shuffled
    and one row per centroid reaches Spark's driver.
    """
    shared, size = vectors.sparkSession.sparkContext.broadcast(centroids), centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(shared.value), np.int64), np.zeros_like(shared.value)
        for _, part, cluster, _ in _pieces(batches, shared.value):
            count += np.bincount(cluster, minlength=len(count))
            np.add.at(total, cluster, part)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            names=["cluster", "count", "total"])

    sums = vectors.select("id", "vector").mapInArrow(run, "cluster int, count bigint, total array<bigint>")
    sums = sums.groupBy("cluster").agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("total")[d]) for d in range(size)]).alias("total"))
    centroids = centroids.copy()
    for row in sums.collect():
        centroids[row["cluster"]] = [total // row["count"] for total in row["total"]]
    return centroids


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> tuple[DataFrame, np.ndarray]:
    """Cluster whole-number vectors of one length: their assignment and the final centroids.

    Takes the output of :func:`whole_vectors`; ``k`` vectors start as centroids, or all if there
    are fewer. After ``rounds`` rounds of assigning and moving, vectors are assigned once more.
    The assignment has id, cluster and squared distance, one row per vector. Equal vectors and
    equal centroids are fine: a tie goes to the smaller number. Without vectors there are no
    centroids and no rows. Only the centroids pass through Spark's driver.
    """
    vectors = staged(vectors, "vectors")
    centroids = first_centroids(vectors, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    return assigned(vectors, centroids), centroids
