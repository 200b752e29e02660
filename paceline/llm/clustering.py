"""Centroid clustering in whole numbers, with Ptolemaic bounds.

Each round assigns every vector to its nearest centroid and moves the centroids
to the means.  Sums and distances are whole numbers, so the result does not
depend on the order of rows or on how they are dealt over tasks.

Every vector's distances to a few fixed pivots are computed once and kept with
it.  For two pivots p and s, Ptolemy's inequality bounds the distance of a vector
x and a centroid c from below::

    |x, c| * |p, s|  >=  | |x, p| * |c, s|  -  |x, s| * |c, p| |

A centroid whose bound exceeds the distance to the most promising one cannot be
nearest.  Bounds are rounded down by more than their error, and what they leave
is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.plans.jobs import scratch_folder

ROWS_AT_ONCE = 1 << 12
# Squared distances between vectors whose components stay within this limit fit in 64 bits.
COMPONENT_LIMIT = 1 << 26
# More than the relative rounding error of a bound, which is a few units of 2**-53.
ROUNDING = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers."""
    return ((a - b) ** 2).sum(axis=-1)


def lower_bounds(from_pivots: np.ndarray, centroids_from_pivots: np.ndarray, between: np.ndarray) -> np.ndarray:
    """For every vector and centroid, a distance that theirs is not below.

    ``from_pivots`` and ``centroids_from_pivots`` hold distances to the pivots, ``between`` those among the pivots.
    """
    bound = np.zeros((len(from_pivots), len(centroids_from_pivots)))
    for p, s in combinations(range(len(between)), 2):
        if between[p, s] > 0:
            one = from_pivots[:, p, None] * centroids_from_pivots[:, s]
            other = from_pivots[:, s, None] * centroids_from_pivots[:, p]
            np.maximum(bound, (np.abs(one - other) - ROUNDING * (one + other)) / between[p, s], out=bound)
    return bound * (1 - ROUNDING)


def nearest(vectors: np.ndarray, from_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and the squared distance."""
    to_pivots = lambda x: np.sqrt(squared_distances(x[:, None], pivots).astype(np.float64))
    bound = lower_bounds(from_pivots, to_pivots(centroids), to_pivots(pivots))
    best = np.argmin(bound, axis=1)
    distance = squared_distances(vectors, centroids[best])
    possible = bound <= np.sqrt(distance.astype(np.float64))[:, None] * (1 + ROUNDING)
    for c, centroid in enumerate(centroids):
        row = np.flatnonzero(possible[:, c])
        exact = squared_distances(vectors[row], centroid)
        closer = (exact < distance[row]) | ((exact == distance[row]) & (c < best[row]))
        best[row[closer]], distance[row[closer]] = c, exact[closer]
    return best, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, the components multiplied by ``scale`` and rounded down, of all vectors that can be clustered."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    within = F.forall("whole", lambda x: F.abs(x) <= COMPONENT_LIMIT)
    too_large = F.raise_error(F.lit(f"components beyond {COMPONENT_LIMIT} / {scale} cannot be clustered"))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        .filter((F.size("vector") == dimensions) & ~bad)
        .select("id", whole.alias("whole"))
        .select("id", F.when(within, F.col("whole")).otherwise(too_large).cast("array<int>").alias("vector"))
    )


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Each vector's ``cluster``, its squared ``distance`` to the centroid, sums of these, and the ``centroid`` itself.

    Vectors with another number of dimensions, or with null or non-finite
    components, take no part.  The others are multiplied by ``scale`` and rounded
    down to whole numbers.  The ``k`` vectors with the smallest SHA-256 of
    ``seed:id`` are the first centroids (fewer if there are fewer vectors; rows
    that repeat an id count each, a null id last).  A centroid moves to the mean
    of its vectors, rounded down; one without vectors stays.  Equal distances go
    to the smaller cluster number.  Returns ``id_col``, ``cluster``,
    ``distance``, ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid``.  Other columns are not read.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, id_col, vector_col, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    pivots = centroids

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                rows = _matrix(part.column("vector"), dimensions).astype(np.int64)
                cached = np.stack([np.sqrt(squared_distances(rows, p).astype(np.float64)) for p in pivots], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.FixedSizeListArray.from_arrays(cached.ravel(), len(pivots)).cast(pa.list_(pa.float64()))], ["id", "vector", "pivots"])

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for i in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(i, ROWS_AT_ONCE)
            rows = _matrix(part.column("vector"), dimensions).astype(np.int64)
            yield part, rows, *nearest(rows, _matrix(part.column("pivots"), len(pivots)), centroids, pivots)

    folder = scratch_folder(spark, "vectors")
    kind = kept.schema["id"].dataType.simpleString()
    if len(pivots):
        kept = kept.mapInArrow(with_pivots, f"id {kind}, vector array<int>, pivots array<double>")
    else:
        kept = kept.withColumn("pivots", F.array().cast("array<double>"))
    kept.write.parquet(folder)
    cached = spark.read.parquet(folder)

    def summed(centroids: np.ndarray) -> list[tuple[int, int, list[int]]]:
        """Per cluster, its number of vectors, the sum of their distances and the sum of each component."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, rows, cluster, distance in assigned(batch, centroids):
                    # Distances are summed in halves, which cannot overflow.
                    values = np.column_stack([np.ones(len(rows), np.int64), distance >> 32, distance & 0xFFFFFFFF, rows])
                    found = np.unique(cluster)
                    sums = np.stack([values[cluster == c].sum(axis=0) for c in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(found, sums.shape[1])), pa.array(np.tile(np.arange(sums.shape[1]), len(found))), pa.array(sums.ravel())],
                        ["cluster", "place", "total"])

        sums = cached.mapInArrow(run, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total"))
        table = [[0] * (dimensions + 3) for _ in centroids]
        for r in sums.collect():
            table[r.cluster][r.place] = r.total
        return [(n, (high << 32) + low, total) for n, high, low, *total in table]

    for _ in range(rounds if len(centroids) else 0):
        means = [[x // n for x in total] if n else old for (n, _, total), old in zip(summed(centroids), centroids.tolist())]
        centroids = np.array(means, np.int64)
    inertia = [distance for _, distance, _ in summed(centroids)] if len(centroids) else []

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    clusters = spark.createDataFrame(
        [(c, own, sum(inertia), centroid) for c, (own, centroid) in enumerate(zip(inertia, centroids.tolist()))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return cached.mapInArrow(label, f"id {kind}, cluster int, distance long").join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
