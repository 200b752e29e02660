"""Nearest neighbours by a block matrix join on quantised vectors.

Queries and candidates are dealt into blocks, and every pair of blocks is a tile
that one task handles.  Vectors are rounded to 8-bit integers; one matrix product
then gives all distances of the tile, each with a bound on its rounding error.
Only pairs that the bounds cannot rule out are computed again from the original
vectors, and the best of each tile are merged with heaps.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors on each side of a tile.  Every vector is sent once per block of the other side, so larger blocks mean less traffic.
QUERY_BLOCK = 1 << 13
CANDIDATE_BLOCK = 1 << 14
# Pairs of a tile whose distances are held together.
QUERIES_AT_ONCE = 512
CANDIDATES_AT_ONCE = 2048
# Products of 8-bit integers add up exactly in single precision over this many dimensions.
EXACT_DIMENSIONS = 1024
PAIRS_AT_ONCE = 1 << 15
ROWS_AT_ONCE = 1 << 14


def usable(vector: str) -> Column:
    """Whether a vector can be compared: neither null nor empty nor zero, and finite throughout."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each vector, and how far rounding moved it."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    moved = np.sqrt(((vectors - small * scale[:, None]) ** 2).sum(axis=1))
    return small, scale, moved


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of 8-bit integer vectors."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], EXACT_DIMENSIONS):
        part = slice(i, i + EXACT_DIMENSIONS)
        total += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    return total


def nearest_rows(row: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest entries of each row, sorted by row, distance and id, and each entry's place in its row."""
    order = np.lexsort([ids, distance, row])
    row, distance, ids = row[order], distance[order], ids[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return tuple(x[place < k] for x in (row, distance, ids, place))


def tile_neighbours(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of queries, their up to ``k`` nearest of the tile's candidates: query ids, candidate ids, distances.

    The tile is worked through in small rectangles, and what a query has found
    so far rules out most pairs of the next ones.
    """
    small = quantised(vectors)
    for i in range(0, len(query_ids), QUERIES_AT_ONCE):
        asked, asked_ids = queries[i : i + QUERIES_AT_ONCE], query_ids[i : i + QUERIES_AT_ONCE]
        asked_small = quantised(asked)
        row, distance, found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        worst = np.full(len(asked), np.inf)  # distance of the k-th neighbour so far
        for j in range(0, len(ids), CANDIDATES_AT_ONCE):
            part = slice(j, j + CANDIDATES_AT_ONCE)
            own = asked_ids[:, None] == ids[part]
            r, c = possible_pairs(asked_small, tuple(x[part] for x in small), own, worst, k)
            exact = np.concatenate([np.zeros(0), *[
                np.sqrt(((asked[r[p : p + PAIRS_AT_ONCE]] - vectors[part][c[p : p + PAIRS_AT_ONCE]]) ** 2).sum(axis=1))
                for p in range(0, len(r), PAIRS_AT_ONCE)
            ]])
            row, distance, found, place = nearest_rows(
                np.concatenate([row, r]), np.concatenate([distance, exact]), np.concatenate([found, ids[part][c]]), k)
            worst[row[place == k - 1]] = distance[place == k - 1]
        yield asked_ids[row], found, distance


def possible_pairs(
    queries: tuple[np.ndarray, ...], vectors: tuple[np.ndarray, ...], own: np.ndarray, worst: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of quantised vectors that the error bounds cannot rule out of a query's ``k`` nearest.

    ``own`` marks pairs to leave out; ``worst`` is a distance that a neighbour
    of each query must not exceed.
    """
    (q, q_scale, q_moved), (c, c_scale, c_moved) = queries, vectors
    norm = lambda x, s: (x.astype(np.int64) ** 2).sum(axis=1) * s**2
    norms = norm(q, q_scale)[:, None] + norm(c, c_scale)
    squared = norms - 2 * q_scale[:, None] * c_scale * integer_products(q, c)
    distance = np.sqrt(np.maximum(squared, 0))
    # Squares that nearly cancel lose digits; this much at most.
    slack = np.sqrt(1e-13 * norms) + q_moved[:, None] + c_moved
    last = min(k, len(c)) - 1
    limit = np.partition(np.where(own, np.inf, distance + slack), last, axis=1)[:, last]
    return np.nonzero((distance - slack <= np.minimum(limit, worst)[:, None]) & ~own)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; rows that repeat an id count once."""
    ids = table.column("id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(ids), -1).astype(np.float64)
    order = np.lexsort([*vectors.T[::-1], ids]) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    first = np.concatenate([[True], np.diff(ids[order]) != 0]) if len(ids) else []
    return ids[order][first], vectors[order][first]


def _neighbour_batch(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "id", "score"])


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest candidates of every query by Euclidean distance: ``query_id``, ``rank``, the candidate's id, ``score``.

    Ranks start at 1, equal distances go to the smaller id, and a query is no
    neighbour of itself.  With fewer candidates than ``k`` all are returned.
    Vectors that are null, empty, zero or not finite take no part, nor do rows
    without an id; vectors of different length are not compared; rows that repeat
    an id count once, by the vector that sorts first.
    """
    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(
            F.col("id").isNotNull() & usable("vector"))
        n = max(1, -(-df.count() // size))
        return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")), n

    asked, n_asked = blocks(queries, QUERY_BLOCK)
    given, n_given = blocks(candidates, CANDIDATE_BLOCK)
    width = F.size("vector").alias("width")
    # A tile is a pair of blocks, so a block is sent once for each block on the other side.
    asked = asked.select("id", "vector", width, F.col("block").alias("q"), F.explode(F.sequence(F.lit(0), F.lit(n_given - 1))).alias("c"))
    given = given.select("id", "vector", width, F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))).alias("q"), F.col("block").alias("c"))

    def tile(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = list(tile_neighbours(*_matrix(asked), *_matrix(given), k)) if len(asked) and len(given) else []
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pa.table({n: pa.array(x, t) for n, x, t in zip(("query_id", "id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    def merge_heaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of each query over all tiles; its rows come together, so there is one heap at a time."""
        found = (row for b in batches for row in zip(*[b.column(c).to_pylist() for c in ("query_id", "id", "score")]))
        rows: list[tuple[int, int, float]] = []
        for query, own in groupby(found, itemgetter(0)):
            heap: list[tuple[float, int]] = []
            for _, i, d in own:
                entry = (-d, -i)
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
            rows += [(query, -i, -d) for d, i in heap]
            if len(rows) >= ROWS_AT_ONCE:
                yield _neighbour_batch(rows)
                rows = []
        yield _neighbour_batch(rows)

    best = "query_id long, id long, score double"
    per_tile = asked.groupBy("q", "c", "width").cogroup(given.groupBy("q", "c", "width")).applyInArrow(tile, best)
    merged = per_tile.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merge_heaps, best)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
