"""Connected components of a graph given as pairs of linked numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.session import checkpoint_base

LINKS_AT_ONCE = 1 << 22


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every linked node.

    ``links`` has two long columns ``a`` and ``b``.  Each pass ties every
    node's neighbours to its smallest neighbour, first the larger neighbours
    and then the smaller ones, until each component is a star around its
    smallest node; the number of passes grows with the logarithm of the graph's
    size.  A node's minimum is aggregated before the shuffle and joined back,
    so a node with very many neighbours is never gathered in one task.  Every
    pass is checkpointed: lost executors cost no more than the current pass.
    """
    checkpoint_base(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # After the first half-step every link leads to a smaller node; tie those smaller nodes together.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.u", "e.v").filter("u <> v").distinct()
        edges = small.checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = now


def local_stars(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Reduce linked positions below ``size`` to one star per group: each member with the group's first position."""
    label = np.arange(size)
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for a, b in pairs:
        kept.append((a, b))
        held += len(a)
        if held > LINKS_AT_ONCE:
            _merge(label, kept)
            kept, held = [], 0
    _merge(label, kept)
    member = np.flatnonzero(label != np.arange(size))
    if len(member):
        yield member, label[member]


def _merge(label: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Give linked positions the smallest label of either, until nothing changes."""
    if not pairs:
        return
    a, b = (np.concatenate(x) for x in zip(*pairs))
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            short = label[label]
            if np.array_equal(short, label):
                break
            label[:] = short
