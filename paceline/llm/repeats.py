"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run of period ``q`` is found from pairs of equal contexts, ``q`` words apart.
Comparing all positions would cost too much, so each scale ``t`` (1, 2, 4, ...)
looks only at a string synchronising set: positions picked by the smallest hash
among nearby windows of ``t`` words.  The choice depends on the words around a
position alone, so equal stretches pick equal positions, and one of any ``t``
neighbouring positions is picked.  Two successive picks with the same context of
``2t`` words, ``q`` apart with ``t <= q < 2t``, propose the period ``q``.

Windows that repeat with a period of a quarter of their length or less would tie
for the smallest hash everywhere.  They are left out of the choice: they lie in
runs of small period, which smaller scales have already found.

The work of a text grows with its length times the number of scales.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.texts import mixed, text_runs

MIN_WORDS = 6
MIN_REPEATS = 4  # the method finds runs of at least this many periods
NOWHERE = np.uint64(2**64 - 1)
JOINED = np.uint64(0xD6E8FEB86659FD93)


def joined_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``2 * width`` words, from those of ``width`` words."""
    return mixed(hashes[:-width] * JOINED + hashes[width:])


def smallest_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each value and the ``reach`` values after it, where there are as many."""
    span = reach + 1
    padded = np.concatenate([values, np.full(-len(values) % span, NOWHERE)]).reshape(-1, span)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    return np.minimum(ahead[: len(values) - reach], behind[reach : len(values)])


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0


def synchronising_positions(hashes: np.ndarray, width: int, runs: np.ndarray) -> np.ndarray:
    """Positions picked at scale ``width``: the smallest hash among the next ``width + 1`` windows is at either end."""
    small = runs[(runs[:, 2] * MIN_REPEATS <= width) & (runs[:, 1] - runs[:, 0] >= width)]
    order = np.where(covered(len(hashes), small[:, 0], small[:, 1] - width + 1), NOWHERE, hashes) if len(small) else hashes
    least = smallest_ahead(order, width)
    at_end = (order[: len(least)] == least) | (order[width:] == least)
    return np.flatnonzero(at_end & (least != NOWHERE))


def equal_stretches(positions: np.ndarray, contexts: np.ndarray, width: int) -> np.ndarray:
    """Rows of (start, end, period): stretches that equal the words ``period`` further on, by chains of equal contexts."""
    order = np.lexsort([positions, contexts])
    positions, contexts = positions[order], contexts[order]
    period = np.diff(positions)
    near = (contexts[1:] == contexts[:-1]) & (period >= width) & (period < 2 * width)
    start, period = positions[:-1][near], period[near]
    order = np.lexsort([start, period])
    start, period = start[order], period[order]
    # Contexts of one period that overlap or touch make one stretch.
    first = np.flatnonzero(np.concatenate([[True], (period[1:] != period[:-1]) | (start[1:] > start[:-1] + 2 * width)])) if len(start) else start
    last = np.concatenate([first[1:], [len(start)]])[: len(first)] - 1
    return np.stack([start[first], start[last] + 2 * width, period[first]], axis=1)


def extended(words: np.ndarray, found: np.ndarray, width: int) -> np.ndarray:
    """Stretches made as long as possible on both sides; each is within ``width`` words of that if it is long enough to count."""
    start, end, period = found.T
    steps = np.arange(width)
    before = start[:, None] - 1 - steps
    same = (before >= 0) & (words[before] == words[np.minimum(before + period[:, None], len(words) - 1)])
    start = start - np.where(same.all(axis=1), width, np.argmin(same, axis=1))
    after = end[:, None] + steps
    beyond = after + period[:, None]
    same = (beyond < len(words)) & (words[np.minimum(after, len(words) - 1)] == words[np.minimum(beyond, len(words) - 1)])
    end = end + np.where(same.all(axis=1), width, np.argmin(same, axis=1))
    return np.stack([start, end, period], axis=1)


def periodic_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of at least ``MIN_REPEATS`` periods in a sequence of numbered words: rows of (start, end, period), sorted.

    ``longest`` bounds the length of a run, such as that of the longest text where several are joined.
    """
    names = np.random.default_rng(7).integers(0, 2**63, int(words.max(initial=0)) + 1, np.uint64)
    hashes, runs, width = names[words], np.zeros((0, 3), np.int64), 1
    while width * MIN_REPEATS <= longest:
        contexts = joined_windows(hashes, width)
        at = synchronising_positions(hashes, width, runs)
        at = at[at < len(contexts)]
        found = equal_stretches(at, contexts[at], width)
        # A run is at most ``width`` longer on each side than the contexts that it was found by.
        found = found[found[:, 1] - found[:, 0] + 2 * width >= (MIN_REPEATS - 1) * found[:, 2]]
        if len(found):
            found = extended(words, found, width)
            found[:, 1] += found[:, 2]
            runs = np.concatenate([runs, found[found[:, 1] - found[:, 0] >= MIN_REPEATS * found[:, 2]]])
        hashes, width = contexts, 2 * width
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def runs_of_texts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each UTF-8 text its runs as (start, length, period), and its words without the repeats, joined by one space."""
    split = [t.split() for t in texts]
    number = defaultdict(count().__next__)
    # A word of its own after each text keeps runs from crossing into the next.
    joined = np.fromiter((number[w] for i, words in enumerate(split) for w in (*words, i)), np.int64)
    runs = periodic_runs(joined, max(map(len, split)))
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
    repeated = covered(len(joined), runs[:, 0] + runs[:, 2], runs[:, 1])
    first = np.cumsum([0, *(len(words) + 1 for words in split)])
    edges = np.searchsorted(runs[:, 0], first)
    for i, words in enumerate(split):
        own = runs[edges[i] : edges[i + 1]]
        if not len(own):
            yield own, b" ".join(words)
            continue
        kept = ~repeated[first[i] : first[i + 1] - 1]
        yield np.stack([own[:, 0] - first[i], own[:, 1] - own[:, 0], own[:, 2]], axis=1), b" ".join([w for w, k in zip(words, kept) if k])


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's periodic runs and the text without the repeats, one row per input row.

    Words are runs of anything but ASCII white space, numbered from 0.  A run is
    a stretch of at least 6 words and 4 periods that repeats with its smallest
    period and cannot be made longer.  Returns ``id_col``, ``runs`` (an array of
    start, length and period, sorted by start and period) and ``collapsed``: the
    words joined by single spaces, without those that follow the first period of
    a run.  A null or blank text has no runs and an empty ``collapsed``.  Other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_runs(batch.column("text")):
                found, collapsed = zip(*runs_of_texts(texts))
                table = np.concatenate(found)
                runs = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=list(RUN)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(texts)), runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = narrow.mapInArrow(run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text in brief, one row per input row.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (how
    often the period fits, in thousandths) of the longest run, the first of
    equally long ones, null without runs; and SHA-256 digests of all runs (a line
    ``start,length,period`` each) and of the text without repeats.
    """
    found = find_repeats(docs, id_col, text_col)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    digests = found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return digests.select(
        id_col, "n_runs", (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
