"""Contiguous shards of equal size, cut by global prefix sums.

Documents keep the order in which they are read.  Each partition adds up its
own sizes; the totals of the partitions, one small row each, place every
partition in the whole, and the whole is cut at equal distances.  No row moves
to another partition, so writing a shard needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paceline.llm.texts import whole_rows
from paceline.session import checkpoint_base

RECORD_OVERHEAD = 16  # bytes that a stored document takes beside its text


def document_bytes(text: str) -> Column:
    """Stored size of a document: its UTF-8 text (null: none) and a fixed overhead."""
    return F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long") + RECORD_OVERHEAD


def _placed(docs: DataFrame, size: str) -> DataFrame:
    """Materialize ``docs`` with each row's partition, its row number there and the size of all rows before it there."""
    added = ["_part", "_row", "_before"]
    schema = StructType([*docs.schema.fields, *[StructField(c, LongType()) for c in added]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index(size)).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(sizes, dtype=np.int64)
            places = [np.full(len(sizes), part), rows + np.arange(len(sizes)), ends - sizes]
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(x, pa.int64()) for x in places]], [*batch.schema.names, *added])
            if len(sizes):
                rows, total = rows + len(sizes), int(ends[-1])

    checkpoint_base(docs.sparkSession)
    # The checkpoint fixes the order of rows: totals and places below come from the same rows even if an executor is lost.
    return docs.mapInArrow(run, schema).checkpoint()


def balanced_shards(docs: DataFrame, size: Column, shards: int) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0, without gaps).

    Shards are contiguous runs of the input.  A document belongs to the shard
    that holds its middle, so a shard's size differs from the target by less
    than one document; a document larger than the target can leave neighbours
    empty.  ``size`` must be positive and not null.  Columns of ``docs`` with
    the names of the added ones are replaced.
    """
    spark = docs.sparkSession
    placed = _placed(whole_rows(docs, without=("size", "shard", "slot"), _size=size.cast("long")), "_size")
    totals = sorted(placed.groupBy("_part").agg(F.sum("_size")).collect())
    starts = [0, *accumulate(n for _, n in totals)]
    whole = max(starts[-1], 1)
    offsets = spark.createDataFrame([(p, s) for (p, _), s in zip(totals, starts)], "_part long, _start long")
    middle = (F.col("_start") + F.col("_before")) * 2 + F.col("_size")
    shard = F.least(F.floor(middle.cast("decimal(38,0)") * shards / (2 * whole)), F.lit(shards - 1)).cast("int")
    cut = placed.join(F.broadcast(offsets), "_part").withColumn("shard", shard)  # one row per partition is sent
    runs = sorted(cut.groupBy("_part", "shard").agg(F.min("_row"), F.count(F.lit(1))).collect())
    filled, slots = [0] * shards, []
    for part, shard, first, count in runs:
        slots.append((part, shard, filled[shard] - first))
        filled[shard] += count
    places = spark.createDataFrame(slots, "_part long, shard int, _shift long")
    # One row per partition and cut.
    return cut.join(F.broadcast(places), ["_part", "shard"]).select(
        "row.*", F.col("_size").alias("size"), "shard", (F.col("_row") + F.col("_shift")).alias("slot"))
