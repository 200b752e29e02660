"""Distributed numbering: positions in a total order and ranks within groups.

A global ``row_number()`` runs in a single task.  Here a total order is numbered
by range-partitioning on a unique key, counting each partition, and adding each
partition's offset; only the per-partition counts (one row per partition) are
combined in one place.  Ranking inside groups splits each group by a coarse
ordering bucket first, so one very large group is never sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.session import checkpoint_base

ID_RUN_BITS = 16
_PID = "__pid"
_LOCAL = "__local"


def _partition_count(df: DataFrame) -> int:
    """As many ranges as the input has partitions, which follow its size."""
    return max(1, df.rdd.getNumPartitions())


def with_positions(df: DataFrame, order_cols: list[str], position_col: str, start: int = 1) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ascending ``order_cols`` order.

    ``order_cols`` must be a unique key of ``df``.  The numbering is
    materialized (see ``number_rows``), so every later use of the result sees
    the same numbers.
    """
    checkpoint_base(df.sparkSession)
    numbered, _ = number_rows(df, order_cols, position_col, start)
    return numbered


def rank_in_groups(
    df: DataFrame,
    group_cols: list[str],
    bucket_key: Column,
    id_col: str,
    position_col: str,
) -> DataFrame:
    """1-based place of each row in its group, ordered by ``bucket_key`` then the unique id in ``id_col``.

    ``bucket_key`` is a non-NULL ascending sort key over a coarse value (for
    example a day number).  Buckets are cut further into runs of 2^16 ids.  Rows
    are counted per (group, bucket, run) first, so the group-wide running total
    runs over one row per run, and at most 2^16 rows are sorted together.  This
    keeps a very large group, such as a shared team account, from being sorted by
    a single task, even if most of its rows fall on one day.
    """
    keyed = df.withColumn(_BUCKET, bucket_key).withColumn(_RUN, F.shiftright(id_col, ID_RUN_BITS))
    keys = [*group_cols, _BUCKET, _RUN]
    before = Window.partitionBy(*group_cols).orderBy(_BUCKET, _RUN).rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        keyed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    )
    within = Window.partitionBy(*keys).orderBy(id_col)
    return (
        keyed.withColumn("__within", F.row_number().over(within))
        .join(counts, keys)
        .withColumn(position_col, (F.col("__before") + F.col("__within")).cast("int"))
        .drop(_BUCKET, _RUN, "__before", "__within")
    )


_BUCKET = "__bucket"
_RUN = "__run"


def number_rows(df: DataFrame, order_cols: list[str], id_col: str, start: int, numbered=None) -> tuple[DataFrame, int]:
    """Materialize ``df`` with consecutive ids ``start, start+1, ...`` in ``order_cols`` order.

    Used to issue surrogate keys.  The rows are range-partitioned, sorted and
    written once through ``checkpoint()`` (which also cuts the lineage, so a
    lost executor cannot renumber them); the per-partition counts -- one
    small row per partition -- then give each partition its offset.
    ``numbered`` (a boolean Column) limits numbering to some rows, which must
    sort first: other rows get a NULL id.  Returns the frame and the number of
    ids issued.  Range partitioning samples its input first, so an expensive
    ``df`` is best materialized before it is numbered.
    """
    flag = numbered if numbered is not None else F.lit(True)
    keyed = df.withColumn("__numbered", flag)
    order = [F.col("__numbered").desc(), *[F.col(c) for c in order_cols]]
    ranged = (
        keyed.repartitionByRange(_partition_count(df), *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint()
    )
    counts = dict(ranged.filter("__numbered").groupBy(_PID).count().collect())
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col(_PID) + 1) if offsets else F.lit(0)
    out = ranged.withColumn(id_col, F.when(F.col("__numbered"), (F.lit(start) + offset + F.col(_LOCAL)).cast("long")))
    return out.drop(_PID, _LOCAL, "__numbered"), total
