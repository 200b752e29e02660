"""Keeping a stored per-athlete, per-day training-load table current.

A merge recomputes only the (athlete, day) keys that new diary entries touch,
from every session and menu of those days, and keeps all other stored rows as
they are.  Recomputing a day from its full contents (instead of adding deltas)
makes a repeated merge a no-op, and a menu that arrives before its session is
counted as soon as the session arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.training import DAILY_LOAD_COLUMNS, daily_training_load
from paceline.sources.store import TableStore

DAILY_TABLE = "daily_training_load"
MONTH = "month"


def month_key(day) -> F.Column:
    """First day of the day's month, as yyyy-MM-dd text: the daily table's partition value."""
    return F.date_format(F.trunc(F.col(day) if isinstance(day, str) else day, "month"), "yyyy-MM-dd")


def in_months(day: str, months: list[str]) -> F.Column:
    """Whether a day lies in one of the months, given by their first days; consecutive months form one range."""
    ranges: list[list[dt.date]] = []
    for first in sorted(dt.date.fromisoformat(m) for m in months if m is not None):
        after = (first + dt.timedelta(days=31)).replace(day=1)
        if ranges and ranges[-1][1] == first:
            ranges[-1][1] = after
        else:
            ranges.append([first, after])
    wanted = F.lit(False)
    for first, after in ranges:
        wanted = wanted | ((F.col(day) >= F.lit(first)) & (F.col(day) < F.lit(after)))
    return wanted | F.col(day).isNull() if None in months else wanted


DAILY_LOAD = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("sprint_load", T.DoubleType()),
    T.StructField("weight_load", T.DoubleType()),
    T.StructField("sleep_hours", T.DoubleType()),
    T.StructField("waking_hr", T.IntegerType()),
    T.StructField("protein", T.DoubleType()),
    T.StructField("fat", T.DoubleType()),
    T.StructField("carbo", T.DoubleType()),
    T.StructField("creatine_g", T.DoubleType()),
])


def touched_days(new_sessions: DataFrame, new_menus: DataFrame | None = None, sessions: DataFrame | None = None) -> DataFrame:
    """Distinct (user_id, date) of new sessions, plus the days of sessions that new menus belong to.

    Menus that carry their session's ``user_id`` and ``date`` need no look at the sessions.
    """
    days = new_sessions.select("user_id", "date")
    if new_menus is not None and "date" in new_menus.columns:
        days = days.unionByName(new_menus.select("user_id", "date"))
    elif new_menus is not None and sessions is not None:
        owners = sessions.select(F.col("id").alias("session_id"), "user_id", "date")
        days = days.unionByName(new_menus.select("session_id").join(owners, "session_id").select("user_id", "date"))
    return days.distinct()


def merge_daily_load(stored: DataFrame, sessions: DataFrame, menus: DataFrame, touched: DataFrame) -> DataFrame:
    """The stored daily table with every touched day recomputed from all its sessions and menus."""
    day_sessions = sessions.join(touched, ["user_id", "date"], "left_semi")
    day_menus = menus.join(day_sessions.select(F.col("id").alias("session_id")), "session_id", "left_semi")
    recomputed = daily_training_load(day_sessions, day_menus)
    kept = stored.join(touched, ["user_id", "date"], "left_anti")
    return kept.select(*DAILY_LOAD_COLUMNS).unionByName(recomputed.select(*DAILY_LOAD_COLUMNS))


def upsert_daily_load(
    store: TableStore,
    sessions: DataFrame,
    menus: DataFrame,
    new_sessions: DataFrame,
    new_menus: DataFrame | None = None,
    appends: dict[str, DataFrame] | None = None,
    replaces: dict[str, DataFrame] | None = None,
) -> TableStore:
    """Merge new diary entries into the store's daily table and publish the new version.

    ``sessions`` and ``menus`` hold every entry, new ones included.  The daily
    table is stored partitioned by month; only the months that hold a touched
    day are read and rewritten.  Menus may carry their session's ``user_id`` and
    ``date``; then only those of the touched months are read.  Optional
    ``appends`` and ``replaces`` are published in the same manifest as the
    merged months.
    """
    touched = touched_days(new_sessions, new_menus, sessions).checkpoint()
    # One value per touched calendar month: a short list.
    months = [r[0] for r in touched.select(month_key("date")).distinct().collect()]
    if store.has(DAILY_TABLE):
        stored = store.read(DAILY_TABLE, store.partition_paths(DAILY_TABLE, MONTH, months))
    else:
        stored = sessions.sparkSession.createDataFrame([], DAILY_LOAD)
    # Literal day ranges reach the scan of the sessions, so other months are not read.
    if "date" in menus.columns:
        menus = menus.filter(in_months("date", months)).drop("user_id", "date")
    merged = merge_daily_load(stored, sessions.filter(in_months("date", months)), menus, touched)
    merged = merged.withColumn(MONTH, month_key("date")).hint("rebalance", MONTH)
    return store.commit(appends=appends, replaces=replaces, partitions={DAILY_TABLE: (merged, MONTH)})


def store_daily_load(store: TableStore, daily: DataFrame) -> TableStore:
    """Publish a complete daily table (for example one computed from scratch), partitioned by month."""
    return store.commit(partitions={DAILY_TABLE: (daily.withColumn(MONTH, month_key("date")), MONTH)})
