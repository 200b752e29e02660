"""Bringing a store up to date with everything that arrived since the last run.

Posts, nutrition entries, meet sheets and deletion requests depend on each other
through time: an athlete deleted at noon is unknown to a post at one, and an
athlete posted at noon is known to a sheet at one.  Instead of replaying inputs
one by one, every athlete gets the span of time in which it exists, and all
inputs are checked against those spans at once.  At equal times posts come
first, then entries, sheet rows and deletions.

Ids in posts and deletion requests mean rows that the store held before its
first update, since nobody outside knows the ids issued later.  All changed
tables and logs are published in one manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.sheets import distinct_sheet_rows, with_outcome
from paceline.sources import deletions, posts, sheet_loads
from paceline.sources.store import Change, TableStore

FIRST_HELD = "first_held_ids"


def _first_held(store: TableStore) -> dict[str, int]:
    """The highest id of each deletable table before the store's first update."""
    if store.has(FIRST_HELD):
        return {r.table_name: r.highest_id for r in store.read(FIRST_HELD).collect()}  # three rows
    return {name: store.highest_id(name) for name in ("athletes", "match_results", "target_races")}


def resolve_at_time(sheet_rows: DataFrame, athletes: DataFrame) -> DataFrame:
    """Sheet rows with ``resolved_id``: the highest id of their name among athletes existing at ``submitted_at``.

    ``athletes`` has ``id``, ``name``, ``created_at`` (null: always there) and
    ``deleted_at`` (null: never), at most one of them set.  Changes of a name
    are summed up per day first, so only the rows of one name and day are
    ordered together, and a name that many share is never paired with its rows.
    """
    at = F.coalesce("created_at", "deleted_at")
    lasting = athletes.filter(at.isNull()).groupBy("name").agg(F.max("id").alias("lasting"))
    new, old = F.when(F.col("created_at").isNotNull(), F.col("id")), F.when(F.col("deleted_at").isNotNull(), F.col("id"))
    row = F.struct(*sheet_rows.columns)
    # At equal times a new athlete comes before the sheet, and a deletion after it.
    changes = athletes.filter(at.isNotNull()).select(
        "name", at.alias("at"), F.when(new.isNotNull(), 0).otherwise(2).alias("turn"), new.alias("new"), old.alias("old"),
        F.lit(None).cast(sheet_rows.schema).alias("row"))
    asked = sheet_rows.select(
        F.col("athlete_name").alias("name"), F.col("submitted_at").alias("at"), F.lit(1).alias("turn"),
        F.lit(None).cast("long").alias("new"), F.lit(None).cast("long").alias("old"), row.alias("row"))
    events = changes.unionByName(asked).withColumn("day", F.to_date("at"))

    days = Window.partitionBy("name").orderBy("day")
    around = changes.withColumn("day", F.to_date("at")).select("name", "day", "new", "old").unionByName(
        asked.select("name", F.to_date("at").alias("day"), "new", "old").distinct()
    ).groupBy("name", "day").agg(F.max("new").alias("new"), F.max("old").alias("old")).select(
        "name", "day",
        F.max("new").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("new_before"),
        F.max("old").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("old_after"),
    )
    within = Window.partitionBy("name", "day").orderBy("at", "turn")
    placed = events.withColumns({
        "new_today": F.max("new").over(within.rowsBetween(Window.unboundedPreceding, 0)),
        "old_today": F.max("old").over(within.rowsBetween(0, Window.unboundedFollowing)),
    }).filter("row IS NOT NULL")
    return (
        placed.select("name", "day", "new_today", "old_today", "row")
        .join(around, ["name", "day"], "left")
        .join(lasting, "name", "left")
        .select("row.*", F.greatest("lasting", "new_before", "new_today", "old_after", "old_today").alias("resolved_id"))
    )


def update_store(
    store: TableStore, submissions: DataFrame, nutrition_entries: DataFrame, sheet_rows: DataFrame, deletion_requests: DataFrame
) -> TableStore:
    """Apply all inputs that the store has not handled, as if one by one in the order they arrived.

    Inputs may be cut by time into several runs, and a run may be repeated: the
    store ends the same, apart from the choice of new ids.
    """
    spark, held = store.spark, _first_held(store)
    change = Change()

    def take(part: Change) -> Change:
        store.reserve(part.issued)
        change.add(part)
        return part

    def first(name: str) -> DataFrame:
        return store.read(name).filter(F.col("id") <= held[name])

    pending = deletions.pending_deletions(store, deletion_requests).checkpoint()
    outcomes = deletions.deletion_outcomes(pending, first("athletes"), first("match_results"), first("target_races")).checkpoint()
    gone = (
        outcomes.filter("outcome = 'deleted' AND kind = 'athletes'").join(pending, "request_id")
        .select(F.col("ref_id").alias("user_id"), F.col("requested_at").alias("deleted_at")).checkpoint()
    )
    stored = store.read("athletes").select("id", "name").join(gone.withColumnRenamed("user_id", "id"), "id", "left")

    known = stored.filter(F.col("id") <= held["athletes"]).select("id", "deleted_at")
    athletes = take(posts.athletes_change(store, submissions))
    take(posts.targets_change(store, submissions, known))
    take(posts.results_change(store, submissions, known))
    take(posts.practices_change(store, submissions))
    take(posts.unknown_kinds_change(store, submissions))
    take(posts.nutrition_change(store, nutrition_entries))

    posted = athletes.appends["athletes"].select("id", "name").join(
        athletes.appends[posts.REQUEST_LOG].select(F.col("new_id").alias("id"), F.col("received_at").alias("created_at")), "id")
    everyone = stored.select("id", "name", F.lit(None).cast("timestamp").alias("created_at"), "deleted_at").unionByName(
        posted.withColumn("deleted_at", F.lit(None).cast("timestamp")))
    rows = distinct_sheet_rows(sheet_loads.pending_sheet_rows(store, sheet_rows))
    take(sheet_loads.sheets_change(store, with_outcome(resolve_at_time(rows, everyone))))

    # Whatever was saved for an athlete was saved before its deletion, which detaches it.
    for name in ("match_results", "target_races"):
        change.appends[name] = deletions.detached(change.appends[name], gone)
    take(deletions.deletions_change(store, outcomes))
    if not store.has(FIRST_HELD):
        change.appends[FIRST_HELD] = spark.createDataFrame(sorted(held.items()), "table_name string, highest_id long")
    return store.publish(change)


def update_report(store: TableStore) -> DataFrame:
    """What became of every input: ``source``, ``input_id``, ``row_no`` (0 unless a sheet row) and ``outcome``."""
    def rows(source: str, log: str, input_id: str, outcome, row_no=F.lit(0)) -> DataFrame:
        return store.read(log).select(
            F.lit(source).alias("source"), F.col(input_id).alias("input_id"), row_no.cast("int").alias("row_no"), outcome.alias("outcome"))

    return (
        rows("post", posts.REQUEST_LOG, "request_id", F.when(F.col("accepted"), "saved").otherwise("rejected"))
        .unionByName(rows("nutrition", posts.NUTRITION_LOG, "entry_id", F.lit("saved")))
        .unionByName(rows("sheet", sheet_loads.SHEET_LOG, "sheet_id", F.col("outcome"), F.col("row_no")))
        .unionByName(rows("deletion", deletions.DELETION_LOG, "request_id", F.col("outcome")))
    )
