"""Deletion requests for athletes, results and goal races.

Requests are ordered by (requested_at, request_id).  The first request naming
a row that exists is 'deleted'; a repeat, or a row that never existed, is
'not_found'; a request naming no row or several is 'invalid'.  Deleting an
athlete detaches its results and goal races (their user_id becomes NULL) and
leaves diary sessions alone.  The changed parts of the three tables are
rewritten and published in one manifest, so readers see all three new
versions or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.sources.store import ID_RANGE, Change, TableStore, id_range, without_seen

DELETION_LOG = "deletion_log"

_TARGETS = {"user_id": "athletes", "result_id": "match_results", "target_race_id": "target_races"}


def deletion_outcomes(requests: DataFrame, athletes: DataFrame, results: DataFrame, targets: DataFrame) -> DataFrame:
    """request_id, kind (the table), ref_id and outcome for each request."""
    named = [F.col(c).isNotNull().cast("int") for c in _TARGETS]
    kind = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(t)) for c, t in _TARGETS.items()])
    ref = F.coalesce(*[F.col(c) for c in _TARGETS])
    reqs = requests.select(
        "request_id", "requested_at", (named[0] + named[1] + named[2] == 1).alias("single"),
        kind.alias("kind"), ref.alias("ref_id"),
    )
    single = reqs.filter("single")
    named_keys = single.select("kind", "ref_id").distinct()
    # Semi joins keep the request side small, so Spark can broadcast it against the id scans.
    existing = (
        athletes.select(F.lit("athletes").alias("kind"), F.col("id").alias("ref_id"))
        .unionByName(results.select(F.lit("match_results").alias("kind"), F.col("id").alias("ref_id")))
        .unionByName(targets.select(F.lit("target_races").alias("kind"), F.col("id").alias("ref_id")))
        .join(named_keys, ["kind", "ref_id"], "left_semi")
        .withColumn("exists", F.lit(True))
    )
    first = single.groupBy("kind", "ref_id").agg(
        F.min(F.struct("requested_at", "request_id"))["request_id"].alias("first_request")
    )
    decided = (
        single.join(first, ["kind", "ref_id"])
        .join(existing, ["kind", "ref_id"], "left")
        .select(
            "request_id", "kind", "ref_id",
            F.when(F.col("exists") & (F.col("request_id") == F.col("first_request")), F.lit("deleted"))
            .otherwise(F.lit("not_found")).alias("outcome"),
        )
    )
    invalid = reqs.filter(~F.col("single")).select(
        "request_id", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("long").alias("ref_id"),
        F.lit("invalid").alias("outcome"),
    )
    return decided.unionByName(invalid)


def pending_deletions(store: TableStore, requests: DataFrame) -> DataFrame:
    """Deletion requests that the store has not handled yet; copies of a request count once."""
    requests = requests.dropDuplicates(["request_id"])
    return without_seen(requests, store.read(DELETION_LOG), ["request_id"]) if store.has(DELETION_LOG) else requests


def detached(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """Rows of the athletes in ``gone`` (``user_id``) stay, with user_id set to NULL."""
    return (
        rows.join(gone.select("user_id").withColumn("__gone", F.lit(True)), "user_id", "left")
        .withColumn("user_id", F.when(F.col("__gone").isNull(), F.col("user_id")))
        .select(*rows.columns)
    )


def apply_deletions(store: TableStore, requests: DataFrame) -> TableStore:
    """Apply pending deletion requests and publish the three tables with the log."""
    athletes, results, targets = store.read("athletes"), store.read("match_results"), store.read("target_races")
    outcomes = deletion_outcomes(pending_deletions(store, requests), athletes, results, targets).checkpoint()
    return store.publish(deletions_change(store, outcomes))


def deletions_change(store: TableStore, outcomes: DataFrame) -> Change:
    """Remove what ``outcomes`` (materialized) calls deleted.

    Only the stored directories that hold a deleted row, or a row of a deleted
    athlete, are read and rewritten, by range of ids; the others are kept.
    """
    # Pin the highest ids before rows disappear, so deleted ids are never issued again.
    pinned = {name: store.highest_id(name) for name in ("athletes", "match_results", "target_races")}
    deleted = outcomes.filter(F.col("outcome") == "deleted")

    def ids(kind: str, name: str) -> DataFrame:
        return deleted.filter(F.col("kind") == kind).select(F.col("ref_id").alias(name))

    def rewrite(table: str, own_kind: str, detach: bool):
        def chosen(rows: DataFrame) -> DataFrame:
            hit = rows.join(ids(own_kind, "id"), "id", "left_semi")
            return hit.unionByName(rows.join(ids("athletes", "user_id"), "user_id", "left_semi")) if detach else hit

        directories = store.directories_holding(table, chosen)
        if not directories:
            return None
        kept = store.read(table, directories).join(ids(own_kind, "id"), "id", "left_anti")
        if detach:
            kept = detached(kept, ids("athletes", "user_id"))
        return directories, kept.withColumn(ID_RANGE, id_range()).hint("rebalance", ID_RANGE)

    swaps = {}
    for table, kind, detach in (
        ("athletes", "athletes", False), ("match_results", "match_results", True), ("target_races", "target_races", True),
    ):
        change = rewrite(table, kind, detach)
        if change is not None:
            swaps[table] = change
    return Change(
        swaps=swaps,
        appends={DELETION_LOG: outcomes.select("request_id", "kind", "ref_id", "outcome")},
        issued=pinned,
    )


def deletion_report(store: TableStore) -> DataFrame:
    return store.read(DELETION_LOG).select("request_id", "outcome")
