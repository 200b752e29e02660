"""Ingest jobs for posted bodies: validate, give new ids, append, quarantine.

Every job works on a TableStore.  A request already present in the store's
request log is never handled again, and the appended rows, the quarantine and
the log are published in one manifest, so a job stopped part-way and run
again handles every request exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.positions import number_rows
from paceline.operators.quality import admit_targets, drop_blank_menus
from paceline.schemas import PRACTICE_SESSIONS
from paceline.sources.ingest import (
    ATHLETE_FIELDS,
    MENU_FIELDS,
    RESULT_FIELDS,
    SESSION_FIELDS,
    TARGET_FIELDS,
    distinct_requests,
    parse_bodies,
)
from paceline.sources.store import Change, TableStore, without_seen

REQUEST_LOG = "request_log"
QUARANTINE = "quarantine"


# New ids follow arrival order.
_ARRIVAL_ORDER = ["received_at", "request_id"]


def pending_requests(store: TableStore, submissions: DataFrame, kind: str) -> DataFrame:
    """Distinct requests of one kind that the store's log has not seen yet."""
    requests = distinct_requests(submissions, kind)
    if store.has(REQUEST_LOG):
        requests = without_seen(requests, store.read(REQUEST_LOG), ["request_id"])
    return requests


def _athlete_check(parsed: DataFrame, athlete_ids: DataFrame) -> DataFrame:
    """Reject requests whose user_id names no athlete (after any body error).

    With a column ``deleted_at``, an athlete is known to requests up to that time.
    """
    asked = parsed.select("user_id").distinct()
    until = F.col("deleted_at") if "deleted_at" in athlete_ids.columns else F.lit(None).cast("timestamp")
    known = (
        athlete_ids.select(F.col("id").alias("user_id"), until.alias("__until"))
        .join(asked, "user_id", "left_semi")
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    unknown = F.col("__known").isNull() | F.coalesce(F.col("received_at") > F.col("__until"), F.lit(False))
    return (
        parsed.join(known, "user_id", "left")
        .withColumn("reason", F.coalesce("reason", F.when(unknown, F.lit("unknown athlete"))))
        .drop("__known", "__until")
    )


def _number(parsed: DataFrame, table: str, store: TableStore) -> tuple[DataFrame, int]:
    """Give accepted requests new ids in arrival order; returns the materialized batch and the top id."""
    start = store.next_id(table)
    # Parse once: the range partitioner samples its input, which would otherwise re-run the parse.
    parsed = parsed.checkpoint()
    batch, issued = number_rows(parsed, _ARRIVAL_ORDER, "new_id", start, numbered=F.col("reason").isNull())
    return batch, start + issued - 1


def _log(batch: DataFrame, kind: str, menu_count=None) -> DataFrame:
    return batch.select(
        "request_id",
        F.lit(kind).alias("kind"),
        "received_at",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        "new_id",
        (menu_count if menu_count is not None else F.lit(None)).cast("int").alias("menu_count"),
    )


def _quarantine(batch: DataFrame, kind: str) -> DataFrame:
    return batch.filter(F.col("reason").isNotNull()).select(
        "request_id", F.lit(kind).alias("kind"), "received_at", "user_id", "body", "reason"
    )


def _rows(batch: DataFrame, table_schema_cols: list[str], mapping: dict[str, F.Column]) -> DataFrame:
    return batch.filter(F.col("reason").isNull()).select(*[mapping[c].alias(c) for c in table_schema_cols])


def athletes_change(store: TableStore, submissions: DataFrame) -> Change:
    """Append valid athlete bodies to athletes; names are kept exactly as posted."""
    parsed = parse_bodies(pending_requests(store, submissions, "athlete"), ATHLETE_FIELDS)
    batch, high = _number(parsed, "athletes", store)
    rows = _rows(batch, ["id", "name", "block", "enrollment_year", "is_active"], {
        "id": F.col("new_id"), "name": F.col("f_name"), "block": F.col("f_block"),
        "enrollment_year": F.col("f_enrollment_year"), "is_active": F.col("f_is_active"),
    })
    return Change(
        appends={"athletes": rows, REQUEST_LOG: _log(batch, "athlete"), QUARANTINE: _quarantine(batch, "athlete")},
        issued={"athletes": high},
    )


def ingest_athletes(store: TableStore, submissions: DataFrame) -> TableStore:
    """Append valid athlete bodies to athletes and publish them."""
    return store.publish(athletes_change(store, submissions))


def targets_change(store: TableStore, submissions: DataFrame, athlete_ids: DataFrame | None = None) -> Change:
    """Append valid goal-race bodies of existing athletes to target_races."""
    athletes = athlete_ids if athlete_ids is not None else store.read("athletes")
    parsed = _athlete_check(parse_bodies(pending_requests(store, submissions, "target"), TARGET_FIELDS), athletes)
    batch, high = _number(parsed, "target_races", store)
    rows = _rows(batch, ["id", "user_id", "race_name", "race_date", "target_time"], {
        "id": F.col("new_id"), "user_id": F.col("user_id"), "race_name": F.col("f_race_name"),
        "race_date": F.col("f_race_date"), "target_time": F.col("f_target_time"),
    })
    return Change(
        appends={"target_races": rows, REQUEST_LOG: _log(batch, "target"), QUARANTINE: _quarantine(batch, "target")},
        issued={"target_races": high},
    )


def ingest_targets(store: TableStore, submissions: DataFrame, athlete_ids: DataFrame | None = None) -> TableStore:
    """Append valid goal-race bodies of existing athletes to target_races and publish them."""
    return store.publish(targets_change(store, submissions, athlete_ids))


def results_change(store: TableStore, submissions: DataFrame, athlete_ids: DataFrame | None = None) -> Change:
    """Append valid result bodies of existing athletes to match_results, without deduplication."""
    athletes = athlete_ids if athlete_ids is not None else store.read("athletes")
    parsed = _athlete_check(parse_bodies(pending_requests(store, submissions, "result"), RESULT_FIELDS), athletes)
    batch, high = _number(parsed, "match_results", store)
    cols = [f.name for f in RESULT_FIELDS]
    rows = _rows(batch, ["id", "user_id", *cols], {
        "id": F.col("new_id"), "user_id": F.col("user_id"), **{c: F.col(f"f_{c}") for c in cols},
    })
    return Change(
        appends={"match_results": rows, REQUEST_LOG: _log(batch, "result"), QUARANTINE: _quarantine(batch, "result")},
        issued={"match_results": high},
    )


def ingest_results(store: TableStore, submissions: DataFrame, athlete_ids: DataFrame | None = None) -> TableStore:
    """Append valid result bodies of existing athletes to match_results and publish them."""
    return store.publish(results_change(store, submissions, athlete_ids))


def practices_change(store: TableStore, submissions: DataFrame) -> Change:
    """Split valid diary documents into one session and its menus, both with new ids.

    The session is numbered first; its menus are exploded with their position
    and numbered in (session id, position) order.  Sessions, menus, the log
    and the quarantine are published together.
    """
    requests = pending_requests(store, submissions, "practice")
    parsed = parse_bodies(requests, SESSION_FIELDS, with_menus=True).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("user_id").isNull(), F.lit("missing user_id")))
    )
    batch, high = _number(parsed, "practice_sessions", store)
    session_cols = [f.name for f in SESSION_FIELDS]
    sessions = _rows(batch, ["id", "user_id", *session_cols], {
        "id": F.col("new_id"), "user_id": F.col("user_id"), **{c: F.col(f"f_{c}") for c in session_cols},
    })
    exploded = batch.filter(F.col("reason").isNull()).select(
        F.col("new_id").alias("session_id"), F.posexplode("menus").alias("pos", "m")
    )
    menu_start = store.next_id("practice_menus")
    menus, menu_issued = number_rows(exploded, ["session_id", "pos"], "id", menu_start)
    menu_rows = menus.select(
        "id", "session_id",
        *[F.col(f"m.{f.name}").alias(f.name) for f in MENU_FIELDS],
    ).select("id", "session_id", "category", "menu_name", "purpose", "rpe", "distance", "weight", "reps",
             "sets", "time_seconds", "times_detail")
    menu_count = F.when(F.col("reason").isNull(), F.size("menus")).otherwise(F.lit(0))
    return Change(
        appends={
            "practice_sessions": sessions,
            "practice_menus": menu_rows,
            REQUEST_LOG: _log(batch, "practice", menu_count),
            QUARANTINE: _quarantine(batch, "practice"),
        },
        issued={"practice_sessions": high, "practice_menus": menu_start + menu_issued - 1},
    )


def ingest_practices(store: TableStore, submissions: DataFrame) -> TableStore:
    """Append the sessions and menus of valid diary documents and publish them together."""
    return store.publish(practices_change(store, submissions))


def unknown_kinds_change(store: TableStore, submissions: DataFrame) -> Change:
    """Quarantine requests whose kind is none of the four, or null."""
    known = F.coalesce(F.col("kind").isin("athlete", "target", "result", "practice"), F.lit(False))
    requests = submissions.filter(~known).dropDuplicates(["request_id"])
    if store.has(REQUEST_LOG):
        requests = without_seen(requests, store.read(REQUEST_LOG), ["request_id"])
    kind, reason = F.col("kind"), F.lit("unknown kind").alias("reason")
    return Change(appends={
        REQUEST_LOG: requests.select(
            "request_id", kind, "received_at", F.lit(False).alias("accepted"), reason,
            F.lit(None).cast("long").alias("new_id"), F.lit(None).cast("int").alias("menu_count")),
        QUARANTINE: requests.select("request_id", kind, "received_at", "user_id", "body", reason),
    })


def request_report(store: TableStore, kind: str | None = None) -> DataFrame:
    """The handled requests from the store's log, optionally of one kind."""
    log = store.read(REQUEST_LOG)
    return log if kind is None else log.filter(F.col("kind") == F.lit(kind))


NUTRITION_COLUMNS = ["calorie", "protein", "fat", "carbo", "creatine_g"]
NUTRITION_LOG = "nutrition_log"


def nutrition_change(store: TableStore, entries: DataFrame) -> Change:
    """Save nutrition entries as practice sessions without menus, dated on the UTC day of entry.

    Values not above 0 mean "not entered" and are stored as NULL.  Each entry_id
    adds one session with a new id; entries in the store's log are skipped, so a
    run after a stop adds none twice.
    """
    pending = entries.dropDuplicates(["entry_id"])
    if store.has(NUTRITION_LOG):
        pending = without_seen(pending, store.read(NUTRITION_LOG), ["entry_id"])
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.unix_seconds("entered_at") / 86400).cast("int"))
    cleaned = pending.select(
        "entry_id", "entered_at", "user_id", day.alias("date"), *[F.when(F.col(c) > 0, F.col(c)).alias(c) for c in NUTRITION_COLUMNS])
    start = store.next_id("practice_sessions")
    numbered, issued = number_rows(cleaned, ["entered_at", "entry_id"], "id", start)
    sessions = numbered.select(*[
        (F.col(f.name) if f.name in numbered.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in PRACTICE_SESSIONS.fields
    ])
    log = numbered.select("entry_id", F.col("id").alias("session_id"), "user_id", "date", *NUTRITION_COLUMNS)
    return Change(appends={"practice_sessions": sessions, NUTRITION_LOG: log}, issued={"practice_sessions": start + issued - 1})


def append_nutrition(store: TableStore, entries: DataFrame) -> TableStore:
    """Save nutrition entries as practice sessions without menus and publish them."""
    return store.publish(nutrition_change(store, entries))


def admitted_targets(submissions: DataFrame) -> DataFrame:
    """Posted goal races with a valid body that the entry form's rule admits: they need a name."""
    parsed = parse_bodies(distinct_requests(submissions, "target"), TARGET_FIELDS).filter("reason IS NULL")
    return admit_targets(parsed.select(
        "request_id", "user_id", F.col("f_race_name").alias("race_name"), F.col("f_race_date").alias("race_date"),
        F.col("f_target_time").alias("target_time")))


def cleaned_diaries(submissions: DataFrame) -> DataFrame:
    """Valid posted diaries without their blank menus, and how many were dropped."""
    parsed = parse_bodies(distinct_requests(submissions, "practice"), SESSION_FIELDS, with_menus=True)
    valid = parsed.filter("reason IS NULL AND user_id IS NOT NULL").select("request_id", "menus", F.size("menus").alias("posted"))
    return drop_blank_menus(valid).select("request_id", "menus", (F.col("posted") - F.size("menus")).alias("dropped"))
