"""The store update against a plain replay of all inputs, one by one in the order they arrived.

Deletions, shared names and posting times are made up for the test.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paceline.functions.vocab import MARK_RECORDED
from paceline.sources import updates
from paceline.sources.ingest import ATHLETE_FIELDS, RESULT_FIELDS, SESSION_FIELDS, TARGET_FIELDS, parse_bodies
from paceline.sources.store import TableStore
from paceline.sources.tables import TableSet

TIMES = {"posts": "received_at", "entries": "entered_at", "sheets": "submitted_at", "deletions": "requested_at"}


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def inputs(spark, root):
    t = TableSet(spark, root)
    sheets = t.meet_sheet_rows.cache()
    # Athletes named like those on sheets are posted while the sheets arrive, some at the very same time.
    names = sheets.filter("row_no % 3 = 0 AND athlete_name <> ''").select(
        (F.lit(10**9) + F.xxhash64("sheet_id", "row_no") % 10**8).alias("request_id"), F.col("submitted_at").alias("received_at"),
        F.lit("athlete").alias("kind"), F.lit(None).cast("long").alias("user_id"),
        F.to_json(F.struct(F.col("athlete_name").alias("name"))).alias("body"))
    strange = t.submissions.limit(2).withColumn("kind", F.lit("comment")).withColumn("request_id", F.col("request_id") + 2 * 10**9)
    # Many athletes are deleted, each at the time of some post or sheet; some requests come twice or name a row posted later.
    moments = [r[0] for r in sheets.select("submitted_at").union(t.submissions.select("received_at")).distinct().orderBy("submitted_at").collect()]
    users = sorted({r.user_id for r in t.submissions.collect() if r.user_id} | {r.id for r in t.athletes.filter("id % 3 = 0").collect()})
    high = t.athletes.agg(F.max("id")).first()[0]
    asked = [(i, moments[i * 37 % len(moments)], u, None, None) for i, u in enumerate([*users[::2], *users[:6], high + 1, high + 2])]
    asked += [(10_000 + r.id, moments[r.id % len(moments)], None, r.id, None) for r in t.match_results.limit(20).collect()]
    asked += [(20_000, moments[0], users[0], 1, None)]
    return {
        "posts": t.submissions.unionByName(names).unionByName(strange), "entries": t.nutrition_entries, "sheets": sheets,
        "deletions": spark.createDataFrame(asked, t.deletion_requests.schema),
    }


def run(store, inputs):
    return updates.update_store(store, inputs["posts"], inputs["entries"], inputs["sheets"], inputs["deletions"])


def content(store):
    """The five tables without the ids that updates issue."""
    kept = {name: store.read(name) for name in ("athletes", "target_races", "match_results", "practice_sessions", "practice_menus")}
    return {name: Counter(map(str, df.drop("id", "session_id").collect())) for name, df in kept.items()}


def replay(spark, root, inputs):
    """Outcomes, and the athletes of all results, by handling one input after the other."""
    t = TableSet(spark, root)
    fields = {"athlete": ATHLETE_FIELDS, "target": TARGET_FIELDS, "result": RESULT_FIELDS, "practice": SESSION_FIELDS}
    valid = {}
    for kind, wanted in fields.items():
        parsed = parse_bodies(inputs["posts"].filter(F.col("kind") == kind).dropDuplicates(["request_id"]), wanted, kind == "practice")
        valid |= {r.request_id: r for r in parsed.filter("reason IS NULL").collect()}
    events = {}
    for turn, (name, at) in enumerate(TIMES.items()):
        for r in inputs[name].collect():
            events[turn, r[0], r.row_no if name == "sheets" else 0] = (r[at], turn, r)
    athletes = {r.id: r.name for r in t.athletes.collect()}
    results = {r.id: r.user_id for r in t.match_results.collect()}
    first, first_results, new = set(athletes), set(results), 10**12
    out = {}
    for key, (_, turn, r) in sorted(events.items(), key=lambda e: (e[1][0], e[1][1], e[0])):
        new += 1
        if turn == 0:
            ok = r.request_id in valid
            if r.kind in ("target", "result"):
                ok = ok and r.user_id in athletes and r.user_id in first
            ok = ok and not (r.kind == "practice" and r.user_id is None)
            if ok and r.kind == "athlete":
                athletes[new] = valid[r.request_id].f_name
            if ok and r.kind == "result":
                results[new] = r.user_id
            out["post", r.request_id, 0] = "saved" if ok else "rejected"
        elif turn == 1:
            out["nutrition", r.entry_id, 0] = "saved"
        elif turn == 2:
            found = max((i for i, n in athletes.items() if n == r.athlete_name), default=None)
            outcome = "skipped" if r.status == MARK_RECORDED and not (r.mark or 0) > 0 else "saved" if found else "failed"
            if outcome == "saved":
                results[new] = found
            out["sheet", r.sheet_id, r.row_no] = outcome
        else:
            named = [x for x in (r.user_id, r.result_id, r.target_race_id) if x is not None]
            outcome = "invalid" if len(named) != 1 else "not_found"
            if outcome != "invalid" and r.user_id in athletes and r.user_id in first:
                del athletes[r.user_id]
                results = {i: None if u == r.user_id else u for i, u in results.items()}
                outcome = "deleted"
            elif outcome != "invalid" and r.result_id in results and r.result_id in first_results:
                del results[r.result_id]
                outcome = "deleted"
            out["deletion", r.request_id, 0] = outcome
    owner = Counter((u if u in first else "new") if u is not None else None for u in results.values())
    return out, owner, Counter(athletes.values())


def test_update_equals_a_replay_in_order_of_arrival(spark, root, inputs, tmp_path):
    whole = run(TableStore.open(spark, str(tmp_path / "whole"), seed_from=root), inputs)
    expected, owner, names = replay(spark, root, inputs)
    rows = updates.update_report(whole).collect()
    got = {(r.source, r.input_id, r.row_no): r.outcome for r in rows}
    assert len(rows) == len(got)
    assert {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v} == {} and len(got) == len(expected)
    assert {o for (s, *_), o in got.items() if s == "deletion"} == {"deleted", "not_found", "invalid"}
    high = TableSet(spark, root).athletes.agg(F.max("id")).first()[0]
    held = Counter((r.user_id if r.user_id <= high else "new") if r.user_id is not None else None
                   for r in whole.read("match_results").collect())
    assert held == owner
    assert Counter(r.name for r in whole.read("athletes").collect()) == names

    again = run(whole, inputs)
    assert content(again) == content(whole)

    times = sorted(r[0] for r in inputs["sheets"].select("submitted_at").collect())
    cut = times[len(times) // 2]
    parts = TableStore.open(spark, str(tmp_path / "parts"), seed_from=root)
    for early in (True, False):
        parts = run(parts, {n: df.filter((F.col(TIMES[n]) <= F.lit(cut)) == early) for n, df in inputs.items()})
    assert content(parts) == content(whole)
