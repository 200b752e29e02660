"""Jobs that write: ingest, sheets, deletions, exports, table creation, report folder, merges, streams."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from paceline.operators.sheets import LOAD_MEET_SHEETS_SQL
from paceline.operators.training import DAILY_TRAINING_LOAD_SQL, daily_training_load
from paceline.plans import jobs
from paceline.plans.daily_load import DAILY_TABLE, store_daily_load, upsert_daily_load
from paceline.schemas import DELETION_REQUESTS, STORED_TABLES
from paceline.sources import deletions, posts, sheet_loads
from paceline.sources import store as store_module
from paceline.sources.deletions import apply_deletions
from paceline.sources.store import TableStore
from paceline.sources.tables import TableSet
from paceline.streaming.jobs import start_daily_load_stream, start_meet_sheet_stream, start_submissions_stream
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _store(spark, scratch, root):
    return TableStore.open(spark, os.path.join(scratch, "store"), seed_from=root)


def test_ingest_is_exactly_once(spark, scratch_dir, small):
    t = TableSet(spark, small)
    store = _store(spark, scratch_dir, small)
    before = store.read("athletes").count()
    high = store.read("athletes").agg(F.max("id")).first()[0]
    store = posts.ingest_athletes(store, t.submissions)
    report = posts.request_report(store, "athlete").collect()
    distinct = t.submissions.filter("kind = 'athlete'").select("request_id").distinct().count()
    assert len(report) == distinct
    accepted = [r for r in report if r.accepted]
    ids = [r.new_id for r in accepted]
    assert len(set(ids)) == len(ids) and min(ids) > high
    assert all(r.new_id is None and r.reason for r in report if not r.accepted)
    assert store.read("athletes").count() == before + len(accepted)
    # Running again handles nothing twice.
    again = posts.ingest_athletes(store, t.submissions)
    assert again.read("athletes").count() == before + len(accepted)
    assert posts.request_report(again, "athlete").count() == distinct


def test_ingest_practice_splits_sessions_and_menus(spark, scratch_dir, small):
    t = TableSet(spark, small)
    store = posts.ingest_practices(_store(spark, scratch_dir, small), t.submissions)
    report = posts.request_report(store, "practice").filter("accepted")
    new_sessions = store.read("practice_sessions").join(report.select(F.col("new_id").alias("id")), "id", "left_semi")
    assert new_sessions.count() == report.count()
    new_menus = store.read("practice_menus").join(report.select(F.col("new_id").alias("session_id")), "session_id",
                                                   "left_semi")
    assert new_menus.count() == report.agg(F.sum("menu_count")).first()[0]
    old_max = t.practice_menus.agg(F.max("id")).first()[0]
    assert new_menus.agg(F.min("id")).first()[0] > old_max
    assert new_menus.select("id").distinct().count() == new_menus.count()


def test_targets_and_results_need_an_athlete(spark, scratch_dir, small):
    t = TableSet(spark, small)
    store = _store(spark, scratch_dir, small)
    store = posts.ingest_results(posts.ingest_targets(store, t.submissions), t.submissions)
    known = {r.id for r in t.athletes.select("id").collect()}
    kinds = t.submissions.filter("kind in ('target', 'result')").dropDuplicates(["request_id"])
    by_id = {r.request_id: r.user_id for r in kinds.collect()}
    for r in posts.request_report(store).collect():
        if r.accepted:
            assert by_id[r.request_id] in known
    unknown = [rid for rid, uid in by_id.items() if uid not in known]
    report = {r.request_id: r for r in posts.request_report(store).collect()}
    assert all(not report[rid].accepted for rid in unknown)


def test_meet_sheets_load_once(spark, scratch_dir, small):
    t = TableSet(spark, small)
    store = sheet_loads.load_sheets(_store(spark, scratch_dir, small), t.meet_sheet_rows)
    assert_same_rows(sheet_loads.sheet_report(store), LOAD_MEET_SHEETS_SQL, small)
    saved = sheet_loads.sheet_report(store).filter("outcome = 'saved'").count()
    grown = store.read("match_results").count() - t.match_results.count()
    assert grown == saved
    again = sheet_loads.load_sheets(store, t.meet_sheet_rows)
    assert again.read("match_results").count() - t.match_results.count() == saved


def test_deletions_follow_request_order(spark, scratch_dir, small):
    t = TableSet(spark, small)
    store = deletions.apply_deletions(_store(spark, scratch_dir, small), t.deletion_requests)
    got = {r.request_id: r.outcome for r in deletions.deletion_report(store).collect()}
    existing = {
        "user_id": {r.id for r in t.athletes.collect()},
        "result_id": {r.id for r in t.match_results.select("id").collect()},
        "target_race_id": {r.id for r in t.target_races.select("id").collect()},
    }
    seen, expected = set(), {}
    for r in sorted(t.deletion_requests.collect(), key=lambda r: (r.requested_at, r.request_id)):
        named = [(k, r[k]) for k in existing if r[k] is not None]
        if len(named) != 1:
            expected[r.request_id] = "invalid"
            continue
        key = named[0]
        expected[r.request_id] = "deleted" if key[1] in existing[key[0]] and key not in seen else "not_found"
        seen.add(key)
    assert got == expected
    gone_users = {r.user_id for r in t.deletion_requests.collect() if expected[r.request_id] == "deleted" and r.user_id}
    gone_results = {r.result_id for r in t.deletion_requests.collect()
                    if expected[r.request_id] == "deleted" and r.result_id}
    results = store.read("match_results")
    assert results.filter(F.col("user_id").isin(list(gone_users))).count() == 0 if gone_users else True
    assert results.filter(F.col("id").isin(list(gone_results))).count() == 0 if gone_results else True
    assert results.count() == t.match_results.count() - len(gone_results)
    assert store.read("athletes").count() == t.athletes.count() - len(gone_users)
    # Detached rows keep everything but the athlete.
    if gone_users:
        detached = t.match_results.filter(F.col("user_id").isin(list(gone_users))).select("id")
        assert results.join(detached, "id").filter(F.col("user_id").isNotNull()).count() == 0
    # A deleted athlete's id is never issued again.
    assert store.next_id("athletes") > t.athletes.agg(F.max("id")).first()[0]


def test_exports_round_trip(spark, scratch_dir, small):
    profiles = jobs.export_athlete_profiles(spark, small, os.path.join(scratch_dir, "profiles"))
    _, expected = duckdb_rows(
        "SELECT a.id, CAST((SELECT count(*) FROM match_results r WHERE r.user_id = a.id) AS INTEGER), "
        "CAST((SELECT count(*) FROM target_races t WHERE t.user_id = a.id) AS INTEGER) FROM athletes a", small)
    assert sorted(tuple(r) for r in profiles.collect()) == sorted(expected)
    docs = jobs.export_practice_documents(spark, small, os.path.join(scratch_dir, "practice"))
    _, expected = duckdb_rows(
        "SELECT s.id, CAST((SELECT count(*) FROM practice_menus m WHERE m.session_id = s.id) AS INTEGER) "
        "FROM practice_sessions s", small)
    assert sorted(tuple(r) for r in docs.collect()) == sorted(expected)
    text = spark.read.text(os.path.join(scratch_dir, "practice")).first()[0]
    doc = json.loads(text)
    assert set(doc) >= {"id", "user_id", "date", "memo", "menus"} and len(doc) == 13
    ids = [m["id"] for m in doc["menus"]]
    assert ids == sorted(ids)


def test_create_tables_twice(spark, scratch_dir):
    where = os.path.join(scratch_dir, "tables")
    first = {r.table_name: tuple(r) for r in jobs.create_tables(spark, where).collect()}
    assert first == {
        "athletes": ("athletes", True, 5), "target_races": ("target_races", True, 5),
        "match_results": ("match_results", True, 14), "practice_sessions": ("practice_sessions", True, 12),
        "practice_menus": ("practice_menus", True, 12),
    }
    second = {r.table_name: r.created for r in jobs.create_tables(spark, where).collect()}
    assert not any(second.values())
    assert spark.read.parquet(os.path.join(where, "athletes.parquet")).count() == 0


def test_upsert_recomputes_only_touched_days(spark, scratch_dir, small):
    t = TableSet(spark, small)
    w = t.practice_sessions.agg(F.percentile_approx("id", 0.8)).first()[0]
    old_s = t.practice_sessions.filter(F.col("id") <= w)
    old_m = t.practice_menus.join(old_s.select(F.col("id").alias("session_id")), "session_id", "left_semi")
    store = store_daily_load(_store(spark, scratch_dir, small), daily_training_load(old_s, old_m))
    before = store.read(DAILY_TABLE)
    new_s = t.practice_sessions.filter(F.col("id") > w)
    new_m = t.practice_menus.join(new_s.select(F.col("id").alias("session_id")), "session_id", "left_semi")
    merged = upsert_daily_load(store, t.practice_sessions, t.practice_menus, new_s, new_m)
    assert_same_rows(merged.read(DAILY_TABLE), DAILY_TRAINING_LOAD_SQL, small)
    untouched = before.join(new_s.select("user_id", "date"), ["user_id", "date"], "left_anti")
    assert untouched.exceptAll(merged.read(DAILY_TABLE)).count() == 0
    # Only months holding a touched day were rewritten.
    months = {r[0] for r in new_s.select(F.date_format(F.trunc("date", "month"), "yyyy-MM-dd")).distinct().collect()}
    changed = set(merged.tables[DAILY_TABLE]) - set(store.tables[DAILY_TABLE])
    assert {p.rsplit("month=", 1)[1] for p in changed} == months
    twice = upsert_daily_load(merged, t.practice_sessions, t.practice_menus, new_s, new_m)
    assert twice.read(DAILY_TABLE).exceptAll(merged.read(DAILY_TABLE)).count() == 0
    assert merged.read(DAILY_TABLE).exceptAll(twice.read(DAILY_TABLE)).count() == 0


def _split(df, key, parts, folder):
    """Write ``df`` as ``parts`` files in ``key`` order under ``folder``; returns their paths."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(key) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(key) <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        df.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, landing, upto):
    """Make the first ``upto`` staged files visible in the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(landing, f"{i}-{name}")):
                os.link(os.path.join(path, name), os.path.join(landing, f"{i}-{name}"))


def test_submission_stream_resumes_and_matches_batch(spark, scratch_dir, small):
    t = TableSet(spark, small)
    staged = _split(t.submissions.withColumn("k", F.unix_micros("received_at")), "k", 2,
                    os.path.join(scratch_dir, "staged"))
    landing = os.path.join(scratch_dir, "landing")
    store_root, ck = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    for upto in (1, 2):
        _stage(spark, staged, landing, upto)
        q = start_submissions_stream(spark, landing, store_root, ck, seed_from=small)
        q.awaitTermination()
        assert q.exception() is None
    streamed = {r.request_id: (r.kind, r.accepted) for r in posts.request_report(TableStore.open(spark, store_root)).collect()}
    batch = TableStore.open(spark, os.path.join(scratch_dir, "batch"), seed_from=small)
    # Each batch job checks athletes as they stood before any post was ingested.
    batch = posts.ingest_athletes(batch, t.submissions)
    batch = posts.ingest_targets(batch, t.submissions, t.athletes)
    batch = posts.ingest_results(batch, t.submissions, t.athletes)
    batch = posts.ingest_practices(batch, t.submissions)
    expected = {r.request_id: (r.kind, r.accepted) for r in posts.request_report(batch).collect()}
    assert streamed == expected
    final = TableStore.open(spark, store_root)
    for table in ("athletes", "target_races", "match_results", "practice_sessions", "practice_menus"):
        assert final.read(table).count() == batch.read(table).count(), table


def test_meet_sheet_stream_matches_batch(spark, scratch_dir, small):
    t = TableSet(spark, small)
    staged = _split(t.meet_sheet_rows.withColumn("k", F.unix_micros("submitted_at")), "k", 2,
                    os.path.join(scratch_dir, "staged"))
    landing = os.path.join(scratch_dir, "landing")
    store_root, ck = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    for upto in (1, 2, 2):
        _stage(spark, staged, landing, upto)
        q = start_meet_sheet_stream(spark, landing, store_root, ck, seed_from=small)
        q.awaitTermination()
    store = TableStore.open(spark, store_root)
    assert_same_rows(sheet_loads.sheet_report(store), LOAD_MEET_SHEETS_SQL, small)
    saved = sheet_loads.sheet_report(store).filter("outcome = 'saved'").count()
    assert store.read("match_results").count() == t.match_results.count() + saved


def test_daily_load_stream_with_menus_before_sessions(spark, scratch_dir, small):
    t = TableSet(spark, small)
    s_staged = _split(t.practice_sessions, "id", 2, os.path.join(scratch_dir, "s"))
    m_staged = _split(t.practice_menus, "id", 2, os.path.join(scratch_dir, "m"))
    s_land, m_land = os.path.join(scratch_dir, "sl"), os.path.join(scratch_dir, "ml")
    store_root, ck = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    # First run: only the first half of the sessions but all menus, so some menus wait for their session.
    for s_upto, m_upto in ((1, 2), (2, 2)):
        _stage(spark, s_staged, s_land, s_upto)
        _stage(spark, m_staged, m_land, m_upto)
        q = start_daily_load_stream(spark, s_land, m_land, store_root, ck)
        q.awaitTermination()
        assert q.exception() is None
    assert_same_rows(TableStore.open(spark, store_root).read(DAILY_TABLE), DAILY_TRAINING_LOAD_SQL, small)


def test_daily_load_stream_keeps_no_batch_in_memory(spark, small, monkeypatch):
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *a: kept.append(self.columns) or persist(self, *a))
    assert jobs.stream_daily_training_load(spark, small).count() > 0
    assert kept == []


def test_deletion_rewrites_only_directories_it_touches(spark, scratch_dir, small):
    t = TableSet(spark, small)
    store = sheet_loads.load_sheets(_store(spark, scratch_dir, small), t.meet_sheet_rows)
    seed, appended = store.tables["match_results"]
    new_id = store.read("match_results", [appended]).agg(F.min("id")).first()[0]
    # A deletion request made up for the test.
    request = spark.createDataFrame(
        [(1, t.deletion_requests.first().requested_at, None, new_id, None)], t.deletion_requests.schema)
    after = deletions.apply_deletions(store, request)
    assert after.tables["match_results"][0] == seed
    assert appended not in after.tables["match_results"]
    assert after.read("match_results").count() == store.read("match_results").count() - 1
    assert after.tables["athletes"] == store.tables["athletes"]
    assert [r.outcome for r in deletions.deletion_report(after).collect()] == ["deleted"]


@pytest.mark.parametrize("order_by", [None, "date"])
def test_compaction_keeps_rows(spark, scratch_dir, small, order_by):
    t = TableSet(spark, small)
    store = _store(spark, scratch_dir, small)
    store = posts.ingest_results(store, t.submissions)
    store = sheet_loads.load_sheets(store, t.meet_sheet_rows)
    assert len(store.tables["match_results"]) == 3
    before = store.read("match_results")
    compacted = store.compact("match_results", order_by=order_by)
    assert len(compacted.tables["match_results"]) == 1
    # Large directories are left alone.
    assert compacted.compact("match_results", target_bytes_per_file=1).tables == compacted.tables
    after = compacted.read("match_results")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert compacted.next_id("match_results") == store.next_id("match_results")


def test_submission_stream_survives_a_crash_mid_batch(spark, scratch_dir, small, monkeypatch):
    t = TableSet(spark, small)
    landing = os.path.join(scratch_dir, "landing")
    _stage(spark, _split(t.submissions.withColumn("k", F.unix_micros("received_at")), "k", 2,
                         os.path.join(scratch_dir, "staged")), landing, 2)
    store_root, ck = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    real = posts.ingest_targets

    def crash(*args, **kwargs):
        raise RuntimeError("simulated loss of the job after the athlete posts were committed")

    monkeypatch.setattr(posts, "ingest_targets", crash)
    q = start_submissions_stream(spark, landing, store_root, ck, seed_from=small)
    with pytest.raises(Exception):
        q.awaitTermination()
    assert q.exception() is not None
    partial = TableStore.open(spark, store_root)
    assert {r.kind for r in posts.request_report(partial).collect()} == {"athlete"}
    monkeypatch.setattr(posts, "ingest_targets", real)
    q = start_submissions_stream(spark, landing, store_root, ck, seed_from=small)
    q.awaitTermination()
    assert q.exception() is None
    final = TableStore.open(spark, store_root)
    report = posts.request_report(final)
    assert report.count() == report.select("request_id").distinct().count()
    assert report.count() == t.submissions.select("request_id").distinct().count()
    athletes_added = final.read("athletes").count() - t.athletes.count()
    assert athletes_added == report.filter("kind = 'athlete' AND accepted").count()


def test_ingest_stopped_before_publishing_leaves_nothing(spark, scratch_dir, small, monkeypatch):
    t = TableSet(spark, small)
    store = _store(spark, scratch_dir, small)
    real = TableStore._write_manifest

    def stop(self, version):
        raise RuntimeError("simulated stop after the data was written, before it was published")

    monkeypatch.setattr(TableStore, "_write_manifest", stop)
    with pytest.raises(RuntimeError):
        posts.ingest_practices(store, t.submissions)
    monkeypatch.setattr(TableStore, "_write_manifest", real)
    reopened = TableStore.open(spark, os.path.join(scratch_dir, "store"))
    assert not reopened.has(posts.REQUEST_LOG)
    assert reopened.read("practice_sessions").count() == t.practice_sessions.count()
    done = posts.ingest_practices(reopened, t.submissions)
    accepted = posts.request_report(done, "practice").filter("accepted").count()
    assert done.read("practice_sessions").count() == t.practice_sessions.count() + accepted
    again = posts.ingest_practices(TableStore.open(spark, os.path.join(scratch_dir, "store")), t.submissions)
    assert again.read("practice_sessions").count() == t.practice_sessions.count() + accepted


def test_deletions_rewrite_touched_id_ranges_below_any_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "ID_RANGE_BITS", 3)
    root = str(tmp_path / "my team 記録 100%25")
    for name, schema in STORED_TABLES.items():
        rows = spark.range(40).selectExpr("id", "id % 20 AS user_id") if name == "match_results" else (
            spark.range(20) if name == "athletes" else spark.createDataFrame([], schema))
        padded = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
        padded.repartitionByRange(4, "id").write.parquet(f"{root}/{name}.parquet")
    store = TableStore.open(spark, f"{root}/store", seed_from=root)
    first = apply_deletions(store, spark.createDataFrame([(1, None, None, 3, None)], DELETION_REQUESTS))
    assert sorted(r.id for r in first.read("match_results").collect()) == [i for i in range(40) if i != 3]
    ranges = lambda s: {p.rsplit("/", 1)[-1]: p for p in s.tables["match_results"]}
    assert list(ranges(first)) == [f"id_range={i}" for i in range(5)] and first.tables["athletes"] == store.tables["athletes"]
    # Athlete 1 has the results 1 and 21; result 39 goes.
    second = apply_deletions(first, spark.createDataFrame([(2, None, 1, None, None), (3, None, None, 39, None)], DELETION_REQUESTS))
    kept = {r.id: r.user_id for r in second.read("match_results").collect()}
    assert kept == {i: None if i in (1, 21) else i % 20 for i in range(39) if i != 3}
    assert {name for name, path in ranges(second).items() if ranges(first)[name] == path} == {"id_range=1", "id_range=3"}
    # A range that loses all its rows goes with them.
    third = apply_deletions(second, spark.createDataFrame([(10 + i, None, None, i, None) for i in range(8, 16)], DELETION_REQUESTS))
    assert "id_range=1" not in ranges(third) and third.read("match_results").count() == len(kept) - 8


def test_create_tables_reports_each_table(spark, tmp_path):
    root, new = str(tmp_path / "a"), str(tmp_path / "b")
    for name in ("athletes", "match_results"):
        spark.createDataFrame([(1,)], "id long").write.parquet(f"{root}/{name}.parquet")
    got = {r.table_name: (r.created, r.column_count) for r in jobs.create_tables(spark, root, create_in=new).collect()}
    assert got == {"athletes": (False, 1), "match_results": (False, 1), "target_races": (True, 5), "practice_sessions": (True, 12), "practice_menus": (True, 12)}


def test_jobs_add_to_a_lasting_store_once(spark, sf, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.ingest_athlete_posts(spark, sf, store=store).count()
    held = TableStore.open(spark, store).read("athletes").count()
    assert jobs.ingest_athlete_posts(spark, sf, store=store).count() == first > 0
    assert TableStore.open(spark, store).read("athletes").count() == held
    jobs.load_meet_sheets(spark, sf, store=store)
    assert TableStore.open(spark, store).read("athletes").count() == held


def test_daily_merge_reads_only_touched_months(spark):
    from paceline.plans.daily_load import in_months

    days = spark.createDataFrame([("2024-01-31",), ("2024-02-01",), ("2024-03-31",), ("2024-04-01",), ("2024-12-31",), (None,)], "d string").selectExpr("CAST(d AS DATE) AS d")
    got = lambda months: [str(r.d) for r in days.filter(in_months("d", months)).collect()]
    assert got(["2024-02-01", "2024-03-01", "2024-12-01"]) == ["2024-02-01", "2024-03-31", "2024-12-31"]
    assert got([]) == [] and got([None, "2024-01-01"]) == ["2024-01-31", "None"]
