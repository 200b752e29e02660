"""Small operators: selection, name resolution, reference splits, labels, JSON lines, nutrition entries."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from paceline.operators.athletes import for_athletes, lookup_by_id, resolve_names
from paceline.operators.quality import admit_targets, drop_blank_menus, split_by_reference
from paceline.operators.sheets import load_outcome_counts
from paceline.sources.export import as_json
from paceline.schemas import NUTRITION_ENTRIES, SUBMISSIONS
from paceline.sources.posts import NUTRITION_LOG, admitted_targets, append_nutrition, cleaned_diaries
from paceline.sources.store import TableStore
from tests import fixtures as fx


def test_selection(spark):
    results = fx.results(spark)
    assert sorted(r.id for r in for_athletes(results, [2]).collect()) == [6, 7, 8]
    ids = spark.createDataFrame([(3,), (3,), (77,)], "id long")
    assert [r.id for r in lookup_by_id(results, ids).collect()] == [3]


def test_resolve_names_takes_highest_id(spark):
    rows = spark.createDataFrame([("Aoi",), ("Ren",), ("Aoi ",), ("Nobody",)], "athlete_name string")
    got = dict((r.athlete_name, r.user_id) for r in resolve_names(rows, fx.athletes(spark)).collect())
    assert got == {"Aoi": 3, "Ren": 2, "Aoi ": None, "Nobody": None}


def test_split_by_reference(spark):
    valid, orphans = split_by_reference(fx.results(spark), fx.athletes(spark), "user_id")
    assert valid.count() == 13 and orphans.count() == 0
    valid, orphans = split_by_reference(fx.menus(spark), fx.sessions(spark).filter("id <> 2"), "session_id")
    assert sorted(r.id for r in orphans.collect()) == [2, 3, 4]
    assert valid.count() == 5


def test_blank_menus_and_targets(spark):
    docs = spark.createDataFrame(
        [(1, [("a ",), ("　",), ("",), ("b",)])], "id long, menus array<struct<menu_name:string>>")
    assert [m.menu_name for m in drop_blank_menus(docs).first().menus] == ["a ", "b"]
    assert sorted(r.id for r in admit_targets(fx.targets(spark)).collect()) == [1, 2, 3, 4]
    empty = spark.createDataFrame([(5, "")], "id long, race_name string")
    assert admit_targets(empty).count() == 0


def test_outcome_counts(spark):
    outcomes = spark.createDataFrame([("saved",), ("saved",), ("failed",), ("skipped",)], "outcome string")
    assert tuple(load_outcome_counts(outcomes).first()) == (2, 1, 1)


def test_json_lines_keep_nulls_and_iso_dates(spark):
    line = as_json(fx.targets(spark).filter("id = 4")).first().json
    assert json.loads(line) == {"id": 4, "user_id": None, "race_name": " ", "race_date": None, "target_time": 0.0}
    line = as_json(fx.targets(spark).filter("id = 1")).first().json
    assert '"race_date":"2024-05-20"' in line


def test_append_nutrition(spark, scratch_dir):
    store = TableStore.open(spark, os.path.join(scratch_dir, "store"))
    day = lambda *a: dt.datetime(*a, tzinfo=dt.UTC)
    entries = spark.createDataFrame(
        [(7, day(2026, 7, 1, 23, 59), 1, 2500, 120.0, 0.0, 300.0, None), (8, day(2026, 7, 2), 2, 0, None, 50.0, -1.0, 5.0),
         (8, day(2026, 7, 2), 2, 0, None, 50.0, -1.0, 5.0), (9, day(2026, 7, 2, 5), None, 0, 0.0, 0.0, 0.0, 0.0)], NUTRITION_ENTRIES)
    store = append_nutrition(append_nutrition(store, entries), entries)  # the second run finds nothing new
    rows = sorted(store.read("practice_sessions").collect(), key=lambda r: r.id)
    assert [(r.id, r.user_id, r.date) for r in rows] == [(1, 1, dt.date(2026, 7, 1)), (2, 2, dt.date(2026, 7, 2)), (3, None, dt.date(2026, 7, 2))]
    assert (rows[0].calorie, rows[0].fat, rows[1].calorie, rows[1].carbo, rows[1].creatine_g) == (2500, None, None, None, 5.0)
    assert all(r.sleep_hours is None and r.memo is None for r in rows)
    assert sorted((r.entry_id, r.session_id) for r in store.read(NUTRITION_LOG).collect()) == [(7, 1), (8, 2), (9, 3)]


def test_cleaned_posts(spark):
    # Posts made up for the test.
    menu = lambda name: {"category": "その他", "menu_name": name}
    bodies = [
        ("practice", 1, {"date": "2026-07-01", "menus": [menu("a "), menu("　"), menu("\t"), menu("a ")]}),
        ("practice", 1, {"date": "2026-07-01", "menus": []}), ("practice", None, {"date": "2026-07-01", "menus": []}),
        ("target", 9, {"race_name": " ", "race_date": "2020-01-01", "target_time": 0}),
        ("target", 9, {"race_name": "", "race_date": "2027-01-01", "target_time": 10}), ("target", 9, {"race_name": "x"}),
    ]
    rows = spark.createDataFrame([(i, None, k, u, json.dumps(b)) for i, (k, u, b) in enumerate(bodies)] * 2, SUBMISSIONS)
    got = {r.request_id: ([m.menu_name for m in r.menus], r.dropped) for r in cleaned_diaries(rows).collect()}
    assert got == {0: (["a ", "a "], 2), 1: ([], 0)}
    assert [tuple(r) for r in admitted_targets(rows).collect()] == [(3, 9, " ", dt.date(2020, 1, 1), 0.0)]


def test_with_violations_lists_broken_columns(spark):
    from paceline.operators.quality import with_violations

    menus = spark.createDataFrame(
        [(1, 1, "スプリント", "60m", None, 11, -5.0, None, None, None, None, None),
         (2, 1, "sprint", " 　", "設定なし", 5, None, None, None, None, None, None)],
        fx.menus(spark).schema)
    got = {r.id: r.violations for r in with_violations(menus, "practice_menus").collect()}
    assert got == {1: ["rpe", "distance"], 2: ["category", "menu_name"]}


def test_sheet_entry_rules(spark):
    from paceline.operators.sheets import admit_result_rows, mask_marks

    # Sheet rows made up for the test.
    rows = spark.createDataFrame(
        [("Ren", "記録あり", 7.0), ("Ren", "記録あり", 0.0), ("Ren", "DNS", 6.5), ("Ren", "記録あり", None), ("Ren", None, 0.0), ("Ren", None, None)],
        "athlete_name string, status string, mark double")
    assert [(r.status, r.mark) for r in admit_result_rows(rows).collect()] == [
        ("記録あり", 7.0), ("DNS", 6.5), (None, 0.0), (None, None)]
    assert [r.mark for r in mask_marks(rows).collect()] == [7.0, 0.0, None, None, None, None]


def test_profiles_write_nested_nulls_and_empty_arrays(spark, scratch_dir):
    from paceline.sources.export import athlete_profiles, write_json_documents

    out = os.path.join(scratch_dir, "profiles")
    write_json_documents(athlete_profiles(fx.athletes(spark), fx.results(spark), fx.targets(spark)), out)
    docs = {d["id"]: d for d in (json.loads(r.value) for r in spark.read.text(out).collect())}
    assert docs[4]["targets"] == [] and len(docs[4]["results"]) == 1
    first = docs[2]["results"][0]
    assert set(first) == {f.name for f in fx.MATCH_RESULTS.fields} and first["weather"] is None
    assert [r["id"] for r in docs[1]["results"]] == [1, 2, 3, 4, 5, 11, 12]
    assert docs[3]["block"] is None and docs[1]["targets"][0]["race_date"] == "2024-05-20"
