"""Clean copies, yearly reviews and race forecasts.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paceline.operators import cleaning, forecast, review
from paceline.plans import jobs, reports
from paceline.schemas import MATCH_RESULTS, PRACTICE_MENUS, PRACTICE_SESSIONS, STORED_TABLES
from paceline.sources.store import TableStore
from paceline.sources.tables import TableSet
from tests import fixtures
from tests.oracle import assert_same_rows

D = dt.date.fromisoformat


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in given], schema)


def race(id, user_id, date, mark, event="100m", **more):
    return {"id": id, "user_id": user_id, "date": date, "time_seconds": mark, "event_name": event, **more}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip("no dirty copy of the tables")
    assert_same_rows(jobs.clean_tables(spark, root), cleaning.ROWS_TO_LEAVE_OUT_SQL, root)
    assert_same_rows(jobs.season_review(spark, root), review.SEASON_REVIEW_SQL, root)


def test_reasons_for_leaving_rows_out(spark):
    given = {
        "athletes": fixtures.athletes(spark), "target_races": fixtures.targets(spark),
        "match_results": rows(
            spark, MATCH_RESULTS,
            race(5, 1, "2024-05-01", 11.0, wind=0.0), race(3, 1, "2024-05-01", 11.0, wind=-0.0), race(4, 1, "2024-05-01 ", 11.0, wind=0.0),
            race(6, 77, "2024-02-30", 12.0), race(7, 77, "2024-02-30", 12.0), race(8, 77, "2024-02-28", 12.0), race(9, None, "2024-02-28", 12.0)),
        "practice_sessions": rows(spark, PRACTICE_SESSIONS, {"id": 1, "user_id": 99, "date": D("2024-05-01"), "calorie": 0, "waking_hr": 50}),
        "practice_menus": rows(
            spark, PRACTICE_MENUS, {"id": 1, "session_id": 1, "purpose": "設定なし", "reps": 0, "sets": 2}, {"id": 2, "session_id": 8, "reps": 0}),
    }
    left_out = cleaning.rows_to_leave_out(given)
    assert sorted(tuple(r) for r in left_out.collect()) == [
        ("match_results", 4, "day"), ("match_results", 5, "copy"), ("match_results", 6, "day"), ("match_results", 7, "copy"),
        ("match_results", 8, "reference"), ("practice_menus", 2, "reference")]
    clean = cleaning.clean_tables(given, left_out)
    assert sorted(r.id for r in clean["match_results"].collect()) == [3, 9]
    assert [(r.calorie, r.waking_hr) for r in clean["practice_sessions"].collect()] == [(None, 50)]
    assert [(r.id, r.purpose, r.reps, r.sets) for r in clean["practice_menus"].collect()] == [(1, None, None, 2)]
    assert [(r.id, r.reps, r.reason) for r in clean["left_out_practice_menus"].collect()] == [(2, 0, "reference")]


def test_clean_copy_is_complete_and_stays_clean(spark, sf, scratch_dir):
    jobs.clean_tables(spark, sf, store=scratch_dir)
    held, given = TableStore.open(spark, scratch_dir), TableSet(spark, sf)
    clean = {name: held.read(name) for name in STORED_TABLES}
    for name in STORED_TABLES:
        assert clean[name].schema == getattr(given, name).schema
        kept = clean[name].select("id")
        if name in cleaning.SIFTED:
            kept = kept.union(held.read(cleaning.LEFT_OUT + name).select("id"))
        assert sorted(r.id for r in kept.collect()) == sorted(r.id for r in getattr(given, name).select("id").collect())
    nothing = cleaning.rows_to_leave_out(clean)
    assert nothing.count() == 0
    again = cleaning.clean_tables(clean, nothing)
    assert all(again[name].exceptAll(clean[name]).count() == 0 for name in STORED_TABLES)


def test_review_of_a_year(spark):
    results = rows(
        spark, MATCH_RESULTS,
        race(1, 1, "2023-12-30", 11.0), race(2, 1, "2024-01-02", 10.9), race(3, 1, "2024-01-02", 10.8), race(4, 1, "2024-01-03", 10.8),
        race(5, 1, "2024-02-01", 10.1, status="DQ"), race(6, 1, "2024-03-01", 0.0), race(7, 1, "2024-03-01", 6.1, event="走幅跳"),
        race(8, 1, "2024-03-02", 6.0, event="走幅跳"), race(9, 1, "2024-03-03", 6.2, event="走幅跳"), race(10, 55, "2024-03-03", 9.0),
        race(11, 2, "2022-01-01", None, status="DNS"))
    sessions = rows(
        spark, PRACTICE_SESSIONS, {"id": 1, "user_id": 1, "date": D("2024-01-01"), "sleep_hours": 6.0},
        {"id": 2, "user_id": 1, "date": D("2024-01-01"), "sleep_hours": 8.0}, {"id": 3, "user_id": 1, "date": D("2024-01-05"), "sleep_hours": 7.0},
        {"id": 4, "user_id": 4, "date": D("2025-01-05")})
    menus = rows(spark, PRACTICE_MENUS, {"id": 1, "session_id": 2, "category": "ウエイト", "weight": 50.0, "reps": 2, "sets": 3})
    got = {(r.user_id, r.year): (*r[2:4], [tuple(b) for b in r.bests], *r[5:]) for r in review.season_review(fixtures.athletes(spark), results, sessions, menus).collect()}
    assert got == {
        (1, 2023): ("Aoi", 1, [("100m", 11.0)], 0, 0, 0.0, 0.0, None),
        (1, 2024): ("Aoi", 8, [("100m", 0.0), ("走幅跳", 6.2)], 2, 2, 0.0, 300.0, 7.5),
        (2, 2022): ("Ren", 1, [], 0, 0, 0.0, 0.0, None), (4, 2025): ("Kai", 0, [], 0, 1, 0.0, 0.0, None)}


def test_forecasts_beat_the_latest_mark(spark, data_dir):
    root, as_of = os.path.join(data_dir, "sf0.1"), dt.date(2026, 1, 1)
    found = reports.race_forecast(spark, root, as_of)
    races = TableSet(spark, root).match_results.filter("(status = '記録あり' OR status IS NULL) AND time_seconds > 0").select(
        F.col("id").alias("result_id"), "user_id", "event_name", "time_seconds", F.expr("try_to_date(date, 'yyyy-MM-dd')").alias("day")).filter("length(date) = 10")
    latest = races.filter(F.col("day") < F.lit(as_of)).groupBy("user_id", "event_name").agg(F.max_by("time_seconds", F.struct("day", "result_id")).alias("latest"))
    compared = races.select("result_id", "user_id").join(found, "result_id").join(latest, ["user_id", "event_name"])
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("mark")) / F.col("mark"))
    n, own, plain = compared.agg(F.count(F.lit(1)), error("forecast"), error("latest")).first()
    assert n > 1000 and own < 0.8 * plain


def test_forecasts_use_nothing_later(spark):
    as_of = D("2024-06-01")
    past = [race(i, i % 5, f"2024-0{1 + i % 5}-1{i % 9}", 11.0 + i % 5 / 10 + i % 3 / 50) for i in range(40)]
    coming = [race(100, 1, "2024-06-10", 11.0), race(101, 1, "2024-06-20", 11.3), race(102, 70, "2024-06-20", 13.0), race(103, 1, "2024-06-20", 6.0, event="走幅跳")]
    practice = [{"id": i, "user_id": i % 5, "date": D(f"2024-0{1 + i % 6}-0{1 + i % 9}"), "sleep_hours": 5.0 + i % 4} for i in range(60)]
    late = {"id": 900, "user_id": 1, "date": D("2024-06-21"), "sleep_hours": 3.0}
    menus = rows(spark, PRACTICE_MENUS)

    def forecasts(results, sessions):
        found = forecast.race_forecast(rows(spark, MATCH_RESULTS, *results), rows(spark, PRACTICE_SESSIONS, *sessions), menus, as_of)
        return {r.result_id: r.forecast for r in found.collect()}

    first = forecasts(past + coming, practice)
    assert first[103] is None and all(10.9 < first[i] < 11.6 for i in (100, 101, 102))
    assert forecasts(past + [r | {"time_seconds": 99.0} for r in coming], [*practice, late]) == pytest.approx(first)
    assert forecasts(coming, practice) == dict.fromkeys(first)
    assert forecasts([], []) == {}
