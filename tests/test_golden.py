"""Reports on hand-made rows whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paceline.functions import best_rep_time, parse_day
from paceline.operators import athletes as ath
from paceline.operators import results as res
from paceline.operators import training as tr
from tests import fixtures as fx

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def t(spark):
    class Tables:
        athletes = fx.athletes(spark)
        results = fx.results(spark)
        sessions = fx.sessions(spark)
        menus = fx.menus(spark)
        targets = fx.targets(spark)

    return Tables


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_best_marks(t):
    got = rows(res.best_marks(t.results, t.athletes, fx.AS_OF), "user_id", "event_name")
    assert got == [
        (1, "100m", 10.5, 10.85, 10.95),
        (2, "走幅跳", 7.05, None, 6.90),
        (3, "400m", 50.5, None, None),
    ]


def test_single_bests_agree_with_best_marks(t):
    pb = rows(res.personal_best(t.results, t.athletes), "user_id", "event_name")
    sb = rows(res.season_best(t.results, t.athletes, fx.AS_OF), "user_id", "event_name")
    ub = rows(res.university_best(t.results, t.athletes), "user_id", "event_name")
    assert [r[2] for r in pb] == [10.5, 7.05, 50.5]
    assert [r[2] for r in sb] == [10.95, 6.90, None]
    assert [r[2] for r in ub] == [10.85, None, None]


def test_yearly_bests_match_season_best(t):
    yearly = rows(res.yearly_bests(t.results, t.athletes), "user_id", "event_name", "year")
    assert (1, "100m", 2024, 10.95) in yearly
    assert (2, "走幅跳", 2024, 6.90) in yearly
    assert all(r[2] != 2025 for r in yearly)


def test_parse_day_is_strict(spark):
    texts = ["2024-05-01", "2024-5-1", " 2024-05-01", "2024/05/01", "2024.05.01", "2024-05-01T09:30:00",
             "2024-02-30", "2024-02-29", "unknown", ""]
    df = spark.createDataFrame([(s,) for s in texts], "d string").select(parse_day("d").alias("day"))
    assert [r.day for r in df.collect()] == [D("2024-05-01")] + [None] * 6 + [D("2024-02-29"), None, None]


def test_athlete_events_last_date(t):
    got = rows(res.athlete_events(t.results, t.athletes), "user_id")
    assert got == [(1, "100m", D("2024-05-15")), (2, "走幅跳", D("2024-04-21")), (3, "400m", D("2022-09-10"))]


def test_practice_fact_pads_empty_sessions(t):
    fact = tr.practice_fact(t.sessions, t.menus)
    assert fact.count() == 11
    padded = sorted(r.session_id for r in fact.filter(F.col("menu_id").isNull()).collect())
    assert padded == [3, 5, 7]


def test_lift_daily_max(t):
    got = rows(tr.lift_daily_max(t.sessions, t.menus), "date")
    assert got == [
        (1, D("2024-05-01"), "clean (最大筋力)", 90.0),
        (1, D("2024-05-10"), "squat (意図なし)", 100.0),
        (1, D("2024-05-16"), "clean (最大筋力)", 60.0),
    ]


def test_lift_progression(t):
    got = {r.date: r.weights for r in tr.lift_progression(t.sessions, t.menus).collect()}
    assert got[D("2024-05-10")] == {"squat (意図なし)": 100.0}
    wide = tr.lift_progression(t.sessions, t.menus, ["clean (最大筋力)", "squat (意図なし)"])
    assert wide.columns == ["user_id", "date", "clean (最大筋力)", "squat (意図なし)"]
    assert tuple(wide.filter(F.col("date") == D("2024-05-10")).first())[2:] == (None, 100.0)


def test_lift_progression_has_no_limit_on_labels(spark):
    sessions = spark.createDataFrame([(1, 1, D("2024-05-10"))], "id long, user_id long, date date")
    menus = spark.range(12_000).selectExpr(
        "id", "1L AS session_id", "'ウエイト' AS category", "concat('lift ', id) AS menu_name", "CAST(NULL AS STRING) AS purpose",
        "CAST(id + 1 AS DOUBLE) AS weight", "1 AS reps", "1 AS sets")
    assert len(tr.lift_progression(sessions, menus).first().weights) == 12_000


def test_diary_header_is_first_session(t):
    day = tr.diary_archive(t.sessions, t.menus).filter(
        (F.col("user_id") == 1) & (F.col("date") == D("2024-05-10"))).first()
    assert day.header_session_id == 3 and day.sleep_hours is None
    assert [m.menu_name for m in day.menus] == ["150m", "squat", "bounding"]
    empty = tr.diary_archive(t.sessions, t.menus).filter(F.col("user_id") == 99).first()
    assert empty.menus == []


def test_best_rep_time(spark):
    cases = [("7.15, 7.10", 7.1), ("7.1,,7.0,", 7.0), ("0, 7.1", 0.0), ("７.１", 7.1), ("7.1, x", None),
             ("7.1、7.2", None), ("7.1f", None), (",", None), ("", None), ("nan", None), (" 7.3 ,　7.2 ", 7.2),
             ("-1.5, 2", -1.5), (".5", 0.5), ("1e1, 20", 10.0), ("7 .1", None), ("1e, 7", None), ("+7.2,-", None),
             (", ".join(["7.5"] * 19_999 + ["7.25"]), 7.25), (", ".join(["7.5"] * 20_000 + ["x"]), None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string").select(best_rep_time("t").alias("b"))
    assert [r.b for r in df.collect()] == [e for _, e in cases]


def test_data_coverage_flags(t):
    got = {r.user_id: r for r in ath.data_coverage(t.athletes, t.results, t.targets, t.sessions, t.menus).collect()}
    assert tuple(got[1])[1:] == (True, True, True, True, True, True)
    assert tuple(got[4])[1:] == (True, False, False, False, False, False)
    assert tuple(got[3])[1:] == (True, True, False, False, False, False)
