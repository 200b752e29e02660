"""Habit and team reports on hand-worked rows and against plain versions.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pytest

from paceline.operators import habits, sheets, team
from paceline.plans import jobs, reports
from paceline.schemas import ATHLETES, MATCH_RESULTS, PRACTICE_MENUS, PRACTICE_SESSIONS
from paceline.sources.store import TableStore
from tests.oracle import duckdb_rows

D = dt.date.fromisoformat


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in given], schema)


def session(id, user_id, date):
    return {"id": id, "user_id": user_id, "date": D(date)}


def lift(id, session_id, weight=10.0):
    return {"id": id, "session_id": session_id, "category": "ウエイト", "menu_name": "clean", "weight": weight, "reps": 1, "sets": 1}


def test_load_ratio_needs_28_days_and_some_load(spark):
    days = ["2024-01-01", "2024-01-27", "2024-01-28", "2024-01-29", "2024-03-10"]
    sessions = rows(spark, PRACTICE_SESSIONS, *[session(i, 1, d) for i, d in enumerate(days)], session(9, 1, "2024-01-28"))
    menus = rows(spark, PRACTICE_MENUS, *[lift(i, i) for i in range(4)], lift(9, 9, 20.0))
    got = {str(r.date): (r.weight_7, r.weight_28, r.weight_ratio, r.sprint_ratio) for r in habits.training_load_ratio(sessions, menus).collect()}
    assert got == {
        "2024-01-01": (10.0, 10.0, None, None), "2024-01-27": (10.0, 20.0, None, None),
        "2024-01-28": (40.0, 50.0, 3.2, None), "2024-01-29": (50.0, 50.0, 4.0, None), "2024-03-10": (0.0, 0.0, None, None)}


def test_streaks_cross_years_and_need_menus(spark):
    days = ["2023-12-31", "2024-01-01", "2024-01-01", "2024-01-02", "2024-01-03", "2024-02-28", "2024-02-29", "2024-03-01"]
    sessions = rows(spark, PRACTICE_SESSIONS, *[session(i, 1, d) for i, d in enumerate(days)], session(20, 77, "2024-01-01"))
    menus = rows(spark, PRACTICE_MENUS, *[lift(i, i) for i in range(8) if i != 3], lift(20, 20), lift(21, 20), lift(22, 999))
    got = sorted(tuple(r) for r in habits.practice_streaks(sessions, menus).collect())
    assert got == [
        (1, D("2023-12-31"), D("2024-01-01"), 2, None), (1, D("2024-01-03"), D("2024-01-03"), 1, 1),
        (1, D("2024-02-28"), D("2024-03-01"), 3, 55), (77, D("2024-01-01"), D("2024-01-01"), 1, None)]


def test_names_one_character_apart(spark):
    athletes = rows(spark, ATHLETES, *[{"id": i, "name": n} for i, n in enumerate(["佐藤瑛", "佐藤瑛太", "佐藤 瑛", "田中", "Aoi", " "], 1)])
    sheet = spark.createDataFrame([("佐藤 瑛 ",), ("田",), ("aoi",), ("　",), ("Aoi",), ("oAi",), ("𠮷田中",), (None,)], "athlete_name string")
    got = sorted(tuple(r) for r in sheets.name_suggestions(sheet, athletes).collect())
    assert got == sorted([
        ("佐藤 瑛 ", 1, "佐藤瑛", 0), ("佐藤 瑛 ", 2, "佐藤瑛太", 1), ("佐藤 瑛 ", 3, "佐藤 瑛", 0), ("田", 4, "田中", 1), ("aoi", 5, "Aoi", 1), ("𠮷田中", 4, "田中", 1)])


def test_empty_tables(spark):
    athletes, results, sessions, menus = (spark.createDataFrame([], s) for s in (ATHLETES, MATCH_RESULTS, PRACTICE_SESSIONS, PRACTICE_MENUS))
    for df in (team.squad_summary(results, athletes), habits.practice_streaks(sessions, menus), habits.training_load_ratio(sessions, menus),
               habits.menus_trained_together(menus), team.mark_percentiles(team.monthly_marks(results))):
        assert df.collect() == []


def test_exercises_trained_together(spark):
    rng, names = random.Random(3), "abcdefgh"
    held = [rng.sample(names, rng.randrange(1, 6)) for _ in range(300)]
    menus = rows(spark, PRACTICE_MENUS, *[{"id": 100 * s + i, "session_id": s, "menu_name": n} for s, items in enumerate(held) for i, n in enumerate([*items, items[0]])])
    count = defaultdict(int)
    for items in held:
        for size in range(1, len(items) + 1):
            for some in itertools.combinations(sorted(items), size):
                count[some] += 1
    expected = {}
    for some, n in count.items():
        if len(some) > 1 and n >= 15:
            chance = 1.0
            for item in some:
                chance *= count[(item,)] / 300
            expected[some] = (n, pytest.approx(n / 300), pytest.approx(n / 300 / chance))
    assert 15 in count.values()  # a set that is just frequent enough
    got = {tuple(r.menus): (r.sessions, r.share, r.lift) for r in habits.menus_trained_together(menus, 0.05).collect()}
    assert got == expected


def assert_standards(got, root):
    """Each standard is a mark of its group, and stands within a percentage point of its place."""
    standing = {(r[0], r[1], r[2]): r[3:] for r in duckdb_rows(team.MARK_STANDING_SQL, root)[1]}
    assert {(r.event_name, r.year) for r in got} == {k[:2] for k in standing}
    for r in got:
        for p in team.PERCENTILES:
            marks, as_good, better = standing[(r.event_name, r.year, r[f"top_{p}"])]
            assert marks == r.marks and better <= (p + 1) / 100 * marks and as_good >= (p - 1) / 100 * marks


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_standards_are_within_a_percentage_point(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    assert_standards(jobs.mark_percentiles(spark, root).collect(), root)


def test_standards_grow_without_rereading(spark, sf, scratch_dir):
    results = spark.read.parquet(f"{sf}/match_results.parquet")
    middle = results.approxQuantile("id", [0.5], 0.01)[0]
    store = TableStore.open(spark, scratch_dir)
    store = store.commit(replaces={"match_results": results.filter(f"id <= {middle}")})
    first = jobs.mark_percentiles(spark, sf, store=scratch_dir).collect()
    store = TableStore.open(spark, scratch_dir)
    store.commit(replaces={"match_results": results.filter(f"id > {middle}")})  # the old results are gone
    got = jobs.mark_percentiles(spark, sf, store=scratch_dir).collect()
    assert sum(r.marks for r in first) < sum(r.marks for r in got)
    assert_standards(got, sf)
    assert len(jobs.mark_percentiles(spark, sf, store=scratch_dir).collect()) == len(got)


def test_sets_of_exercises_hold_their_subsets(spark, sf):
    got = {tuple(r.menus): r.sessions for r in reports.menus_trained_together(spark, sf).collect()}
    assert got
    for menus, n in got.items():
        assert list(menus) == sorted(menus)
        assert all(got[some] >= n for some in itertools.combinations(menus, len(menus) - 1) if len(some) > 1)


def test_goals_count_marks_up_to_race_day(spark):
    from paceline.operators.goals import goal_progress
    from paceline.schemas import TARGET_RACES

    marks = [("2023-05-01", 11.2), ("2023-09-01", 10.9), ("2024-04-01", 11.0), ("2024-05-20", 10.95), ("2024-05-21", 10.5), ("2024-13-01", 9.0)]
    results = rows(spark, MATCH_RESULTS, *[
        {"id": i, "user_id": 1, "event_name": "100m", "competition_name": "meet", "date": d, "time_seconds": m} for i, (d, m) in enumerate(marks)])
    goals = [(1, 1, "2024-05-20", 11.0), (2, 1, "2024-05-20", 0.0), (3, 1, "2022-01-01", 11.0), (4, None, "2024-05-20", 11.0), (5, 1, "2024-05-20", 10.0)]
    targets = rows(spark, TARGET_RACES, *[{"id": i, "user_id": u, "race_name": "goal", "race_date": D(d), "target_time": t} for i, u, d, t in goals])
    got = {r.id: (r.pb, r.sb, r.gap, r.reached_on) for r in goal_progress(targets, results).collect()}
    assert got == {1: (10.9, 10.95, pytest.approx(-0.1), D("2023-09-01")), 2: (10.9, 10.95, None, None), 3: (None,) * 4, 5: (10.9, 10.95, pytest.approx(0.9), None)}
