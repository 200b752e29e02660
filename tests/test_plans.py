"""Physical plans of the reports: no all-pairs joins, no Python rows, no single-task windows."""

from __future__ import annotations

import pytest

from paceline.functions import parse_day
from paceline.operators import forecast
from paceline.plans import reports
from paceline.sources.tables import TableSet

REPORTS = [
    "best_marks", "personal_best", "season_best", "university_best", "yearly_bests", "athlete_events",
    "valid_results", "season_results", "university_results", "parse_result_dates", "competition_years",
    "competition_history", "list_results", "list_targets", "target_countdown", "race_choices", "race_day_card",
    "resolve_athlete_names", "ambiguous_athlete_names", "data_coverage", "practice_fact", "menu_details",
    "sprint_observations", "lift_observations", "lift_daily_max", "diary_archive", "best_rep_times",
    "daily_training_load", "pre_race_window", "peaking_daily", "peaking_series", "nutrition_matrix",
    "pre_race_diary", "races_without_practice", "pre_race_load_totals", "check_references", "domain_violations",
    "clean_session_sentinels", "clean_menu_sentinels", "sheet_defaults", "repeated_results", "meet_sheet_counts",
    "event_rankings", "peaking_profile", "sprint_condition_correlation", "lift_progression",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_pairs_python_or_single_partition(spark, sf, name):
    plan = physical(getattr(reports, name)(spark, sf))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


WINDOW_REPORTS = ["nutrition_matrix", "peaking_series", "peaking_daily", "pre_race_load_totals", "races_without_practice", "pre_race_window", "pre_race_diary"]


@pytest.mark.parametrize("name", WINDOW_REPORTS)
def test_race_windows_are_not_sent_whole_to_every_task(spark, sf, name):
    assert_windows_are_shuffled(getattr(reports, name)(spark, sf), name)


@pytest.mark.parametrize("name", ["daily_training_load", "peaking_daily", "peaking_series"])
def test_session_loads_are_not_sent_whole_to_every_task(spark, sf, name):
    assert "BroadcastExchange" not in physical(getattr(reports, name)(spark, sf)), f"{name} broadcasts session loads"


def test_training_before_forecast_races_is_not_sent_whole_to_every_task(spark, sf):
    t = TableSet(spark, sf)
    days = t.match_results.select("user_id", parse_day("date").alias("day"))
    assert_windows_are_shuffled(forecast._training(days, t.practice_sessions, t.practice_menus), "race_forecast")


def assert_windows_are_shuffled(report, name):
    lines = physical(report).splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for at, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((i for i in range(at + 1, len(lines)) if depth[i] <= depth[at]), len(lines))
            assert not any("Generate explode" in x for x in lines[at:end]), f"{name} broadcasts race windows"


def test_paging_gathers_only_counts(spark, sf):
    plan = physical(reports.page_athletes(spark, sf, 0, 100))
    assert plan.count("SinglePartition") == 1  # the counts per run of ids


def test_filters_and_columns_reach_the_scan(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical(reports.best_marks(spark, sf))
    scan = [line for line in plan.splitlines() if "match_results.parquet" in line][0]
    assert "PushedFilters: [Or(IsNull(status),EqualTo(status,記録あり)), IsNotNull(user_id)]" in scan
    assert "ReadSchema: struct<user_id:bigint,date:string,event_name:string,time_seconds:double,status:string>" in scan
    plan = physical(reports.sprint_observations(spark, sf))
    scan = [line for line in plan.splitlines() if "practice_menus.parquet" in line][0]
    assert "EqualTo(category,スプリント)" in scan and "GreaterThan(time_seconds,0.0)" in scan


def test_aggregates_are_partial_before_shuffles(spark, sf):
    for name in ("best_marks", "daily_training_load", "lift_daily_max", "data_coverage"):
        plan = physical(getattr(reports, name)(spark, sf))
        assert "partial_" in plan, name


def test_choosing_one_athlete_reaches_the_scan(spark, sf):
    from pyspark.sql import functions as F

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    for name in ("best_marks", "competition_history", "daily_training_load"):
        plan = physical(getattr(reports, name)(spark, sf).filter(F.col("user_id") == 7))
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
        assert any("EqualTo(user_id,7)" in line for line in scans), name
