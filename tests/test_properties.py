"""Properties that hold for any input: ordering of bests, window sizes, counts, partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F
from paceline.operators import results as res
from paceline.operators import sheets as sh
from paceline.operators import training as tr
from paceline.plans.reports import DEFAULT_AS_OF
from paceline.sources.tables import TableSet


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_personal_best_is_at_least_as_good(spark, sf):
    t = TableSet(spark, sf)
    bests = res.best_marks(t.match_results, t.athletes, DEFAULT_AS_OF)
    field = F.col("event_name").rlike("[跳投]")
    worse = bests.filter(
        (field & ((F.col("ub") > F.col("pb")) | (F.col("sb") > F.col("pb"))))
        | (~field & ((F.col("ub") < F.col("pb")) | (F.col("sb") < F.col("pb"))))
        | (F.col("pb").isNull() & (F.col("ub").isNotNull() | F.col("sb").isNotNull()))
    )
    assert worse.count() == 0


def test_practice_fact_has_one_row_per_menu_or_session(spark, sf):
    t = TableSet(spark, sf)
    fact = tr.practice_fact(t.practice_sessions, t.practice_menus)
    per_session = fact.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"), F.count("menu_id").alias("m"))
    assert per_session.filter(F.col("n") != F.greatest(F.col("m"), F.lit(1))).count() == 0
    assert per_session.count() == t.practice_sessions.count()


def test_sheet_outcomes_add_up(spark, sf):
    t = TableSet(spark, sf)
    counts = sh.meet_sheet_counts(t.meet_sheet_rows, t.athletes)
    rows = t.meet_sheet_rows.groupBy("sheet_id").agg(F.countDistinct("row_no").alias("rows"))
    bad = counts.join(rows, "sheet_id").filter(F.col("saved") + F.col("failed") + F.col("skipped") != F.col("rows"))
    assert bad.count() == 0


def test_partitioning_does_not_change_results(spark, sf):
    t = TableSet(spark, sf)
    shuffled_results = t.match_results.repartition(13, "event_name")
    shuffled_sessions = t.practice_sessions.repartition(5)
    assert _rows(res.best_marks(t.match_results, t.athletes, DEFAULT_AS_OF)) == _rows(
        res.best_marks(shuffled_results, t.athletes.repartition(3), DEFAULT_AS_OF))
    assert _rows(tr.daily_training_load(t.practice_sessions, t.practice_menus)) == _rows(
        tr.daily_training_load(shuffled_sessions, t.practice_menus.repartition(7)))


def test_yearly_best_of_as_of_year_is_season_best(spark, sf):
    t = TableSet(spark, sf)
    yearly = res.yearly_bests(t.match_results, t.athletes).filter(F.col("year") == DEFAULT_AS_OF.year)
    season = res.season_best(t.match_results, t.athletes, DEFAULT_AS_OF).filter(F.col("sb").isNotNull())
    joined = season.join(yearly, ["user_id", "event_name"], "left")
    assert joined.filter(~F.col("sb").eqNullSafe(F.col("best"))).count() == 0
