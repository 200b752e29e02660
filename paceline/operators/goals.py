"""Goal races: how close an athlete's 100 m came to the target by race day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions import is_valid_status, parse_day
from paceline.operators.sql_parts import day_sql, valid_sql

GOAL_EVENT = "100m"


def _improvements(days: DataFrame, group: list[str]) -> DataFrame:
    """The days on which a group's best so far fell: few, however many races there were."""
    before = F.min("best").over(Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return days.withColumn("before", before).filter("before IS NULL OR best < before").select(*group, "day", "best")


def goal_progress(targets: DataFrame, results: DataFrame) -> DataFrame:
    """Per goal race of an athlete: ``pb`` and ``sb`` by race day, ``gap`` to the target, and the day that it was reached.

    Targets without a time (0 or less) have neither gap nor day.  Goals meet only
    the days on which the athlete's best improved, which tell the best of any day.
    """
    days = (
        results.filter(is_valid_status("status") & (F.col("time_seconds") > 0) & (F.col("event_name") == GOAL_EVENT) & F.col("user_id").isNotNull())
        .select("user_id", parse_day("date").alias("day"), "time_seconds").filter("day IS NOT NULL")
        .groupBy("user_id", "day").agg(F.min("time_seconds").alias("best"))
    )
    goals = targets.filter("user_id IS NOT NULL").select("id", "user_id", "race_date", "target_time")
    timed = F.col("target_time") > 0
    ever = goals.join(_improvements(days, ["user_id"]), "user_id").filter("day <= race_date").groupBy("id").agg(
        F.min("best").alias("pb"), F.min(F.when(timed & (F.col("best") <= F.col("target_time")), F.col("day"))).alias("reached_on"))
    yearly = _improvements(days.withColumn("year", F.year("day")), ["user_id", "year"])
    season = goals.withColumn("year", F.year("race_date")).join(yearly, ["user_id", "year"]).filter("day <= race_date").groupBy("id").agg(F.min("best").alias("sb"))
    return goals.join(ever, "id", "left").join(season, "id", "left").select(
        "id", "user_id", "race_date", "target_time", "pb", "sb", F.when(timed, F.col("pb") - F.col("target_time")).alias("gap"), "reached_on")


GOAL_PROGRESS_SQL = f"""
WITH marks AS (
  SELECT user_id, {day_sql('date')} AS day, time_seconds AS mark FROM match_results
  WHERE event_name = '100m' AND {valid_sql('status')} AND time_seconds > 0
)
SELECT t.id, t.user_id, t.race_date, t.target_time, min(m.mark) AS pb,
  min(m.mark) FILTER (WHERE year(m.day) = year(t.race_date)) AS sb,
  CASE WHEN t.target_time > 0 THEN min(m.mark) - t.target_time END AS gap,
  min(m.day) FILTER (WHERE t.target_time > 0 AND m.mark <= t.target_time) AS reached_on
FROM target_races t LEFT JOIN marks m ON m.user_id = t.user_id AND m.day <= t.race_date
WHERE t.user_id IS NOT NULL GROUP BY t.id, t.user_id, t.race_date, t.target_time
"""
