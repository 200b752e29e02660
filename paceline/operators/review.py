"""An athlete's year in review: races, bests, improvements, training and sleep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.functions import best_of, is_field_event, is_valid_status, parse_day
from paceline.operators.results import yearly_bests
from paceline.operators.sql_parts import best_sql, day_sql, field_sql, valid_sql
from paceline.operators.training import DAILY_TRAINING_LOAD_SQL, daily_training_load

REVIEW = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("races", T.LongType()),
    T.StructField("bests", T.ArrayType(T.StructType([T.StructField("event_name", T.StringType()), T.StructField("best", T.DoubleType())]))),
    T.StructField("improved", T.LongType()),
    T.StructField("practice_days", T.LongType()),
    T.StructField("sprint_load", T.DoubleType()),
    T.StructField("weight_load", T.DoubleType()),
    T.StructField("sleep_hours", T.DoubleType()),
])


def improved_days(results: DataFrame) -> DataFrame:
    """Days on which an athlete beat all marks of earlier days in an event: ``user_id``, ``event_name``, ``day``.

    Marks are reduced to the day's best before days are put in order.
    """
    days = (
        results.filter(is_valid_status("status") & F.col("user_id").isNotNull() & (F.col("time_seconds") > 0))
        .select("user_id", "event_name", parse_day("date").alias("day"), "time_seconds").filter("day IS NOT NULL")
        .groupBy("user_id", "event_name", "day").agg(best_of("time_seconds").alias("best"))
    )
    # The sign makes smaller better in every event.
    mark = F.when(is_field_event("event_name"), -F.col("best")).otherwise(F.col("best"))
    earlier = Window.partitionBy("user_id", "event_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    compared = days.withColumn("mark", mark).withColumn("before", F.min("mark").over(earlier))
    return compared.filter("mark < before").select("user_id", "event_name", "day")


def season_review(athletes: DataFrame, results: DataFrame, sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """One row per athlete and calendar year with a dated result or a practice session.

    ``races`` counts the year's results of any status, ``bests`` lists the best mark
    of every event, ``improved`` counts the days on which a mark beat all
    of earlier days.  Loads are summed and sleep is averaged over practice days.
    Each part is reduced to few rows per athlete and year, so that they meet in one small aggregation.
    """
    year = lambda day: F.year(day).alias("year")
    raced = results.select("user_id", year(parse_day("date"))).groupBy("user_id", "year").agg(F.count(F.lit(1)).alias("races"))
    bests = yearly_bests(results, athletes).select("user_id", "year", F.struct("event_name", "best").alias("event_best"))
    improved = improved_days(results).groupBy("user_id", year("day")).agg(F.count(F.lit(1)).alias("improved"))
    trained = daily_training_load(sessions, menus).groupBy("user_id", year("date")).agg(
        F.count(F.lit(1)).alias("practice_days"), F.sum("sprint_load").alias("sprint_load"), F.sum("weight_load").alias("weight_load"),
        F.avg("sleep_hours").alias("sleep_hours"))
    parts = raced
    for part in (bests, improved, trained):
        parts = parts.unionByName(part, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    years = parts.filter("user_id IS NOT NULL AND year IS NOT NULL").groupBy("user_id", "year").agg(
        *[total(c) for c in ("races", "improved", "practice_days", "sprint_load", "weight_load")],
        F.sort_array(F.collect_list("event_best")).alias("bests"), F.max("sleep_hours").alias("sleep_hours"))
    return years.join(athletes.select(F.col("id").alias("user_id"), "name"), "user_id").select(*REVIEW.fieldNames())


SEASON_REVIEW_SQL = f"""
WITH daily AS ({DAILY_TRAINING_LOAD_SQL}), dated AS (
  SELECT user_id, event_name, status, time_seconds, {day_sql('date')} AS day FROM match_results
), keys AS (
  SELECT user_id, year(day) AS year FROM dated WHERE day IS NOT NULL UNION SELECT user_id, year(date) FROM daily
), raced AS (SELECT user_id, year(day) AS year, count(*) AS races FROM dated GROUP BY ALL
), best AS (
  SELECT user_id, year(day) AS year, event_name, {best_sql('event_name', 'time_seconds')} AS best
  FROM dated WHERE {valid_sql('status')} GROUP BY user_id, year(day), event_name
), bests AS (
  SELECT user_id, year, list({{'event_name': event_name, 'best': best}} ORDER BY event_name) AS bests FROM best GROUP BY ALL
), marks AS (
  SELECT user_id, event_name, day, CASE WHEN {field_sql('event_name')} THEN -time_seconds ELSE time_seconds END AS mark
  FROM dated WHERE {valid_sql('status')} AND time_seconds > 0 AND day IS NOT NULL
), better AS (
  SELECT DISTINCT m.user_id, m.event_name, m.day FROM marks m
  WHERE m.mark < (SELECT min(e.mark) FROM marks e WHERE e.user_id = m.user_id AND e.event_name = m.event_name AND e.day < m.day)
), improved AS (SELECT user_id, year(day) AS year, count(*) AS improved FROM better GROUP BY ALL
), trained AS (
  SELECT user_id, year(date) AS year, count(*) AS practice_days, sum(sprint_load) AS sprint_load,
    sum(weight_load) AS weight_load, avg(sleep_hours) AS sleep_hours
  FROM daily GROUP BY ALL
)
SELECT k.user_id, CAST(k.year AS INTEGER) AS year, a.name, coalesce(races, 0) AS races, coalesce(bests, []) AS bests,
  coalesce(improved, 0) AS improved, coalesce(practice_days, 0) AS practice_days, coalesce(sprint_load, 0) AS sprint_load,
  coalesce(weight_load, 0) AS weight_load, sleep_hours
FROM keys k JOIN athletes a ON a.id = k.user_id
LEFT JOIN raced USING (user_id, year) LEFT JOIN bests USING (user_id, year)
LEFT JOIN improved USING (user_id, year) LEFT JOIN trained USING (user_id, year)
"""
