"""Reports over meet results: valid results, best marks, events and years.

"Best" means the largest mark for a field event and the smallest otherwise,
over valid results (status 記録あり or not given) of athletes that exist.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions import academic_year, best_of, enrollment_start, is_field_event, is_valid_status, parse_day
from paceline.operators.sql_parts import best_sql, day_sql, valid_sql


def with_day(results: DataFrame, name: str = "day") -> DataFrame:
    """Attach each result's calendar day, NULL when the stored text is not a strict ISO day."""
    return results.withColumn(name, parse_day("date"))


def parse_result_dates(results: DataFrame) -> DataFrame:
    """id, the stored date text and the day it names (or NULL)."""
    return results.select("id", "date", parse_day("date").alias("day"))


def valid_results(results: DataFrame) -> DataFrame:
    """Results that can count towards a best: status 記録あり or NULL, marks unchecked."""
    return results.filter(is_valid_status("status"))


def season_results(results: DataFrame, as_of: dt.date) -> DataFrame:
    """Results of any status whose day falls in as_of's calendar year."""
    return results.filter(F.year(parse_day("date")) == F.lit(as_of.year))


def university_results(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """Results dated on or after 1 April of their athlete's enrollment year, with that year."""
    years = athletes.select(F.col("id").alias("user_id"), "enrollment_year")
    return results.join(years, "user_id").filter(
        parse_day("date") >= enrollment_start("enrollment_year")
    ).select(*results.columns, "enrollment_year")


def _existing_athletes(athletes: DataFrame) -> DataFrame:
    return athletes.select(F.col("id").alias("user_id"), "enrollment_year")


def event_bests(results: DataFrame, athletes: DataFrame, as_of: dt.date) -> DataFrame:
    """Personal (pb), university (ub) and season (sb) best per athlete and event.

    Marks are first reduced per (athlete, event, school year, in-season flag)
    with map-side partial aggregation, so the join to ``athletes`` and the final
    aggregate see a handful of rows per athlete and event however many results
    one athlete (such as a shared team account) holds.  School years start on
    1 April, the same day a university period starts, so "on or after 1 April
    of the enrollment year" is "school year >= enrollment year".
    """
    day = F.col("day")
    buckets = (
        valid_results(results)
        .filter(F.col("user_id").isNotNull())
        .select("user_id", "event_name", "time_seconds", parse_day("date").alias("day"))
        .select(
            "user_id",
            "event_name",
            "time_seconds",
            academic_year(day).alias("school_year"),
            F.coalesce(F.year(day) == F.lit(as_of.year), F.lit(False)).alias("in_season"),
        )
        .groupBy("user_id", "event_name", "school_year", "in_season")
        .agg(best_of("time_seconds").alias("best"))
    )
    enrolled = F.col("enrollment_year").between(1, 9999) & (F.col("school_year") >= F.col("enrollment_year"))
    return (
        buckets.join(_existing_athletes(athletes), "user_id")
        .groupBy("user_id", "event_name")
        .agg(
            best_of("best").alias("pb"),
            best_of(F.when(enrolled, F.col("best"))).alias("ub"),
            best_of(F.when(F.col("in_season"), F.col("best"))).alias("sb"),
        )
    )


def best_marks(results: DataFrame, athletes: DataFrame, as_of: dt.date) -> DataFrame:
    """The three bests side by side: user_id, event_name, pb, ub, sb."""
    return event_bests(results, athletes, as_of).select("user_id", "event_name", "pb", "ub", "sb")


def _bests(results: DataFrame, athletes: DataFrame, best: F.Column) -> DataFrame:
    """One aggregate of the valid results of each existing athlete and event."""
    grouped = valid_results(results).filter(F.col("user_id").isNotNull()).groupBy("user_id", "event_name").agg(best)
    return grouped.join(_existing_athletes(athletes).select("user_id"), "user_id", "left_semi")


def personal_best(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """All-time best per athlete and event; unknown days still count."""
    return _bests(results, athletes, best_of("time_seconds").alias("pb"))


def season_best(results: DataFrame, athletes: DataFrame, as_of: dt.date) -> DataFrame:
    """Best of as_of's calendar year per athlete and event; NULL when none that year."""
    in_season = F.year(parse_day("date")) == F.lit(as_of.year)
    return _bests(results, athletes, best_of(F.when(in_season, F.col("time_seconds"))).alias("sb"))


def university_best(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """Best since 1 April of the enrollment year; NULL without an enrollment year."""
    return event_bests(results, athletes, dt.date(1970, 1, 1)).select("user_id", "event_name", "ub")


def yearly_bests(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """Best per athlete, event and calendar year with a valid result of known day."""
    yearly = (
        valid_results(results)
        .select("user_id", "event_name", "time_seconds", F.year(parse_day("date")).alias("year"))
        .filter(F.col("year").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "event_name", "year")
        .agg(best_of("time_seconds").alias("best"))
    )
    return yearly.join(_existing_athletes(athletes).select("user_id"), "user_id", "left_semi")


def athlete_events(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """Events with a valid result per athlete, with the last known day contested."""
    events = (
        valid_results(results)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_name")
        .agg(F.max(parse_day("date")).alias("last_date"))
    )
    return events.join(_existing_athletes(athletes).select("user_id"), "user_id", "left_semi")


def event_rankings(results: DataFrame, athletes: DataFrame, as_of: dt.date) -> DataFrame:
    """Athletes ranked by their best mark of as_of's calendar year in every event; equal marks share a place.

    Marks are reduced to one per athlete and event, then counted per event and
    mark: an athlete's place follows from the athletes with better marks.
    """
    season = valid_results(results).filter(
        (F.col("time_seconds") > 0) & (F.year(parse_day("date")) == F.lit(as_of.year)))
    bests = season.groupBy("event_name", "user_id").agg(best_of("time_seconds").alias("mark"))
    listed = bests.join(athletes.select(F.col("id").alias("user_id"), "name", "block"), "user_id")
    better_first = F.when(is_field_event("event_name"), -F.col("mark")).otherwise(F.col("mark"))
    better = Window.partitionBy("event_name").orderBy(better_first).rowsBetween(Window.unboundedPreceding, -1)
    marks = listed.groupBy("event_name", "mark").agg(F.count(F.lit(1)).alias("n"))
    places = marks.select("event_name", "mark", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).cast("int").alias("place"))
    same = F.col("l.event_name").eqNullSafe(F.col("p.event_name")) & (F.col("l.mark") == F.col("p.mark"))
    return listed.alias("l").join(places.alias("p"), same).select("l.event_name", "place", "user_id", "name", "block", "l.mark")


EVENT_RANKINGS_SQL = """
WITH best AS (
  SELECT event_name, user_id, CASE WHEN contains(event_name, '跳') OR contains(event_name, '投') THEN max(time_seconds) ELSE min(time_seconds) END AS mark
  FROM match_results WHERE (status = '記録あり' OR status IS NULL) AND time_seconds > 0
    AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(date AS DATE)) = {as_of_year}
  GROUP BY event_name, user_id
), listed AS (SELECT b.*, a.name, a.block FROM best b JOIN athletes a ON a.id = b.user_id)
SELECT event_name, 1 + (SELECT count(*) FROM listed o WHERE o.event_name IS NOT DISTINCT FROM l.event_name AND
    CASE WHEN contains(l.event_name, '跳') OR contains(l.event_name, '投') THEN o.mark > l.mark ELSE o.mark < l.mark END) AS place,
  user_id, name, block, mark
FROM listed l
"""


def competition_years(results: DataFrame) -> DataFrame:
    """Years in which each athlete has any result with a known day."""
    return (
        results.select("user_id", F.year(parse_day("date")).alias("year"))
        .filter(F.col("user_id").isNotNull() & F.col("year").isNotNull())
        .distinct()
    )


def repeated_results(results: DataFrame) -> DataFrame:
    """Groups of results equal in all 13 columns other than id (NULLs agree)."""
    content = [c for c in results.columns if c != "id"]
    return (
        results.groupBy(*content)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("first_id", "copies", "user_id", "date", "event_name", "time_seconds")
    )


_DAY = day_sql("date")
_VALID = valid_sql("status")

PARSE_RESULT_DATES_SQL = f"SELECT id, date, {_DAY} AS day FROM match_results"

VALID_RESULTS_SQL = f"SELECT * FROM match_results WHERE {_VALID}"

SEASON_RESULTS_SQL = "SELECT * FROM match_results WHERE year(" + _DAY + ") = {as_of_year}"

UNIVERSITY_RESULTS_SQL = f"""
SELECT r.*, a.enrollment_year
FROM match_results r JOIN athletes a ON r.user_id = a.id
WHERE a.enrollment_year IS NOT NULL AND a.enrollment_year <> 0
  AND {day_sql('r.date')} >= make_date(a.enrollment_year, 4, 1)
"""

_BESTS_BASE = f"""
WITH v AS (
  SELECT r.user_id, r.event_name, r.time_seconds, {day_sql('r.date')} AS day, a.enrollment_year
  FROM match_results r JOIN athletes a ON r.user_id = a.id
  WHERE {valid_sql('r.status')}
)
"""
_PB = best_sql("event_name", "time_seconds")
_UB = best_sql(
    "event_name", "time_seconds",
    "enrollment_year IS NOT NULL AND enrollment_year <> 0 AND day >= make_date(enrollment_year, 4, 1)",
)
_SB = best_sql("event_name", "time_seconds", "year(day) = {as_of_year}")

BEST_MARKS_SQL = _BESTS_BASE + f"SELECT user_id, event_name, {_PB} AS pb, {_UB} AS ub, {_SB} AS sb FROM v GROUP BY user_id, event_name"
PERSONAL_BEST_SQL = _BESTS_BASE + f"SELECT user_id, event_name, {_PB} AS pb FROM v GROUP BY user_id, event_name"
UNIVERSITY_BEST_SQL = _BESTS_BASE + f"SELECT user_id, event_name, {_UB} AS ub FROM v GROUP BY user_id, event_name"
SEASON_BEST_SQL = _BESTS_BASE + f"SELECT user_id, event_name, {_SB} AS sb FROM v GROUP BY user_id, event_name"

YEARLY_BESTS_SQL = _BESTS_BASE + (
    "SELECT user_id, event_name, CAST(year(day) AS INTEGER) AS year, "
    + best_sql("event_name", "time_seconds")
    + " AS best FROM v WHERE day IS NOT NULL GROUP BY user_id, event_name, year(day)"
)

ATHLETE_EVENTS_SQL = _BESTS_BASE + "SELECT user_id, event_name, max(day) AS last_date FROM v GROUP BY user_id, event_name"

COMPETITION_YEARS_SQL = f"""
SELECT DISTINCT user_id, CAST(year({_DAY}) AS INTEGER) AS year
FROM match_results WHERE user_id IS NOT NULL AND {_DAY} IS NOT NULL
"""

REPEATED_RESULTS_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, user_id, date, event_name, time_seconds
FROM match_results
GROUP BY user_id, date, event_name, competition_name, time_seconds, wind, round, status,
         attempts_detail, weather, temperature, caffeine_mg, match_memo
HAVING count(*) >= 2
"""
