"""Team reports over all results: totals by squad, event and year, and performance standards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions import best_of, is_field_event, is_valid_status, parse_day
from paceline.operators.sql_parts import best_sql, day_sql, field_sql, valid_sql

# Size of a month's summary of marks.  The rank of a quantile is then off by about a tenth of a percentage point.
SKETCH_SIZE = 4000
PERCENTILES = (10, 25, 50, 75, 90)


def squad_summary(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """Results by squad, event and year, with every subtotal and the grand total.

    A column that a row sums over is NULL there, and its ``all_`` flag is true.
    Results are first reduced to one row per athlete, event and year, so the
    eight groupings expand those rows alone.
    """
    year = F.year(parse_day("date"))
    marked = is_valid_status("status") & (F.col("time_seconds") > 0)
    each = results.select("user_id", "event_name", year.alias("year"), F.when(marked, F.col("time_seconds")).alias("mark")).filter(
        "year IS NOT NULL").groupBy("user_id", "event_name", "year").agg(
        F.count(F.lit(1)).alias("results"), F.count("mark").alias("marks"), best_of("mark").alias("best"))
    rows = each.join(athletes.select(F.col("id").alias("user_id"), "block"), "user_id")
    over = {name: F.grouping(name) == 1 for name in ("block", "event_name", "year")}
    groups = rows.cube("block", "event_name", "year").agg(
        over["block"].alias("all_blocks"), over["event_name"].alias("all_events"), over["year"].alias("all_years"),
        F.sum("results").alias("results"), F.countDistinct("user_id").alias("athletes"), F.sum("marks").alias("marks"),
        F.max("best").alias("largest"), F.min("best").alias("smallest"))
    best = F.when(~F.col("all_events"), F.when(is_field_event("event_name"), F.col("largest")).otherwise(F.col("smallest")))
    # A grand total over nothing would be a row of its own.
    return groups.filter("results > 0").select(
        "all_blocks", "all_events", "all_years", "block", "event_name", "year", "results", "athletes", "marks", best.alias("best"))


SQUAD_SUMMARY_SQL = f"""
WITH r AS (
  SELECT a.block, m.event_name, CAST(year({day_sql('m.date')}) AS INTEGER) AS year, m.user_id,
    CASE WHEN {valid_sql('m.status')} AND m.time_seconds > 0 THEN m.time_seconds END AS mark
  FROM match_results m JOIN athletes a ON a.id = m.user_id WHERE {day_sql('m.date')} IS NOT NULL
)
SELECT grouping(block) = 1 AS all_blocks, grouping(event_name) = 1 AS all_events, grouping(year) = 1 AS all_years,
  block, event_name, year, count(*) AS results, count(DISTINCT user_id) AS athletes, count(mark) AS marks,
  CASE WHEN grouping(event_name) = 0 THEN {best_sql('event_name', 'mark')} END AS best
FROM r GROUP BY CUBE (block, event_name, year) HAVING count(*) > 0
"""


def monthly_marks(results: DataFrame) -> DataFrame:
    """A small summary of the marks of every event and month: ``marks``, their number, and a mergeable quantile sketch.

    Marks of field events are negated in the sketch, so that smaller is better throughout.
    """
    day = parse_day("date")
    return (
        results.filter(is_valid_status("status") & (F.col("time_seconds") > 0))
        .select("event_name", F.trunc(day, "month").alias("month"), _turned("time_seconds").alias("mark"))
        .filter("month IS NOT NULL")
        .groupBy("event_name", "month")
        .agg(F.count(F.lit(1)).alias("marks"), F.kll_sketch_agg_double("mark", SKETCH_SIZE).alias("sketch"))
    )


def mark_percentiles(monthly: DataFrame) -> DataFrame:
    """Per event and year, the marks that the best 10, 25, 50, 75 and 90 per cent reach, from monthly summaries alone."""
    merged = monthly.groupBy("event_name", F.year("month").alias("year")).agg(
        F.sum("marks").alias("marks"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    reached = [_turned(F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100))).alias(f"top_{p}") for p in PERCENTILES]
    return merged.select("event_name", "year", "marks", *reached)


def _turned(mark) -> F.Column:
    value = F.col(mark) if isinstance(mark, str) else mark
    return F.when(is_field_event("event_name"), -value).otherwise(value)


# Every mark's standing: how many of its event and year are better, and how many at least as good.
MARK_STANDING_SQL = f"""
WITH r AS (
  SELECT event_name, CAST(year({day_sql('date')}) AS INTEGER) AS year, time_seconds AS mark,
    CASE WHEN {field_sql('event_name')} THEN -time_seconds ELSE time_seconds END AS turned
  FROM match_results WHERE {valid_sql('status')} AND time_seconds > 0 AND {day_sql('date')} IS NOT NULL
)
SELECT DISTINCT event_name, year, mark, count(*) OVER (PARTITION BY event_name, year) AS marks,
  count(*) OVER (PARTITION BY event_name, year ORDER BY turned RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS as_good,
  count(*) OVER (PARTITION BY event_name, year ORDER BY turned RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    - count(*) OVER (PARTITION BY event_name, year, turned) AS better
FROM r
"""
