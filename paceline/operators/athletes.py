"""Athlete-level reports: paging, name resolution and data coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions import is_valid_status
from paceline.functions.vocab import SPRINT, WEIGHTS

# Athletes are counted by runs of 2^16 ids.
ID_RUN_BITS = 16


def page_athletes(athletes: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """Athletes at places skip+1 .. skip+limit in id order, with their 1-based place.

    Athletes are counted per run of ids; the running total over those counts
    tells which runs the page overlaps, and only their rows are numbered.
    """
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must be non-negative")
    cols = ["id", "name", "block", "enrollment_year", "is_active"]
    rows = athletes.select(*cols, F.shiftright("id", ID_RUN_BITS).alias("run"))
    upto = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rows.groupBy("run").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.sum("n").over(upto) - F.col("n"))
    wanted = runs.filter((F.col("before") < skip + limit) & (F.col("before") + F.col("n") > skip)).select("run", "before")
    place = F.col("before") + F.row_number().over(Window.partitionBy("run").orderBy("id"))
    return (
        rows.join(wanted, "run")
        .withColumn("position", place.cast("long"))
        .filter((F.col("position") > skip) & (F.col("position") <= skip + limit))
        .select("position", *cols)
    )


def name_lookup(athletes: DataFrame) -> DataFrame:
    """Per exact name: the athlete a lookup resolves to (highest id) and how many share it."""
    return athletes.groupBy("name").agg(
        F.max("id").alias("resolved_id"), F.count(F.lit(1)).alias("athlete_count")
    )


def resolve_athlete_names(sheet_rows: DataFrame, athletes: DataFrame) -> DataFrame:
    """Each distinct name written on meet sheets, its athlete id and number of candidates."""
    names = sheet_rows.select("athlete_name").distinct()
    lookup = name_lookup(athletes).withColumnRenamed("name", "athlete_name")
    return names.join(lookup, "athlete_name", "left").select(
        "athlete_name",
        F.col("resolved_id").alias("user_id"),
        F.coalesce("athlete_count", F.lit(0)).cast("long").alias("candidates"),
    )


def ambiguous_athlete_names(athletes: DataFrame) -> DataFrame:
    """Names held by two or more athletes, and the athlete a name lookup picks."""
    return name_lookup(athletes).filter(F.col("athlete_count") >= 2).select(
        "name", "athlete_count", "resolved_id"
    )


def data_coverage(
    athletes: DataFrame,
    results: DataFrame,
    targets: DataFrame,
    sessions: DataFrame,
    menus: DataFrame,
) -> DataFrame:
    """Per athlete, six flags telling which kinds of data exist.

    Each source is reduced to one row per athlete with partial aggregation,
    the reductions are unioned, and a single aggregate plus one join to the
    athlete table produce the flags.
    """
    false = F.lit(False)
    flags = ["has_results", "has_valid_results", "has_practice", "has_sprint_times", "has_lifts", "has_targets"]

    def row(**on):
        return [on.get(f, false).alias(f) for f in flags]

    from_results = results.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *row(has_results=F.lit(True), has_valid_results=F.bool_or(is_valid_status("status")))
    )
    from_targets = targets.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *row(has_targets=F.lit(True))
    )
    per_session = menus.groupBy("session_id").agg(
        F.bool_or((F.col("category") == SPRINT) & (F.col("time_seconds") > 0)).alias("sprint"),
        F.bool_or((F.col("category") == WEIGHTS) & (F.col("weight") > 0)).alias("lift"),
    )
    from_practice = (
        sessions.select(F.col("id").alias("session_id"), "user_id")
        .join(per_session, "session_id", "left")
        .groupBy("user_id")
        .agg(*row(
            has_practice=F.lit(True),
            has_sprint_times=F.coalesce(F.bool_or("sprint"), false),
            has_lifts=F.coalesce(F.bool_or("lift"), false),
        ))
    )
    combined = (
        from_results.unionByName(from_targets).unionByName(from_practice)
        .groupBy("user_id")
        .agg(*[F.bool_or(f).alias(f) for f in flags])
    )
    return athletes.select(F.col("id").alias("user_id")).join(combined, "user_id", "left").select(
        "user_id", *[F.coalesce(f, false).alias(f) for f in flags]
    )


PAGE_ATHLETES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY id) AS position, id, name, block, enrollment_year, is_active FROM athletes
) WHERE position > {skip} AND position <= {skip} + {limit}
"""

RESOLVE_ATHLETE_NAMES_SQL = """
SELECT s.athlete_name, max(a.id) AS user_id, count(a.id) AS candidates
FROM (SELECT DISTINCT athlete_name FROM meet_sheet_rows) s LEFT JOIN athletes a ON a.name = s.athlete_name
GROUP BY s.athlete_name
"""

AMBIGUOUS_ATHLETE_NAMES_SQL = """
SELECT name, count(*) AS athlete_count, max(id) AS resolved_id FROM athletes GROUP BY name HAVING count(*) >= 2
"""

DATA_COVERAGE_SQL = """
SELECT a.id AS user_id,
  EXISTS (SELECT 1 FROM match_results r WHERE r.user_id = a.id) AS has_results,
  EXISTS (SELECT 1 FROM match_results r WHERE r.user_id = a.id AND (r.status = '記録あり' OR r.status IS NULL)) AS has_valid_results,
  EXISTS (SELECT 1 FROM practice_sessions s WHERE s.user_id = a.id) AS has_practice,
  EXISTS (SELECT 1 FROM practice_sessions s JOIN practice_menus m ON m.session_id = s.id
          WHERE s.user_id = a.id AND m.category = 'スプリント' AND m.time_seconds > 0) AS has_sprint_times,
  EXISTS (SELECT 1 FROM practice_sessions s JOIN practice_menus m ON m.session_id = s.id
          WHERE s.user_id = a.id AND m.category = 'ウエイト' AND m.weight > 0) AS has_lifts,
  EXISTS (SELECT 1 FROM target_races t WHERE t.user_id = a.id) AS has_targets
FROM athletes a
"""


def for_athletes(df: DataFrame, user_ids) -> DataFrame:
    """Rows of the chosen athletes; ``user_ids`` is a list or a DataFrame with a ``user_id`` column."""
    if isinstance(user_ids, DataFrame):
        return df.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    return df.filter(F.col("user_id").isin(list(user_ids)))


def lookup_by_id(df: DataFrame, ids) -> DataFrame:
    """Primary-key lookup: at most one row per id; ``ids`` is a list or a DataFrame with an ``id`` column."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select("id").distinct(), "id", "left_semi")
    return df.filter(F.col("id").isin(list(ids)))


def resolve_names(rows: DataFrame, athletes: DataFrame, name_col: str = "athlete_name") -> DataFrame:
    """``rows`` with ``user_id``: the highest athlete id whose name equals ``name_col`` exactly, else NULL."""
    lookup = name_lookup(athletes).select(F.col("name").alias(name_col), F.col("resolved_id").alias("user_id"))
    return rows.join(lookup, name_col, "left")
