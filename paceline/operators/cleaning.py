"""Clean copies of the stored tables, with an account of every row left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions import parse_day
from paceline.operators.quality import CHECK_REFERENCES_SQL, check_references, clean_menu_sentinels, clean_session_sentinels
from paceline.operators.sql_parts import day_sql

# Tables that can lose rows.  Athletes and sessions are kept whole.
SIFTED = ["match_results", "target_races", "practice_menus"]
LEFT_OUT = "left_out_"


def rows_to_leave_out(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``id`` and ``reason`` of rows that a clean copy does without.

    ``copy``: a result that agrees with one of smaller id in everything else;
    ``day``: a result whose date names no day; ``reference``: a row that
    refers to no existing one.  The first that applies is given.
    """
    results = tables["match_results"]
    firsts = results.groupBy(*[c for c in results.columns if c != "id"]).agg(F.min("id").alias("id")).select("id")
    named = lambda rows, reason: rows.select(F.lit("match_results").alias("table_name"), "id", F.lit(reason).alias("reason"))
    copies = named(results.select("id").join(firsts, "id", "left_anti"), "copy")
    undated = named(results.filter(parse_day("date").isNull()), "day")
    orphans = check_references(
        tables["athletes"], results, tables["target_races"], tables["practice_sessions"], tables["practice_menus"]
    ).select("table_name", "id", F.lit("reference").alias("reason"))
    # In the order of the alphabet, the reasons are in order of precedence.
    return copies.unionByName(undated).unionByName(orphans).groupBy("table_name", "id").agg(F.min("reason").alias("reason"))


def clean_tables(tables: dict[str, DataFrame], left_out: DataFrame) -> dict[str, DataFrame]:
    """The five tables without the rows of ``left_out`` and with 'not entered' values as NULL.

    For each table that can lose rows, ``left_out_<name>`` holds those, whole and as given, with their ``reason``.
    """
    parts = dict(tables)
    for name in SIFTED:
        dropped = left_out.filter(F.col("table_name") == name).select("id", "reason")
        parts[name] = tables[name].join(dropped.select("id"), "id", "left_anti")
        parts[LEFT_OUT + name] = tables[name].join(dropped, "id")
    parts["practice_sessions"] = clean_session_sentinels(parts["practice_sessions"])
    parts["practice_menus"] = clean_menu_sentinels(parts["practice_menus"])
    return parts


ROWS_TO_LEAVE_OUT_SQL = f"""
SELECT table_name, id, arg_min(reason, place) AS reason FROM (
  SELECT 'match_results' AS table_name, id, 'copy' AS reason, 1 AS place FROM (
    SELECT id, min(id) OVER (PARTITION BY user_id, date, event_name, competition_name, time_seconds, wind, round, status,
      attempts_detail, weather, temperature, caffeine_mg, match_memo) AS first FROM match_results) WHERE id > first
  UNION ALL SELECT 'match_results', id, 'day', 2 FROM match_results WHERE {day_sql('date')} IS NULL
  UNION ALL SELECT table_name, id, 'reference', 3 FROM ({CHECK_REFERENCES_SQL})
) GROUP BY table_name, id
"""
