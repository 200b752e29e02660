"""Data-quality checks and cleaning: references, form domains and sentinel values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions import has_text
from paceline.functions.vocab import CATEGORIES, EVENTS, PURPOSE_UNSET, PURPOSES, ROUNDS, SHEET_DEFAULTS, STATUSES, WEATHERS

SESSION_SENTINEL_COLUMNS = ["calorie", "protein", "fat", "carbo", "creatine_g", "sleep_hours", "body_weight", "waking_hr"]
MENU_SENTINEL_COLUMNS = ["distance", "weight", "reps", "sets"]


def check_references(
    athletes: DataFrame,
    results: DataFrame,
    targets: DataFrame,
    sessions: DataFrame,
    menus: DataFrame,
) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row (anti joins)."""

    def orphans(child: DataFrame, table: str, ref: str, parent: DataFrame) -> DataFrame:
        keys = parent.select(F.col("id").alias(ref))
        return (
            child.filter(F.col(ref).isNotNull())
            .join(keys, ref, "left_anti")
            .select(F.lit(table).alias("table_name"), "id", F.lit(ref).alias("ref_column"), F.col(ref).alias("ref_value"))
        )

    return (
        orphans(results, "match_results", "user_id", athletes)
        .unionByName(orphans(targets, "target_races", "user_id", athletes))
        .unionByName(orphans(menus, "practice_menus", "session_id", sessions))
    )


def _violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """One row per (id, column) whose rule is broken; a NULL rule result is no break."""
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(col)) for col, rule in rules.items()]))
    return df.select(F.lit(table).alias("table_name"), "id", F.explode(broken).alias("column_name"))


def _outside(col: str, values) -> Column:
    return ~F.col(col).isin(*values)


def _negative(col: str) -> Column:
    return F.col(col) < 0


def domain_rules(table: str) -> dict[str, Column]:
    """The entry forms' rule per column of a stored table: True where a value breaks it."""
    if table == "match_results":
        return {
            "event_name": _outside("event_name", EVENTS),
            "round": _outside("round", ROUNDS),
            "status": _outside("status", STATUSES),
            "weather": _outside("weather", WEATHERS),
        }
    if table == "practice_menus":
        return {
            "category": _outside("category", CATEGORIES),
            "purpose": _outside("purpose", PURPOSES),
            "rpe": ~F.col("rpe").between(1, 10),
            "menu_name": ~has_text("menu_name"),
            **{c: _negative(c) for c in MENU_SENTINEL_COLUMNS},
        }
    if table == "practice_sessions":
        return {
            "sleep_hours": ~F.col("sleep_hours").between(0, 24),
            "waking_hr": ~F.col("waking_hr").between(0, 200),
            **{c: _negative(c) for c in ["body_weight", "calorie", "protein", "fat", "carbo", "creatine_g"]},
        }
    if table == "target_races":
        return {"race_name": F.col("race_name") == F.lit(""), "target_time": _negative("target_time")}
    raise ValueError(f"no entry-form rules for {table}")


def with_violations(df: DataFrame, table: str) -> DataFrame:
    """``df`` plus ``violations``: the columns whose value breaks its rule (empty when none)."""
    rules = domain_rules(table)
    return df.withColumn("violations", F.array_compact(F.array(*[F.when(r, F.lit(c)) for c, r in rules.items()])))


def domain_violations(results: DataFrame, sessions: DataFrame, menus: DataFrame, targets: DataFrame) -> DataFrame:
    """Every stored value outside the entry forms' vocabularies and ranges."""
    return (
        _violations(results, "match_results", domain_rules("match_results"))
        .unionByName(_violations(menus, "practice_menus", domain_rules("practice_menus")))
        .unionByName(_violations(sessions, "practice_sessions", domain_rules("practice_sessions")))
        .unionByName(_violations(targets, "target_races", domain_rules("target_races")))
    )


def _positive_or_null(col: str) -> Column:
    return F.when(F.col(col) > 0, F.col(col)).alias(col)


def clean_session_sentinels(sessions: DataFrame) -> DataFrame:
    """The diary form's 'not entered' zeros (and negatives) become NULL."""
    return sessions.select(
        *[_positive_or_null(c) if c in SESSION_SENTINEL_COLUMNS else F.col(c) for c in sessions.columns]
    )


def clean_menu_sentinels(menus: DataFrame) -> DataFrame:
    """The menu form's 'not entered' zeros and its 'not set' purpose become NULL."""
    cols = []
    for c in menus.columns:
        if c in MENU_SENTINEL_COLUMNS:
            cols.append(_positive_or_null(c))
        elif c == "purpose":
            cols.append(F.nullif(F.col(c), F.lit(PURPOSE_UNSET)).alias(c))
        else:
            cols.append(F.col(c))
    return menus.select(*cols)


def sheet_defaults(sheet_rows: DataFrame) -> DataFrame:
    """Opt-in fill of empty meet-sheet cells with the entry form's starting values."""
    types = dict(sheet_rows.dtypes)
    return sheet_rows.select(*[
        F.coalesce(F.col(c), F.lit(SHEET_DEFAULTS[c]).cast(types[c])).alias(c) if c in SHEET_DEFAULTS else F.col(c)
        for c in sheet_rows.columns
    ])


CHECK_REFERENCES_SQL = """
SELECT 'match_results' AS table_name, r.id, 'user_id' AS ref_column, r.user_id AS ref_value
FROM match_results r WHERE r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT id FROM athletes)
UNION ALL
SELECT 'target_races', t.id, 'user_id', t.user_id
FROM target_races t WHERE t.user_id IS NOT NULL AND t.user_id NOT IN (SELECT id FROM athletes)
UNION ALL
SELECT 'practice_menus', m.id, 'session_id', m.session_id
FROM practice_menus m WHERE m.session_id IS NOT NULL AND m.session_id NOT IN (SELECT id FROM practice_sessions)
"""


def _in_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


DOMAIN_VIOLATIONS_SQL = f"""
SELECT 'match_results' AS table_name, id, 'event_name' AS column_name FROM match_results WHERE event_name NOT IN ({_in_list(EVENTS)})
UNION ALL SELECT 'match_results', id, 'round' FROM match_results WHERE round NOT IN ({_in_list(ROUNDS)})
UNION ALL SELECT 'match_results', id, 'status' FROM match_results WHERE status NOT IN ({_in_list(STATUSES)})
UNION ALL SELECT 'match_results', id, 'weather' FROM match_results WHERE weather NOT IN ({_in_list(WEATHERS)})
UNION ALL SELECT 'practice_menus', id, 'category' FROM practice_menus WHERE category NOT IN ({_in_list(CATEGORIES)})
UNION ALL SELECT 'practice_menus', id, 'purpose' FROM practice_menus WHERE purpose NOT IN ({_in_list(PURPOSES)})
UNION ALL SELECT 'practice_menus', id, 'rpe' FROM practice_menus WHERE rpe < 1 OR rpe > 10
UNION ALL SELECT 'practice_menus', id, 'menu_name' FROM practice_menus
  WHERE regexp_replace(menu_name, '[\\s\\x{{3000}}\\x{{00A0}}\\x{{2000}}-\\x{{200B}}\\x{{FEFF}}\\x{{1680}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{0085}}]', '', 'g') = ''
UNION ALL SELECT 'practice_menus', id, 'distance' FROM practice_menus WHERE distance < 0
UNION ALL SELECT 'practice_menus', id, 'weight' FROM practice_menus WHERE weight < 0
UNION ALL SELECT 'practice_menus', id, 'reps' FROM practice_menus WHERE reps < 0
UNION ALL SELECT 'practice_menus', id, 'sets' FROM practice_menus WHERE sets < 0
UNION ALL SELECT 'practice_sessions', id, 'sleep_hours' FROM practice_sessions WHERE sleep_hours < 0 OR sleep_hours > 24
UNION ALL SELECT 'practice_sessions', id, 'waking_hr' FROM practice_sessions WHERE waking_hr < 0 OR waking_hr > 200
UNION ALL SELECT 'practice_sessions', id, 'body_weight' FROM practice_sessions WHERE body_weight < 0
UNION ALL SELECT 'practice_sessions', id, 'calorie' FROM practice_sessions WHERE calorie < 0
UNION ALL SELECT 'practice_sessions', id, 'protein' FROM practice_sessions WHERE protein < 0
UNION ALL SELECT 'practice_sessions', id, 'fat' FROM practice_sessions WHERE fat < 0
UNION ALL SELECT 'practice_sessions', id, 'carbo' FROM practice_sessions WHERE carbo < 0
UNION ALL SELECT 'practice_sessions', id, 'creatine_g' FROM practice_sessions WHERE creatine_g < 0
UNION ALL SELECT 'target_races', id, 'race_name' FROM target_races WHERE race_name = ''
UNION ALL SELECT 'target_races', id, 'target_time' FROM target_races WHERE target_time < 0
"""

CLEAN_SESSION_SENTINELS_SQL = """
SELECT id, user_id, date,
  CASE WHEN sleep_hours > 0 THEN sleep_hours END AS sleep_hours,
  CASE WHEN body_weight > 0 THEN body_weight END AS body_weight, memo,
  CASE WHEN calorie > 0 THEN calorie END AS calorie,
  CASE WHEN protein > 0 THEN protein END AS protein,
  CASE WHEN fat > 0 THEN fat END AS fat,
  CASE WHEN carbo > 0 THEN carbo END AS carbo,
  CASE WHEN waking_hr > 0 THEN waking_hr END AS waking_hr,
  CASE WHEN creatine_g > 0 THEN creatine_g END AS creatine_g
FROM practice_sessions
"""

CLEAN_MENU_SENTINELS_SQL = """
SELECT id, session_id, category, menu_name, nullif(purpose, '設定なし') AS purpose, rpe,
  CASE WHEN distance > 0 THEN distance END AS distance,
  CASE WHEN weight > 0 THEN weight END AS weight,
  CASE WHEN reps > 0 THEN reps END AS reps,
  CASE WHEN sets > 0 THEN sets END AS sets,
  time_seconds, times_detail
FROM practice_menus
"""

SHEET_DEFAULTS_SQL = """
SELECT sheet_id, row_no, meet_date, competition_name, athlete_name,
  coalesce(event_name, '100m') AS event_name, coalesce(round, '予選') AS round,
  coalesce(status, '記録あり') AS status, coalesce(mark, 0.0) AS mark, coalesce(wind, 0.0) AS wind,
  coalesce(weather, '晴れ') AS weather, coalesce(temperature, 20.0) AS temperature,
  CAST(coalesce(caffeine_mg, 0) AS INTEGER) AS caffeine_mg, coalesce(attempts_detail, '') AS attempts_detail,
  coalesce(match_memo, '') AS match_memo, submitted_at
FROM meet_sheet_rows
"""


def split_by_reference(child: DataFrame, parent: DataFrame, ref: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``ref`` is NULL or names a parent id, rows whose ``ref`` names none)."""
    keys = parent.select(F.col("id").alias(ref))
    valid = child.filter(F.col(ref).isNull()).unionByName(child.join(keys, ref, "left_semi"))
    orphans = child.filter(F.col(ref).isNotNull()).join(keys, ref, "left_anti")
    return valid, orphans


def drop_blank_menus(documents: DataFrame) -> DataFrame:
    """Diary documents without the menus whose name is blank; kept names are not trimmed."""
    return documents.withColumn("menus", F.filter("menus", lambda m: has_text(m["menu_name"])))


def admit_targets(targets: DataFrame) -> DataFrame:
    """Goal races the entry form accepts: a non-empty race name (blanks and a target of 0 pass)."""
    return targets.filter(F.length("race_name") > 0)
