"""Training-diary reports: the practice fact, lifts, sprints, diary and daily load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions import best_rep_time, lift_label, sprint_load, weight_load
from paceline.functions.vocab import SPRINT, WEIGHTS
from paceline.schemas import MENU_ITEM

SESSION_FACT_COLUMNS = [
    "user_id", "session_id", "date", "sleep_hours", "body_weight", "memo", "calorie",
    "protein", "fat", "carbo", "waking_hr", "creatine_g",
]
MENU_FACT_COLUMNS = [
    "menu_id", "category", "menu_name", "purpose", "rpe", "distance", "time_seconds",
    "times_detail", "weight", "reps", "sets",
]
CONDITION_COLUMNS = ["sleep_hours", "waking_hr", "protein", "fat", "carbo", "creatine_g"]
DAILY_LOAD_COLUMNS = ["user_id", "date", "sprint_load", "weight_load", *CONDITION_COLUMNS]


def _sessions(sessions: DataFrame, *cols: str) -> DataFrame:
    return sessions.select(F.col("id").alias("session_id"), *cols)


def _menus(menus: DataFrame) -> DataFrame:
    return menus.withColumnRenamed("id", "menu_id")


def practice_fact(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Sessions left-joined to their menus: one row per menu, one padded row per empty session."""
    s = sessions.withColumnRenamed("id", "session_id")
    return s.join(_menus(menus), "session_id", "left").select(*SESSION_FACT_COLUMNS, *MENU_FACT_COLUMNS)


def menu_details(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Every menu of an existing session with that session's athlete and day."""
    return _menus(menus).join(_sessions(sessions, "user_id", "date"), "session_id").select(
        "menu_id", "session_id", "user_id", "date", "category", "menu_name", "rpe", "purpose",
        "time_seconds", "distance", "weight", "reps", "sets",
    )


def sprint_observations(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Timed sprint menus with effort and the night's sleep, for sprint-time charts."""
    timed = _menus(menus).filter((F.col("category") == SPRINT) & (F.col("time_seconds") > 0))
    return timed.join(_sessions(sessions, "user_id", "date", "sleep_hours"), "session_id").select(
        "menu_id", "user_id", "date", "menu_name", "rpe", "sleep_hours", "time_seconds"
    )


def sprint_condition_correlation(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """How sprint times go with effort (rpe) and sleep, per athlete and exercise.

    Pearson's coefficient over the pairs with both values; NULL if either side
    has fewer than two different values.
    """
    columns = []
    for name, measure in (("rpe", "rpe"), ("sleep", "sleep_hours")):
        other, time = F.col(measure).cast("double"), F.when(F.col(measure).isNotNull(), F.col("time_seconds"))
        varied = (F.min(time) < F.max(time)) & (F.min(other) < F.max(other))
        pearson = F.try_divide(F.covar_pop(time, other), F.stddev_pop(time) * F.stddev_pop(F.when(time.isNotNull(), other)))
        columns += [F.count(time).alias(f"{name}_pairs"), F.when(varied, F.round(F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0)), 4)).alias(f"{name}_corr")]
    return sprint_observations(sessions, menus).groupBy("user_id", "menu_name").agg(*columns)


SPRINT_CONDITION_CORRELATION_SQL = """
SELECT user_id, menu_name, count(m.rpe) AS rpe_pairs,
  CASE WHEN count(DISTINCT m.time_seconds) FILTER (WHERE m.rpe IS NOT NULL) > 1 AND count(DISTINCT m.rpe) > 1 THEN round(corr(m.time_seconds, m.rpe), 4) END AS rpe_corr,
  count(s.sleep_hours) AS sleep_pairs,
  CASE WHEN count(DISTINCT m.time_seconds) FILTER (WHERE s.sleep_hours IS NOT NULL) > 1 AND count(DISTINCT s.sleep_hours) > 1 THEN round(corr(m.time_seconds, s.sleep_hours), 4) END AS sleep_corr
FROM practice_menus m JOIN practice_sessions s ON s.id = m.session_id
WHERE m.category = 'スプリント' AND m.time_seconds > 0 GROUP BY user_id, menu_name
"""


def lift_observations(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Weight menus with a recorded load, with their athlete and day."""
    lifts = _menus(menus).filter((F.col("category") == WEIGHTS) & (F.col("weight") > 0))
    return lifts.join(_sessions(sessions, "user_id", "date"), "session_id").select(
        "menu_id", "user_id", "date", "menu_name", "purpose", "weight", "reps", "sets"
    )


def lift_daily_max(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Heaviest weight per athlete, day and lift label 'menu (purpose)'."""
    return (
        lift_observations(sessions, menus)
        .groupBy("user_id", "date", lift_label("menu_name", "purpose").alias("menu_with_purpose"))
        .agg(F.max("weight").alias("weight"))
    )


def lift_progression(sessions: DataFrame, menus: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One row per athlete and day with the day's heaviest weight of each lift.

    ``weights`` maps each lift label of the day to its weight, so the table
    keeps its two keys and one column however many exercises are written down.
    With ``labels``, those lifts get a column each instead, NULL on days without.
    """
    daily = lift_daily_max(sessions, menus)
    if labels is not None:
        return daily.groupBy("user_id", "date").pivot("menu_with_purpose", labels).agg(F.max("weight"))
    entry = F.struct("menu_with_purpose", "weight")
    return daily.filter("menu_with_purpose IS NOT NULL").groupBy("user_id", "date").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("weights"))


def best_rep_times(menus: DataFrame) -> DataFrame:
    """Best rep time read from each menu's typed list; NULL when an entry is unreadable."""
    return menus.filter(F.col("times_detail").isNotNull()).select(
        F.col("id").alias("menu_id"), "times_detail", best_rep_time("times_detail").alias("best_time")
    )


def session_loads(menus: DataFrame) -> DataFrame:
    """Sprint load and tonnage summed per session (map-side combined before the shuffle)."""
    return menus.groupBy("session_id").agg(
        F.sum(sprint_load()).alias("sprint_load"), F.sum(weight_load()).alias("weight_load")
    )


def daily_training_load(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Per athlete and day: summed sprint load and tonnage, and the day's max conditions.

    Menus are reduced to one row per session before the join, and sessions to
    one row per day with partial aggregation, so neither a session with many
    menus nor an athlete with many sessions concentrates work in one task.
    The join is shuffled: there is a load for nearly every session, many times
    larger in memory than the files let Spark expect.
    """
    per_session = _sessions(sessions, "user_id", "date", *CONDITION_COLUMNS).join(
        session_loads(menus).hint("merge"), "session_id", "left"
    )
    return per_session.groupBy("user_id", "date").agg(
        F.coalesce(F.sum("sprint_load"), F.lit(0.0)).alias("sprint_load"),
        F.coalesce(F.sum("weight_load"), F.lit(0.0)).alias("weight_load"),
        *[F.max(c).alias(c) for c in CONDITION_COLUMNS],
    )


def menu_item(prefix: str = "") -> F.Column:
    """One menu as the struct used inside diary ``menus`` arrays."""
    return F.struct(*[F.col(prefix + f.name).alias(f.name) for f in MENU_ITEM.fields])


def daily_diary(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Per athlete and day: the first session (lowest id) whole, and all the day's menus.

    The header is chosen with ``min_by`` and the menus collected with their
    (session id, menu id) sort key, then ordered inside the array and the key
    dropped by field extraction, so the work is one aggregation keyed by
    (user_id, date) with no interpreted lambda.
    """
    fact = practice_fact(sessions, menus)
    keyed_menu = F.when(
        F.col("menu_id").isNotNull(),
        F.struct(F.col("session_id").alias("k1"), F.col("menu_id").alias("k2"), menu_item().alias("m")),
    )
    header = F.struct("session_id", "sleep_hours", "waking_hr", "memo")
    day = fact.groupBy("user_id", "date").agg(
        F.min_by(header, F.col("session_id")).alias("h"),
        F.collect_list(keyed_menu).alias("ms"),
    )
    return day.select(
        "user_id",
        "date",
        F.col("h.session_id").alias("header_session_id"),
        F.col("h.sleep_hours").alias("sleep_hours"),
        F.col("h.waking_hr").alias("waking_hr"),
        F.col("h.memo").alias("memo"),
        F.sort_array("ms").getField("m").alias("menus"),
    )


def diary_archive(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """One diary entry per athlete and day, header from the day's first session."""
    return daily_diary(sessions, menus)


PRACTICE_FACT_SQL = """
SELECT s.user_id, s.id AS session_id, s.date, s.sleep_hours, s.body_weight, s.memo, s.calorie,
  s.protein, s.fat, s.carbo, s.waking_hr, s.creatine_g,
  m.id AS menu_id, m.category, m.menu_name, m.purpose, m.rpe, m.distance, m.time_seconds,
  m.times_detail, m.weight, m.reps, m.sets
FROM practice_sessions s LEFT JOIN practice_menus m ON m.session_id = s.id
"""

MENU_DETAILS_SQL = """
SELECT m.id AS menu_id, m.session_id, s.user_id, s.date, m.category, m.menu_name, m.rpe, m.purpose,
  m.time_seconds, m.distance, m.weight, m.reps, m.sets
FROM practice_menus m JOIN practice_sessions s ON m.session_id = s.id
"""

SPRINT_OBSERVATIONS_SQL = """
SELECT m.id AS menu_id, s.user_id, s.date, m.menu_name, m.rpe, s.sleep_hours, m.time_seconds
FROM practice_menus m JOIN practice_sessions s ON m.session_id = s.id
WHERE m.category = 'スプリント' AND m.time_seconds > 0
"""

LIFT_OBSERVATIONS_SQL = """
SELECT m.id AS menu_id, s.user_id, s.date, m.menu_name, m.purpose, m.weight, m.reps, m.sets
FROM practice_menus m JOIN practice_sessions s ON m.session_id = s.id
WHERE m.category = 'ウエイト' AND m.weight > 0
"""

LIFT_DAILY_MAX_SQL = """
SELECT s.user_id, s.date, m.menu_name || ' (' || coalesce(m.purpose, '意図なし') || ')' AS menu_with_purpose,
  max(m.weight) AS weight
FROM practice_menus m JOIN practice_sessions s ON m.session_id = s.id
WHERE m.category = 'ウエイト' AND m.weight > 0
GROUP BY 1, 2, 3
"""

DAILY_TRAINING_LOAD_SQL = """
WITH ml AS (
  SELECT session_id,
    sum(CASE WHEN category = 'スプリント' THEN coalesce(CAST(distance AS DOUBLE) * rpe * rpe, 0) ELSE 0 END) AS sl,
    sum(CASE WHEN category = 'ウエイト' THEN coalesce(CAST(weight AS DOUBLE) * reps * sets, 0) ELSE 0 END) AS wl
  FROM practice_menus GROUP BY session_id
)
SELECT s.user_id, s.date, CAST(coalesce(sum(ml.sl), 0) AS DOUBLE) AS sprint_load,
  CAST(coalesce(sum(ml.wl), 0) AS DOUBLE) AS weight_load,
  max(s.sleep_hours) AS sleep_hours, max(s.waking_hr) AS waking_hr, max(s.protein) AS protein,
  max(s.fat) AS fat, max(s.carbo) AS carbo, max(s.creatine_g) AS creatine_g
FROM practice_sessions s LEFT JOIN ml ON ml.session_id = s.id
GROUP BY s.user_id, s.date
"""

DIARY_DAY_SQL = """
WITH hdr AS (
  SELECT user_id, date, arg_min(id, id) AS header_session_id FROM practice_sessions GROUP BY user_id, date
), mn AS (
  SELECT s.user_id, s.date,
    list({'category': m.category, 'menu_name': m.menu_name, 'rpe': m.rpe, 'purpose': m.purpose,
          'time_seconds': m.time_seconds, 'distance': m.distance, 'weight': m.weight, 'reps': m.reps,
          'sets': m.sets} ORDER BY s.id, m.id) AS menus
  FROM practice_sessions s JOIN practice_menus m ON m.session_id = s.id
  GROUP BY s.user_id, s.date
), diary AS (
  SELECT h.user_id, h.date, h.header_session_id, s.sleep_hours, s.waking_hr, s.memo,
    coalesce(mn.menus, []) AS menus
  FROM hdr h JOIN practice_sessions s ON s.id = h.header_session_id
  LEFT JOIN mn ON mn.user_id = h.user_id AND mn.date = h.date
)
"""

DIARY_ARCHIVE_SQL = DIARY_DAY_SQL + "SELECT user_id, date, header_session_id, sleep_hours, waking_hr, memo, menus FROM diary"

BEST_REP_TIMES_SQL = """
WITH t AS (
  SELECT id, times_detail,
    list_filter(
      list_transform(
        string_split(translate(times_detail, '０１２３４５６７８９．', '0123456789.'), ','),
        lambda x: regexp_replace(x, '^[\\s\\x{3000}\\x{00A0}]+|[\\s\\x{3000}\\x{00A0}]+$', '', 'g')),
      lambda x: x <> '') AS toks
  FROM practice_menus WHERE times_detail IS NOT NULL
)
SELECT id AS menu_id, times_detail,
  CASE WHEN len(toks) > 0 AND list_bool_and(list_transform(toks,
         lambda x: regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')))
       THEN list_min(list_transform(toks, lambda x: TRY_CAST(x AS DOUBLE))) END AS best_time
FROM t
"""
