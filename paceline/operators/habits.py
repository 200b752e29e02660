"""Training habits: how fast load rises, runs of training days, and exercises that go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.training import DAILY_TRAINING_LOAD_SQL, daily_training_load

SHORT_DAYS, LONG_DAYS = 7, 28


def training_load_ratio(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Per athlete and practice day, the load of the last 7 and 28 calendar days and the ratio of their daily averages.

    A ratio is 1 while the load is steady.  It is NULL without any load in the 28
    days, and until 28 days have passed since the athlete's first session.  An
    athlete has one row per day here, so a window never holds more rows than the
    athlete has days, however many sessions those had.
    """
    days = daily_training_load(sessions, menus).select("user_id", "date", "sprint_load", "weight_load")
    mine = Window.partitionBy("user_id").orderBy(F.unix_date("date"))
    last = lambda n: mine.rangeBetween(1 - n, 0)
    known = F.datediff("date", F.min("date").over(mine.rowsBetween(Window.unboundedPreceding, 0))) >= LONG_DAYS - 1
    sums = days.select(
        "user_id", "date", known.alias("known"),
        *[F.sum(f"{kind}_load").over(last(n)).alias(f"{kind}_{n}") for kind in ("sprint", "weight") for n in (SHORT_DAYS, LONG_DAYS)])

    def ratio(kind: str) -> F.Column:
        short, long = F.col(f"{kind}_{SHORT_DAYS}"), F.col(f"{kind}_{LONG_DAYS}")
        return F.when(F.col("known") & (long != 0), short * (LONG_DAYS / SHORT_DAYS) / long).alias(f"{kind}_ratio")

    return sums.select("user_id", "date", "sprint_7", "sprint_28", ratio("sprint"), "weight_7", "weight_28", ratio("weight"))


TRAINING_LOAD_RATIO_SQL = f"""
WITH daily AS ({DAILY_TRAINING_LOAD_SQL}), sums AS (
  SELECT a.user_id, a.date, (SELECT min(date) FROM practice_sessions s WHERE s.user_id = a.user_id) AS first_day,
    sum(CASE WHEN b.date > a.date - 7 THEN b.sprint_load ELSE 0 END) AS sprint_7, sum(b.sprint_load) AS sprint_28,
    sum(CASE WHEN b.date > a.date - 7 THEN b.weight_load ELSE 0 END) AS weight_7, sum(b.weight_load) AS weight_28
  FROM daily a JOIN daily b ON b.user_id = a.user_id AND b.date BETWEEN a.date - 27 AND a.date
  GROUP BY a.user_id, a.date
)
SELECT user_id, date, sprint_7, sprint_28,
  CASE WHEN date >= first_day + 27 AND sprint_28 <> 0 THEN 4 * sprint_7 / sprint_28 END AS sprint_ratio,
  weight_7, weight_28,
  CASE WHEN date >= first_day + 27 AND weight_28 <> 0 THEN 4 * weight_7 / weight_28 END AS weight_ratio
FROM sums
"""


def practice_streaks(sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Each athlete's runs of consecutive training days, and the days of rest before each.

    A training day has a session with at least one menu.  Sessions are reduced to
    distinct days before they are put in order, so a busy account costs no more
    than its number of days.
    """
    trained = sessions.join(menus.select(F.col("session_id").alias("id")), "id", "left_semi")
    days = trained.filter("user_id IS NOT NULL AND date IS NOT NULL").select("user_id", "date").distinct()
    mine = Window.partitionBy("user_id")
    # Consecutive days keep the same distance from their place in the list.
    run = F.date_sub("date", F.row_number().over(mine.orderBy("date")))
    streaks = days.withColumn("run", run).groupBy("user_id", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"))
    rest = F.datediff("first_day", F.lag("last_day").over(mine.orderBy("first_day"))) - 1
    return streaks.select("user_id", "first_day", "last_day", "days", rest.alias("rest_days"))


PRACTICE_STREAKS_SQL = """
WITH days AS (
  SELECT DISTINCT s.user_id, s.date FROM practice_sessions s JOIN practice_menus m ON m.session_id = s.id
  WHERE s.user_id IS NOT NULL AND s.date IS NOT NULL
), firsts AS (
  SELECT user_id, date FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM days p WHERE p.user_id = d.user_id AND p.date = d.date - 1)
), lasts AS (
  SELECT user_id, date FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM days n WHERE n.user_id = d.user_id AND n.date = d.date + 1)
), streaks AS (
  SELECT f.user_id, f.date AS first_day, min(l.date) AS last_day
  FROM firsts f JOIN lasts l ON l.user_id = f.user_id AND l.date >= f.date GROUP BY f.user_id, f.date
)
SELECT user_id, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS days,
  CAST(first_day - (SELECT max(p.date) FROM days p WHERE p.user_id = s.user_id AND p.date < s.first_day) - 1 AS INTEGER) AS rest_days
FROM streaks s
"""


def menus_trained_together(menus: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more exercises that at least ``least_share`` of all sessions hold together.

    ``lift`` compares a set's share of the sessions with what independent choices
    would give: above 1, its exercises go together.  Frequent sets are grown in
    parallel from compressed prefix trees, without listing the subsets of any session.
    """
    held = menus.filter("session_id IS NOT NULL AND menu_name IS NOT NULL").groupBy("session_id").agg(F.collect_set("menu_name").alias("items"))
    held = held.checkpoint()
    total = menus.select("session_id").filter("session_id IS NOT NULL").distinct().count()
    if not held.take(1):
        return menus.sparkSession.createDataFrame([], "menus array<string>, sessions long, share double, lift double")
    # Rounding must not lose sets that are just frequent enough; the filter below is exact.
    found = FPGrowth(itemsCol="items", minSupport=least_share * (1 - 1e-9) * total / held.count()).fit(held).freqItemsets
    found = found.filter(F.col("freq") >= F.lit(least_share * total) * (1 - 1e-12)).checkpoint()
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("own"))
    sets = found.filter(F.size("items") > 1).select(F.array_sort("items").alias("menus"), F.col("freq").alias("sessions"))
    chance = sets.select("*", F.explode("menus").alias("item")).join(single, "item").groupBy("menus", "sessions").agg(
        F.sort_array(F.collect_list("own")).alias("own"))
    share = F.col("sessions") / total
    return chance.select("menus", "sessions", share.alias("share"), (share / F.aggregate("own", F.lit(1.0), lambda a, b: a * b)).alias("lift"))
