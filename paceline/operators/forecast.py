"""Forecasts of coming races from earlier marks and from the training before them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions import is_valid_status, parse_day
from paceline.operators.peaking import in_windows
from paceline.operators.training import daily_training_load

FORM = ["known", "usual", "latest"]
TRAINING = ["practice_days", "sprint", "weight", "sleep"]
KEY = ["user_id", "event_name", "day"]
USUAL_SLEEP = 7.5  # hours, where none is noted


def _dated_marks(results: DataFrame) -> DataFrame:
    """Races with a mark: ``result_id``, ``user_id``, ``event_name``, ``day`` and ``mark``."""
    return (
        results.filter(is_valid_status("status") & F.col("user_id").isNotNull() & (F.col("time_seconds") > 0))
        .select(F.col("id").alias("result_id"), "user_id", "event_name", parse_day("date").alias("day"), F.col("time_seconds").alias("mark"))
        .filter("day IS NOT NULL")
    )


def _form(races: DataFrame, as_of: dt.date) -> DataFrame:
    """Every race day of an athlete and event with the form shown on earlier days, before ``as_of``.

    Marks are logarithms relative to the event's average (``level``), so that all
    events can be learned from together.  ``usual`` is the athlete's average, drawn
    towards the event's while there are few marks; ``latest`` is how far the last mark
    was from it.  ``target`` is the day's own average, NULL from ``as_of`` on.
    """
    past = F.when((F.col("day") < F.lit(as_of)) & (F.col("mark") < float("inf")), F.log("mark"))
    marks = races.withColumn("log_mark", past)
    levels = marks.groupBy("event_name").agg(F.avg("log_mark").alias("level"), F.min("log_mark").alias("lowest"), F.max("log_mark").alias("highest")).filter("level IS NOT NULL")
    days = marks.groupBy(*KEY).agg(F.count("log_mark").alias("n"), F.avg("log_mark").alias("average"), F.max_by("log_mark", "result_id").alias("last"))
    relative = days.join(levels, "event_name").withColumns({"target": F.col("average") - F.col("level"), "last": F.col("last") - F.col("level")})
    earlier = Window.partitionBy("user_id", "event_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    count = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    usual = F.coalesce(F.sum(F.col("n") * F.col("target")).over(earlier), F.lit(0.0)) / (count + 1)
    return relative.select(
        *KEY, "n", "target", "level", "lowest", "highest", (count > 0).cast("double").alias("known"), usual.alias("usual"),
        F.coalesce(F.last("last", ignorenulls=True).over(earlier) - usual, F.lit(0.0)).alias("latest"))


def _training(days: DataFrame, sessions: DataFrame, menus: DataFrame) -> DataFrame:
    """Practice in the 15 days up to each race day of an athlete; no row without any."""
    race_days = days.select("user_id", F.col("day").alias("race_day")).distinct()
    load = lambda c: F.log1p(F.greatest(F.sum(c), F.lit(0.0)))
    return in_windows(race_days, daily_training_load(sessions, menus)).groupBy("user_id", F.col("race_day").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("practice_days"), load("sprint_load").alias("sprint"), load("weight_load").alias("weight"),
        F.avg(F.when(F.col("sleep_hours").between(1, 24), F.col("sleep_hours"))).alias("sleep"))


def race_forecast(results: DataFrame, sessions: DataFrame, menus: DataFrame, as_of: dt.date) -> DataFrame:
    """Every race on or after ``as_of`` with its ``mark`` and the ``forecast`` that was possible before ``as_of``.

    A linear model learns from all earlier races how marks follow from the
    athlete's form and training.  Forecasts stay within the marks seen in the
    event; an event without earlier marks has none.  An athlete without earlier marks starts from
    the event's average.
    """
    races = _dated_marks(results)
    form = _form(races, as_of)
    given = form.join(_training(form, sessions, menus), ["user_id", "day"], "left").fillna(USUAL_SLEEP, ["sleep"]).fillna(0.0, TRAINING)
    given = VectorAssembler(inputCols=FORM + TRAINING, outputCol="features").transform(given).checkpoint()
    coming = races.filter(F.col("day") >= F.lit(as_of)).select("result_id", *KEY, "mark")
    seen = given.filter("target IS NOT NULL")
    if not seen.take(1):
        return coming.select("result_id", "event_name", "mark", F.lit(None).cast("double").alias("forecast"))
    model = LinearRegression(labelCol="target", weightCol="n", regParam=1e-6, solver="normal").fit(seen)
    log_mark = F.greatest(F.least(F.col("level") + F.col("prediction"), F.col("highest")), F.col("lowest"))
    forecasts = model.transform(given.filter(F.col("day") >= F.lit(as_of))).select(*KEY, F.exp(log_mark).alias("forecast"))
    return coming.join(forecasts, KEY, "left").select("result_id", "event_name", "mark", "forecast")
