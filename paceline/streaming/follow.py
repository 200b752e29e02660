"""Streams that follow posted bodies as they arrive: sessions of activity, and new personal bests."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paceline.functions import best_of, is_field_event, is_valid_status
from paceline.schemas import SUBMISSIONS
from paceline.sources.ingest import RESULT_FIELDS, parse_bodies
from paceline.streaming.jobs import REFERENCE_ATHLETES, open_with_reference, read_stream

PAUSE = "30 minutes"
LATENESS = "10 minutes"
# Bests as they stood when the stream first started.
REFERENCE_BESTS = "stream_reference_bests"


def _to_files(rows: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append ``rows`` to the files in ``out``; with the checkpoint, every row is written once however often the stream stops."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


# -- sessions of activity ----------------------------------------------------------


def write_heartbeat(submissions: DataFrame, folder: str) -> None:
    """Write a row that holds nothing but a time, late enough to end every session of ``submissions``."""
    at = F.max("received_at") + F.expr(f"INTERVAL {PAUSE} + INTERVAL {LATENESS} + INTERVAL 1 second")
    submissions.agg(at.alias("received_at")).select(
        *[F.col(f.name) if f.name == "received_at" else F.lit(None).cast(f.dataType).alias(f.name) for f in SUBMISSIONS.fields]
    ).write.mode("append").parquet(folder)


def activity_sessions(posts: DataFrame) -> DataFrame:
    """Each athlete's posts in sessions: a pause of 30 minutes ends one.  For streams and tables alike.

    A session is reported once, when it has ended.  Posts that arrive over 10
    minutes out of order may come too late for theirs.  Copies of a request carry its
    time, so they are recognised, or dropped as late, however much later they come.
    """
    timed = posts.withWatermark("received_at", LATENESS)
    # Heartbeats have no athlete.  The condition names the time, or it would be applied before they could move the clock.
    own = timed.filter(F.when(F.col("received_at").isNotNull(), F.col("user_id")).isNotNull())
    kinds = {"practices": "practice", "results": "result", "targets": "target"}
    return (
        own.dropDuplicates(["request_id", "received_at"])
        .groupBy("user_id", F.session_window("received_at", PAUSE).alias("session"))
        .agg(F.min("received_at").alias("started_at"), F.max("received_at").alias("last_at"), F.count(F.lit(1)).alias("posts"),
             *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()])
        .select("user_id", "started_at", "last_at", "posts", *kinds)
    )


def start_activity_stream(
    spark: SparkSession, source: str, heartbeats: str, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write sessions of activity to ``out`` as they end, while posts land under ``source``.

    While no posts arrive, the stream does not know how late it is; rows in the
    folder ``heartbeats`` (see ``write_heartbeat``) tell it.
    """
    posts = read_stream(spark, source, SUBMISSIONS, max_files_per_trigger)
    return _to_files(activity_sessions(posts.unionByName(read_stream(spark, heartbeats, SUBMISSIONS, None))), out, checkpoint, available_now)


SUBMISSION_ACTIVITY_SQL = """
WITH posts AS (
  SELECT DISTINCT request_id, received_at, kind, user_id FROM submissions WHERE user_id IS NOT NULL
), marked AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w >= INTERVAL 30 MINUTE, true) AS starts
  FROM posts WINDOW w AS (PARTITION BY user_id ORDER BY received_at, request_id)
), numbered AS (
  SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY received_at, request_id ROWS UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT user_id, min(received_at) AS started_at, max(received_at) AS last_at, count(*) AS posts,
  count(*) FILTER (WHERE kind = 'practice') AS practices, count(*) FILTER (WHERE kind = 'result') AS results,
  count(*) FILTER (WHERE kind = 'target') AS targets
FROM numbered GROUP BY user_id, n
"""


# -- new personal bests --------------------------------------------------------------


def stored_bests(results: DataFrame) -> DataFrame:
    """The best valid mark above 0 per athlete and event, whatever its day."""
    marks = results.filter(is_valid_status("status") & (F.col("time_seconds") > 0) & F.col("user_id").isNotNull())
    return marks.groupBy("user_id", "event_name").agg(best_of("time_seconds").alias("stored"))


def _announce(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The posts of one athlete and event that beat every earlier mark; the state is the best so far."""
    posts = pd.concat(list(batches)).sort_values(["received_at", "request_id"])
    # Marks of field events count as negative, so that less is better.
    sign = posts["sign"].iloc[0]
    turned = posts["mark"] * sign
    before = state.get[0] if state.exists else posts["stored"].iloc[0] * sign
    best = turned.cummin().shift().fillna(float("inf")).clip(upper=before if pd.notna(before) else float("inf"))
    state.update((min(turned.min(), best.iloc[0]),))
    beaten = (turned < best) & (best != float("inf"))
    yield pd.DataFrame({
        "request_id": posts["request_id"], "user_id": key[0], "event_name": key[1], "mark": posts["mark"], "previous_best": best * sign})[beaten]


def new_bests(posts: DataFrame, athletes: DataFrame, bests: DataFrame) -> DataFrame:
    """Posted results that beat their athlete's best mark in the event so far, stored or posted earlier.

    Only valid bodies of existing athletes count.  A first mark beats nothing, and
    a redelivered post cannot beat itself.  What a task holds at once is
    one athlete's posts for one event in one micro-batch.
    """
    parsed = parse_bodies(posts.filter("kind = 'result'"), RESULT_FIELDS).filter("reason IS NULL")
    marks = parsed.filter(is_valid_status("f_status") & (F.col("f_time_seconds") > 0)).select(
        "request_id", "received_at", "user_id", F.col("f_event_name").alias("event_name"), F.col("f_time_seconds").alias("mark"))
    known = marks.join(athletes.select(F.col("id").alias("user_id")), "user_id").join(bests, ["user_id", "event_name"], "left")
    return known.withColumn("sign", F.when(is_field_event("event_name"), -1.0).otherwise(1.0)).groupBy("user_id", "event_name").applyInPandasWithState(
        _announce, "request_id long, user_id long, event_name string, mark double, previous_best double", "best double",
        "append", GroupStateTimeout.NoTimeout)


def start_bests_stream(
    spark: SparkSession, source: str, store_root: str, out: str, checkpoint: str, seed_from: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write new personal bests to ``out`` while results are posted under ``source``.

    Athletes and stored bests are those of the first start, so a restart judges posts as it would have without the stop.
    """
    store = open_with_reference(spark, store_root, seed_from)
    if not store.has(REFERENCE_BESTS):
        store = store.commit(replaces={REFERENCE_BESTS: stored_bests(store.read("match_results"))})
    posts = read_stream(spark, source, SUBMISSIONS, max_files_per_trigger)
    return _to_files(new_bests(posts, store.read(REFERENCE_ATHLETES), store.read(REFERENCE_BESTS)), out, checkpoint, available_now)
