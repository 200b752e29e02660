"""Jobs that write: table creation, ingest, meet sheets, deletions, exports,
the peaking report and the daily-load merge.

The ``(spark, root)`` functions run a job against the tables in ``root``
without modifying them: the job's table store is a new folder under the
session's checkpoint location (``spark.checkpoint.dir``), whose first version
points at ``root``'s tables; only new and rewritten data is written there.
Each returns the job's report read back from what it wrote.  Ingest, sheet,
nutrition and deletion jobs take the location of a lasting ``store`` instead:
later runs add to it, and inputs that it has handled are skipped.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paceline.operators import cleaning, review
from paceline.operators import history as hist
from paceline.operators import peaking as peak
from paceline.operators import team
from paceline.operators import training as tr
from paceline.plans import standards
from paceline.schemas import STORED_TABLES
from paceline.session import checkpoint_base
from paceline.sources import deletions, export, posts, sheet_loads, updates
from paceline.sources.store import TableStore
from paceline.sources.tables import TableSet, table_path


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run, under the session's checkpoint location."""
    return f"{checkpoint_base(spark).rstrip('/')}/paceline/{purpose}-{uuid.uuid4().hex}"


# -- create tables -------------------------------------------------------------


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def create_tables(spark: SparkSession, location: str, create_in: str | None = None) -> DataFrame:
    """Create each missing stored table, empty with its declared schema; never touch existing ones.

    Missing tables are created in ``create_in`` if given, else in ``location``.
    Returns table_name, created and column_count (columns after the run).
    """
    rows = []
    for name, schema in STORED_TABLES.items():
        path = table_path(location, name)
        created = not _exists(spark, path)
        if created:
            path = table_path(create_in or location, name)
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        rows.append((name, created, len(spark.read.parquet(path).schema.fields)))
    return spark.createDataFrame(rows, "table_name string, created boolean, column_count int")


def create_tables_in_scratch(spark: SparkSession, root: str) -> DataFrame:
    """create_tables that only reads ``root``: tables missing there are created in a new scratch folder."""
    return create_tables(spark, root, create_in=scratch_folder(spark, "create-tables"))


# Over a folder where all five tables already exist: nothing is created.
CREATE_TABLES_EXISTING_SQL = """
SELECT * FROM (VALUES ('athletes', false, 5), ('target_races', false, 5), ('match_results', false, 14),
  ('practice_sessions', false, 12), ('practice_menus', false, 12)) t(table_name, created, column_count)
"""


# -- ingest ----------------------------------------------------------------------


def _store(spark: SparkSession, root: str, purpose: str, store: str | None = None) -> TableStore:
    """The lasting store at ``store``, or a new one for this run; a store without tables starts with ``root``'s."""
    return TableStore.open(spark, store or scratch_folder(spark, purpose), seed_from=root)


def _request_report(store: TableStore, kind: str) -> DataFrame:
    return posts.request_report(store, kind).select("request_id", "accepted", "reason", "new_id")


def ingest_athlete_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Validate posted athlete bodies, append the valid ones with new ids, quarantine the rest."""
    held = posts.ingest_athletes(_store(spark, root, "athlete-posts", store), TableSet(spark, root).submissions)
    return _request_report(held, "athlete")


def ingest_target_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Validate posted goal races of existing athletes, append the valid ones, quarantine the rest."""
    held = posts.ingest_targets(_store(spark, root, "target-posts", store), TableSet(spark, root).submissions)
    return _request_report(held, "target")


def ingest_result_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Validate posted meet results of existing athletes, append the valid ones, quarantine the rest."""
    held = posts.ingest_results(_store(spark, root, "result-posts", store), TableSet(spark, root).submissions)
    return _request_report(held, "result")


def ingest_practice_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Split valid diary posts into a session and its menus with new ids; quarantine the rest."""
    held = posts.ingest_practices(_store(spark, root, "practice-posts", store), TableSet(spark, root).submissions)
    return posts.request_report(held, "practice").select(
        "request_id", "accepted", "reason", F.col("new_id").alias("session_id"), "menu_count"
    )


def load_meet_sheets(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Resolve, classify and save meet-sheet rows; report each row's outcome."""
    held = sheet_loads.load_sheets(_store(spark, root, "meet-sheets", store), TableSet(spark, root).meet_sheet_rows)
    return sheet_loads.sheet_report(held)


def apply_deletion_requests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply deletion requests for athletes, results and goal races; report each outcome."""
    held = deletions.apply_deletions(_store(spark, root, "deletions", store), TableSet(spark, root).deletion_requests)
    return deletions.deletion_report(held)


def update_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply all posts, nutrition entries, sheets and deletions in the order they arrived; report each input's outcome."""
    t = TableSet(spark, root)
    held = updates.update_store(
        _store(spark, root, "updates", store), t.submissions, t.nutrition_entries, t.meet_sheet_rows, t.deletion_requests)
    return updates.update_report(held)


def append_nutrition(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Save nutrition-only diary entries as practice sessions without menus; list the new sessions."""
    held = posts.append_nutrition(_store(spark, root, "nutrition", store), TableSet(spark, root).nutrition_entries)
    return held.read(posts.NUTRITION_LOG)


def mark_percentiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Summarise new marks per event and month, and derive each year's performance standards from the summaries."""
    held = standards.summarise_new_marks(_store(spark, root, "mark-summaries", store))
    return team.mark_percentiles(held.read(standards.MARK_SUMMARIES))


def clean_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish clean versions of the five tables together, and list the rows left out with the reason."""
    checkpoint_base(spark)
    t = TableSet(spark, root)
    tables = {name: getattr(t, name) for name in STORED_TABLES}
    held = TableStore.open(spark, store or scratch_folder(spark, "clean-tables"))
    left_out = cleaning.rows_to_leave_out(tables).checkpoint()
    held = held.commit(replaces=cleaning.clean_tables(tables, left_out))
    lists = [held.read(cleaning.LEFT_OUT + name).select(F.lit(name).alias("table_name"), "id", "reason") for name in cleaning.SIFTED]
    return reduce(DataFrame.unionByName, lists)


# -- export ----------------------------------------------------------------------


def season_review(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write a review of every athlete's every year as one JSON document each, and read them back."""
    t = TableSet(spark, root)
    out = folder or scratch_folder(spark, "season-reviews")
    export.write_json_documents(review.season_review(t.athletes, t.match_results, t.practice_sessions, t.practice_menus), out)
    return spark.read.schema(review.REVIEW).json(out)


def export_athlete_profiles(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write one JSON document per athlete with its results and goal races; count them back."""
    t = TableSet(spark, root)
    out = folder or scratch_folder(spark, "athlete-profiles")
    export.write_json_documents(export.athlete_profiles(t.athletes, t.match_results, t.target_races), out)
    return export.read_profiles(spark, out).select(
        "id", F.size("results").alias("result_count"), F.size("targets").alias("target_count")
    )


def export_practice_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write one JSON document per diary session with its menus; count them back."""
    t = TableSet(spark, root)
    out = folder or scratch_folder(spark, "practice-documents")
    export.write_json_documents(export.practice_documents(t.practice_sessions, t.practice_menus), out)
    return export.read_practice_documents(spark, out).select(
        F.col("id").alias("session_id"), F.size("menus").alias("menu_count")
    )


# -- peaking report --------------------------------------------------------------

PEAKING_PARTS = ["peaking_daily", "peaking_series", "nutrition_matrix", "pre_race_diary", "race_day_card"]


def write_peaking_report(results: DataFrame, sessions: DataFrame, menus: DataFrame, folder: str) -> TableStore:
    """Write the five parts of the pre-race report for every race, published together.

    The races' practice days with their loads are joined and materialized once;
    three of the parts are derived from them.
    """
    joined = peak.in_windows(peak.races(results), tr.daily_training_load(sessions, menus)).checkpoint()
    peaking_daily = joined.select("result_id", "date", "sprint_load", "weight_load", *tr.CONDITION_COLUMNS)
    nutrition_long = peak.nutrition_texts(joined).withColumn("k", F.datediff("race_day", "date"))
    parts = {
        "peaking_daily": peaking_daily,
        "peaking_series": peak.peaking_series(peaking_daily),
        "nutrition_matrix": peak.nutrition_matrix_from_days(nutrition_long),
        "pre_race_diary": peak.pre_race_diary(results, sessions, menus),
        "race_day_card": hist.race_day_card(results),
    }
    store = TableStore.open(results.sparkSession, folder)
    return store.commit(replaces=parts)


def peaking_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the report for every race, then list races with their practice-day counts."""
    t = TableSet(spark, root)
    checkpoint_base(spark)
    out = folder or scratch_folder(spark, "peaking-report")
    store = write_peaking_report(t.match_results, t.practice_sessions, t.practice_menus, out)
    days = store.read("peaking_daily").groupBy("result_id").agg(F.count(F.lit(1)).cast("int").alias("practice_days"))
    return (
        peak.races(t.match_results)
        .hint("merge")
        .join(days, "result_id", "left")
        .select(
            "result_id", "user_id",
            F.coalesce("practice_days", F.lit(0)).alias("practice_days"),
            (F.coalesce("practice_days", F.lit(0)) > 0).alias("has_practice"),
        )
    )


# -- streams run to completion over a folder's tables -------------------------------


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _run_stream(start, spark: SparkSession, purpose: str, **kwargs) -> TableStore:
    work = scratch_folder(spark, purpose)
    _finish(start(spark, store_root=f"{work}/store", checkpoint=f"{work}/checkpoint", **kwargs))
    return TableStore.open(spark, f"{work}/store")


def submission_activity(spark: SparkSession, root: str) -> DataFrame:
    """Follow ``root``'s request log as a stream and group each athlete's posts into sessions of activity."""
    from paceline.streaming import follow
    from paceline.streaming.jobs import source_of

    work = scratch_folder(spark, "activity-stream")
    follow.write_heartbeat(TableSet(spark, root).submissions, f"{work}/heartbeats")
    _finish(follow.start_activity_stream(
        spark, source_of(spark, root, "submissions"), f"{work}/heartbeats", f"{work}/sessions", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sessions")


def live_personal_bests(spark: SparkSession, root: str) -> DataFrame:
    """Follow ``root``'s request log as a stream and announce results that beat their athlete's best."""
    from paceline.streaming import follow
    from paceline.streaming.jobs import source_of

    work = scratch_folder(spark, "bests-stream")
    _finish(follow.start_bests_stream(
        spark, source_of(spark, root, "submissions"), f"{work}/store", f"{work}/bests", f"{work}/checkpoint", seed_from=root))
    return spark.read.parquet(f"{work}/bests")


def stream_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Run the submissions stream over ``root``'s request log until it is consumed."""
    from paceline.streaming.jobs import source_of, start_submissions_stream

    store = _run_stream(start_submissions_stream, spark, "submission-stream",
                        source=source_of(spark, root, "submissions"), seed_from=root)
    return posts.request_report(store).select("request_id", "kind", "accepted")


def stream_meet_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Run the meet-sheet stream over ``root``'s sheet rows until they are consumed."""
    from paceline.streaming.jobs import source_of, start_meet_sheet_stream

    store = _run_stream(start_meet_sheet_stream, spark, "meet-sheet-stream",
                        source=source_of(spark, root, "meet_sheet_rows"), seed_from=root)
    return sheet_loads.sheet_report(store)


def stream_daily_training_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily-load stream over ``root``'s sessions and menus until they are consumed."""
    from paceline.plans.daily_load import DAILY_TABLE
    from paceline.streaming.jobs import source_of, start_daily_load_stream

    store = _run_stream(start_daily_load_stream, spark, "daily-load-stream",
                        sessions_source=source_of(spark, root, "practice_sessions"),
                        menus_source=source_of(spark, root, "practice_menus"))
    return store.read(DAILY_TABLE)
