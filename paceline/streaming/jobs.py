"""Streaming ingest of posted bodies and meet sheets, and the live daily-load table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paceline.plans.daily_load import DAILY_TABLE, upsert_daily_load
from paceline.schemas import MEET_SHEET_ROWS, PRACTICE_MENUS, PRACTICE_SESSIONS, SUBMISSIONS
from paceline.sources import posts, sheet_loads
from paceline.sources.store import TableStore, without_seen
from paceline.sources.tables import table_path

# Athlete ids (and names) as they stood when a stream first started.
REFERENCE_ATHLETES = "stream_reference_athletes"
SEEN_SESSIONS = "stream_seen_sessions"
# Menus with the athlete and day of their session, and menus whose session has not arrived.
PLACED_MENUS = "stream_placed_menus"
WAITING_MENUS = "stream_waiting_menus"


# A table that has gathered this many directories is compacted by the next micro-batch.
COMPACT_AFTER_DIRECTORIES = 64


def _compact_grown(store: TableStore) -> TableStore:
    for name, paths in list(store.tables.items()):
        if len(paths) > COMPACT_AFTER_DIRECTORIES and name != DAILY_TABLE:
            store = store.compact(name, order_by="date" if name in (SEEN_SESSIONS, PLACED_MENUS) else None)
    return store


def open_with_reference(spark: SparkSession, store_root: str, seed_from: str | None) -> TableStore:
    store = TableStore.open(spark, store_root, seed_from=seed_from)
    if not store.has(REFERENCE_ATHLETES):
        store = store.commit(replaces={REFERENCE_ATHLETES: store.read("athletes").select("id", "name")})
    return store


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    # Query names must be unique among active queries; the checkpoint carries the identity.
    unique = f"{name}_{uuid.uuid4().hex[:8]}"
    writer = stream.writeStream.queryName(unique).foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_submissions_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    seed_from: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest posted bodies of all four kinds as they land under ``source``.

    Targets and results are checked against the athletes recorded when the
    job first started.  Each micro-batch runs the four batch ingests, which
    skip requests already in the log.
    """
    open_with_reference(spark, store_root, seed_from)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        store = TableStore.open(spark, store_root)
        reference = store.read(REFERENCE_ATHLETES).select("id")
        store = posts.ingest_athletes(store, rows)
        store = posts.ingest_targets(store, rows, reference)
        store = posts.ingest_results(store, rows, reference)
        _compact_grown(posts.ingest_practices(store, rows))
        rows.unpersist()

    stream = read_stream(spark, source, SUBMISSIONS, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, "submissions")


def start_meet_sheet_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    seed_from: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load meet-sheet rows as they land under ``source``, names resolved as at first start."""
    open_with_reference(spark, store_root, seed_from)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = TableStore.open(spark, store_root)
        _compact_grown(sheet_loads.load_sheets(store, batch, store.read(REFERENCE_ATHLETES)))

    stream = read_stream(spark, source, MEET_SHEET_ROWS, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, "meet_sheets")


def start_daily_load_stream(
    spark: SparkSession,
    sessions_source: str,
    menus_source: str,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the store's daily training-load table current as sessions and menus arrive.

    Both streams are unioned into one; each micro-batch records the new
    sessions and menus (skipping ids already seen), finds the days they touch
    -- including days of earlier sessions that receive late menus -- and
    recomputes those days in one published change.  Menus are stored with
    their session's day, so a batch reads back the touched months alone; menus
    that arrive before their session are kept apart until it comes.  A batch is
    read again from its compact files where it is needed: kept in memory, one
    task's part of it would take many times its size.
    """
    TableStore.open(spark, store_root)
    s_struct = F.struct(*[F.col(f.name) for f in PRACTICE_SESSIONS.fields])
    m_struct = F.struct(*[F.col(f.name) for f in PRACTICE_MENUS.fields])
    owned = StructType([*PRACTICE_MENUS.fields, PRACTICE_SESSIONS["user_id"], PRACTICE_SESSIONS["date"]])
    sessions = read_stream(spark, sessions_source, PRACTICE_SESSIONS, max_files_per_trigger).select(
        s_struct.alias("s"), F.lit(None).cast(PRACTICE_MENUS).alias("m")
    )
    menus = read_stream(spark, menus_source, PRACTICE_MENUS, max_files_per_trigger).select(
        F.lit(None).cast(PRACTICE_SESSIONS).alias("s"), m_struct.alias("m")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = TableStore.open(spark, store_root)
        seen_s = store.read(SEEN_SESSIONS) if store.has(SEEN_SESSIONS) else spark.createDataFrame([], PRACTICE_SESSIONS)
        placed = store.read(PLACED_MENUS) if store.has(PLACED_MENUS) else spark.createDataFrame([], owned)
        waiting = store.read(WAITING_MENUS) if store.has(WAITING_MENUS) else spark.createDataFrame([], PRACTICE_MENUS)
        new_s = without_seen(batch.filter(F.col("s").isNotNull()).select("s.*").dropDuplicates(["id"]),
                             seen_s, ["id"]).checkpoint()
        new_m = without_seen(batch.filter(F.col("m").isNotNull()).select("m.*").dropDuplicates(["id"]),
                             placed.select("id").unionByName(waiting.select("id")), ["id"])
        all_s = seen_s.unionByName(new_s)
        open_m = new_m.unionByName(waiting).checkpoint()
        wanted = open_m.select(F.col("session_id").alias("id")).distinct()
        owners = all_s.select("id", "user_id", "date").join(wanted, "id", "left_semi").select(
            F.col("id").alias("session_id"), "user_id", "date", F.lit(True).alias("__arrived"))
        matched = open_m.join(owners, "session_id", "left").checkpoint()
        now_placed = matched.filter("__arrived").select(*owned.fieldNames())
        # The seen entries and the merged days are published together.
        merged = upsert_daily_load(
            store, all_s, placed.unionByName(now_placed), new_s, now_placed,
            appends={SEEN_SESSIONS: new_s, PLACED_MENUS: now_placed},
            replaces={WAITING_MENUS: matched.filter("__arrived IS NULL").select(*PRACTICE_MENUS.fieldNames())})
        _compact_grown(merged)

    return _start(sessions.unionByName(menus), handle, checkpoint, available_now, "daily_load")


def source_of(spark: SparkSession, root: str, name: str) -> str:
    """Streaming source of one table under ``root``: its folder, or a glob matching its single file."""
    path = table_path(root, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return path if fs.getFileStatus(jpath).isDirectory() else path + "*"


__all__ = [
    "DAILY_TABLE", "REFERENCE_ATHLETES", "start_daily_load_stream", "start_meet_sheet_stream",
    "start_submissions_stream", "source_of",
]
