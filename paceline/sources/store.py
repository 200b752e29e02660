"""A folder of stored tables that are published together.

Parquet has no multi-table transactions, so every change is written to fresh
directories first and made visible afterwards by one small manifest file:

* a table is a list of Parquet directories; an append adds a directory, and a
  deletion replaces those that hold its rows with new ones, one per range of ids;
* manifest ``N`` (``_manifests/v=N``, one JSON line written by a Spark job)
  names every table's directories and the highest id ever issued per table
  (recorded once a job issues ids in it or deletes from it);
* readers take the highest committed manifest (found by listing folder names,
  so opening costs one small read however many versions exist), so they see
  all of a change or none of it;
* a run that stops before its manifest leaves only unreferenced directories.

One writer at a time is assumed.  Besides the five stored tables, jobs keep
their own logs here (which requests were handled, and how), committed in the
same manifest as the rows they added, which is what makes re-runs idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.schemas import STORED_TABLES
from paceline.sources.tables import table_path


# Rewritten rows are stored by range of ids, so that the next rewrite touches few of them.
ID_RANGE = "id_range"
ID_RANGE_BITS = 24


@dataclass
class Change:
    """What a job wants to publish; the fields are those of ``TableStore.commit``."""

    appends: dict[str, DataFrame] = field(default_factory=dict)
    issued: dict[str, int] = field(default_factory=dict)
    swaps: dict[str, tuple[list[str], DataFrame]] = field(default_factory=dict)

    def add(self, other: Change) -> None:
        """Take in another job's change; both may append to the same table, but not rewrite parts of it."""
        for name, rows in other.appends.items():
            self.appends[name] = self.appends[name].unionByName(rows) if name in self.appends else rows
        for name, high in other.issued.items():
            self.issued[name] = max(high, self.issued.get(name, high))
        if self.swaps.keys() & other.swaps.keys():
            raise ValueError("two changes rewrite the same table")
        self.swaps |= other.swaps


def without_seen(batch: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` do not occur in ``seen`` (a log that keeps growing).

    The log is first narrowed to the batch's keys with a semi join, where the
    batch side is small enough for Spark to broadcast, so the log is scanned
    but never shuffled; only that small remainder meets the batch.
    """
    wanted = batch.select(*keys).distinct()
    seen_here = seen.select(*keys).join(wanted, keys, "left_semi")
    return batch.join(seen_here, keys, "left_anti")


def id_range() -> Column:
    """The range of ids that a row belongs to."""
    return F.shiftright("id", ID_RANGE_BITS)


_MANIFEST_SCHEMA = T.StructType([
    T.StructField("manifest", T.StringType()),
])


class TableStore:
    """Versioned tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, version: int, tables: dict, schemas: dict, high_water: dict):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version
        self.tables = tables
        self.schemas = schemas
        self.high_water = high_water

    # -- opening -----------------------------------------------------------

    @classmethod
    def open(cls, spark: SparkSession, root: str, seed_from: str | None = None) -> "TableStore":
        """Open the latest version under ``root``.

        When ``root`` holds no manifest yet, version 0 is created: each of the
        five stored tables points at ``<seed_from>/<name>.parquet`` when given
        (nothing is copied), or starts empty with its declared schema.
        """
        root = root.rstrip("/")
        latest = cls._latest_manifest(spark, root)
        if latest is not None:
            return cls._from_manifest(spark, root, latest)
        store = cls(spark, root, -1, {}, {}, {})
        for name, schema in STORED_TABLES.items():
            if seed_from is not None:
                paths = [table_path(seed_from, name)]
            else:
                paths = [store._write_dir(spark.createDataFrame([], schema), name)]
            store.tables[name] = paths
            store.schemas[name] = schema.json()
        store._write_manifest(0)
        store.version = 0
        return store

    @staticmethod
    def _latest_manifest(spark: SparkSession, root: str) -> dict | None:
        """The highest complete manifest: folder names are listed, and only that one file is read."""
        jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/_manifests")
        fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return None
        versions = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                versions.append((int(name[2:]), status.getPath()))
        for _, path in sorted(versions, reverse=True):
            # A manifest counts once its write has committed.
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                row = spark.read.schema(_MANIFEST_SCHEMA).json(path.toString()).first()
                return json.loads(row[0])
        return None

    @classmethod
    def _from_manifest(cls, spark: SparkSession, root: str, m: dict) -> "TableStore":
        return cls(spark, root, m["version"], m["tables"], m["schemas"], m["high_water"])

    # -- reading -----------------------------------------------------------

    def has(self, name: str) -> bool:
        return name in self.tables

    def schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schemas[name]))

    def read(self, name: str, paths: list[str] | None = None) -> DataFrame:
        """Scan the current version of one table (or some of its directories) with its recorded schema."""
        chosen = self.tables[name] if paths is None else paths
        if not chosen:
            return self.spark.createDataFrame([], self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(*chosen)

    def directories_holding(self, name: str, chosen: Callable[[DataFrame], DataFrame]) -> list[str]:
        """The table's directories with rows that ``chosen`` keeps.

        Rows of a rewritten table lie in directories by range of ids; an appended
        batch, or the folder that a store started from, is looked at as a whole.
        """
        paths = self.tables[name]
        dealt = [p for p in paths if f"/{ID_RANGE}=" in p]
        whole = [p for p in paths if p not in set(dealt)]
        tagged = [self.read(name, [p]).withColumn("__at", F.lit(f"{i}")) for i, p in enumerate(whole)]
        if dealt:
            tagged.append(self.read(name, dealt).withColumn("__at", F.concat(F.lit(f"{ID_RANGE}="), id_range())))
        if not tagged:
            return []
        held = {r[0] for r in chosen(reduce(DataFrame.unionByName, tagged)).select("__at").distinct().collect()}
        return [p for i, p in enumerate(whole) if str(i) in held] + [p for p in dealt if p.rsplit("/", 1)[-1] in held]

    def partition_paths(self, name: str, column: str, values) -> list[str]:
        """The directories of a partitioned table holding the given partition values."""
        wanted = {f"{column}={v}" for v in values}
        return [p for p in self.tables.get(name, []) if p.rstrip("/").rsplit("/", 1)[-1] in wanted]

    def highest_id(self, name: str) -> int:
        """The highest id ever issued for ``name``; taken from the data the first time it is needed."""
        if name not in self.high_water:
            high = self.read(name).agg(F.max("id")).first()[0]
            self.high_water[name] = int(high) if high is not None else 0
        return self.high_water[name]

    def next_id(self, name: str) -> int:
        """The first id a new row of ``name`` may take: above every id ever issued."""
        return self.highest_id(name) + 1

    def reserve(self, issued: dict[str, int]) -> None:
        """Keep ids up to the given ones from being issued again through this object, before they are published."""
        for name, high in issued.items():
            self.high_water[name] = max(self.highest_id(name), high)

    # -- writing -----------------------------------------------------------

    def publish(self, change: Change) -> "TableStore":
        """Write and publish a change; returns the store at the new version."""
        return self.commit(appends=change.appends, issued=change.issued, swaps=change.swaps)

    def _write_dir(self, df: DataFrame, name: str) -> str:
        path = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def _write_partitions(self, df: DataFrame, name: str, column: str) -> dict[str, str]:
        """Write ``df`` partitioned by ``column``; returns {partition directory name: path}."""
        path = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = {}
        for status in fs.listStatus(jpath):
            part = status.getPath().getName()
            if status.isDirectory() and part.startswith(f"{column}="):
                found[part] = f"{path}/{part}"
        return found

    def commit(
        self,
        appends: dict[str, DataFrame] | None = None,
        replaces: dict[str, DataFrame] | None = None,
        issued: dict[str, int] | None = None,
        partitions: dict[str, tuple[DataFrame, str]] | None = None,
        swaps: dict[str, tuple[list[str], DataFrame]] | None = None,
    ) -> "TableStore":
        """Write every change to new directories, then publish them in one manifest.

        ``issued`` raises the remembered highest id of a table (ids handed out
        by this change).  ``partitions`` maps a table to (rows, column): the
        rows are the complete new content of every ``column`` value they hold,
        written partitioned by it, and replace only those partitions.  ``swaps``
        maps a table to (directories to drop, rows to write in their place);
        rows with an ``id_range`` column are written partitioned by it.
        Returns the store at the new version.
        """
        tables = {k: list(v) for k, v in self.tables.items()}
        schemas = dict(self.schemas)
        high_water = dict(self.high_water)
        # The directories of one change are independent: write them as concurrent Spark jobs.
        jobs = {}
        with ThreadPoolExecutor(max_workers=8) as pool:
            for name, df in (replaces or {}).items():
                jobs[("replace", name)] = pool.submit(self._write_dir, df, name)
            for name, (df, column) in (partitions or {}).items():
                jobs[("partitions", name)] = pool.submit(self._write_partitions, df, name, column)
            for name, (_, df) in (swaps or {}).items():
                if ID_RANGE in df.columns:
                    jobs[("swap", name)] = pool.submit(lambda df=df, name=name: sorted(self._write_partitions(df, name, ID_RANGE).values()))
                else:
                    jobs[("swap", name)] = pool.submit(lambda df=df, name=name: [self._write_dir(df, name)])
            for name, df in (appends or {}).items():
                jobs[("append", name)] = pool.submit(self._write_dir, df, name)
        written = {key: job.result() for key, job in jobs.items()}
        for name, df in (replaces or {}).items():
            tables[name] = [written[("replace", name)]]
            schemas[name] = df.schema.json()
        for name, (df, column) in (partitions or {}).items():
            parts = written[("partitions", name)]
            kept = [p for p in tables.get(name, []) if p.rstrip("/").rsplit("/", 1)[-1] not in parts]
            tables[name] = kept + sorted(parts.values())
            schemas[name] = df.drop(column).schema.json()
        for name, (dropped, df) in (swaps or {}).items():
            tables[name] = [p for p in tables[name] if p not in set(dropped)] + written[("swap", name)]
        for name, df in (appends or {}).items():
            if name not in tables:
                tables[name] = []
                schemas[name] = df.schema.json()
            tables[name].append(written[("append", name)])
        for name, high in (issued or {}).items():
            high_water[name] = max(self.highest_id(name), int(high))
        nxt = TableStore(self.spark, self.root, self.version + 1, tables, schemas, high_water)
        nxt._write_manifest(nxt.version)
        return nxt

    def compact(self, name: str, target_bytes_per_file: int = 128 * 1024 * 1024, order_by: str | None = None) -> "TableStore":
        """Merge a table's small directories (under half a target file each) into one, but for those by range of ids.

        Appends add a directory each; compaction keeps scans and planning fast
        as they accumulate, without rewriting the large directories.  Rows are
        unchanged, and readers switch over with the manifest, as for any other
        change.  ``order_by`` keeps rows with near values of a column together,
        so that filters on it skip most of what is stored.
        """
        conf = self.spark._jsc.hadoopConfiguration()
        small, total = [], 0
        for entry in self.tables.get(name, []):
            if f"/{ID_RANGE}=" in entry:
                continue
            jpath = self.spark._jvm.org.apache.hadoop.fs.Path(entry)
            size = jpath.getFileSystem(conf).getContentSummary(jpath).getLength()
            if size < target_bytes_per_file // 2:
                small.append(entry)
                total += size
        if len(small) <= 1:
            return self
        files = max(1, -(-total // target_bytes_per_file))
        rows = self.read(name, small)
        merged = rows.repartitionByRange(int(files), order_by).sortWithinPartitions(order_by) if order_by else rows.repartition(int(files))
        return self.commit(swaps={name: (small, merged)})

    def _write_manifest(self, version: int) -> None:
        doc = json.dumps({
            "version": version, "tables": self.tables, "schemas": self.schemas, "high_water": self.high_water,
        }, ensure_ascii=False)
        (
            self.spark.createDataFrame([(doc,)], _MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/_manifests/v={version}")
        )
