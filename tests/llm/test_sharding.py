"""Balanced, contiguous shards without gaps."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from paceline.llm.sharding import balanced_shards, document_bytes
from tests.llm.rows import documents, frame


def test_shards_are_equal_contiguous_and_whole(spark):
    docs = spark.range(5000).select("id", (F.pmod(F.xxhash64("id"), F.lit(90)) + 10).alias("n"), F.lit(7).alias("shard"))
    got = balanced_shards(docs, F.col("n"), 12).collect()
    assert Counter((r.id, r.n) for r in got) == Counter((r.id, r.n) for r in docs.collect())
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    target = sum(r.n for r in got) / 12
    assert set(shards) == set(range(12))
    last = -1
    for k in range(12):
        rows = sorted(shards[k], key=lambda r: r.slot)
        assert [r.slot for r in rows] == list(range(len(rows)))
        assert abs(sum(r["size"] for r in rows) - target) <= 100
        assert [r.id for r in rows] == list(range(last + 1, last + 1 + len(rows)))
        last += len(rows)


def test_odd_documents(spark):
    rows = documents()
    got = balanced_shards(frame(spark, rows), document_bytes("text"), 5).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(rows)
    assert all(r["size"] == len((r.text or "").encode()) + 16 and 0 <= r.shard < 5 for r in got)
    assert all(sorted(r.slot for r in got if r.shard == k) == list(range(sum(r.shard == k for r in got))) for k in range(5))
    assert balanced_shards(frame(spark, []), document_bytes("text"), 5).count() == 0
