"""Mixing sources to target weights.

Every document gets a random but repeatable key.  Within each source, documents
are taken in key order up to the source's exact budget; a source whose budget
exceeds its size is taken whole as often as it fits, then again in part.

Where the budget ends is found with distributed prefix sums: the sizes of equal
ranges of keys are summed, the running totals over those ranges tell which range
holds the end, and only that range is sorted.  The plan has one small row per
source, so applying it to the documents moves no text.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.texts import whole_rows
from paceline.session import checkpoint_base

KEY_RANGE_BITS = 12  # 4096 key ranges per source
WEIGHTS = (5, 2, 1)
BROADCAST_SOURCES = 100_000  # a plan with more sources is joined by a shuffle


def word_count(text: str | Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_key(*columns: str, seed: int = 0) -> Column:
    """The repeatable random place of a document within its source."""
    return F.xxhash64(*columns, F.lit(seed))


def fill_targets(sizes: list[int], weights: list[float], total: float, max_epochs: float) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``max_epochs`` times its size, what is left over goes to the others."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s > 0], float(total)
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * share > max_epochs * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_epochs * sizes[i]) if full else weights[i] * share
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def mixing_plan(
    sized: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    max_epochs: float = 2.0,
) -> DataFrame:
    """How much of each source to take: one row per source.

    ``sized`` has ``source``, ``size`` and ``key`` (see ``mixing_key``).  Sources
    in code-point order, null last, get ``weights`` in turn; together they are
    to hold ``share`` times the size of all documents.  Returns ``source``,
    ``source_size``, ``target``, ``epochs`` (how often the whole source is
    taken) and ``last_key`` (in the last, partial epoch documents up to this key
    are taken; null if none).  Rows with equal keys are taken or left together.
    """
    spark = sized.sparkSession
    span = F.shiftright("key", 64 - KEY_RANGE_BITS)
    ranges = sized.groupBy("source", span.alias("span")).agg(F.sum("size").alias("size")).checkpoint()
    totals = {r.source: r.size for r in ranges.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] or 0 for s in names]
    turns = [w for _, w in zip(names, cycle(weights))]
    targets = fill_targets(sizes, turns, share * sum(sizes), max_epochs)
    rows = []
    for name, size, target in zip(names, sizes, targets):
        epochs = int(target // size) if size else 0
        rows.append((name, size, target, epochs, target - epochs * size))
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, epochs int, rest double")

    before = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    same_source = F.col("r.source").eqNullSafe(F.col("p.source"))
    ends = placed.alias("r").join(plan.alias("p"), same_source).filter("before < rest AND before + r.size >= rest").select(
        "r.source", "r.span", "r.before", "p.rest")
    within = (
        sized.withColumn("span", span).alias("d")
        .join(ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.span") == F.col("e.span")))
        .groupBy("d.source", "d.key").agg(F.sum("d.size").alias("size"), F.first("e.before").alias("before"), F.first("e.rest").alias("rest"))
    )
    upto = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    # The document in which the budget ends is taken if more than half of it fits.
    cuts = (
        within.withColumn("middle", F.col("before") + F.sum("size").over(upto) - F.col("size") / 2)
        .groupBy("source").agg(
            F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("fits"), F.min("key").alias("first"))
        .select("source", F.coalesce("fits", F.col("first") - 1).alias("last_key"))
    )
    return plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        "p.source", "source_size", "target", "epochs", "last_key").checkpoint()


def _beside_documents(plan: DataFrame) -> DataFrame:
    """A plan of checked size is sent to every task, so that the documents stay where they are."""
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def times_taken(key: Column) -> Column:
    """How often the mix takes a document, from its key and its source's row of the plan."""
    return F.col("epochs") + F.when(key <= F.col("last_key"), 1).otherwise(0)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as its source's target asks for, all columns kept.

    Reads ``doc_id``, ``text`` and ``source``.  Null texts have size 0; they and
    other texts without words follow their source's plan like any document.
    Null is a source of its own.
    """
    plan = _beside_documents(mixing_plan(_sized(docs), **options))
    placed = whole_rows(docs, source=F.col("source"), key=mixing_key("doc_id", "text"))
    times = placed.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "row", times_taken(F.col("key")).alias("times"))
    return times.filter("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def _sized(docs: DataFrame, *keep: str) -> DataFrame:
    """Size and key of every document, computed once: the texts are not read again for the plan."""
    checkpoint_base(docs.sparkSession)
    return docs.select(*keep, "source", word_count("text").alias("size"), mixing_key("doc_id", "text").alias("key")).checkpoint()


def mixing_report(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of every document: ``doc_id``, ``size`` in words, ``source_size``, ``target`` of its source, ``taken`` words."""
    sized = _sized(docs, "doc_id")
    plan = _beside_documents(mixing_plan(sized.select("source", "size", "key"), **options))
    return sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times_taken(F.col("key"))).alias("taken"))
