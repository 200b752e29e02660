"""URL filtering by host rules and character language models.

Rules decide the URLs they fit.  The rest is judged by two character models of
variable order, one of accepted and one of rejected URLs: a URL is blocked if its
likelihood ratio per character passes a threshold calibrated on URLs that the
models have not seen.  The models are tables of exact counts, which grow with the
URLs they learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.texts import text_runs
from paceline.session import checkpoint_base

ORDER = 5  # characters that a prediction looks back on, at most
SYMBOL_BITS = 9  # a byte, or the beginning of the text
COUNTS = ("accepted", "rejected", "judged")
UNIT = float(1 << 32)  # ratios are whole numbers, so that sums do not depend on their order
FREQUENT = 1 << 16
SMOOTHING = 4.0  # weight of the shorter context, in observations
CALIBRATION_SHARE = 5  # one labelled URL in so many is kept for calibration
SCORE_STEPS = 200  # per unit of the score, when calibrating
BLOCK, ALLOW = "block", "allow"
# Host parts of sites whose text is not wanted: adult content, gambling, mail-order drugs, advertising and spam.
REJECTED_TERMS = (
    "adult", "escort", "porn", "sex", "xxx",
    "bet", "bets", "betting", "casino", "casinos", "gambling", "lottery", "poker", "slots",
    "cialis", "pharmacy", "pills", "viagra",
    "ads", "adserver", "banners", "doubleclick", "tracker", "tracking",
    "linkfarm", "spam", "torrent", "warez",
)


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``; null if none does."""
    ranked = sorted(rules, key=lambda r: (-len(r.name), -len(r.host), r.name))
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in reversed(ranked):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``ORDER`` bytes before it, packed into one number; and the length of each text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    code = data.copy()
    for n in range(1, ORDER + 1):  # before the beginning of a text stands 0
        code |= np.where(place >= n, np.roll(data, n), 0) << (SYMBOL_BITS * n)
    return code, sizes


def count_grams(urls: DataFrame) -> DataFrame:
    """Occurrences of every ``gram`` in ``url``: ``accepted`` (side 0), ``rejected`` (side 1) and ``judged`` (side 2)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch.column("side").to_numpy()
            for first, texts in text_runs(batch.column("url")):
                code, sizes = _grams(texts)
                gram, at = np.unique(code, return_inverse=True)
                side = np.repeat(sides[first : first + len(texts)], sizes)
                found = [np.bincount(at[side == s], minlength=len(gram)) for s in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram, *found)], names=["gram", *COUNTS])

    counted = urls.select("url", "side").mapInArrow(count, ", ".join(f"{c} long" for c in ("gram", *COUNTS)))
    return counted.groupBy("gram").agg(*[F.sum(c).alias(c) for c in COUNTS])


def gram_ratios(counts: DataFrame) -> DataFrame:
    """What every judged ``gram`` says for rejection: ``ratio``, the log-likelihood ratio of its last byte in units of 1 / ``UNIT``.

    The prediction from each context is smoothed with that from the context one
    byte shorter.  A context has at most 256 next bytes, and as many longer
    contexts, so no key of these joins and windows has more rows than that.
    """
    sides = COUNTS[:2]
    levels = [counts]
    for n in range(ORDER, 0, -1):
        levels.append(levels[-1].groupBy(_last(n).alias("gram")).agg(*[F.sum(c).alias(c) for c in sides]))
    shorter = None
    for n, level in enumerate(reversed(levels)):
        context = Window.partitionBy(F.shiftright("gram", SYMBOL_BITS))
        level = level.select("*", *[F.sum(c).over(context).alias(f"{c}_context") for c in sides], _last(n).alias("last"))
        if shorter is not None:
            level = level.join(shorter, "last")
        before = {c: F.col(f"{c}_before") if n else F.lit(1 / 256) for c in sides}
        chance = {c: (F.col(c) + SMOOTHING * before[c]) / (F.col(f"{c}_context") + SMOOTHING) for c in sides}
        shorter = level.select(F.col("gram").alias("last"), *[chance[c].alias(f"{c}_before") for c in sides], *(["judged"] if n == ORDER else []))
    ratio = F.log("rejected_before") - F.log("accepted_before")
    return shorter.filter("judged > 0").select(F.col("last").alias("gram"), F.round(ratio * UNIT).cast("long").alias("ratio"), "judged")


def _last(n: int) -> Column:
    """The last ``n`` bytes of ``gram``."""
    return F.col("gram").bitwiseAND(F.lit((1 << SYMBOL_BITS * n) - 1))


def score_urls(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add up the ratios of each ``url``: ``row`` and ``total``.

    Grams that make up a large part of all occurrences are looked up in a table
    sent to every task; ``FREQUENT`` bounds their number.  The others are joined,
    and none of them is frequent enough to burden one task.
    """
    least = (ratios.agg(F.sum("judged")).first()[0] or 0) / FREQUENT
    frequent = ratios.filter(F.col("judged") >= least).sort("gram").select("gram", "ratio").toArrow()
    shared = urls.sparkSession.sparkContext.broadcast((frequent.column("gram").to_numpy(), frequent.column("ratio").to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ratio = shared.value
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, texts in text_runs(batch.column("url")):
                code, sizes = _grams(texts)
                row = rows[first : first + len(texts)]
                at = np.minimum(np.searchsorted(known, code), max(len(known) - 1, 0))
                hit = known[at] == code if len(known) else np.zeros(len(code), bool)
                sums = np.zeros(len(code) + 1, np.int64)
                sums[1:][hit] = ratio[at[hit]]
                sums = np.cumsum(sums)
                ends = np.cumsum(sizes)
                # What is known of a URL comes under a key of its own, below those of all grams.
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([row, np.repeat(row, sizes)[~hit]])),
                    pa.array(np.concatenate([-1 - row, code[~hit]])),
                    pa.array(np.concatenate([sums[ends] - sums[ends - sizes], np.zeros(np.count_nonzero(~hit), np.int64)])),
                ], names=["row", "gram", "known"])

    found = urls.select("row", "url").mapInArrow(look_up, "row long, gram long, known long")
    return found.join(ratios.select("gram", "ratio"), "gram", "left").groupBy("row").agg(
        F.sum(F.col("known") + F.coalesce("ratio", F.lit(0))).alias("total"))


def balanced_threshold(histogram: list[tuple[int, int, int]]) -> float:
    """The score above which to reject, from counts of (score step, rejected, number): the two error rates add up to least there."""
    totals = [sum(n for _, s, n in histogram if s == side) for side in (0, 1)]
    if not all(totals):
        return float("inf")
    best, error = [], 2.0
    below = [0, 0]
    for step in range(min(h[0] for h in histogram), max(h[0] for h in histogram) + 2):
        now = (totals[0] - below[0]) / totals[0] + below[1] / totals[1]
        if now < error - 1e-12:
            best, error = [step], now
        elif now <= error + 1e-12:
            best.append(step)
        for s, side, n in histogram:
            if s == step:
                below[side] += n
    return (best[0] + best[-1]) / 2 / SCORE_STEPS


def label_by_terms(pages: DataFrame, terms: tuple[str, ...] = REJECTED_TERMS) -> DataFrame:
    """Training labels for URLs: ``rejected`` if a part of the host, between dots and hyphens, is one of ``terms``.

    A host that only holds a term inside a longer part, such as ``casinowin`` or
    ``alphabet``, has a NULL label: it teaches neither side, and the models judge it.
    """
    host = host_and_path(F.col("url"))[0]
    part = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, terms)))
    return pages.select("url", F.when(part, True).when(~host.rlike("|".join(map(re.escape, terms))), False).alias("rejected"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], labelled: DataFrame) -> DataFrame:
    """Judge every page's ``url``: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``, ``score``.

    The longest fitting rule decides.  URLs without one are blocked if their score
    is above the threshold: the mean log-likelihood per byte as a rejected URL,
    less that as an accepted one.  A null or empty URL has score 0 and is allowed.

    The models learn from ``url`` and ``rejected`` (boolean) of all ``labelled``
    rows.  Equal URLs count once, so a much repeated one has no more weight than
    any other.  One URL in five is kept apart to calibrate the threshold, which
    balances the errors on both sides.  Without URLs of both kinds nothing can be
    told apart, and the threshold lets every URL pass.
    """
    checkpoint_base(pages.sparkSession)
    known = labelled.filter("url IS NOT NULL AND rejected IS NOT NULL").select("url", F.col("rejected").cast("int").alias("side")).distinct()
    apart = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "url", "host", "path", F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.coalesce("url", F.lit("")) == "", ALLOW)).alias("_ruled"))
    urls = ruled.unionByName(known.filter(apart), allowMissingColumns=True).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    counts = count_grams(known.filter(~apart).union(urls.select("url", F.lit(2)))).checkpoint()
    totals = score_urls(urls, gram_ratios(counts).checkpoint())
    score = F.col("total") / UNIT / F.greatest(F.coalesce(F.octet_length("url"), F.lit(0)), F.lit(1))
    judged = urls.join(totals, "row").withColumn("score", score).drop("url", "total").checkpoint()
    seen = judged.filter("side IS NOT NULL").groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step"), "side").count().collect()
    threshold = balanced_threshold([(r.step, r.side, r["count"]) for r in seen])
    verdict = F.coalesce("_ruled", F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW))
    return judged.filter("side IS NULL").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
