"""Language identification with n-gram filters that hold all languages at once.

Every language has a Bloom filter of its common letter sequences.  The filters
are stored bit-sliced: one table whose entries are bitmasks with a bit per
language, in as many 64-bit words as that takes, so a single lookup returns all languages that contain an n-gram.  For
a text, the hits of each language are counted over all n-grams, corrected for
the false positives its filter's fill predicts, and the highest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from paceline.llm.texts import mixed, quoted, text_runs
from paceline.session import checkpoint_base

GRAM_BYTES = 4
FILTER_BITS = 20
HASHES = 2
MASK_BITS = 64  # languages per word of a table entry
UNDETERMINED = "und"
# Lower-case letters and all bytes of other scripts stay; the rest separates words.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of several texts as numbers, and where each text's begin.

    Texts are lower-cased, and words are set apart by one space, which counts
    as a letter, so n-grams also tell how words begin and end.
    """
    clean = [b" %b " % b" ".join(t.decode(errors="replace").lower().encode().translate(LETTERS).split()) for t in texts]
    sizes = np.fromiter(map(len, clean), np.int64, len(clean))
    data = np.frombuffer(b"".join(clean), np.uint8).astype(np.uint64)
    code = np.zeros(max(len(data) - GRAM_BYTES + 1, 0), np.uint64)
    for i in range(GRAM_BYTES):
        code = (code << np.uint64(8)) | data[i : i + len(code)]
    counts = np.maximum(sizes - GRAM_BYTES + 1, 0)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return code[np.repeat(np.cumsum(sizes) - sizes, counts) + within], np.concatenate([[0], np.cumsum(counts)])


def slots(code: np.ndarray, i: int) -> np.ndarray:
    """Table entry of each n-gram under hash function ``i``."""
    return (mixed(code + np.uint64(i << 40)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """``table`` holds a bitmask of languages per entry, a row for every 64 languages; ``false_rate`` the share of strange n-grams each filter accepts."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Share of each text's n-grams that each language explains, without the expected false positives."""
        code, starts = grams(texts)
        entries = [slots(code, i) for i in range(HASHES)]
        total = np.maximum(np.diff(starts), 1)
        out = np.empty((len(texts), len(self.languages)))
        for k, rate in enumerate(self.false_rate):
            word, bit = divmod(k, MASK_BITS)
            if not bit:
                masks = np.bitwise_and.reduce([self.table[word][e] for e in entries])
            hits = np.concatenate([[0], np.cumsum((masks >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            out[:, k] = ((hits[starts[1:]] - hits[starts[:-1]]) / total - rate) / (1 - rate)
        return np.clip(out, 0, 1)


def fit_languages(
    labelled: DataFrame, rows_per_language: int = 5000, least_share: float = 0.3, least_rate: float = 2e-6
) -> LanguageModel:
    """Fit the filters on ``text`` and ``lang`` of ``labelled``.

    About ``rows_per_language`` texts of each language are used, chosen by a
    hash of their text; languages with fewer give all.  Copies of a text count
    once, so a much repeated one does not outweigh the others.  An n-gram belongs to a
    language if it makes up at least ``least_rate`` of its n-grams and is not
    much rarer there than in another language (``least_share`` of the highest
    rate).  Rows without text or language are ignored.
    """
    checkpoint_base(labelled.sparkSession)
    rows = labelled.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    available = dict(rows.select("lang", F.xxhash64("text").alias("hash")).distinct().groupBy("lang").count().collect())
    languages = sorted(available)
    table = np.zeros((-(-len(languages) // MASK_BITS), 1 << FILTER_BITS), np.uint64)
    if not languages:
        return LanguageModel([], table, np.zeros(0))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    quota = F.create_map(*[F.lit(x) for lang, n in available.items() for x in (lang, rows_per_language / n)])
    sample = rows.filter(place < quota[F.col("lang")]).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in np.unique(langs):
                chosen = batch.column("text").filter(pa.array(langs == lang))
                for _, texts in text_runs(chosen):
                    code, n = np.unique(grams(texts)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(code), pa.string()), pa.array(code.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
    rated = counts.withColumn("rate", F.col("n") / total[F.col("lang")])
    highest = rated.groupBy("gram").agg(F.max("rate").alias("top"))
    members = rated.join(highest, "gram").filter(F.col("rate") >= F.greatest(F.col("top") * least_share, F.lit(least_rate)))
    found = members.select("lang", "gram").toArrow()  # at most 1 / least_rate n-grams per language
    langs, code = np.array(found.column("lang").to_pylist(), object), found.column("gram").to_numpy().astype(np.uint64)
    rates = np.zeros(len(languages))
    for k, lang in enumerate(languages):
        word, bit = divmod(k, MASK_BITS)
        for i in range(HASHES):
            np.bitwise_or.at(table[word], slots(code[langs == lang], i), np.uint64(1 << bit))
        fill = np.count_nonzero((table[word] >> np.uint64(bit)) & np.uint64(1)) / table.shape[1]
        rates[k] = fill**HASHES
    return LanguageModel(languages, table, rates)


def has_letter(text: str | Column) -> Column:
    """Whether a text holds any letter of any script."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), predicted from the whole ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if the model knows no language.  Equal scores go to the language that
    sorts first.  The score is the winner's share of n-grams explained.
    ``keep`` names the columns to return (default: all); columns called
    ``lang_pred`` or ``score`` are replaced.
    """
    kept = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score")]
    fields = [docs.schema[c] for c in kept]
    schema = StructType([*fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 8 MB for every 64 languages, whatever the corpus
    n = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best = np.full(batch.num_rows, len(model.languages))
            score = np.zeros(batch.num_rows)
            if model.languages:
                for first, texts in text_runs(batch.column(n)):
                    got = model.scores(texts)
                    best[first : first + len(texts)] = got.argmax(axis=1)
                    score[first : first + len(texts)] = got.max(axis=1)
            lettered = batch.column(n + 1).to_numpy(zero_copy_only=False).astype(bool)
            best[~lettered], score[~lettered] = len(model.languages), 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n], pa.array(names[best], pa.string()), pa.array(score)], names=[*kept, "lang_pred", "score"])

    return docs.select(*map(quoted, kept), F.col("text").alias("_text"), has_letter("text").alias("_lettered")).mapInArrow(run, schema)
