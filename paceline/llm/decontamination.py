"""Finding benchmark passages in documents: an exact, prefix-filtered set join.

Benchmark items are cut into windows of consecutive words.  A document holds a
window only if it holds all of the window's shingles, so it is enough to look for
one of them, and the rarest costs least.  The join has two passes over the texts:

1. count, over all documents, how often each shingle of the benchmark occurs;
2. find the places of each window's rarest shingle, leave out those where the
   window would not fit into the text, and compare the words around the rest.

In both passes a bit table of fixed size tells texts' shingles from strange
ones inside the task, so only likely places leave it, whatever the number of
documents or items.  It never rejects a true place, and the comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from paceline.llm.texts import mixed, text_runs, whole_rows
from paceline.session import checkpoint_base

SHINGLE_WORDS = 3
TABLE_BITS = 24
# A-Z lower-cased; ASCII letters and digits and all other scripts make words, the rest separates them.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
FACTOR = 0x5851F42D4C957F2D
INVERSE = pow(FACTOR, -1, 1 << 64)


def words(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def _powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor^2, ... modulo 2^64."""
    out = np.full(n, factor, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class WordRun:
    """The words of several texts: one buffer, where each word begins and ends, its hash, and each text's first word."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> WordRun:
        data = b" ".join([*texts, b""]).translate(WORD_BYTES)
        raw = np.frombuffer(data, np.uint8)
        inside = np.concatenate([[False], raw != 32, [False]])
        change = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = change[::2], change[1::2]
        # Hash of a word: its bytes as digits of a number, taken from a running total over the whole buffer.
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(raw * _powers(FACTOR, len(raw)), dtype=np.uint64)])
        code = mixed((upto[end] - upto[start]) * _powers(INVERSE, len(raw) + 1)[start])
        begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
        return cls(data, start, end, code, np.searchsorted(start, begins))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        n = len(self.code) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        code = np.full(n, size, np.uint64)
        for i in range(size):
            code = code * np.uint64(FACTOR) + self.code[i : i + n]
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.flatnonzero(text[:n] == text[size - 1 :])
        return at, mixed(code[at])

    def text(self, first: int, last: int) -> str:
        """Words ``first`` to ``last``, one space apart."""
        return b" ".join(self.data[self.start[first] : self.end[last]].split()).decode(errors="replace")


def _slots(code: np.ndarray) -> np.ndarray:
    return (code >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _bit_table(tokens: DataFrame) -> np.ndarray:
    """Which slots hold a token; 2 MB for any number of tokens."""
    slot = F.shiftrightunsigned("token", 64 - TABLE_BITS).cast("int")
    table = np.zeros(1 << TABLE_BITS, bool)
    table[tokens.select(slot.alias("slot")).distinct().toArrow().column("slot").to_numpy()] = True
    return np.packbits(table, bitorder="little")


def _known(table: np.ndarray, code: np.ndarray) -> np.ndarray:
    slot = _slots(code)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Every window of every item with the shingles in it: ``item_id``, ``window``, ``width`` and ``tokens`` (hash, place)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                found = WordRun.of([text or b""])
                width = min(window_words, len(found.code))
                size = min(SHINGLE_WORDS, width)
                code = found.shingles(size)[1].view(np.int64).tolist() if width else []
                for i in range(len(found.code) - width + 1 if width else 0):
                    tokens = [{"token": code[i + k], "place": k} for k in range(width - size + 1)]
                    rows.append({"item_id": item, "window": found.text(i, i + width - 1), "width": width, "tokens": tokens})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema([
        ("item_id", pa.string()), ("window", pa.string()), ("width", pa.int32()),
        ("tokens", pa.list_(pa.struct([("token", pa.int64()), ("place", pa.int32())]))),
    ])
    return items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "item_id string, window string, width int, tokens array<struct<token: long, place: int>>")


def _token_counts(docs: DataFrame, table, sizes: list[int]) -> DataFrame:
    """Occurrences in all documents of every shingle that the bit table knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_runs(batch.column("text")):
                found = WordRun.of(texts)
                code = np.concatenate([found.shingles(s)[1] for s in sizes])
                code, n = np.unique(code[_known(table.value, code)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], ["token", "n"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n"))


_CANDIDATE = StructType([
    StructField("token", LongType()), StructField("at", IntegerType()),
    StructField("around", StringType()), StructField("around_at", IntegerType()),
])


def _candidates(docs: DataFrame, keep: list[str], table, sizes: list[int], window_words: int) -> DataFrame:
    """Per document: ``keep``, a row number, its number of words, and the places of known shingles with the words around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            counts, places = [], []
            for _, texts in text_runs(batch.column(n_keep)):
                found = WordRun.of(texts)
                run_places: list[list[dict]] = [[] for _ in texts]
                for size in sizes:
                    at, code = found.shingles(size)
                    hit = _known(table.value, code)
                    at, code = at[hit], code[hit].view(np.int64)
                    owner = np.searchsorted(found.first, at, side="right") - 1
                    for a, c, t in zip(at.tolist(), code.tolist(), owner.tolist()):
                        lo, hi = int(found.first[t]), int(found.first[t + 1])
                        left, right = max(lo, a - window_words + 1), min(hi, a + window_words) - 1
                        run_places[t].append({"token": c, "at": a - lo, "around": found.text(left, right), "around_at": left - lo})
                counts += np.diff(found.first).tolist()
                places += run_places
            ids = row + np.arange(batch.num_rows)
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n_keep], pa.array(ids), pa.array(counts, pa.int64()), pa.array(places, arrow)],
                names=[*keep, "_row", "n_words", "_places"])

    n_keep = len(keep)
    arrow = pa.list_(pa.struct([("token", pa.int64()), ("at", pa.int32()), ("around", pa.string()), ("around_at", pa.int32())]))
    schema = StructType([
        *[docs.schema[c] for c in keep], StructField("_row", LongType()), StructField("n_words", LongType()),
        StructField("_places", ArrayType(_CANDIDATE)),
    ])
    return docs.select(*keep, F.col("text").cast("string").alias("_text")).mapInArrow(run, schema)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = 10, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Which words of each document repeat a passage of the benchmark.

    Passages are windows of ``window_words`` consecutive words of an item's
    ``text``; an item with fewer words, but not none, is one window.  Returns one
    row per document: the columns in ``keep``, ``n_words``, ``spans`` (start and
    end, in words, of every occurrence) and ``items`` (ids, as sorted strings,
    of items with an occurring window).  Documents without a match have empty
    arrays.  Null texts have no words; null item ids are left out of ``items``;
    repeated items and documents are treated like any other.
    """
    spark = docs.sparkSession
    checkpoint_base(spark)
    windows = benchmark_windows(items, window_words).checkpoint()
    tokens = windows.select(F.explode("tokens").alias("t"), "width").select("t.token", F.least("width", F.lit(SHINGLE_WORDS)).alias("size"))
    sizes = sorted(r.size for r in tokens.select("size").distinct().collect()) or [SHINGLE_WORDS]
    known = spark.sparkContext.broadcast(_bit_table(tokens))
    counts = _token_counts(docs, known, sizes)

    one = windows.groupBy("window", "width").agg(F.first("tokens").alias("tokens"))
    rarest = (
        one.select("window", "width", F.explode("tokens").alias("t")).select("window", "width", "t.token", "t.place")
        .join(counts, "token")  # a window with a shingle that no document has cannot occur
        .groupBy("window", "width")
        .agg(F.min(F.struct("n", "place", "token")).alias("best"), F.count(F.lit(1)).alias("present"))
        .filter(F.col("present") == F.col("width") - F.least("width", F.lit(SHINGLE_WORDS)) + 1)
        .select("window", "width", "best.token", "best.place")
        .checkpoint()
    )
    chosen = spark.sparkContext.broadcast(_bit_table(rarest))
    found = _candidates(docs, list(keep), chosen, sizes, window_words).checkpoint()

    places = found.filter(F.size("_places") > 0).select("_row", "n_words", F.explode("_places").alias("p")).select("_row", "n_words", "p.*")
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("width") <= F.col("n_words"))
    here = F.array_join(F.slice(F.split("around", " "), start - F.col("around_at") + 1, F.col("width")), " ")
    matches = (
        places.join(rarest, "token").filter(fits).filter(F.when(fits, here) == F.col("window"))
        .select("_row", "window", start.alias("start"), (start + F.col("width")).alias("end"))
    )
    owners = windows.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
    per_document = matches.join(owners, "window").groupBy("_row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"),
    )
    none = F.array().cast("array<struct<start: int, end: int>>")
    return found.join(per_document, "_row", "left").select(
        *keep, "n_words", F.coalesce("spans", none).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def words_covered(spans: str) -> Column:
    """Number of words inside at least one of the sorted spans."""
    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("upto"))
    return F.aggregate(spans, nothing, lambda done, s: F.struct(
        (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["upto"]))).alias("words"),
        F.greatest(done["upto"], s["end"]).alias("upto"),
    ), lambda done: done["words"])


def contamination_report(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items they come from."""
    found = find_benchmark_passages(docs, items, window_words)
    hit = words_covered("spans")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` without those that repeat a benchmark passage, all columns kept.

    Documents are told apart by two hashes of id and text together, so null and repeated ids are safe.
    """
    keys = {"key": F.xxhash64("doc_id", "text"), "other": F.xxhash64("text", "doc_id")}
    found = find_benchmark_passages(docs.select(*[k.alias(n) for n, k in keys.items()], "text"), items, window_words, keep=tuple(keys))
    hit = found.filter(F.size("spans") > 0).select(*keys).distinct()
    return whole_rows(docs, **keys).join(hit, list(keys), "left_anti").select("row.*")
