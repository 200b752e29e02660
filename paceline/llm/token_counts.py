"""Token counts of texts, without tokenizing them one by one.

A byte-level tokenizer first splits a text into pre-tokens (words, numbers,
punctuation, white space) and never merges across their edges.  A text thus has
as many tokens as its pre-tokens have together.  So the tokenizer runs once for
each distinct pre-token of all texts, and the counts are joined to every text's
pre-token frequencies.  Token ids are never kept.

The most frequent pre-tokens make up most of every text.  Their counts are sent
to all tasks and summed where the text is read; the others are joined.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache, cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from paceline.llm.texts import text_runs
from paceline.plans.jobs import scratch_folder

# How byte-level tokenizers split texts.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
DISTINCT_AT_ONCE = 1 << 18
# At most so many pre-tokens, of at most so many bytes each, are sent to all tasks.
FREQUENT = 1 << 19
FREQUENT_BYTES = 32
# Levels of frequency that are told apart for each doubling.
LEVELS = 8


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content; an error if its pre-tokens do not follow ``SPLIT``."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    rules = json.loads(content)
    split = rules["pre_tokenizer"] or {}
    if rules["normalizer"] or (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) != ("ByteLevel", False, True):
        raise ValueError(f"{path}: only byte-level tokenizers that leave texts as they are can be used")
    if any(t[flag] for t in rules["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError(f"{path}: added tokens that depend on the text around them cannot be used")
    return content


@cache
def newer_letters() -> frozenset[str]:
    """Letters and numbers of later Unicode versions than Python's; tokenizers do not take them for such either."""
    named = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    return frozenset(c for c in named if unicodedata.category(c) == "Cn")


class PreTokens:
    """Splits texts as a tokenizer does."""

    def __init__(self, content: str):
        self.content = content
        added = sorted((t["content"] for t in json.loads(content)["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None

    @cached_property
    def own(self) -> PreTokenizer:
        return Tokenizer.from_str(self.content).pre_tokenizer

    def split(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and the number of added tokens between them."""
        parts = self.added.split(text) if self.added else [text]
        if len(parts) == 1:
            return self._words(text), 0
        return [w for part in parts for w in self._words(part)], len(parts) - 1

    def _words(self, text: str) -> list[str]:
        if text.isascii() or newer_letters().isdisjoint(text):
            return SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in self.own.pre_tokenize_str(text)]


def distinct_pretokens(docs: DataFrame, content: str, text_col: str) -> DataFrame:
    """Every distinct ``piece`` of the texts, how often it occurs (``n``), and its number of ``tokens``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, found = PreTokens(content), Counter()
        for text in (t for batch in batches for _, texts in text_runs(batch.column("text")) for t in texts):
            found.update(splitter.split(text.decode())[0])
            if len(found) >= DISTINCT_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(found.values(), pa.int64())], ["piece", "n"])
                found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["piece", "n"])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(len, encoded), pa.int64())], ["piece", "n", "tokens"])

    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter("text <> ''")
    pieces = texts.mapInArrow(split, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return pieces.mapInArrow(tokenize, "piece string, n long, tokens long")


def most_frequent(pretokens: DataFrame) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens that are short; ``FREQUENT`` bounds their number, whatever the texts."""
    level = F.floor(F.log2("n") * LEVELS)
    short = pretokens.filter(F.octet_length("piece") <= FREQUENT_BYTES)
    least, held = None, 0
    for row in sorted(short.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > FREQUENT:
            break
        least = row.level
    if least is None:
        return {}
    table = short.filter(level >= least).select("piece", "tokens").toArrow()
    return dict(zip(table.column("piece").to_pylist(), table.column("tokens").to_pylist()))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every whole text: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input row.

    Counts are those of the tokenizer file (byte-level, for the ``tokenizers``
    library) without tokens added at either end, truncation or padding.  An added
    token's string inside a text is that one token.  A null text is empty and has no tokens.
    Rows may repeat and ids may be null or repeated; other columns are not read.
    """
    spark, content = docs.sparkSession, read_tokenizer(tokenizer_path)
    folder = scratch_folder(spark, "pretokens")
    distinct_pretokens(docs, content, text_col).write.parquet(folder)
    pretokens = spark.read.parquet(folder)
    shared = spark.sparkContext.broadcast(most_frequent(pretokens))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, known = PreTokens(content), shared.value
        for batch in batches:
            for first, texts in text_runs(batch.column("text")):
                rows, pieces, counts, sums = [], [], [], []
                for row, text in enumerate(texts, first):
                    words, total = splitter.split(text.decode())
                    rest = {}
                    for piece, n in Counter(words).items():
                        if piece in known:
                            total += n * known[piece]
                        else:
                            rest[piece] = n
                    # What is known of a text comes in a row of its own, under a key that only spreads these rows.
                    rows += [row] * (len(rest) + 1)
                    pieces += [str(batch.column("print")[row]), *rest]
                    counts += [0, *rest.values()]
                    sums += [total, *[None] * len(rest)]
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(at) for c in ("id", "print", "n_bytes")], pa.array(pieces, pa.string()), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["id", "print", "n_bytes", "piece", "n", "known"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("print"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    found = narrow.mapInArrow(add_up, f"id {kind}, print long, n_bytes long, piece string, n long, known long")
    summed = found.join(pretokens.select("piece", "tokens"), "piece", "left").groupBy("id", "print", "n_bytes").agg(
        F.count("known").alias("copies"), (F.sum(F.coalesce("known", F.lit(0)) + F.col("n") * F.coalesce("tokens", F.lit(0)))).alias("tokens"))
    # Rows that repeat id and text were added up together.
    each = summed.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select(F.col("id").alias(id_col), "n_bytes", F.expr("tokens div copies").alias("n_tokens"))
