"""Periodic runs against a version that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from paceline.llm import repeats
from tests.llm.rows import documents, frame


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        x = 0
        while x + q < len(words):
            start = x
            while x + q < len(words) and words[x] == words[x + q]:
                x += 1
            length = x - start + q
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, q))
            if x > start and length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            x += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic_text(rng):
    """Few different words, with repeated stretches, some of which repeat within themselves."""
    words = [str(rng.randrange(rng.choice([1, 2, 3, 12]))) for _ in range(rng.randrange(160))]
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(words) + 1)
        root = words[at : at + rng.randrange(1, 40)]
        if rng.random() < 0.5:
            root = (root[: rng.randrange(1, 4)] * 40)[: len(root)] + ["x"]
        words[at : at + rng.choice([0, 50])] = root * rng.randrange(2, 8) + root[: rng.randrange(5)]
    return words


def test_all_runs_are_found():
    rng, total = random.Random(12), 0
    for _ in range(60):
        texts = [periodic_text(rng) for _ in range(rng.randrange(1, 5))]
        got = list(repeats.runs_of_texts([" ".join(t).encode() for t in texts]))
        for words, (runs, collapsed) in zip(texts, got):
            expected = plain_runs(words)
            assert [tuple(r) for r in runs.tolist()] == expected
            assert collapsed.decode() == plain_collapsed(words, expected)
            total += len(expected)
    assert total > 150


def test_runs_need_six_words_and_four_periods():
    of = lambda text: [tuple(r) for r in next(repeats.runs_of_texts([text]))[0].tolist()]
    assert of(b"a a a a a") == [] and of(b"a a a a a a b") == [(0, 6, 1)]
    assert of(b"x a b a b a b a") == [] and of(b"x a b a b a b a b") == [(1, 8, 2)]


def test_one_row_per_document_whatever_it_holds(spark):
    rows = documents() + [(900, "la " * 40_000 + "end", "fr", "a", 1), (901, "a b c d e " * 4 + "f", "en", "b", 1)]
    docs = frame(spark, rows).withColumns({"runs": F.lit("x"), "id": F.lit("y"), "best": F.lit(1)})
    got = repeats.find_repeats(docs).collect()
    assert len(got) == len(rows)
    texts = {}
    for i, text, *_ in rows:
        texts.setdefault(i, []).append((text or "").split())
    for r in got:
        assert any(r.collapsed == plain_collapsed(words, [tuple(x) for x in r.runs]) for words in texts[r.doc_id])
    runs = {r.doc_id: [tuple(x) for x in r.runs] for r in got}
    assert runs[900] == [(0, 40_000, 1)] and runs[901] == [(0, 20, 5)]
    assert repeats.find_repeats(docs.limit(0)).count() == 0


def test_report(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = spark.createDataFrame([(1, "z z z z z z q a b a b a b a b"), (2, None), (3, "b b b b b b c d d d d d d")], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.repeat_report(docs).collect()}
    assert got == {
        1: (2, 7, 8, 2, 4000, sha("0,6,1\n7,8,2\n"), sha("z q a b")),
        2: (0, None, None, None, None, sha(""), sha("")),
        3: (2, 0, 6, 1, 6000, sha("0,6,1\n7,6,1\n"), sha("b c d")),
    }
