"""Accuracy on held-out texts of made-up languages, and texts without a language."""

from __future__ import annotations

import random

from paceline.llm.language_id import fit_languages, with_language
from tests.llm.rows import documents, frame

# Syllables of languages invented for these tests; two of them share half.
SYLLABLES = {"aa": "tor ben lis mak", "bb": "tor ben dru fyg", "cc": "éla öku ñam ßil"}


def texts(n, seed):
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randrange(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(rng.randrange(8, 60))), lang) for i, lang in enumerate(list(SYLLABLES) * n)]


def test_accuracy_on_held_out_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = fit_languages(spark.createDataFrame([*texts(60, 1), (1, None, "aa"), (2, "tor", None)], schema))
    got = with_language(spark.createDataFrame([(i, t.upper() if i % 5 == 0 else t, x) for i, t, x in texts(60, 2)], schema), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_more_languages_than_bits_in_a_word(spark):
    rng = random.Random(4)
    syllables = {f"l{i:02}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(4)) for _ in range(5)] for i in range(70)}
    rows = [(" ".join(rng.choice(known) for _ in range(20)), lang) for _ in range(10) for lang, known in syllables.items()]
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = with_language(docs, fit_languages(docs)).collect()
    assert all(r.lang == r.lang_pred for r in got)


def test_copies_of_a_text_count_once(spark):
    rows = [(t, lang) for _, t, lang in texts(30, 1)] + [("lis mak " * 40, "aa")]
    fit = lambda rows: fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert (fit(rows).table == fit(rows + rows[-1:] * 2000).table).all()


def test_rows_without_a_language(spark):
    model = fit_languages(spark.createDataFrame(texts(30, 1), "doc_id long, text string, lang string"))
    rows = [(1, None), (2, ""), (3, "12 -- 34"), (4, "²Ⅷ"), (5, "q"), (6, "漢字")]
    got = {r.doc_id: (r.lang_pred, r.score) for r in with_language(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert all(got[i] == ("und", 0.0) for i in (1, 2, 3, 4))
    assert got[5][0] in SYLLABLES and got[6][0] in SYLLABLES


def test_odd_tables(spark):
    docs = frame(spark, documents()).selectExpr("*", "'x' AS score", "1 AS lang_pred")
    got = with_language(docs, fit_languages(docs))
    assert got.count() == docs.count() and dict(got.dtypes)["score"] == "double"
    nothing = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in with_language(docs, nothing).collect()} == {"und"}
    assert with_language(docs.limit(0), nothing).count() == 0
