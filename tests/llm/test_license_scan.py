"""License notices against a search for their shingles in every text."""

from __future__ import annotations

import random
import re

import pytest

from paceline.llm.license_scan import LICENSE_NOTICES, find_licenses
from tests.llm.rows import documents, frame, prose


def shingles(text, length=5):
    words = re.findall("[a-z0-9]+", (text or "").lower())
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    notices = list(LICENSE_NOTICES.values())
    texts = [f"{prose(rng, rng.randrange(0, 40))}\n{n}. {prose(rng, rng.randrange(0, 40))}" for n in notices for _ in range(25)]
    texts += [n.upper().replace(" ", "\n") for n in notices]
    texts += [" ".join(n.split()[: len(n.split()) // 2]) for n in notices]  # half a notice
    texts += ["This license is released under the terms of MIT", notices[0] + " " + notices[0]]
    rows = documents() + [(1000 + i, t, None, None, None) for i, t in enumerate(texts)]
    known = {name: shingles(n, min(5, len(n.split()))) for name, n in LICENSE_NOTICES.items()}
    expected = {}
    for doc_id, text, *_ in rows:
        found = shingles(text) | shingles(text, 3)
        expected |= {(doc_id, name): len(s & found) / len(s) for name, s in known.items() if len(s & found) >= 0.8 * len(s)}
    got = {(r.doc_id, r.license): r.containment for r in find_licenses(frame(spark, rows)).collect()}
    assert got == pytest.approx(expected)


def test_place_of_the_notice(spark):
    rows = [(1, "One two three. Released under the MIT License!", None, None, None)]
    assert [(r.license, r.first_word) for r in find_licenses(frame(spark, rows)).collect()] == [("MIT", 3)]


def test_no_notice_is_missed_for_its_neighbours(spark):
    notices = [LICENSE_NOTICES["MIT"], LICENSE_NOTICES["Apache-2.0"]]
    rows = [(i, f"a{i} b{i} c{i} {notices[i % 2]} d{i} e{i} f{i}", None, None, None) for i in range(12000)]
    assert find_licenses(frame(spark, rows)).count() == len(rows)


def test_scattered_shingles_are_no_notice(spark):
    rng = random.Random(4)
    words = LICENSE_NOTICES["GPL-3.0-or-later"].split()
    pieces = [" ".join(words[i : i + 9]) for i in range(0, len(words), 5)]
    rows = [(1, f" {prose(rng, 400)} ".join(pieces), None, None, None), (2, " ".join([prose(rng, 500), *words, prose(rng, 500)]), None, None, None)]
    assert shingles(LICENSE_NOTICES["GPL-3.0-or-later"]) <= shingles(rows[0][1])
    assert [(r.doc_id, r.license, r.first_word) for r in find_licenses(frame(spark, rows)).collect()] == [(2, "GPL-3.0-or-later", 500)]


def test_notices_shorter_than_a_shingle(spark):
    texts = ["(c) Somebody. All rights\nreserved.", "all rights reserved", "All rights are reserved", "Copyleft", "All rights", None]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    got = find_licenses(frame(spark, rows), {"reserved": "All rights reserved.", "left": "copyleft"}).collect()
    assert sorted((r.doc_id, r.license, r.containment, r.first_word) for r in got) == [
        (0, "reserved", 1.0, 2), (1, "reserved", 1.0, 0), (3, "left", 1.0, 0)]


def test_empty_table_and_notices_without_words(spark):
    assert find_licenses(frame(spark, [])).count() == 0
    with pytest.raises(ValueError, match="without words"):
        find_licenses(frame(spark, []), {"empty": "..."})
