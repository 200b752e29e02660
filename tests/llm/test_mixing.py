"""Target weights, budgets, and what is taken of every document."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paceline.llm.mixing import fill_targets, mix_sources, mixing_report
from tests.llm.rows import documents, frame, prose


def test_what_a_full_source_cannot_take_goes_to_the_others():
    assert fill_targets([100, 100, 100], [5, 2, 1], 240, 2) == pytest.approx([150, 60, 30])
    assert fill_targets([10, 100, 100], [5, 2, 1], 240, 2) == pytest.approx([20, 220 * 2 / 3, 220 / 3])
    assert fill_targets([10, 0, 10], [5, 2, 1], 100, 2) == pytest.approx([20, 0, 20])
    assert fill_targets([], [], 0, 2) == []


def many(spark, n=900):
    rng = random.Random(4)
    return [(i, prose(rng, rng.randrange(1, 30)), "en", rng.choice(["a", "a", "a", "b", "c", "d", None]), 0) for i in range(n)]


def test_each_source_comes_near_its_target(spark):
    rows = many(spark)
    source = {r[0]: r[3] for r in rows}
    got = mixing_report(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    whole, targets = sum(r.size for r in got), {}
    for name in set(source.values()):
        mine = [r for r in got if source[r.doc_id] == name]
        target = targets[name] = mine[0].target
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
        assert abs(sum(r.taken for r in mine) - target) <= max(r.size for r in mine) / 2
        assert target <= 2 * mine[0].source_size
    assert sum(targets.values()) == pytest.approx(1.5 * whole)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)


def test_mix_repeats_what_the_report_says_whatever_the_partitions(spark):
    docs = frame(spark, many(spark)).selectExpr("*", "1 AS epochs", "2 AS key")
    report = {r.doc_id: r.taken // r.size for r in mixing_report(docs.repartition(7)).collect()}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in report.items() if n})


def test_odd_documents(spark):
    rows = documents()
    got = mixing_report(frame(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r.size for r in got)
    assert mixing_report(frame(spark, [])).count() == mix_sources(frame(spark, [])).count() == 0
    assert [r.taken for r in mixing_report(frame(spark, [(1, None, None, None, None)])).collect()] == [0]
