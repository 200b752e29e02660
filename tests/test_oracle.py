"""Every report against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from paceline.operators import athletes as ath
from paceline.operators import training as tr
from paceline.operators.sql_parts import render
from paceline.plans import reports
from tests.oracle import assert_same_rows

AS_OF = reports.DEFAULT_AS_OF


@pytest.mark.parametrize("skip, limit", [(250, 20), (0, 1), (299, 50), (10_000, 50), (3, 0)])
def test_page_athletes(spark, sf, monkeypatch, skip, limit):
    monkeypatch.setattr(ath, "ID_RUN_BITS", 4)  # many runs of ids in a small table
    assert_same_rows(reports.page_athletes(spark, sf, skip=skip, limit=limit), render(ath.PAGE_ATHLETES_SQL, skip=skip, limit=limit), sf)


def test_lift_progression_holds_the_daily_maxima(spark, sf):
    from tests.oracle import duckdb_rows

    expected = {}
    for user_id, day, label, weight in duckdb_rows(tr.LIFT_DAILY_MAX_SQL, sf)[1]:
        expected.setdefault((user_id, day), {})[label] = weight
    assert {(r.user_id, r.date): r.weights for r in reports.lift_progression(spark, sf).collect()} == expected
