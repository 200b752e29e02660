"""Rep-time and day parsing against plain-Python statements of the rules, on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paceline.functions import best_rep_time, parse_day

FULL_WIDTH = str.maketrans("０１２３４５６７８９．", "0123456789.")
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def python_best_rep_time(text: str):
    tokens = [t.strip() for t in text.translate(FULL_WIDTH).split(",")]
    tokens = [t for t in tokens if t != ""]
    if not tokens or not all(NUMBER.match(t) for t in tokens):
        return None
    return min(float(t) for t in tokens)


def python_day(text: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


REP_ALPHABET = list("0123456789.,, ,x-+e") + ["０", "７", "．", "、", "　", "\t"]
DAY_ALPHABET = list("0123456789-/ T:")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=REP_ALPHABET, max_size=14), min_size=60, max_size=60))
def test_best_rep_time_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", best_rep_time("t").alias("b"))
    for row in df.collect():
        want = python_best_rep_time(row.t)
        if want is None:
            assert row.b is None, row.t
        else:
            assert row.b is not None and math.isclose(row.b, want, rel_tol=1e-12), row.t


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(
    st.one_of(
        st.text(alphabet=DAY_ALPHABET, max_size=12),
        st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100), st.integers(0, 13),
                  st.integers(0, 32)),
    ),
    min_size=60, max_size=60,
))
def test_parse_day_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_day("t").alias("d"))
    for row in df.collect():
        assert row.d == python_day(row.t), row.t
