"""best_marks on generated result tables against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paceline.operators.results import best_marks
from paceline.schemas import ATHLETES, MATCH_RESULTS
from tests.test_text_rules import python_day

AS_OF = dt.date(2024, 6, 15)
EVENTS = ["100m", "走幅跳", "やり投", "100m ", "１００ｍ", "4x100mR"]
STATUSES = [None, "記録あり", "DNS", "DQ", "記録あり "]
DATES = ["2023-03-31", "2023-04-01", "2024-01-01", "2024-12-31", "2025-01-01", "2024/05/01", "2024-02-30",
         "unknown", "2022-04-01", "2021-03-31"]


def python_bests(athletes, results):
    years = {a[0]: a[3] for a in athletes}
    groups = {}
    for r in results:
        rid, uid, date, event, mark, status = r
        if uid not in years or not (status is None or status == "記録あり"):
            continue
        groups.setdefault((uid, event), []).append((python_day(date), mark))
    out = {}
    for (uid, event), rows in groups.items():
        def best(marks):
            marks = [m for m in marks if m is not None]
            if not marks:
                return None
            return max(marks) if ("跳" in event or "投" in event) else min(marks)
        year = years[uid]
        start = dt.date(year, 4, 1) if year not in (None, 0) else None
        pb = best([m for _, m in rows])
        ub = best([m for d, m in rows if start is not None and d is not None and d >= start])
        sb = best([m for d, m in rows if d is not None and d.year == AS_OF.year])
        out[(uid, event)] = (pb, ub, sb)
    return out


@st.composite
def tables(draw):
    athletes = [(i, f"a{i}", None, draw(st.sampled_from([None, 0, 2022, 2023, 2024])), True) for i in range(1, 5)]
    results = []
    for rid in range(draw(st.integers(1, 40))):
        results.append((
            rid, draw(st.sampled_from([1, 1, 1, 2, 3, 4, 9, None])), draw(st.sampled_from(DATES)),
            draw(st.sampled_from(EVENTS)), draw(st.one_of(st.none(), st.sampled_from([0.0, 6.5, 7.05, 10.7, 11.2]))),
            draw(st.sampled_from(STATUSES)),
        ))
    return athletes, results


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables())
def test_best_marks_matches_python(spark, data):
    athletes, results = data
    a = spark.createDataFrame(athletes, ATHLETES)
    full = [(rid, uid, date, ev, "meet", mark, None, None, status, None, None, None, None, None)
            for rid, uid, date, ev, mark, status in results]
    r = spark.createDataFrame(full, MATCH_RESULTS)
    got = {(row.user_id, row.event_name): (row.pb, row.ub, row.sb) for row in best_marks(r, a, AS_OF).collect()}
    want = python_bests(athletes, results)
    assert set(got) == set(want)
    for key, values in want.items():
        for g, w in zip(got[key], values):
            assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w)), (key, got[key], values)
