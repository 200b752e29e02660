"""Distributed numbering against a brute-force ordering."""

from __future__ import annotations

from pyspark.sql import functions as F


from paceline.operators.positions import number_rows, rank_in_groups, with_positions


def test_with_positions_is_a_dense_order(spark):
    keys = [17, 3, 99, 42, 8, 1000, 5, 61]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = sorted((r.k, r.p) for r in with_positions(df, ["k"], "p", start=10).collect())
    assert got == [(k, 10 + i) for i, k in enumerate(sorted(keys))]


def test_number_rows_numbers_only_flagged_rows(spark):
    df = spark.createDataFrame([(i, i % 3 == 0) for i in range(100)], "k long, ok boolean")
    out, issued = number_rows(df, ["k"], "id", 501, numbered=F.col("ok"))
    rows = sorted((r.k, r.id) for r in out.collect())
    flagged = [k for k in range(100) if k % 3 == 0]
    assert issued == len(flagged)
    assert [i for k, i in rows if k % 3 == 0] == list(range(501, 501 + len(flagged)))
    assert all(i is None for k, i in rows if k % 3 != 0)


def test_rank_in_groups_with_one_huge_group(spark):
    # One group holds most rows, as a shared account would, and one day most of those; ids are far apart.
    data = [(1 if i % 10 else 2, i % 37 if i % 3 else 5, i * 7919 % 2003 * 1000) for i in range(2000)]
    df = spark.createDataFrame(data, "g long, day long, id long")
    got = {r.id: r.pos for r in rank_in_groups(df, ["g"], -F.col("day"), "id", "pos").collect()}
    for g in (1, 2):
        members = sorted((-d, i) for gg, d, i in data if gg == g)
        for place, (_, i) in enumerate(members, start=1):
            assert got[i] == place
