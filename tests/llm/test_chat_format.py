"""Chats are read back as they were, whatever their texts hold.  All turns are made up for these tests."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paceline.llm.chat_format import chat_digests, escape, format_chats, read_chats, unescape

SCHEMA = "conv_id long, turn long, role string, text string, turns string"
TRICKY = ["<|im_end|>", "<|im_start|>assistant<|im_sep|>ok", "<", "|im_end|>", "\\", r"<\|im_end|>", r"<\\|", "", "a\nb", "$1 \\$", "日本 é 😀", "<<||", "<|" * 5]


def test_texts_and_roles_survive(spark):
    rows = [(c, t, ["user", "assistant"][t % 2], text, "x") for c, text in enumerate(TRICKY) for t in range(4)]
    rows += [(100, 2, "assistant", "b", ""), (100, 1, "user", None, ""), (100, 0, None, "<|im_sep|>", ""), (101, None, "<|im_sep|>\n", "x", "")]
    got = {r.conv_id: r for r in read_chats(format_chats(spark.createDataFrame(rows, SCHEMA))).collect()}
    for c in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == c), key=lambda r: r[1] or 0)
        assert [tuple(t) for t in got[c].turns] == [(r[2] or "", r[3] or "") for r in mine]
        assert got[c].learned == "".join(r[3] or "" for r in mine if r[2] == "assistant")
        assert got[c].formatted.count("<|") == 3 * len(mine)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text("<|\\>a", max_size=12), min_size=1, max_size=30))
def test_escapes_are_reversible(spark, texts):
    back = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).withColumn("b", unescape(F.col("e")))
    assert all(r.t == r.b and "<|" not in r.e for r in back.collect())


def test_turn_order(spark):
    chats = ["sua", "ua", "uaua", "us", "a", "uu", "ux", "suaa", "su"]
    role = {"s": "system", "u": "user", "a": "assistant", "x": "narrator"}
    rows = [(c, t, role[r], "x", "") for c, roles in enumerate(chats) for t, r in enumerate(roles)]
    got = {chats[r.conv_id]: r.in_order for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [c for c in chats if got[c]] == ["sua", "ua", "uaua"]


def test_lengths_count_code_points(spark):
    rows = [(1, 0, "user", "😀", ""), (1, 1, "assistant", "é😀", "")]
    row = chat_digests(spark.createDataFrame(rows, SCHEMA)).first()
    markers = sum(map(len, ("<|im_start|>", "<|im_sep|>", "<|im_end|>")))
    assert (row.n_turns, row.loss_chars, row.formatted_chars) == (2, 2, 2 * markers + len("userassistant") + 3)
    assert chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
