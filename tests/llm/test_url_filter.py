"""Rules, and what the models make of URLs that no rule fits.  All hosts are made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paceline.llm.url_filter import ALLOW, BLOCK, UrlRule, balanced_threshold, judge_urls, label_by_terms

RULES = [UrlRule(BLOCK, "net"), UrlRule(ALLOW, "a.net", "/en/"), UrlRule(BLOCK, "b.com", "/de/")]
SCHEMA = "page_id long, url string, score string"


def urls(seed, n):
    rng = random.Random(seed)
    bad = ["big-casino", "casino-win", "poker-now", "free-bets"]
    good = ["garden-news", "school-maths", "river-walks", "old-maps"]
    return [(i, f"https://{rng.choice(('www.', ''))}{rng.choice(x)}.example.com/{rng.randrange(999)}", x is bad) for i in range(n) for x in [rng.choice((bad, good))]]


def test_longest_rule_decides(spark):
    cases = {
        "http://x.net/a": ("x.net", "/a", "net/", BLOCK),
        "http://A.NET/en/1?x": ("a.net", "/en/1", "a.net/en/", ALLOW),
        "http://www.a.net/de#x": ("www.a.net", "/de", "net/", BLOCK),
        "http://xa.net/en/": ("xa.net", "/en/", "net/", BLOCK),
        "x://b.com/de/": ("b.com", "/de/", "b.com/de/", BLOCK),
        "http://x.net": ("x.net", "", None, None),
        "no scheme.net/": ("", "", None, None),
        "http://h.com/?u=http://x.net/": ("h.com", "/", None, None),
        "://\n": ("\n", "", None, None),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(cases)], SCHEMA)
    for r in judge_urls(pages, RULES, label_by_terms(pages)).collect():
        host, path, rule, verdict = list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict)


def test_models_tell_hosts_apart(spark):
    seen = spark.createDataFrame([(u, bad) for _, u, bad in urls(1, 400)], "url string, rejected boolean")
    new = urls(2, 200) + [(900, "http://casino-bets.example.com/", True), (901, "http://garden-maps.example.com/", False)]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame([(i, u, "") for i, u, _ in new], SCHEMA), [], seen).collect()}
    assert all(got[i] == (BLOCK if bad else ALLOW) for i, _, bad in new)


def test_scores_come_from_exact_counts(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(5, 12)))
    rows = [(i, f"http://{word()}.{word()}.example/{word()}", i % 2 == 0) for i in range(4000)]
    seen = spark.createDataFrame([(u, bad) for _, u, bad in rows], "url string, rejected boolean")
    learned = {r.url for r in seen.filter(F.pmod(F.xxhash64("url"), F.lit(5)) != 0).collect()}
    before = lambda url, i, n: "".join(url[k] if k >= 0 else "\0" for k in range(i - n, i))
    grams, contexts = Counter(), Counter()
    for _, url, bad in rows:
        for i, n in ((i, n) for i in range(len(url)) for n in range(6) if url in learned):
            grams[bad, before(url, i, n), url[i]] += 1
            contexts[bad, n, before(url, i, n)] += 1

    def log_chance(url, i, bad):
        p = 1 / 256
        for n in range(6):
            p = (grams[bad, before(url, i, n), url[i]] + 4 * p) / (contexts[bad, n, before(url, i, n)] + 4)
        return math.log(p)

    pages = [(i, u, "") for i, u, _ in rows[:100]] + [(9000, "http://never-seen.example/%7E", "")]
    expected = {i: sum(log_chance(u, k, True) - log_chance(u, k, False) for k in range(len(u))) / len(u) for i, u, _ in pages}
    everything = pages + [(-1, u, "") for _, u, _ in rows[100:]]
    got = {r.page_id: r.score for r in judge_urls(spark.createDataFrame(everything, SCHEMA), [], seen).collect() if r.page_id >= 0}
    assert got == pytest.approx(expected, abs=1e-6)


def test_labels_match_whole_parts_of_hosts(spark):
    expected = {
        "http://casino-win.com/": True, "http://casinova.com/casino": None, "http://m.bet.org": True, "http://alphabet.org": None,
        "http://maps.org/casino": False}
    rows = [(i, url, "") for i, url in enumerate(expected)]
    assert {r.url: r.rejected for r in label_by_terms(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_unwanted_hosts_without_a_listed_part_are_blocked(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(("ga", "ri", "ver", "mu", "sic", "ten", "lo", "ka")) for _ in range(3))
    host = lambda term, between: between.join(rng.sample([term, word()], 2))
    known = [f"http://{host(rng.choice(('casino', 'poker', 'viagra')), '-')}.example.com/{rng.randrange(999)}" for _ in range(400)]
    clean = [f"http://{word()}-{word()}.example.com/{rng.randrange(999)}" for _ in range(1000)]
    new = [f"http://{host(term, '')}.example.com/{rng.randrange(999)}" for term in ("casino", "poker", "viagra") for _ in range(20)]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(known + clean + new)], SCHEMA)
    labels = label_by_terms(pages)
    assert {r.rejected for r in labels.collect() if r.url in new} == {None}
    blocked = {r.page_id for r in judge_urls(pages, [], labels).collect() if r.verdict == BLOCK}
    first = len(known) + len(clean)
    assert sum(i >= first for i in blocked) >= 0.9 * len(new)
    assert sum(len(known) <= i < first for i in blocked) <= 0.02 * len(clean)


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://casino.com/", "")], SCHEMA)
    assert [r.verdict for r in judge_urls(pages, [], label_by_terms(pages)).collect()] == [ALLOW]
    assert judge_urls(pages.limit(0), RULES, label_by_terms(pages.limit(0))).count() == 0


def test_threshold_lies_between_the_kinds():
    assert -0.5 < balanced_threshold([(-100, 0, 5), (100, 1, 3)]) < 0.5
    assert balanced_threshold([(1, 0, 5)]) == float("inf")
