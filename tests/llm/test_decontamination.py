"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from paceline.llm.decontamination import contamination_report, drop_contaminated, find_benchmark_passages
from tests.llm.rows import documents, frame, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def tables(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.randrange(10, 40))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "Uniqueword"), (23, "two uniques"), (24, "Étude, été!"), (25, items[0][1]), (None, items[1][1]), (0, items[0][1])]
    rows = documents()
    texts = [t for _, t in items[:12]]
    planted = [
        "before " + texts[0] + " after", texts[1].upper() + "\n" + texts[2], " ".join(texts[3].split()[:10]), " ".join(texts[3].split()[:9]),
        texts[4] + " " + texts[4], "a uniqueword here", "étude ÉTÉ étude été", prose(rng, 20_000) + " " + texts[5], "two, uniques",
    ]
    rows += [(1000 + i, t, "en", "a", len(t)) for i, t in enumerate(planted)]
    return frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"), rows, items


def brute(rows, items):
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(item)
    out = []
    for doc_id, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners
        ids = ",".join(sorted(str(x) for x in found if x is not None))
        out.append((doc_id, len(w), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return out


def test_report_matches_search_for_every_window(spark):
    docs, benchmark, rows, items = tables(spark)
    expected = brute(rows, items)
    assert sum(x[-1] for x in expected) >= 7
    assert Counter(tuple(r) for r in contamination_report(docs, benchmark).collect()) == Counter(expected)


def test_only_documents_with_passages_are_dropped(spark):
    docs, benchmark, rows, items = tables(spark)
    clean = Counter(r for r, x in zip(rows, brute(rows, items)) if not x[-1])
    assert Counter(tuple(r) for r in drop_contaminated(docs, benchmark).collect()) == clean


def test_empty_tables(spark):
    docs, benchmark, rows, _ = tables(spark)
    assert contamination_report(docs.limit(0), benchmark).count() == 0
    found = find_benchmark_passages(docs, benchmark.limit(0)).collect()
    assert len(found) == len(rows) and not any(r.spans or r["items"] for r in found)
