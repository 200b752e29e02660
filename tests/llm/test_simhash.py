"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import xxhash

from paceline.llm.simhash import drop_near_duplicates, near_duplicates, near_links, near_pairs
from tests.llm.rows import documents, frame


def simhash(text: str | None, size: int) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(values: list[int], max_bits: int) -> list[int]:
    """The first position reachable from each value, by comparing all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if label[j] < label[i] and (a ^ b).bit_count() <= max_bits:
                    label[i], changed = label[j], True
    return label


def clustered(seed: int, centres: int, each: int) -> list[int]:
    """Distinct 64-bit values in clusters whose members differ in a few bits."""
    rng = random.Random(seed)
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(each):
            value = centre
            for bit in rng.sample(range(64), rng.randrange(6)):
                value ^= 1 << bit
            out.add(value)
    return sorted(out)


def test_trie_walk_finds_every_near_pair_once():
    for max_bits in (0, 1, 3, 5):
        values = np.array(clustered(max_bits, 20, 30), np.uint64)
        got = Counter(p for a, b in near_pairs(values, np.zeros(len(values), int), 0, max_bits) for p in zip(a.tolist(), b.tolist()))
        far = np.bitwise_count(values[:, None] ^ values) > max_bits
        assert got == Counter((i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if not far[i, j])


def test_trie_walk_keeps_roots_apart():
    values = np.array([1, 2, 1, 3], np.uint64)
    got = [p for a, b in near_pairs(values, np.array([0, 0, 1, 1]), 0, 64) for p in zip(a.tolist(), b.tolist())]
    assert sorted(got) == [(0, 1), (2, 3)]


def test_links_connect_what_is_near(spark, monkeypatch):
    monkeypatch.setattr("paceline.llm.simhash.ROOT_LIMIT", 7)  # so that roots are split
    values = clustered(9, 12, 40)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()
    place = {v: i for i, v in enumerate(signed)}
    assert all((values[place[r.a]] ^ values[place[r.b]]).bit_count() < 64 for r in links)
    label = list(range(len(values)))
    for _ in range(len(values)):
        for r in links:
            low = min(label[place[r.a]], label[place[r.b]])
            label[place[r.a]] = label[place[r.b]] = low
        if all(label[place[r.a]] == label[place[r.b]] for r in links):
            break
    assert label == groups(values, 3)


def test_components_match_all_pairs(spark):
    rows = documents()
    prints = [simhash(r[1], 3) for r in rows]
    label = groups(prints, 3)
    first = {g: min((r[0] for r, x in zip(rows, label) if x == g and r[0] is not None), default=None) for g in set(label)}
    got = near_duplicates(frame(spark, rows)).collect()
    assert Counter((r.id, r.fingerprint % 2**64, r.component_id) for r in got) == Counter(
        (r[0], p, first[g]) for r, p, g in zip(rows, prints, label))


def test_one_document_of_each_group_stays(spark):
    rows = documents()
    docs = frame(spark, rows)
    kept = drop_near_duplicates(docs)
    label = groups([simhash(r[1], 3) for r in rows], 3)
    group = {r: g for r, g in zip(rows, label)}
    got = [group[tuple(r)] for r in kept.collect()]
    assert sorted(got) == sorted(set(label))
    assert kept.columns == docs.columns


def test_no_documents(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    assert drop_near_duplicates(frame(spark, [])).count() == 0
