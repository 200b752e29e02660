"""The jobs over a folder of tables, each output column against a plain version of its rule."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import pytest
import xxhash

from paceline.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, root):
    return {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    spans = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, root, docs):
    prints = {i: plain_fingerprint(r.text) for i, r in docs.items()}
    component = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a], changed = component[b], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, root).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in docs}


def test_document_shards(spark, root, docs):
    rows = queries.document_shards(spark, root).collect()
    assert {r.doc_id: (r["size"], r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        i: (len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode()), "bytes", None) for i, r in docs.items()}
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 40 + 2 * max(r["size"] for r in rows)


def plain_targets(sizes):
    """150% of all words shared by weights 5, 2, 1, ..., with no source above twice its own."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    left, full = 1.5 * sum(sizes.values()), set()
    while True:
        free = [s for s in sources if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            return share | {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in over)
        full |= over


def test_source_mix(spark, root, docs):
    size = {i: len(WORD.findall(r.text or "")) for i, r in docs.items()}
    sizes = defaultdict(int)
    for i, r in docs.items():
        sizes[r.source] += size[i]
    targets = plain_targets(sizes)
    rows, taken = queries.source_mix(spark, root).collect(), defaultdict(int)
    for r in rows:
        source = docs[r.doc_id].source
        assert (r["size"], r.source_size, r.target) == (size[r.doc_id], sizes[source], pytest.approx(targets[source]))
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
    assert len(rows) == len(docs)
    assert all(abs(taken[s] - targets[s]) <= max(size.values()) for s in sizes)
    assert sorted(rows) == sorted(queries.source_mix(spark, root).collect())


def test_document_languages(spark, root, docs):
    rows = {r.doc_id: r for r in queries.document_languages(spark, root).collect()}
    assert rows.keys() == docs.keys()
    known = {r.lang for r in docs.values() if r.lang}
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert r.lang_pred in known if re.search(r"[^\W\d_]", docs[i].text or "") else r.lang_pred == "und"
    judged = [r.lang_pred == docs[i].lang for i, r in rows.items() if r.held_out and docs[i].lang and r.lang_pred != "und"]
    assert sum(judged) >= 0.9 * len(judged) > 0
