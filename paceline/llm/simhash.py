"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority over the hashes of a document's word
shingles.  Documents whose fingerprints differ in few bits are linked, and
linked documents form components.

Fingerprints are joined with themselves by walking a binary trie in pairs of
nodes: bits in which two nodes differ add up along the way, and a pair is
dropped as soon as they exceed the limit.  To spread that walk over a cluster,
the 64 bits are cut into ``max_bits + 1`` blocks.  Two fingerprints within the
limit agree on at least one block, so one trie per block, rooted below each
value of it, finds every link, and each root is a separate piece of work.
Equal fingerprints are merged first, and each task reports a spanning star per
group it finds instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.components import connected_components, local_stars
from paceline.llm.texts import whole_rows
from paceline.session import checkpoint_base

HASH_SEED = 42
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z only
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20
VALUES_AT_ONCE = 1 << 18
LEAF_PAIRS = 32
# A block value shared by more fingerprints than this is dealt to several tasks.
ROOT_LIMIT = 1 << 15


# -- fingerprints --------------------------------------------------------------------


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one UTF-8 text; zero if it has no words."""
    words = text.translate(LOWER_CASE).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span].tolist(), ends[span:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = zip(starts[i : i + SHINGLES_AT_ONCE], ends[i : i + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(majority.view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: ``id`` and its ``fingerprint`` as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, fingerprint long")


# -- the trie join -------------------------------------------------------------------


def near_pairs(values: np.ndarray, roots: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``values`` under one root that differ in at most ``max_bits`` bits.

    ``values`` are distinct within a root and sorted by (root, value); the
    first ``depth`` bits are the same for all values of a root.  A trie node is
    a range of positions, so a pair of nodes is two ranges and their distance.
    """
    edges = np.flatnonzero(np.concatenate([[True], roots[1:] != roots[:-1], [True]]))
    lo, hi = edges[:-1], edges[1:]
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    todo = [(depth, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while todo:
        level, a_lo, a_hi, b_lo, b_hi, distance = todo.pop()
        small = (a_hi - a_lo) * (b_hi - b_lo) <= LEAF_PAIRS
        if level == 64:
            small[:] = True
        if small.any():
            yield from _leaf_pairs(values, a_lo[small], a_hi[small], b_lo[small], b_hi[small], max_bits)
            a_lo, a_hi, b_lo, b_hi, distance = (x[~small] for x in (a_lo, a_hi, b_lo, b_hi, distance))
        if not len(a_lo):
            continue
        if len(a_lo) > PAIRS_AT_ONCE:
            half = len(a_lo) // 2
            todo += [(level, *(x[s] for x in (a_lo, a_hi, b_lo, b_hi, distance))) for s in (slice(half), slice(half, None))]
            continue
        if level not in ones:
            bit = (values >> np.uint64(63 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        set_before = ones[level]
        a_mid = a_hi - (set_before[a_hi] - set_before[a_lo])
        b_mid = b_hi - (set_before[b_hi] - set_before[b_lo])
        other = a_lo != b_lo  # for a node paired with itself, (0, 1) and (1, 0) are the same pair
        children = [
            (a_lo, a_mid, b_lo, b_mid, distance),
            (a_mid, a_hi, b_mid, b_hi, distance),
            (a_lo, a_mid, b_mid, b_hi, distance + 1),
            tuple(x[other] for x in (a_mid, a_hi, b_lo, b_mid, distance + 1)),
        ]
        a_lo, a_hi, b_lo, b_hi, distance = (np.concatenate(x) for x in zip(*children))
        alone = (a_lo == b_lo) & (a_hi - a_lo < 2)
        keep = (a_lo < a_hi) & (b_lo < b_hi) & (distance <= max_bits) & ~alone
        todo.append((level + 1, *(x[keep] for x in (a_lo, a_hi, b_lo, b_hi, distance))))


def _leaf_pairs(values, a_lo, a_hi, b_lo, b_hi, max_bits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare every value of one small node with every value of the other."""
    width = b_hi - b_lo
    sizes = (a_hi - a_lo) * width
    for start in range(0, len(sizes), PAIRS_AT_ONCE // LEAF_PAIRS):
        part = slice(start, start + PAIRS_AT_ONCE // LEAF_PAIRS)
        n = sizes[part]
        node = np.repeat(np.arange(start, start + len(n)), n)
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        a, b = a_lo[node] + k // width[node], b_lo[node] + k % width[node]
        near = ((a_lo[node] != b_lo[node]) | (a < b)) & (np.bitwise_count(values[a] ^ values[b]) <= max_bits)
        if near.any():
            yield a[near], b[near]


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each of the ``max_bits + 1`` blocks that the 64 bits are cut into."""
    cuts = [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def whole_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Fingerprints with their block, value and tile, in runs of about ``VALUES_AT_ONCE`` that split no root.  The rows come sorted by root."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        held.append([batch.column(c).to_numpy() for c in ("fingerprint", "block", "value", "tile")])
        if sum(len(x[0]) for x in held) >= VALUES_AT_ONCE:
            columns = [np.concatenate(x) for x in zip(*held)]
            edges = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns[1:]], axis=0))
            end = edges[-1] + 1 if len(edges) else 0
            if end:
                yield [x[:end] for x in columns]
            held = [[x[end:] for x in columns]]
    if held and sum(len(x[0]) for x in held):
        yield [np.concatenate(x) for x in zip(*held)]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct values in ``fingerprint``.  Linked values are
    reachable from one another through the returned pairs; not every linked
    pair is listed itself.
    """
    blocks = _blocks(max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, block, value, tile in whole_roots(batches):
            prints = prints.view(np.uint64)
            for i in np.unique(block):
                first, width = blocks[i]
                mine = block == i
                turn, back = np.uint64(first), np.uint64((64 - first) % 64)
                turned = prints[mine] if first == 0 else (prints[mine] << turn) | (prints[mine] >> back)
                order = np.lexsort([turned, tile[mine], value[mine]])
                turned, values, tiles = turned[order], value[mine][order], tile[mine][order]
                roots = np.concatenate([[0], np.cumsum((values[1:] != values[:-1]) | (tiles[1:] != tiles[:-1]))])
                for child, root in local_stars(len(turned), near_pairs(turned, roots, width, max_bits)):
                    ends = [turned[x] if first == 0 else (turned[x] >> turn) | (turned[x] << back) for x in (child, root)]
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["a", "b"])

    dealt = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("fingerprint", 64 - first - width).bitwiseAND((1 << width) - 1).alias("value"),
        )
        for i, (first, width) in enumerate(blocks)
    ])).alias("at")).select("fingerprint", "at.block", "at.value") if max_bits else prints.select(
        "fingerprint", F.lit(0).alias("block"), F.col("fingerprint").alias("value"))
    large = (
        dealt.groupBy("block", "value").count().filter(F.col("count") > ROOT_LIMIT)
        .select("block", "value", F.ceil(F.col("count") / ROOT_LIMIT).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # A large root's values fall into parts; each pair of parts is a tile, so every two values meet in one.
    tiles = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (
            F.least(part, other) * F.col("parts") + F.greatest(part, other)).cast("int"))
    )
    return (
        dealt.join(large, ["block", "value"], "left")
        .select("fingerprint", "block", "value", F.explode(tiles).alias("tile"))
        .repartition("block", "value", "tile")
        .sortWithinPartitions("block", "value", "tile")
        .mapInArrow(run, "a long, b long")
    )


# -- documents -----------------------------------------------------------------------


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Each document's fingerprint and the smallest id reachable from it over near fingerprints.

    Returns ``id``, ``fingerprint`` (a signed 64-bit number) and
    ``component_id``, one row per input row.  Words are runs of anything but
    ASCII white space, with A-Z lower-cased; a text with fewer words than a
    shingle is one shingle, and a null or empty text has fingerprint zero and is
    linked like any other.  Rows with equal ids are compared by their own texts.
    Null ids never become a component's id unless it has no other.  Only the id
    and text columns are read.
    """
    checkpoint_base(docs.sparkSession)
    prints = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    labels = connected_components(near_links(classes.select("fingerprint"), max_bits)).withColumnsRenamed(
        {"node": "fingerprint", "component": "root"})
    linked = labels.join(classes, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    components = classes.join(labels, "fingerprint", "left").join(smallest, "root", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return prints.join(components, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, all columns kept.

    Documents are told apart by id and text together, so null and repeated ids
    lose no distinct text; a row repeated as a whole counts once.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    groups = near_duplicates(docs.select(key.alias("id"), F.col(text_col).alias("text")), "id", "text", shingle_words, max_bits)
    keep = groups.filter(F.col("id") == F.col("component_id")).select(F.col("id").alias("key")).distinct()
    # A second hash tells documents apart whose keys happen to be equal.
    other = F.xxhash64(F.col(text_col), F.col(id_col))
    return whole_rows(docs, key=key, other=other).join(keep, "key", "left_semi").dropDuplicates(["key", "other"]).select("row.*")
