"""Archives: exact round trips, dictionaries, and damage that must be noticed.  Damaged bytes are made up for these tests."""

from __future__ import annotations

import pytest
import zstandard as zstd

from paceline.llm import warc

DATE = "2026-01-01T00:00:00Z"
PAGES = "page_id long, url string, html string, payload string"


def pages(n=400):
    rows = [(i, f"http://example.com/{i}", f"<html><body>page {i % 60} of many</body></html>", "x") for i in range(n)]
    rows += [(1000, None, None, "x"), (1001, "bad\r\nurl: x", "", "x"), (None, "http://example.com/", "no id", "x"), (1002, "é", "no id", "x"), (5, *rows[5][1:]), (1003, "u", "é😀\r\n\r\n" * 9000, "x")]
    return rows


def test_pages_come_back_whole(spark, scratch_dir):
    rows = pages()
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), f"{scratch_dir}/a")
    got = warc.read_archives(spark, f"{scratch_dir}/a").collect()
    assert len(got) == len(rows)
    copies = {}
    for i, _, html, _ in rows:
        copies.setdefault(html or "", []).append(i)
    for r in got:
        page = r.record_id.removeprefix("<urn:page:").removesuffix(">")
        html = next(x[2] or "" for x in rows if x[0] == (int(page) if page else None))
        original = max(i for i in copies[html] if i is not None)
        assert (r.digest, r.length) == (warc.payload_digest(html.encode()), len(html.encode()))
        if page == str(original):
            assert r.type == "response" and bytes(r.payload) == html.encode() and r.refers_to is None
        else:
            assert r.type == "revisit" and r.payload is None and r.refers_to == f"<urn:page:{original}>"


@pytest.mark.parametrize("part_bytes, least", [(50, 10), (400, 4)])
def test_long_partitions_make_several_archives(spark, scratch_dir, part_bytes, least):
    rows = [(i, "u", f"<p>{i * i}</p>" * (i % 50), "x") for i in range(1500)]
    warc.write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), f"{scratch_dir}/a", part_bytes=part_bytes)
    archives = spark.read.format("binaryFile").load(f"{scratch_dir}/a").select("content").collect()
    assert len(archives) >= least
    for a in archives:
        assert len(a.content) <= 2 * warc.DICTIONARY_BYTES + warc.PARTS * (part_bytes + 600) and list(warc.read_frames(memoryview(a.content)))
    got = warc.archive_catalogue(spark, f"{scratch_dir}/a").collect()
    assert sorted((r.page_id, r.payload_bytes) for r in got) == [(i, len(html)) for i, _, html, _ in rows]


def test_small_payloads_are_not_revisited(spark, scratch_dir):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcdef", ""), (4, "u", "abcdef", "")]
    warc.write_archives(spark.createDataFrame(rows, PAGES), f"{scratch_dir}/a", min_revisit_bytes=3)
    got = {r.page_id: (r.record_type, r.refers_to) for r in warc.archive_catalogue(spark, f"{scratch_dir}/a").collect()}
    assert got == {1: ("response", None), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)}


def test_no_pages(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/a")
    assert warc.archive_catalogue(spark, f"{scratch_dir}/a").count() == 0


def records(n=300):
    return [warc.record(i, "u", b"<p>some page text %d</p>" % i * 9, None, False, DATE) for i in range(n)]


def test_dictionary_leads_and_may_be_compressed():
    archive = list(warc.frames(iter(records())))
    assert archive[0][:4] == warc.DICTIONARY_MAGIC.to_bytes(4, "little")
    assert list(warc.read_frames(memoryview(b"".join(archive)))) == records()
    packed = zstd.ZstdCompressor().compress(archive[0][8:])
    lead = warc.DICTIONARY_MAGIC.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
    assert list(warc.read_frames(memoryview(lead + b"".join(archive[1:])))) == records()


def test_archive_without_dictionary_or_records():
    plain = b"".join(zstd.ZstdCompressor().compress(r) + warc.SEPARATOR for r in records(3))
    assert list(warc.read_frames(memoryview(plain))) == records(3)
    assert list(warc.read_frames(memoryview(b""))) == []


def test_damage_is_noticed():
    archive = b"".join(warc.frames(iter(records(20))))
    for broken in (archive[:-5], archive[:30], archive[:-9] + bytes(9), b"not an archive"):
        with pytest.raises(warc.BrokenArchive):
            list(warc.read_frames(memoryview(broken)))
    good = records(1)[0]
    assert warc.parse_record(good)["payload"].startswith(b"<p>some")
    for old, new in ((b"WARC/1.1", b"WARC/9"), (b"WARC-Date", b"X-Date"), (b"text 0", b"text 1"), (b"text 0", b"text"), (b"page text 0</p>\r\n\r\n", b"page text 0</p>\r\n")):
        with pytest.raises(warc.BrokenArchive):
            warc.parse_record(good.replace(old, new))
