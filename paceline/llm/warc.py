"""Web archives: WARC records in Zstandard frames with a shared dictionary.

An archive begins with a skippable frame that holds a compression dictionary;
then every record is a frame of its own, so records can be read one by one.
Spark's own writer stores the frames, which works on every file system that Spark
reaches and survives lost executors.  It puts a separator after every few frames: an
empty skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50  # and the 15 numbers after it
FRAME_MAGIC = 0xFD2FB528
SEPARATOR = SKIPPABLE_MAGIC.to_bytes(4, "little") + bytes(4)
DICTIONARY_BYTES = 64 << 10
# Dictionaries are trained on the first records of each archive.
SAMPLE_RECORDS = 256
SAMPLE_BYTES = 16 << 10
# Archives are written in parts; a file takes so many of them.
PARTS = 64
PART_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit has no payload of its own but states its length and digest."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields |= {"WARC-Refers-To": record_name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + END


def train_dictionary(records: list[bytes]) -> bytes:
    """A compression dictionary for records like these; empty if there are too few to learn from."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES] for r in records], k=512, d=8).as_bytes()
    except zstd.ZstdError:
        return b""


def frames(records: Iterator[bytes], ahead: deque[bytes] | None = None) -> Iterator[bytes]:
    """An archive: the dictionary in a skippable frame, if there is one, then a frame per record.

    ``ahead`` holds records that were read to train dictionaries and are still to be stored.
    """
    ahead = deque() if ahead is None else ahead
    ahead.extend(islice(records, max(0, SAMPLE_RECORDS - len(ahead))))
    if not ahead:
        return
    trained = train_dictionary(list(ahead))
    if trained:
        yield DICTIONARY_MAGIC.to_bytes(4, "little") + len(trained).to_bytes(4, "little") + trained
    packer = zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(trained) if trained else None, write_checksum=True)
    while ahead:
        yield packer.compress(ahead.popleft())
    yield from map(packer.compress, records)


def archive_parts(records: Iterator[bytes], part_bytes: int) -> Iterator[bytes]:
    """The records in archives of ``PARTS`` parts each, the last one maybe shorter; a part is ``part_bytes`` long, or ends with the record that makes it longer."""
    ahead: deque[bytes] = deque()
    while True:
        archive = frames(records, ahead)
        for _ in range(PARTS):
            part, size = [], 0
            for frame in archive:
                part.append(frame)
                size += len(frame)
                if size >= part_bytes:
                    break
            if not part:
                return
            yield b"".join(part)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, part_bytes: int = PART_BYTES) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into new archives under ``path``.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one
    with the largest id is stored as a response and the others as revisits that
    refer to it.  A null ``html`` is an empty payload; rows that repeat the id
    and payload of a response are responses too; a page without an id refers to
    another if any copy has one.  A task that has more than ``PARTS * part_bytes``
    to store begins a new archive then, so archives stay readable however much there is.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    stored = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    digests = stored.filter(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    # Only payloads that occur more than once take part in the join.
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    linked = stored.join(originals, "digest", "left").select(
        "page_id", "url", "payload", "original", revisit.alias("revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*[_values(c) for c in b.columns]))
        stored = (record(i, url, payload, original, again, date) for i, url, payload, original, again in rows)
        for part in archive_parts(stored, part_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], ["part"])

    archive = linked.mapInArrow(run, "part binary").select(F.col("part").cast("string").alias("value"))
    archive.write.option("lineSep", SEPARATOR.decode("ascii")).option("maxRecordsPerFile", PARTS).text(path)


def _values(column: pa.Array) -> Iterator:
    return (v.as_py() for v in column)


class BrokenArchive(ValueError):
    """An archive that ends early, or a record whose headers, length or digest are wrong."""


def read_frames(data: memoryview) -> Iterator[bytes]:
    """The records of an archive, one per frame, with the dictionary of its leading frame."""
    at, unpacker = 0, zstd.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic & 0xFFFFFFF0 == SKIPPABLE_MAGIC:
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if at + 8 + size > len(data):
                raise BrokenArchive("a skippable frame ends early")
            if at == 0 and magic == DICTIONARY_MAGIC:
                raw = bytes(data[8 : 8 + size])
                if raw[:4] == FRAME_MAGIC.to_bytes(4, "little"):  # the dictionary itself may be compressed
                    raw = zstd.ZstdDecompressor().decompressobj().decompress(raw)
                unpacker = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(raw))
            at += 8 + size
            continue
        frame = unpacker.decompressobj()
        parts = []
        try:
            while not frame.eof:
                if at >= len(data):
                    raise BrokenArchive("a record's frame ends early")
                step = data[at : at + (64 << 10)]
                parts.append(frame.decompress(step))
                at += len(step)
        except zstd.ZstdError as error:
            raise BrokenArchive(f"a frame cannot be decoded: {error}") from error
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _fields(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n"))}


def parse_record(raw: bytes) -> dict:
    """Headers and payload of a record, after checking its version, required headers, lengths and digest."""
    head, found, rest = raw.partition(END)
    version, _, lines = head.partition(b"\r\n")
    if not found or not re.fullmatch(rb"WARC/1\.[01]", version):
        raise BrokenArchive(f"not a WARC record: {version[:40]!r}")
    fields = _fields(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise BrokenArchive(f"a record lacks {sorted(missing)}")
    if not fields["content-length"].isdecimal() or rest[int(fields["content-length"]) :] != END:
        raise BrokenArchive(f"{fields['warc-record-id']}: the record's length differs from its Content-Length")
    out = {"type": fields["warc-type"], "record_id": fields["warc-record-id"], "url": fields.get("warc-target-uri"),
           "refers_to": fields.get("warc-refers-to"), "digest": None, "length": None, "payload": None}
    if not fields.get("content-type", "").startswith("application/http"):
        return out | {"length": int(fields["content-length"]), "payload": rest[: -len(END)]}
    http, _, payload = rest[: -len(END)].partition(END)
    stated = _fields(http).get("content-length")
    out |= {"digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "length": int(stated) if stated else len(payload)}
    if out["type"] != "revisit":
        if len(payload) != out["length"]:
            raise BrokenArchive(f"{out['record_id']}: the payload's length differs from its HTTP header")
        if out["digest"] and payload_digest(payload) != out["digest"]:
            raise BrokenArchive(f"{out['record_id']}: the payload's digest is wrong")
        out["payload"] = payload
    return out


RECORD_COLUMNS = pa.schema([
    ("type", pa.string()), ("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
    ("digest", pa.string()), ("length", pa.int64()), ("payload", pa.binary()),
])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives under ``path``, a row each: type, record_id, url, refers_to, digest, length, payload.

    Any ``.warc.zst`` file with a frame per record can be read, with or without a
    dictionary.  A broken record or archive raises ``BrokenArchive``.  A task
    holds one archive in memory; those of ``write_archives`` are about 256 MB long at most, unless single records are larger.
    ``payloads=False`` checks payloads but leaves them out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for raw in read_frames(memoryview(content.as_buffer())):
                    row = parse_record(raw)
                    rows.append(row if payloads else row | {"payload": None})
                    size += len(raw)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD_COLUMNS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_COLUMNS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "type string, record_id string, url string, refers_to string, digest string, length long, payload binary")


def page_number(record_id: str) -> Column:
    """The page id in a record id that ``record`` made; null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archive_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """What the archives hold of every page: payload length and digest, record type, and the page a revisit refers to."""
    return read_archives(spark, path, payloads=False).select(
        page_number("record_id").alias("page_id"), F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page_number("refers_to").alias("refers_to"))
