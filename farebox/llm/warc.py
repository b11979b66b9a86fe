"""Web archives (WARC) written and read by Spark tasks, with recovery from damage.

Records are compressed one by one, so a reader can enter an archive at any record. When a
record fails its checks, the reader looks for the next compressed member or version line
that starts a sound record, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.workspace import new_folder

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
END = b"\r\n\r\n"
READ_BYTES = 1 << 16
BATCH_BYTES = 4 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ROW = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("damage", pa.string()), ("record_type", pa.string()),
    ("record_id", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
ROW_DDL = (
    "archive string, offset long, length long, damage string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)


class Damaged(Exception):
    """A record that fails its checks; the message says which."""


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address such as ``file:/x``, ``hdfs://...`` or ``s3://...``."""
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", path))


def sha1_text(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record of a fetched page, or of a revisit if ``refers_to`` names the record that holds its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(uri, safe=SAFE)}"] if uri else []), f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"] if refers_to else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + END + block + END


#: Characters of an address that stand in a header line as they are.
SAFE = "".join(map(chr, range(33, 127)))


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_revisit: int = 0) -> DataFrame:
    """Write every row as a record into archives in a new shared folder; return ``archive`` and ``n_records`` of each.

    Of rows with equal payloads of at least ``least_revisit`` bytes only that with the largest
    id carries the payload, and the others refer to it. A null payload is empty. Rows that
    repeat the largest id all carry it; rows without an id refer to it but are never referred
    to. Each attempt of a task writes files of its own, and only those of finished tasks are returned.
    """
    folder, date = new_folder(pages.sparkSession, "warc"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select(
        pages[id_column].cast("long").alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    repeated = own.where(F.length("payload") >= least_revisit).groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1 and last is not null")
    records = own.join(repeated, "digest", "left").select("id", "url", "payload", F.when(F.col("id").eqNullSafe(F.col("last")), None).otherwise(F.col("last")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = opened(folder)
        store.create_dir(top)
        path, n = f"{top}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for number, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    own_id = f"urn:uuid:{uuid.uuid4()}" if number is None else f"urn:page:{number}"
                    data = record(own_id, url, payload, sha1_text(payload), None if refers_to is None else f"urn:page:{refers_to}", date)
                    squeeze = zlib.compressobj(wbits=31)
                    out.write(squeeze.compress(data) + squeeze.flush())
                    n += 1
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{path.rpartition('/')[2]}"], "n_records": [n]})

    return records.mapInArrow(run, "archive string, n_records long").checkpoint()


class Source:
    """The bytes of a stream from ``start`` on, of which only what is needed is held."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.start, self.held = stream, 0, bytearray()

    def part(self, a: int, b: int) -> bytes:
        """Bytes ``a`` to ``b`` from ``start``; fewer at the end of the stream."""
        while len(self.held) < b and (more := self.stream.read(max(READ_BYTES, b - len(self.held)))):
            self.held += more
        return bytes(self.held[a:b])

    def skip(self, n: int) -> None:
        self.part(0, n)
        self.start += n
        del self.held[:n]

    def back(self, start: int) -> None:
        self.stream.seek(start)
        self.start, self.held = start, bytearray()


def parse(source: Source, at: int = 0) -> tuple[dict, int]:
    """The record that begins at ``at`` and where it ends; :class:`Damaged` if it fails a check."""
    if source.part(at, at + len(VERSION)) != VERSION:
        raise Damaged("no version line")
    size = READ_BYTES
    while END not in (head := source.part(at, at + size)):  # an address may be longer than any step
        if len(head) < size:
            raise Damaged("header without end")
        size *= 2
    head = head.partition(END)[0]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])}
    size, begin = fields.get("content-length", ""), at + len(head) + len(END)
    if not size.isdecimal():
        raise Damaged("no length")
    block = source.part(begin, begin + int(size))
    end = begin + len(block) + len(END)
    if len(block) < int(size) or source.part(end - len(END), end) != END:
        raise Damaged("length and content differ")
    payload, full = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
        full = len(payload)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", block)
        full = int(stated[1]) if stated else None
    elif digest and fields["warc-payload-digest"].startswith("sha1:") and digest != sha1_text(payload):
        raise Damaged("payload and digest differ")
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>") or None, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"), "payload_digest": digest or None, "payload_bytes": full, "payload": payload,
    }, end


class Inflated:
    """What the compressed member at a source's start holds, as a stream that ends early at a ``fault``. The source moves on with it."""

    def __init__(self, source: Source):
        self.source, self.inflate, self.fault = source, zlib.decompressobj(wbits=31), None

    def read(self, n: int) -> bytes:
        while not (self.inflate.eof or self.fault):
            part, before = self.source.part(0, READ_BYTES), self.inflate.copy()
            try:
                found = self.inflate.decompress(part, n)
            except zlib.error:
                return self._sound_part(before, part)
            used = len(part) - len(self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail)
            self.source.skip(used)
            if found:
                return found
            if not used and not self.inflate.eof:
                self.fault = "member cut short"
        return b""

    def _sound_part(self, inflate: zlib._Decompress, part: bytes) -> bytes:
        """What the part gives before the fault in it."""
        found, self.fault = b"", "member can't be inflated"
        for at in range(len(part)):
            try:
                found += inflate.decompress(part[at : at + 1])
            except zlib.error:
                break
        return found


def member_rows(source: Source) -> Iterator[dict]:
    """Sound records of the compressed member at the source's start, which moves on behind it.

    Damage inside the member costs only the records that it hits. The last record is held until the
    member has passed its own check, and alone gets a ``length``, that of the whole member.
    :class:`Damaged` if the member fails that check or holds no sound record.
    """
    begin, content, last, lost = source.start, Inflated(source), None, []
    for row in salvage(content, members=False):
        if "damage" in row:
            lost.append(row)
            continue
        if last:
            yield last | {"offset": begin, "length": None}
        last = row
    if last and (not content.fault or lost and lost[-1]["offset"] > last["offset"]):  # else the fault may lie in it
        yield last | {"offset": begin, "length": None if content.fault else source.start - begin}
    if content.fault or not last:
        raise Damaged(content.fault or (lost[0]["damage"] if lost else "empty member"))
    for gap in lost:
        yield {"offset": begin, "length": source.start - begin, "damage": f"{gap['damage']}, in {gap['length']} bytes from {gap['offset']} of the inflated member"}


def salvage(stream: BinaryIO, members: bool = True) -> Iterator[dict]:
    """All sound records of an archive in order, and for each damaged stretch its offset, length and first fault.

    With ``members``, compressed members are looked for too, and the stream must be able to go back.
    """
    source, gap, marks = Source(stream), None, (MEMBER, VERSION) if members else (VERSION,)

    def closed() -> Iterator[dict]:
        if gap and source.start > gap[0]:
            yield {"offset": gap[0], "length": begin - gap[0], "damage": gap[1]}

    while source.part(0, 1):
        begin = source.start
        try:
            if members and source.part(0, len(MEMBER)) == MEMBER:
                rows = member_rows(source)
            else:
                found, size = parse(source)
                rows = iter([found | {"offset": begin, "length": size}])
                source.skip(size)
            for row in rows:
                yield from closed()
                gap = None
                yield row
        except Damaged as fault:
            gap = gap or (begin, str(fault))
            if source.start > begin:
                source.back(begin)
            ahead = source.part(1, READ_BYTES)
            places = [p for p in map(ahead.find, marks) if p >= 0]
            # the last bytes may begin a mark that goes on in what is read next
            source.skip(1 + (min(places) if places else max(0, len(ahead) - len(VERSION) + 1)))
    begin = source.start
    yield from closed()


def read_archives(archives: DataFrame, column: str = "archive") -> DataFrame:
    """One row per sound record of the listed archives, and one with ``damage`` set per stretch of lost bytes.

    Every archive is streamed by one task, so memory holds a record, not a file or a compressed
    member of many records; ``length`` is null for all but the last record of such a member. A revisit has
    no payload; its ``payload_bytes`` is the length that its HTTP header states. An empty archive gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows, held = [], 0
                store, path = opened(archive)
                with store.open_input_file(path) as stream:
                    for row in salvage(stream):
                        rows.append({"archive": archive} | row)
                        held += len(row.get("payload") or b"") + 500
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=ROW)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=ROW)

    listed = archives.select(F.col(column).alias("archive")).where("archive is not null").distinct().checkpoint()
    return listed.repartition(max(1, listed.count())).mapInArrow(run, ROW_DDL)


def page_records(records: DataFrame) -> DataFrame:
    """Records of :func:`write_archives` by page: payload figures, kind of record and the page that holds the payload."""
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.where("damage is null").select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
