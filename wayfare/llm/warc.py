"""Web archives (WARC) of one gzip member per record, written and read in parallel.

Both directions use Spark's text source on raw bytes, so archives can lie in
any store that Spark reaches.  Writing: a gzip member of less than 16 MB ends
in a zero byte, which is given as the line separator; longer members are
followed by an empty member, which readers of gzip files skip.  Reading: the
separator is the start of a gzip member, so every task scans its own range of
bytes.  Those three bytes also occur by chance inside compressed data; a record
that such an occurrence cuts at the end of a range is put together afterwards.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.storage import scratch_path

#: What every gzip member begins with, whoever wrote it.
MEMBER_START = b"\x1f\x8b\x08"
_NAMES = uuid.uuid5(uuid.NAMESPACE_URL, "warc-record")
_RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(data) + packer.flush()
    return member if member[-1] == 0 else member + gzip_member(b"")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_urn(page_id: int) -> str:
    """The record name of a page, the same on every run."""
    return f"<urn:uuid:{uuid.uuid5(_NAMES, str(page_id))}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit with the HTTP head alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    uri = "".join(c if " " < c < "\x7f" else "%" + c.encode().hex("%").upper() for c in url or "about:blank")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_urn(page_id)}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        f"X-Page-ID: {page_id}",
    ]
    if refers_to is not None:
        fields[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_urn(refers_to)}",
            f"X-Refers-To-Page-ID: {refers_to}",
        ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least: int = 0, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to new archive files under ``path``.

    The payload is the html in UTF-8, empty when null.  Of pages whose equal
    payloads have at least ``least`` bytes, the one with the largest
    ``page_id`` is written as a response and the others revisit it.  Rows that
    repeat a ``page_id`` and payload are each written in full.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", body.alias("body"), F.unhex(F.sha2(body, 256)).alias("digest"))
    seen = hashed.filter(F.octet_length("body") >= least).groupBy("digest")
    first = seen.agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    kind = "member binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [gzip_member(record(*row.values(), date))[:-1] for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    members = (
        hashed.join(first, "digest", "left").select("page_id", "url", "body", refers_to.alias("first")).mapInArrow(pack, kind)
    )
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def parse_record(data: bytes) -> dict:
    """The fields of a decoded record.

    A response's length and digest are taken from its payload; a revisit's are
    those its headers state.  Anything but line ends after the record is an error.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    size = int(fields.get("content-length", len(block)))
    if len(block) < size or block[size:].strip(b"\r\n"):
        raise ValueError("a gzip member does not hold exactly one whole record")
    block = block[:size]
    payload, digest, size = block, None, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        lengths = [line[15:] for line in http.split(b"\r\n") if line[:15].lower() == b"content-length:"]
        size = int(lengths[0]) if lengths else None
    if fields.get("warc-type") == "revisit":
        digest, payload = fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
    else:
        digest, size = base32_sha1(payload), len(payload)
    return {
        "record_id": fields.get("x-page-id", fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("x-refers-to-page-id", fields.get("warc-refers-to")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def decoded(member: bytes) -> bytes | None:
    """The content of a gzip member, or None if it goes on after the given bytes."""
    unpacker = zlib.decompressobj(31)
    try:
        data = unpacker.decompress(member)
    except zlib.error as error:
        raise ValueError("the archive has bytes that belong to no record") from error
    if unpacker.unused_data.strip(b"\0"):
        raise ValueError("the archive has bytes that belong to no record")
    return data if unpacker.eof else None


def members(candidates: Iterator[bytes], start: bytes) -> Iterator[bytes]:
    """Decode the WARC records among ``candidates``, the bytes after each occurrence of ``start``.

    The first candidate begins a member.  ``start`` can also occur inside a
    member's compressed data; such a member comes in several candidates, which
    are put together until it decodes.
    """
    held: list[bytes] = []  # of a member that has not ended
    for candidate in candidates:
        held.append(start + candidate)
        data = decoded(b"".join(held))
        if data is not None:
            held = []
            if data.startswith(b"WARC/"):
                yield data
    if held:
        raise ValueError("a record is cut off")


def begins_record(member: bytes) -> bool:
    try:
        data = zlib.decompressobj(31).decompress(member, 5)
    except zlib.error:
        return False
    return data == b"WARC/"[: len(data)]


def range_parts(candidates: Iterator[bytes], start: bytes, begin: int) -> Iterator[tuple[bool, bytes]]:
    """The whole records of a range of bytes (True), and the candidates at its ends that need its neighbours (False).

    ``begin`` is the range's place in its file.  Up to its first whole record,
    candidates may continue a record of the range before.
    """
    aligned = begin == 0
    if aligned and next(candidates, b""):
        raise ValueError("the archive does not begin with a gzip member")
    held: list[bytes] = []
    firsts: list[int] = []  # places in ``held`` where a record may begin
    for candidate in candidates:
        held.append(start + candidate)
        if aligned:
            data = decoded(b"".join(held))
            if data is not None:
                held = []
                if data.startswith(b"WARC/"):
                    yield True, data
            continue
        if begins_record(held[-1]):
            firsts.append(len(held) - 1)
        for first in list(firsts):
            try:
                data = decoded(b"".join(held[first:]))
            except ValueError:
                firsts.remove(first)
                continue
            if data and data.startswith(b"WARC/"):
                yield from ((False, piece[len(start) :]) for piece in held[:first])
                yield True, data
                aligned, held = True, []
                break
    yield from ((False, piece[len(start) :]) for piece in held)


def read_archives(spark: SparkSession, path: str, start: bytes = MEMBER_START, payload: bool = True) -> DataFrame:
    """One row per record of the archives at ``path``, split by byte ranges.

    ``start`` is what every member of the archives begins with.  Bytes that
    belong to no gzip member, and records that are cut off, are errors.  Files
    named ``.gz`` are decompressed by Spark itself, so give such archives
    another name.  With ``payload`` false the payload column stays null.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, Iterator[tuple[bool, bytes]]]]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (file, begin), found in groupby(rows, lambda row: row[:2]):
            yield file, begin, range_parts((row[2] for row in found), start, begin)

    def records(found: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in
             (field.split() for field in _RECORD.split(", "))]
        )
        rows, size = [], 0
        for data in found:
            rows.append(parse_record(data) | ({} if payload else {"payload": None}))
            size += len(data)
            if size > 16_000_000 or len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return records(data for *_, parts in ranges(batches) for complete, data in parts if complete)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, begin, parts in ranges(batches):
            pieces = (piece for complete, piece in parts if not complete)
            for place, piece in enumerate(pieces):
                yield pa.RecordBatch.from_pydict({"file": [file], "begin": [begin], "place": [place], "value": [piece]})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("file").to_pylist(), batch.column("value").to_pylist()))
        files = groupby(rows, lambda row: row[0])
        return records(data for _, found in files for data in members((row[1] for row in found), start))

    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", start.decode("latin-1")).text(path)
    placed = lines.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("begin"),
        F.col("value").cast("binary").alias("value"),
    )
    cut = placed.mapInArrow(ends, "file long, begin long, place long, value binary")
    in_order = cut.repartition("file").sortWithinPartitions("file", "begin", "place")
    return placed.mapInArrow(whole, _RECORD).unionByName(in_order.mapInArrow(joined, _RECORD))


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Archive ``pages`` and return the index of the written records, read back from the files.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.  Without ``path`` the archives go to a
    new folder in the cluster's shared folder.
    """
    spark = pages.sparkSession
    path = path or scratch_path(spark, "archives")
    write_archives(pages, path)
    return read_archives(spark, path, payload=False).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
