"""Archives give back every payload, whatever the byte ranges."""

import base64
import gzip
import glob
import hashlib
import os

import pytest

from wayfare.llm.warc import MEMBER_START, archive_pages, gzip_member, members, read_archives, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_index_of_written_pages(spark, scratch_dir):
    noise = os.urandom(150_000).decode("latin-1")
    htmls = [None, "", "<p>é</p>", noise, "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n", "\x00\x1f\x8b"] + ["copy"] * 40
    pages = [(i, f"http://a.example/{i} ü" if i else None, html) for i, html in enumerate(htmls)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    largest = {html or "": i for i, html in enumerate(htmls)}
    expected = []
    for i, html in enumerate(htmls):
        first = largest[html or ""]
        kind = ("response", None) if first == i else ("revisit", first)
        expected.append((i, len((html or "").encode()), digest(html), *kind))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = archive_pages(frame.repartition(2), f"{scratch_dir}/archives").collect()
        payloads = read_archives(spark, f"{scratch_dir}/archives").filter("record_type = 'response'").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == expected
    assert {int(r.record_id): bytes(r.payload).decode() for r in payloads} == {i: html for html, i in largest.items()}
    raw = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch_dir}/archives/part*"))
    assert raw.count(b"WARC-Record-ID") == len(pages)


def test_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").collect() == []


def test_member_start_inside_compressed_data():
    record = b"WARC/1.1\r\n\r\n" + os.urandom(30) + MEMBER_START + os.urandom(30)
    stored = gzip.compress(record, 0, mtime=0)
    start = stored[:3]
    data = b"junk" + stored + gzip_member(b"WARC/1.0\r\n\r\nx") + gzip_member(b"other")
    assert list(members(iter(data.split(start)[1:]), start)) == [record, b"WARC/1.0\r\n\r\nx"]
    with pytest.raises(ValueError):
        list(members(iter([stored[3:60]]), start))


def test_archives_of_other_writers(spark, scratch_dir):
    def page(i):
        # Stored bytes that hold the start of a gzip member many times, so that ranges end inside records.
        return b"".join(os.urandom(90) + MEMBER_START for _ in range(i % 5 * 9)) + MEMBER_START * 2

    heads = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: %d\r\nContent-Length: %d\r\n\r\n"
    pages = {i: page(i) for i in range(60)}
    packed = [
        gzip.compress(heads % (i, len(body)) + body + b"\r\n\r\n", (0, 6, 9)[i % 3], mtime=i * 77_777) for i, body in pages.items()
    ]
    for name, data in {"good": b"".join(packed), "cut": b"".join(packed)[:-9], "junk": packed[1] + b"junk" + packed[2]}.items():
        with open(f"{scratch_dir}/{name}.warc", "wb") as file:
            file.write(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700", "5000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_archives(spark, f"{scratch_dir}/good.warc").collect()
            assert sorted((int(r.record_id), bytes(r.payload)) for r in rows) == sorted(pages.items())
        for name in ("cut", "junk"):
            with pytest.raises(Exception, match="cut off|belong to no record"):
                read_archives(spark, f"{scratch_dir}/{name}.warc").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
