"""The web archive: an exact round trip, and its WARC files read record by record.
All pages are made up for these tests."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark.llm import web_archive

PAGES = [(5, "http://a.example/", "<p>one</p>", 1), (2, None, "<p>one</p>", 2), (9, "http://b.example/\r\nX: y", "", 3),
         (7, "http://c.example/", None, 4), (1, "http://d.example/", "blank\r\n\r\nlines\r\n\r\n", 5),
         (4, "", "é" * 300_000, 6), (3, "http://e.example/", "<p>one</p>", 7), (None, "http://f.example/", "<p>one</p>", 8),
         (None, None, "alone", 9)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive") / "a")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int").repartition(3)
    web_archive.write_archive(pages, folder)
    return folder


def test_records_come_back(spark, archive):
    got = {(r.record_id, r.payload): r for r in web_archive.read_archive(spark, archive).collect()}
    assert sorted(got, key=str) == sorted(((i, html or "") for i, _, html, _ in PAGES), key=str)
    first = {"": 7, "<p>one</p>": 2, "alone": None, PAGES[4][2]: 1, PAGES[5][2]: 4}
    for (record, payload), r in got.items():
        data = payload.encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        again = record != first[payload]
        assert (r.record_type, r.refers_to) == (("revisit", first[payload]) if again else ("response", None))


def test_each_payload_is_stored_once(spark, archive):
    stored = spark.read.parquet(f"{archive}/payloads")
    assert stored.count() == stored.select("payload").distinct().count() == 5


def records_of(data):
    """The records of a WARC file: header fields and block, cut by Content-Length."""
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[size:size + 4] == b"\r\n\r\n"
        yield fields, data[:size]
        data = data[size + 4:]


def test_warc_files(spark, archive, tmp_path):
    web_archive.write_warc_files(web_archive.read_archive(spark, archive), str(tmp_path / "warc"))
    records = [r for f in Path(tmp_path / "warc").glob("part-*") for r in records_of(gzip.decompress(f.read_bytes()))]
    pages = {}
    for fields, block in records:
        answer, _, page = block.partition(b"\r\n\r\n")
        assert answer.startswith(b"HTTP/1.1 200") and "X" not in fields
        pages[fields.get("WARC-Record-ID"), fields["WARC-Payload-Digest"], fields["WARC-Type"]] = page.decode()
    assert len(records) == len(PAGES)
    assert sorted(p for (*_, kind), p in pages.items() if kind == "response") == sorted({html or "" for *_, html, _ in PAGES})


def test_small_payloads_are_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                  "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "a"), min_bytes=3)
    got = web_archive.read_archive(spark, str(tmp_path / "a")).orderBy("record_id").collect()
    assert [r.refers_to for r in got] == [None, None, None, 3]
    web_archive.write_archive(pages.limit(0), str(tmp_path / "empty"))
    assert web_archive.read_archive(spark, str(tmp_path / "empty")).isEmpty()


def test_damaged_payload_fails_the_read(spark, archive, tmp_path):
    for part in ("records", "payloads"):
        table = spark.read.parquet(f"{archive}/{part}")
        if part == "payloads":
            table = table.withColumn("payload", F.concat("payload", F.lit("!")))
        table.write.parquet(str(tmp_path / part))
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, str(tmp_path)).collect()
