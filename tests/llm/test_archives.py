"""Packages: round trip, revisits, and files made by another ZIP writer."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from starmart.llm import archives

SCHEMA = "page_id long, url string, html string"


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def round_trip(pages, scratch):
    packages = archives.write_packages(archives.mark_revisits(pages), scratch)
    return packages, {r.page_id: r for r in archives.read_packages(packages).collect()}


def test_every_page_comes_back(spark, scratch):
    rows = [(1, "http://a.example/é ü", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "x\r\ny", None), (4, "u", ""),
            (5, "u", "größe\r\n\r\n\u0000" * 900), (6, "u", "<p>one</p>")]
    packages, got = round_trip(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS hash", "2 AS sub"), scratch)
    texts = {i: html or "" for i, _, html in rows}
    assert {i: r.payload_digest for i, r in got.items()} == {i: sha1(t) for i, t in texts.items()}
    assert {i: r.payload_bytes for i, r in got.items()} == {i: len(t.encode()) for i, t in texts.items()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 6, 2: 6, 3: 4, 4: None, 5: None, 6: None}
    assert bytes(got[5].payload).decode() == texts[5]
    with zipfile.ZipFile(packages.first().path) as file:
        assert file.testzip() is None
        assert {i.compress_type for i in file.infolist()} == {zipfile.ZIP_STORED}


def test_no_pages(spark, scratch):
    assert round_trip(spark.createDataFrame([], SCHEMA), scratch)[1] == {}


def test_pages_without_id(spark, scratch):
    pages = spark.createDataFrame([(None, "u", "a"), (None, "v", "a"), (3, "w", "a"), (None, None, None)], SCHEMA)
    got = archives.read_packages(archives.write_packages(archives.mark_revisits(pages), scratch)).collect()
    assert sorted((r.page_id or 0, r.record_type, r.payload_bytes) for r in got) == [
        (0, "response", 0), (0, "revisit", 1), (0, "revisit", 1), (3, "response", 1)]


def test_small_ranges_and_packages(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 3000)
    monkeypatch.setattr(archives, "RANGE_BYTES", 700)
    pages = spark.range(60).selectExpr("id AS page_id", "'u' AS url", "repeat(md5(string(id)), 9) AS html").coalesce(1)
    packages, got = round_trip(pages, scratch)
    assert packages.count() > 2 and sorted(got) == list(range(60))
    assert archives.record_ranges(packages).count() > packages.count()


@pytest.mark.parametrize("zip64", [False, True])
def test_directory_of_other_writers(zip64):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        with file.open(zipfile.ZipInfo("a/é.txt"), "w", force_zip64=zip64) as member:
            member.write(b"stored")
        file.writestr("packed.txt", b"x" * 99, zipfile.ZIP_DEFLATED)
        file.comment = b"a comment after the directory"
    raw = data.getvalue()
    members = archives.stored_members(pa.BufferReader(raw), len(raw))
    assert {k: raw[a:a + n] for k, (a, n) in members.items()} == {"a/é.txt": b"stored"}


def test_damage_is_noticed():
    record = archives.write_record(7, "u", b"payload", None)
    assert archives.read_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError, match="not a ZIP file"):
        archives.stored_members(pa.BufferReader(b"x" * 50), 50)
