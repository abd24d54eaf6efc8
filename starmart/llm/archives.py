"""Web archives packaged as ZIP files, written and read in ranges.

A package is a ZIP file that stores, without compressing them again, a WARC file
``archive/data.warc.gz`` and a sorted index of its records ``indexes/index.cdx``.
Each record is a gzip member of its own, so any record can be read alone.

The reader never extracts a package. It reads the end of the file, follows the
central directory (with its ZIP64 form for large files) to the members, reads the
index, and then only the byte ranges of records. Ranges are dealt over tasks, so
one large package is read by many.

Payloads that occur again are stored once: of the records with equal payloads one
is a response, the others are revisit records that refer to it.

Packages are written by tasks into the shared folder, each under a name of its own;
the table of packages has those of the tasks that succeeded, so a task that is lost
and run again leaves at most an unlisted file.

Defined results for odd input: a null payload is an empty one; a null address is
written as ``about:blank``; repeated page ids give a record each; a page without
page_id is named by its payload's digest, comes back without one, and no other page
refers to it; an empty table gives no packages and an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.skew import SPREAD
from starmart.sources.filesystems import open_file_system
from starmart.storage import materialize, run_dir

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdx"
#: Bytes of records after which a task starts another package.
PACKAGE_BYTES = 256 << 20
#: Bytes of records that one task reads at once.
RANGE_BYTES = 8 << 20
#: Payloads of at least this size are stored once.
MIN_REVISIT_BYTES = 0
_PAGE, _DATE = "urn:page:", "2000-01-01T00:00:00Z"
#: Begins the name of a page without page_id; its payload's digest follows.
_UNNUMBERED = "sha1:"
_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = (b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4")
_MAX16, _MAX32 = 0xFFFF, 0xFFFFFFFF


# --- records -----------------------------------------------------------------

def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC files label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member with a response, or with a revisit record that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{_UNNUMBERED + digest(payload) if page_id is None else page_id}>", f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{_PAGE}{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(member: bytes) -> dict:
    """Fields of one record; the payload of a response is checked against its digest."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    label = warc["warc-payload-digest"].removeprefix("sha1:")
    revisit = warc["warc-type"] == "revisit"
    if not revisit and digest(payload) != label:
        raise ValueError(f"payload of {warc['warc-record-id']} doesn't match its digest")
    name_of = lambda header: warc.get(header, _UNNUMBERED).strip("<>").removeprefix(_PAGE)
    number = lambda header: None if name_of(header).startswith(_UNNUMBERED) else int(name_of(header))
    return {"page_id": number("warc-record-id"), "url": warc["warc-target-uri"], "record_type": warc["warc-type"],
            "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": label,
            "refers_to": number("warc-refers-to"), "payload": None if revisit else payload}


# --- packages ----------------------------------------------------------------

class PackageWriter:
    """Writes records one after another; the directory follows when all are known."""

    def __init__(self, out):
        self._out, self._at, self._entries, self._index = out, 0, [], []
        self._begin(WARC_MEMBER)

    def _write(self, data: bytes) -> None:
        self._out.write(data)
        self._at += len(data)

    def _begin(self, name: str) -> None:
        self._entries.append({"name": name.encode(), "at": self._at})
        # Sizes are unknown as yet: they follow the data, and the directory has them.
        self._write(_LOCAL + struct.pack("<5H3I2H", 45, 8, 0, 0, 0x21, 0, 0, 0, len(name), 0) + name.encode())
        self._entries[-1] |= {"data": self._at, "crc": 0}

    def _put(self, data: bytes) -> None:
        self._entries[-1]["crc"] = zlib.crc32(data, self._entries[-1]["crc"])
        self._write(data)

    def _finish(self) -> None:
        entry = self._entries[-1]
        entry["size"] = size = self._at - entry["data"]
        self._write(b"PK\7\x08" + struct.pack("<I2Q", entry["crc"], size, size))

    @property
    def size(self) -> int:
        return self._at

    def add(self, page_id: int, record: bytes) -> None:
        self._index.append((page_id, self._at - self._entries[0]["data"], len(record)))
        self._put(record)

    def close(self) -> None:
        self._finish()
        self._begin(INDEX_MEMBER)
        for page_id, offset, length in sorted(self._index, key=lambda entry: entry[1]):
            self._put(f"{_PAGE}{page_id} {offset} {length}\n".encode())
        self._finish()
        start = self._at
        for e in self._entries:  # sizes and offset always in the ZIP64 field
            extra = struct.pack("<2H3Q", 1, 24, e["size"], e["size"], e["at"])
            self._write(_ENTRY + struct.pack("<6H3I5H2I", 45, 45, 8, 0, 0, 0x21, e["crc"], _MAX32, _MAX32, len(e["name"]),
                                             len(extra), 0, 0, 0, 0, _MAX32) + e["name"] + extra)
        end, n = self._at, len(self._entries)
        self._write(_END64 + struct.pack("<Q2H2I4Q", 44, 45, 45, 0, 0, n, n, end - start, start))
        self._write(_LOCATOR64 + struct.pack("<IQI", 0, end, 1))
        self._write(_END + struct.pack("<4H2IH", 0, 0, _MAX16, _MAX16, _MAX32, _MAX32, 0))
        self._out.close()


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """(offset, length) of the data of every stored member, from the directory at the file's end.

    ``file`` needs ``read_at(length, offset)`` only.
    """
    tail_at = max(0, size - _MAX16 - 22)
    tail = file.read_at(size - tail_at, tail_at)
    found = tail.rfind(_END)
    if found < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack_from("<H2I", tail, found + 10)
    if _MAX16 == count or _MAX32 in (length, start):
        locator = file.read_at(20, tail_at + found - 20)
        if locator[:4] != _LOCATOR64:
            raise ValueError("the ZIP64 directory is missing")
        end64 = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        count, length, start = struct.unpack_from("<3Q", end64, 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, names, extras, comments = struct.unpack_from("<2I3H", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        field, end = at + 46 + names, at + 46 + names + extras
        while field < end:
            kind, width = struct.unpack_from("<2H", directory, field)
            if kind == 1:  # holds, in this order, whichever of the values don't fit above
                large = list(struct.unpack_from(f"<{width // 8}Q", directory, field + 4))
                plain = large.pop(0) if plain == _MAX32 else plain
                packed = large.pop(0) if packed == _MAX32 else packed
                local = large.pop(0) if local == _MAX32 else local
            field += 4 + width
        at = end + comments
        if method == 0:
            own_name, own_extra = struct.unpack_from("<2H", file.read_at(30, local), 26)
            members[name] = (local + 30 + own_name + own_extra, packed)
    return members


def _open(path: str):
    system, inner = open_file_system(path)
    return system.open_input_file(inner)


# --- jobs --------------------------------------------------------------------

def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(page_id, url, payload, refers_to); ``refers_to`` is null for responses.

    Of equal payloads of at least ``min_bytes`` the record with the largest page_id
    is the response. Equal pages are first reduced to at most ``SPREAD`` rows by
    sub-keys, so thousands of copies don't meet in one task.
    """
    sub = F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).alias("sub")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumns(
        {"hash": F.sha2("payload", 256), "sub": sub})
    latest = rows.where(F.octet_length("payload") >= min_bytes).groupBy("hash", "sub").agg(
        F.max("page_id").alias("last")).withColumn("last", F.max("last").over(Window.partitionBy("hash")))
    return rows.join(latest, ["hash", "sub"], "left").select(
        "page_id", "url", "payload", F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last")).alias("refers_to"))


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, payload, refers_to) as packages; the table (path, size) of them."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = open_file_system(folder)
        system.create_dir(inner)
        writer, name = None, ""
        listed = lambda: pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [writer.size]})
        for batch in batches:
            for row in batch.to_pylist():
                if writer is None:
                    name = f"{uuid.uuid4().hex}.wacz"
                    writer = PackageWriter(system.open_output_stream(f"{inner}/{name}"))
                writer.add(row["page_id"], write_record(**row))
                if writer.size >= PACKAGE_BYTES:
                    writer.close()
                    yield listed()
                    writer = None
        if writer is not None:
            writer.close()
            yield listed()

    return materialize(records.mapInArrow(write, "path string, size long"), "packages")


def record_ranges(packages: DataFrame) -> DataFrame:
    """(path, start, lengths): runs of whole records, each of about ``RANGE_BYTES``."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with _open(path) as file:
                    members = stored_members(file, file.size())
                    (data, _), (index, length) = members[WARC_MEMBER], members[INDEX_MEMBER]
                    starts, lengths = [], []
                    for line in io.BytesIO(file.read_at(length, index)):
                        _, offset, size = line.rsplit(b" ", 2)
                        if not starts or data + int(offset) - starts[-1] >= RANGE_BYTES:
                            starts.append(data + int(offset))
                            lengths.append([])
                        lengths[-1].append(int(size))
                yield pa.RecordBatch.from_pydict(
                    {"path": [path] * len(starts), "start": starts, "lengths": lengths},
                    schema=pa.schema({"path": pa.string(), "start": pa.int64(), "lengths": pa.list_(pa.int64())}))

    return packages.select("path").mapInArrow(locate, "path string, start long, lengths array<long>")


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages (path, ...), payloads included."""
    fields = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
              "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with _open(part["path"]) as file:
                    data, at, records = memoryview(file.read_at(sum(part["lengths"]), part["start"])), 0, []
                for length in part["lengths"]:
                    records.append(read_record(data[at:at + length]))
                    at += length
                yield pa.RecordBatch.from_pylist(records, schema=pa.schema(fields))

    return record_ranges(packages).repartition("path", "start").mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, payload binary")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's record, after writing all pages as packages and reading these back."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    packages = write_packages(mark_revisits(pages), run_dir(spark, "web_archive"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
