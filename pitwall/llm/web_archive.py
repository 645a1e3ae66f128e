"""Web pages as WARC records in ZIP-packaged archives, written and read in parallel.

An archive is a ZIP file whose members are stored, not compressed: ``archive/*.warc.gz`` with one gzip
member per record, and ``indexes/*.cdxj`` that says where each record lies.  The reader never unpacks an
archive.  It reads the directory at the file's end (ZIP64 too), finds the members and their indexes, and
fetches runs of neighbouring records by byte range, each run in whatever task is free.

Of records with equal payloads one is written in full; the others refer to it and hold its length and
digest only.  A page without an address has no target address in its record; a null page body is an empty
payload; a page without an id is written in full and read back without one; rows that repeat an id and a
body are written alike; an empty table gives archives without records, or none.

Archives lie wherever ``pyarrow.fs`` can write: a local or mounted folder, HDFS, S3, GCS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import shared_dir

#: Compressed records that make one member, and members that make one archive.
MEMBER_BYTES = 16 << 20
ARCHIVE_MEMBERS = 16
#: Neighbouring records are fetched together up to so many bytes.
RANGE_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# Writing

def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """A response record, or a revisit record if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_task(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write the rows of one task; yield the paths of its archives once they are complete."""
    store, root = fs.FileSystem.from_uri(folder)
    members: Iterator[tuple[bytes, list[dict]]] = _members(batches, date)
    member = next(members, None)
    while member:
        # A name of its own for each attempt: what a lost task leaves behind is never listed.
        path = f"{root}/{uuid.uuid4().hex}.wacz"
        index: list[str] = []
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            for number in range(ARCHIVE_MEMBERS):
                name = f"data-{number:05}.warc.gz"
                archive.writestr(f"archive/{name}", member[0])
                index += [f"{x['url'] or '-'} {date} {json.dumps(x | {'filename': name})}" for x in member[1]]
                if not (member := next(members, None)):
                    break
            archive.writestr("indexes/index.cdxj", "\n".join(index))
        yield pa.RecordBatch.from_pydict({"archive": [path]})


def _members(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[tuple[bytes, list[dict]]]:
    records, index, size = [], [], 0
    for batch in batches:
        for page_id, url, payload, refers_to in zip(*batch.columns):
            payload, url, digest = payload.as_py(), url.as_py(), None
            digest = sha1_base32(payload)
            record = warc_record(page_id.as_py(), url, payload, digest, refers_to.as_py(), date)
            packed = gzip.compress(record, 1)
            index.append({"url": url and quote(url, safe="%/:=&?~#+!$,;'@()*[]"), "digest": f"sha1:{digest}",
                          "offset": size, "length": len(packed)})
            records.append(packed)
            size += len(packed)
            if size >= MEMBER_BYTES:
                yield b"".join(records), index
                records, index, size = [], [], 0
    if records:
        yield b"".join(records), index


def first_captures(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: of equal payloads the largest id is referred to.

    Payloads below ``min_bytes`` are all written in full.  Only ids and digests are grouped.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    digests = keyed.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    repeated = (digests.join(firsts.where("n > 1"), "digest").where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    return (keyed.join(repeated, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for every page into archives in ``folder``; return the archives' paths (``archive``)."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return (first_captures(pages, min_bytes)
            .mapInArrow(lambda batches: _write_task(batches, folder, date), "archive string").checkpoint())


# Reading

class ZipDirectory:
    """Where the stored members of a ZIP file lie; only its directory is read."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        tail_at = max(0, size - 65_557)  # the end record and the longest comment
        tail = self._read(tail_at, size - tail_at)
        end = tail.rfind(b"PK\5\6")
        if end < 0:
            raise ValueError("not a ZIP file: it has no end record")
        entries, length, start = struct.unpack_from("<HII", tail, end + 10)
        locator = end - 20
        if locator >= 0 and tail[locator:locator + 4] == b"PK\6\7":
            at, = struct.unpack_from("<Q", tail, locator + 8)
            entries, length, start = struct.unpack_from("<QQQ", self._read(at, 56), 32)
        self.members: dict[str, tuple[int, int]] = {}  # name -> local header, size
        directory, at = self._read(start, length), 0
        for _ in range(entries):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, unpacked, name_length, extra_length, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + name_length].decode()
            extra_at = at + 46 + name_length
            if 0xFFFFFFFF in (packed, unpacked, header):
                packed, header = self._zip64(directory[extra_at:extra_at + extra_length], packed, unpacked, header)
            if method == 0:
                self.members[name] = (header, packed)
            at = extra_at + extra_length + comment

    @staticmethod
    def _zip64(extra: bytes, packed: int, unpacked: int, header: int) -> tuple[int, int]:
        """Packed size and header position, taken from the ZIP64 field where the directory has no room."""
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
                unpacked, packed, header = [next(wide) if x == 0xFFFFFFFF else x for x in (unpacked, packed, header)]
            at += 4 + length
        return packed, header

    def _read(self, at: int, length: int) -> bytes:
        return self.file.read_at(length, at)

    def start(self, name: str) -> int:
        """Where a member's bytes begin, after its local header."""
        header = self.members[name][0]
        name_length, extra_length = struct.unpack("<HH", self._read(header + 26, 4))
        return header + 30 + name_length + extra_length

    def read(self, name: str) -> bytes:
        return self._read(self.start(name), self.members[name][1])


def record_ranges(directory: ZipDirectory) -> Iterator[tuple[int, int]]:
    """Start and length of runs of neighbouring records, by the archive's indexes.

    A member that no index lists is one run.
    """
    places: dict[str, list[tuple[int, int]]] = {n: [] for n in directory.members if n.startswith("archive/")}
    for name in directory.members:
        if name.startswith("indexes/") and name.endswith(".cdxj"):
            for line in directory.read(name).decode().splitlines():
                entry = json.loads(line[line.index("{"):])
                places[f"archive/{entry['filename']}"].append((int(entry["offset"]), int(entry["length"])))
    for name, records in places.items():
        base, start, end = directory.start(name), None, 0
        for offset, length in sorted(records) or [(0, directory.members[name][1])]:
            if start is not None and (offset != end or end - start >= RANGE_BYTES):
                yield base + start, end - start
                start = None
            start, end = offset if start is None else start, offset + length
        if start is not None and end > start:
            yield base + start, end - start


def parse_records(packed: bytes) -> Iterator[dict]:
    """The pages of a run of gzipped WARC records."""
    while packed:
        unzip = zlib.decompressobj(31)
        record = unzip.decompress(packed)
        packed = unzip.unused_data
        head, _, rest = record.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
        if headers["WARC-Type"] not in ("response", "revisit"):
            continue
        full = headers["WARC-Type"] == "response"
        said = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:])
        yield {"page_id": _page(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
               "record_type": headers["WARC-Type"], "payload": payload if full else None,
               "payload_bytes": len(payload) if full else int(said["Content-Length"]),
               "payload_digest": sha1_base32(payload) if full else headers["WARC-Payload-Digest"].split(":")[1],
               "refers_to": None if full else _page(headers["WARC-Refers-To"])}


def _page(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return int(number) if number else None


_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                   ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("refers_to", pa.int64())])


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The pages of all archives named in ``archive``; ``folder`` tells the file system they are on.

    ``payload`` is null for revisits, and for all pages without ``payloads``; length and digest are those
    of the full payload either way.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["archive"].to_pylist():
                with store.open_input_file(path) as file:
                    ranges = list(record_ranges(ZipDirectory(file)))
                yield pa.RecordBatch.from_pydict({"archive": [path] * len(ranges), "start": [x for x, _ in ranges],
                                                  "length": [x for _, x in ranges]}, pa.schema(
                    [("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start, length in zip(*[c.to_pylist() for c in batch.columns]):
                with store.open_input_file(path) as file:
                    pages = list(parse_records(file.read_at(length, start)))
                if not payloads:
                    pages = [x | {"payload": None} for x in pages]
                yield pa.RecordBatch.from_pylist(pages, _PAGE)

    # The ranges are few and small rows that stand for much work: a fixed number of partitions keeps them apart.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (archives.select("archive").mapInArrow(find, "archive string, start long, length long")
            .repartition(tasks)
            .mapInArrow(fetch, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
                               "payload_digest string, refers_to long"))


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages in ``folder`` and tell from the archives what each page's record holds."""
    return read_archives(write_archives(pages, folder), folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole of ``pages`` below the shared folder and read it back."""
    return archived_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"),
                          f"{shared_dir(spark)}/web_archive/{uuid.uuid4().hex}")
