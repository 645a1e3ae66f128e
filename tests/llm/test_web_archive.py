import os
import uuid
import zipfile
from collections import defaultdict

import pyarrow as pa
import pytest

from pitwall.llm import web_archive
from pitwall.session import shared_dir


@pytest.fixture
def folder(spark):
    return f"{shared_dir(spark)}/{uuid.uuid4().hex}"


def expected(pages, min_bytes=0):
    same = defaultdict(list)
    for page_id, html in pages:
        same[html or ""].append(page_id)
    rows = []
    for page_id, html in pages:
        payload = (html or "").encode()
        first = max(same[html or ""]) if len(payload) >= min_bytes else page_id
        again = page_id != first
        rows.append((page_id, len(payload), web_archive.sha1_base32(payload), "revisit" if again else "response",
                     first if again else None))
    return sorted(rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_round_trip(spark, data_dir, name):
    base = os.path.join(data_dir, name)
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{base}/pages.parquet").collect()]
    assert sorted(map(tuple, web_archive.archived_pages_job(spark, base).collect())) == expected(pages)


def test_odd_pages_in_small_members_and_ranges(spark, folder, monkeypatch):
    html = [None, "", "é" * 10, "same", "same", "same", "line\r\n\r\nline", "x" * 3_000_000]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://a b/{i}\r\nX: y", h) for i, h in enumerate(html)]
                                  + [(None, "u", "same"), (3, None, "same")], "page_id long, url string, html string")
    archives = web_archive.write_archives(pages.coalesce(1), folder, min_bytes=1)
    rows = web_archive.read_archives(archives, folder).collect()
    want = expected(list(enumerate(html)) + [(3, "same")], min_bytes=1)
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(x for x in got if x[0] is not None) == want and len(got) == len(want) + 1
    full = {r.page_id: r.payload.decode() for r in rows if r.record_type == "response" and r.page_id is not None}
    assert full == {i: html[i] or "" for i in (0, 1, 2, 5, 6, 7)}
    empty = web_archive.write_archives(pages.limit(0), folder)
    assert web_archive.read_archives(empty, folder).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_directory_of_a_large_archive(tmp_path, monkeypatch, wide):
    if wide:  # the library then writes ZIP64 fields though the file is small
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    path = str(tmp_path / "a.zip")
    with zipfile.ZipFile(path, "w") as out:
        out.comment = b"a comment"
        for i in range(5):
            out.writestr(f"archive/{i}", bytes([i]) * 100 * (i + 1))
        out.writestr("packed", b"z" * 1000, zipfile.ZIP_DEFLATED)
    directory = web_archive.ZipDirectory(pa.OSFile(path))
    assert {n: directory.read(n) for n in directory.members} == {f"archive/{i}": bytes([i]) * 100 * (i + 1)
                                                                 for i in range(5)}


def test_members_without_an_index_and_neighbouring_records(tmp_path, monkeypatch):
    import gzip
    import json
    monkeypatch.setattr(web_archive, "RANGE_BYTES", 500)
    records = [gzip.compress(web_archive.warc_record(i, None, b"p" * i, web_archive.sha1_base32(b"p" * i), None,
                                                     "2024-01-01T00:00:00Z")) for i in range(9)]
    path, offset, index = str(tmp_path / "a.zip"), 0, []
    for record in records:
        index.append("- 2024 " + json.dumps({"filename": "a.warc.gz", "offset": offset, "length": len(record)}))
        offset += len(record)
    with zipfile.ZipFile(path, "w") as out:
        out.writestr("archive/a.warc.gz", b"".join(records))
        out.writestr("archive/b.warc.gz", records[0])
        out.writestr("indexes/index.cdxj", "\n".join(index))
    with pa.OSFile(path) as file:
        ranges = list(web_archive.record_ranges(web_archive.ZipDirectory(file)))
        pages = [p for start, length in ranges for p in web_archive.parse_records(file.read_at(length, start))]
    assert len(ranges) > 3 and [p["page_id"] for p in pages] == [*range(9), 0]
