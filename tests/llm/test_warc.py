"""Web archives: exact round trips of pages made up for the tests, and ZIP directories written by another library."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import pytest

from poolscope.llm import warc, zipped

PAGES = [
    (1, "http://a.example/x y\r\nEvil: 1", "<p>é</p>"), (2, None, "<p>é</p>"), (7, "http://b.example", "<p>é</p>"), (-3, "u", "single"),
    (4, "", None), (5, "http://c.example", ""), (None, "n", "single"), (None, "n", "alone"), (6, "long", "ab\r\n\r\n" * 400_000), (8, "twice", "t"), (8, "twice", "t"),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*page, "extra", 5) for page in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string, first int").repartition(3)


@pytest.mark.parametrize("often, archive_bytes", [(1_000, 256 << 20), (2, 1)])
def test_pages_come_back_as_written(pages, monkeypatch, often, archive_bytes):
    monkeypatch.setattr(warc, "OFTEN", often)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    archives = warc.write_archives(pages)
    got = warc.read_archives(archives).collect()
    assert sum(r["records"] for r in archives.collect()) == len(got) == len(PAGES)
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        last = max((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        revisit = last is not None and last != page_id
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", last if revisit else None, None if revisit else data))
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(bytes(r[n]) if n == "payload" and r[n] is not None else r[n] for n in names)) for r in got)
    assert next(r["url"] for r in got if r["page_id"] == 1) == "http://a.example/x%20y%0D%0AEvil:%201"


def test_no_pages_make_no_archive(pages):
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_members_are_found_through_small_and_64_bit_directories(monkeypatch, wide):
    if wide:  # the library then writes the 64-bit forms for small files too
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    contents = {f"archive/é{k}.warc": bytes([k]) * (k * 50) for k in range(5)}
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        for name, data in contents.items():
            archive.writestr(name, data)
        archive.comment = b"a comment with " + zipped.END + b" in it" + b"." * 30
    length = len(file.getvalue())
    assert (zipped.POINTER64 in file.getvalue()) == wide
    assert {m.name: zipped.read_range(file, m.start, m.size) for m in zipped.members(file, length)} == contents
    with pytest.raises(ValueError):
        list(zipped.members(io.BytesIO(b"no archive"), 10))
