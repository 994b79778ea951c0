"""Web pages as WARC records in ZIP-packaged archives, and reading them back by range.

An archive is a ZIP file whose members are stored as they are: WARC files of separately compressed records, and an
index with the place of each record. A reader finds the members through the ZIP directory, reads the index, and then
only the ranges of the records, so archives are split among tasks at any record and never unpacked. Equal payloads are
stored once; the other pages have a revisit record that names the one with the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.text import load
from poolscope.llm.zipped import STORED, file_system, members, read_range
from poolscope.session import work_dir, written

WARC_FILE, INDEX_FILE = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A task starts a new archive when one has this many bytes.
ARCHIVE_BYTES = 256 << 20

# Records are read in ranges of about so many bytes, and about so many ranges in a task.
READ_BYTES = 4 << 20
TASK_RANGES = 64

# Payloads that more than one in so many pages have are at most as many, so they are few enough for a broadcast.
OFTEN = 1_000

COMPRESSION = 6
DAMAGED_URL = re.compile(r"[\x00-\x20\x7f]")


def record_name(page_id: int | None) -> str:
    """The URI of a page's record: a UUID that holds the id, or a random one for a page without an id."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.UUID(int=page_id % 2**64)}>"


def page_of(name: str | None) -> int | None:
    """The page id in a record's URI."""
    number = uuid.UUID(name.strip("<>")).int if name else 2**64
    return None if number >= 2**64 else number - (number >> 63 << 64)


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``first``, which holds the same payload. ``sha1`` is the payload's, in hexadecimal digits."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and DAMAGED_URL.sub(lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "WARC-Profile": None if first is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if first is None else record_name(first),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line, which has none, is left out."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC fields, HTTP fields, payload) of an uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``sha1``, and ``first``: the largest id with the same payload, if there are several.

    Very common payloads would fill one task each. They are found in a broadcast, and their pages spread over all tasks.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    groups = pages.groupBy("sha1").agg(F.count("*").alias("n"), F.max("page_id").alias("last")).where("n > 1 and last is not null")
    groups = written(groups, "page-copies")
    often = groups.agg(F.max("n")).first()[0] or 0
    limit = pages.count() // OFTEN if often > OFTEN else often
    common = groups.where(F.col("n") > limit).select("sha1", F.col("last").alias("common"))
    rest = groups.where(F.col("n") <= limit).select(F.col("sha1").alias("key"), "last")
    spread = F.when(F.col("common").isNull(), F.col("sha1")).otherwise(F.hex(F.xxhash64("page_id", "url")))
    found = pages.join(F.broadcast(common), "sha1", "left").withColumn("key", spread).join(rest, "key", "left")
    return found.select("page_id", "url", "html", "sha1", F.coalesce("common", "last").alias("first"))


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns (archive, records) for each of them.

    Of pages with equal payloads that with the largest id is the response, and the others revisit it. A null html is an
    empty payload, a null url is left out. Rows that repeat the id of a response are responses too; a page without an id
    revisits one with an id. Only archives in the result are whole: others are from tasks that were lost and repeated.
    The folder defaults to a new one in the cluster's checkpoint folder.
    """
    folder = folder or work_dir(pages.sparkSession, "web-archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        """(line of the index without the place, compressed record) of each page."""
        for batch in batches:
            for page_id, url, html, sha1, first in zip(*(column for column in batch.columns), strict=True):
                page_id, url, first = page_id.as_py(), url.as_py(), first.as_py()
                first = None if first == page_id else first
                packed = gzip.compress(record(page_id, url, html.as_py().encode(), sha1.as_py(), first, date), COMPRESSION, mtime=0)
                yield DAMAGED_URL.sub(lambda m: quote(m[0]), url or "-"), packed

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        left = rows(batches)
        row = next(left, None)
        while row:
            name = f"{uuid.uuid4().hex}.wacz"
            index, offset = [], 0
            with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(WARC_FILE, "w", force_zip64=True) as warc:
                    while row and offset < ARCHIVE_BYTES:
                        warc.write(row[1])
                        place = {"offset": offset, "length": len(row[1]), "filename": WARC_FILE.rpartition("/")[2]}
                        index.append(f"{row[0]} {re.sub('[^0-9]', '', date)} {json.dumps(place)}\n")
                        offset, row = offset + len(row[1]), next(left, None)
                archive.writestr(INDEX_FILE, "".join(sorted(index)))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)])], ["archive", "records"])

    return written(with_first_copies(pages).mapInArrow(write, "archive string, records long"), "archive-list")


def located(archive: str) -> Iterator[tuple[int, list[int]]]:
    """Neighbouring records of an archive, read together: (place in the archive, sizes of the records)."""
    files, path = file_system(archive)
    with files.open_input_file(path) as file:
        found = {member.name: member for member in members(file, file.size())}
        places = []
        for index in (member for name, member in found.items() if name.startswith("indexes/") and name.endswith((".cdxj", ".cdxj.gz"))):
            data = read_range(file, index.start, index.size)
            data = data if index.method == STORED else zlib.decompress(data, -zlib.MAX_WBITS)
            for line in (gzip.decompress(data) if index.name.endswith(".gz") else data).splitlines():
                place = json.loads(line[line.index(b"{") :])
                member = found[f"archive/{place['filename']}"]
                if member.method != STORED:
                    raise ValueError(f"{member.name} in {archive} is compressed as a whole, so its records can't be read by range")
                places.append((member.start + int(place["offset"]), int(place["length"])))
    start, sizes, held = 0, [], 0
    for place, size in sorted(places):
        if sizes and (place != start + held or held >= READ_BYTES):
            yield start, sizes
            sizes, held = [], 0
        start = start if sizes else place
        sizes.append(size)
        held += size
    if sizes:
        yield start, sizes


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of ``archives`` (archive), with the place of each and, if wanted, its payload.

    Columns: archive, place, page_id, url, record_type, refers_to (a page id), payload_digest (base32 SHA-1) and
    payload_bytes, both of the full payload, and payload, which is null for revisits. Digests of responses are computed
    from what was read, and an error is raised if one isn't as recorded.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                starts, sizes = zip(*located(archive)) if archive else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array([archive] * len(starts), pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.list_(pa.int64()))], ["archive", "start", "sizes"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, start, sizes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                files, path = file_system(archive)
                with files.open_input_file(path) as file:
                    data = read_range(file, start, sum(sizes))
                out, at = [], 0
                for size in sizes:
                    warc, http, payload = parsed(gzip.decompress(data[at : at + size]))
                    kind, digest = warc["warc-type"], warc["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload in {archive} at {start + at}")
                    length = len(payload) if kind == "response" else int(http["content-length"])
                    payload = payload if with_payload and kind == "response" else None
                    out.append((archive, start + at, page_of(warc["warc-record-id"]), warc.get("warc-target-uri"), kind, page_of(warc.get("warc-refers-to")), digest, length, payload))
                    at += size
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), KINDS, strict=True)], NAMES)

    found = written(archives.select("archive").mapInArrow(find, "archive string, start long, sizes array<long>"), "record-places")
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, found.count() // TASK_RANGES)
    return found.repartition(tasks).mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in RECORD.items()))


RECORD = {
    "archive": "string", "place": "long", "page_id": "long", "url": "string", "record_type": "string", "refers_to": "long",
    "payload_digest": "string", "payload_bytes": "long", "payload": "binary",
}
NAMES = list(RECORD)
KINDS = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind] for kind in RECORD.values()]


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and read them back: each page's payload size and digest, and the page it revisits."""
    records = read_archives(write_archives(load(spark, folder, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
