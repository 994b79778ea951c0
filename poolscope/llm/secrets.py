"""Secrets in texts, also where they are encoded, once or several times over.

A worklist starts with the text itself. Each layer is searched, and what can be decoded in it (URL and Unicode
escapes, base64, compressed data) joins the list as a further layer, until nothing new turns up. A layer that came
before from the same place is skipped, so a cycle ends. Compressed data is unpacked and searched in chunks, however
large or deeply nested it is. Every character of a layer knows where it comes from in the
text, which gives the spans of what is found in it.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.text import load, steps

# Kinds of secrets in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

# Base64 that goes on over line breaks: whole lines, so the last isn't the first word of a sentence.
WRAPPED = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
    r"""(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++(?=={0,2}(?:[\x20\t]*(?:[\r\n]|\Z)|["'`<>)\]}\\])))++={0,2}"""
)
BREAK = re.compile(r"\s+")

# Unpacked data is searched in chunks of about this many bytes. Each repeats the end of the one before, so what is up to
# OVERLAP bytes long is whole in one of them.
CHUNK = 8 << 20
OVERLAP = 64 << 10

Span = tuple[int, int, int]


def search(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in ``text`` as they are."""
    for match in ASSIGN.finditer(text):
        if len(match[2]) >= SHORTEST_VALUE:
            yield "assign", match.start(), match.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for match in pattern.finditer(text):
            yield kind, match.start(), match.end()


def as_text(data: bytes) -> str:
    """``data`` as text; what is no UTF-8 gets a character for each byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")


def is_packed(data: bytes) -> bool:
    """Whether ``data`` begins like gzip or zlib data; text can do so too."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0)


def unpacked(data: bytes) -> Iterator[bytes]:
    """``data`` in chunks of about ``CHUNK`` bytes, unpacked as often as it is compressed.

    ``unpackers`` has one for each level of compression, and ``work`` what is still to be fed to which of them. Data that
    unpacks to itself ends where a level begins like one before.
    """
    unpackers, work, begun = [], [(0, data)], set()
    while work:
        level, data = work.pop()
        if level == len(unpackers) and is_packed(data) and hash(data) not in begun:
            begun.add(hash(data))
            unpackers.append(zlib.decompressobj(wbits=47))
        if level == len(unpackers) or unpackers[level] is None:
            yield data
            continue
        try:
            out = unpackers[level].decompress(data, CHUNK)
        except zlib.error:
            unpackers[level:] = [None]  # not compressed after all, or damaged from here on
            out, level = data, level - 1
        else:
            if unpackers[level].unconsumed_tail:
                work.append((level, unpackers[level].unconsumed_tail))
        if out:
            work.append((level + 1, out))


def chunks(data: bytes) -> Iterator[str]:
    """The texts to search in ``data``, with the end of each repeated in the next."""
    before = b""
    for chunk in unpacked(data):
        yield as_text(before + chunk)
        before = chunk[-OVERLAP:]


def unescape(run: str) -> str:
    """What a run of escapes stands for."""
    if run[0] == "%":
        return as_text(unquote_to_bytes(run))
    units = b"".join(int(m[1] or m[2], 16).to_bytes(2, "little") for m in ESCAPE.finditer(run))
    return units.decode("utf-16-le", "replace")


def encoded(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, base64 without line breaks) of each line's base64, and of lines that may go on with one another.

    Those are equally wide but for the first, which can have other text before it, and the last. A first line of
    another width may also not belong to the rest, so the rest is given without it too.
    """
    for match in BASE64.finditer(text):
        yield match.start(), match.end(), match[0]
    for match in WRAPPED.finditer(text):
        breaks = list(BREAK.finditer(text, match.start(), match.end()))
        starts, ends = [match.start(), *(b.end() for b in breaks)], [*(b.start() for b in breaks), match.end()]
        width = [end - start for start, end in zip(starts, ends)]
        first = int(text.endswith("-----", starts[0], ends[0]))  # the frame of a key or certificate
        while first < len(width) - 1:
            last, done = first + 1, width[first] > width[first + 1] and width[first] % 4 == 0
            while not done and last < len(width) - 1 and width[last] >= max(width[first + 1], width[last + 1]):
                last += 1
            for k in {first, first + (width[first] != width[first + 1])} - {last}:
                yield starts[k], ends[last], "".join(text[starts[k] : ends[last]].split())
            first = last + (width[last] == width[last - 1])


def layers(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Texts decoded from ``text``, with the start and end in it of what each of their characters comes from.

    Where all characters come from the same place, it is given once.
    """
    pieces, starts, ends, done = [], [], [], 0
    for match in ESCAPES.finditer(text) if "%" in text or "\\" in text else ():
        if match[0][0] == "%" and is_packed(data := unquote_to_bytes(match[0])):
            yield from ((plain, np.array([match.start()]), np.array([match.end()])) for plain in chunks(data))
        plain = unescape(match[0])
        step = len(match[0]) / max(1, len(plain))
        even = (np.arange(len(plain) + 1) * step).astype(np.int64) + match.start()
        exact = step.is_integer()  # else several escapes make one character, and each gets the whole run
        pieces += [text[done : match.start()], plain]
        starts += [np.arange(done, match.start()), even[:-1] if exact else np.full(len(plain), match.start())]
        ends += [np.arange(done, match.start()) + 1, even[1:] if exact else np.full(len(plain), match.end())]
        done = match.end()
    if pieces:
        rest = np.arange(done, len(text))
        yield "".join(pieces) + text[done:], np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1])
    for start, end, run in encoded(text):
        coded = run.rstrip("=").replace("-", "+").replace("_", "/")
        coded = coded[: len(coded) - (len(coded) % 4 == 1)]  # a single character more holds no byte
        for plain in chunks(base64.b64decode(coded + "=" * (-len(coded) % 4))):
            yield plain, np.array([start]), np.array([end])


def spans(text: str) -> tuple[list[Span], list[Span]]:
    """(secrets in plain sight, all secrets) as sorted (start, index of kind, end)."""
    plain = sorted((start, KINDS.index(kind), end) for kind, start, end in search(text))
    found, seen = set(plain), {(hash(text), 0, len(text))}
    # Layers still to come, decoded one at a time, with the places in the text of the characters that they come from.
    work = [(layers(text), np.arange(len(text)), np.arange(len(text)) + 1)]
    while work:
        inner, starts, ends = work[-1]
        layer, first, last = next(inner, (None, None, None))
        if layer is None:
            work.pop()
            continue
        if not layer:
            continue
        starts, ends = starts[np.minimum(first, len(starts) - 1)], ends[np.minimum(last, len(ends)) - 1]
        place = hash(layer), int(starts[0]), int(ends[-1])
        if place in seen:
            continue
        seen.add(place)
        at = len(starts) - 1
        found.update((int(starts[min(a, at)]), KINDS.index(kind), int(ends[min(b - 1, at)])) for kind, a, b in search(layer))
        work.append((layers(layer), starts, ends))
    return plain, sorted(found)


def listed(found: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, plain, spans) for each row of ``docs`` (doc_id, text).

    Both columns list secrets as kind:start:end in code points (end exclusive), by start, then kind, with commas between:
    ``plain`` those that stand in the text as they are, ``spans`` also the encoded ones, whose span is the encoded part.
    A null text has none. Rows that repeat an id are searched each.
    """

    def scan(batches):
        for batch in steps(batches):
            both = [spans(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([listed(x[k]) for x in both], pa.string()) for k in (0, 1))], ["doc_id", "plain", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {dict(docs.dtypes)['doc_id']}, plain string, spans string")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of plain secrets by kind, a digest of their spans, and the spans of all secrets."""
    count = lambda kind: F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return secrets(load(spark, folder)).select("doc_id", *map(count, KINDS[:3]), F.sha2("plain", 256).alias("base_sha256"), "spans")
