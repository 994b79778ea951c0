"""Removal of byte strings that occur earlier in the corpus, by prefix doubling.

Strings get names; the name of a string is made from the names of its two halves, so each round doubles the length, and
what has a name of its own is unique and takes no part in the next round. Names are 64-bit hashes, so the rounds within
a document need no shuffle. Spark groups positions by name at half the wanted length and at the full one.

At half the length only anchors are grouped: every string of the full length has one, the half string in it with the
smallest name, which is the same in each copy. The strings with a common anchor are one segment. Equal segments are
settled as a whole; only the first of each kind, where its surroundings differ from those of another, is split into
blocks of a few strings. Those are settled in the same way, and what is still open is looked at string by string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from poolscope.llm.text import load, mix, steps
from poolscope.session import release_shuffles, written

# Length in bytes from which a repeated string is removed, and half of it.
LENGTH = 100
HALF = LENGTH // 2

# Strings in a block of a segment.
BLOCK = 8

# Text bytes named together, few enough that the names stay in the processor's cache, and bits of the broadcast filters. A fuller filter lets more rows pass, never fewer.
NAMED_BYTES = 256 << 10
FILTER_BITS = 1 << 27


def half_names(data: np.ndarray) -> np.ndarray:
    """The name of the ``HALF`` bytes from each position on."""
    name, size = data.astype(np.uint64), 1
    while size < 8:  # up to eight bytes are their own name
        name, size = name[:-size] | (name[size:] << np.uint64(8 * size)), 2 * size
    while size < HALF:
        step = min(size, HALF - size)
        name, size = mix(name[:-step], name[step:]), size + step
    return name


def smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of the ``window`` values from each position on."""
    size = 1
    while size < window:
        step = min(size, window - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


def covered(names: np.ndarray, start: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """The name of all that the strings from ``start`` to ``last`` cover, and of where the anchor is in it."""
    shape = ((last - start) * LENGTH + anchor - start).astype(np.uint64)
    return mix(mix(names[start], names[start + HALF]), mix(names[last + HALF], shape))


@dataclass
class Segments:
    """Runs of neighbouring strings with the same anchor: row and position of the first, position of the last."""

    row: np.ndarray
    start: np.ndarray
    last: np.ndarray
    anchor: np.ndarray  # name of the anchor
    kind: np.ndarray  # name of all that the strings cover
    names: np.ndarray  # names of half strings in all texts, one after the other
    offset: np.ndarray  # where the text of each segment begins among them
    centre: np.ndarray  # position of the anchor

    @classmethod
    def of(cls, texts: list[bytes]) -> Segments:
        data = np.frombuffer(b"".join(texts), np.uint8)
        if len(data) < LENGTH:
            none = np.zeros(0, np.int64)
            return cls(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(np.uint64), none, none)
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(size)
        names = half_names(data)
        low = np.uint64(len(data).bit_length())
        place = np.arange(len(names), dtype=np.uint64)
        at = smallest((names >> low << low) | place, LENGTH - HALF + 1) & ((np.uint64(1) << low) - np.uint64(1))
        within = np.zeros(len(data) + 1, np.int32)
        np.add.at(within, (ends - size)[size >= LENGTH], 1)
        np.add.at(within, (ends - LENGTH + 1)[size >= LENGTH], -1)
        strings = np.flatnonzero(np.cumsum(within)[: len(at)])
        first = np.flatnonzero(np.diff(at[strings], prepend=~at[:1]) != 0)
        start, last = strings[first], strings[np.append(first[1:], len(strings)) - 1] if len(first) else strings
        anchor = at[start].astype(np.int64)
        kind = covered(names, start, last, anchor)
        row = np.searchsorted(ends, start, side="right")
        offset = (ends - size)[row]
        return cls(row, start - offset, last - offset, names[anchor], kind, names, offset, anchor - offset)

    def blocks(self, chosen: np.ndarray) -> Segments:
        """The chosen segments in blocks of ``BLOCK`` strings, cut at fixed distances from the anchor.

        The anchor of a block is what all of its strings have in common, so blocks with different ones share no string.
        """
        near, far = ((self.centre - x)[chosen] // BLOCK for x in (self.last, self.start))
        n = far - near + 1
        step = np.repeat(near - np.cumsum(n) + n, n) + np.arange(n.sum())
        row, offset, centre = (np.repeat(x[chosen], n) for x in (self.row, self.offset, self.centre))
        end = centre - step * BLOCK  # the block's last string, unless the segment ends before
        start, last = np.maximum(end - BLOCK + 1, np.repeat(self.start[chosen], n)), np.minimum(end, np.repeat(self.last[chosen], n))
        at = end + offset
        common = mix(mix(self.names[at], self.names[at + HALF - BLOCK + 1]), step.astype(np.uint64))
        return Segments(row, start, last, common, covered(self.names, start + offset, last + offset, centre + offset), self.names, offset, centre)

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, position, name) of every string of the chosen segments."""
        n = (self.last - self.start + 1)[chosen]
        at = np.repeat(self.start[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
        inside = at + np.repeat(self.offset[chosen], n)
        return np.repeat(self.row[chosen], n), at, mix(self.names[inside], self.names[inside + HALF])


def bit_filter(places: DataFrame) -> np.ndarray:
    """A bit for each number (0 to ``FILTER_BITS`` - 1) in the column ``at``; at most 32 MB reach the driver."""
    word, bit = F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 as int))")
    rows = places.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(FILTER_BITS >> 6, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words


def held(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    at = at.astype(np.int64) & (FILTER_BITS - 1)
    return (words[at >> 6] >> (at & 63)) & 1 == 1


def place_of(doc_id: np.ndarray | Column, start: np.ndarray | Column) -> np.ndarray | Column:
    """A number for a position in the corpus, the same in Spark and NumPy."""
    return doc_id % (1 << 31) * 1_000_003 + start


def settle(parts: DataFrame) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray]]:
    """Ranges of ``parts`` (anchor, kind, doc_id, start, last) that repeat an earlier part as a whole, and filters for the open ones.

    A part is open if it is the first of its kind and its anchor has other kinds, with which it may share some strings.
    The filters hold such anchors and the places of first parts.
    """
    kinds = written(parts.groupBy("anchor", "kind").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")), "part-kinds")
    again = parts.drop("anchor").join(kinds.where("n > 1").select("kind", "first"), "kind").where(F.struct("doc_id", "start") > F.col("first"))
    ranges = written(again.select("doc_id", "start", (F.col("last") + LENGTH).alias("end")), "repeated-parts")
    differing = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select(F.pmod("anchor", F.lit(FILTER_BITS)).alias("at"))
    firsts = kinds.select(F.pmod(place_of(F.col("first.doc_id"), F.col("first.start")), F.lit(FILTER_BITS)).alias("at"))
    return ranges, (bit_filter(differing), bit_filter(firsts))


def still_open(parts: Segments, ids: np.ndarray, filters: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return held(filters[0], parts.anchor) & held(filters[1], place_of(ids[parts.row], parts.start))


def part_rows(parts: Segments, ids: np.ndarray, keep: np.ndarray | slice = slice(None)) -> pa.RecordBatch:
    columns = parts.anchor.view(np.int64), parts.kind.view(np.int64), ids[parts.row], parts.start, parts.last
    return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], ["anchor", "kind", "doc_id", "start", "last"])


def repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) of byte ranges that are made of strings of ``LENGTH`` bytes which also start earlier.

    Each step names the texts anew rather than store names, of which there are many; naming is cheap.
    """
    spark, part = docs.sparkSession, "anchor long, kind long, doc_id long, start long, last long"

    def each(rows_of: Callable[[np.ndarray, Segments], pa.RecordBatch], schema: str) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in steps(batches, max_bytes=NAMED_BYTES):
                yield rows_of(batch["doc_id"].to_numpy(), Segments.of(batch["text"].cast(pa.binary()).to_pylist()))

        return docs.mapInArrow(run, schema)

    def anchors(_: np.ndarray, found: Segments) -> pa.RecordBatch:
        name, n = np.unique((found.anchor >> np.uint64(32)).astype(np.uint32), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(name.view(np.int32)), pa.array(n > 1)], ["anchor", "twice"])

    def shared_anchors() -> np.ndarray:
        twice = each(anchors, "anchor int, twice boolean").groupBy("anchor").agg(F.max("twice").alias("twice"), F.count("*").alias("n")).where("twice or n > 1")
        return bit_filter(twice.select(F.pmod(F.col("anchor").cast("long"), F.lit(FILTER_BITS)).alias("at")))

    shared = spark.sparkContext.broadcast(shared_anchors())
    release_shuffles(spark)
    segments = written(each(lambda ids, found: part_rows(found, ids, held(shared.value, found.anchor >> np.uint64(32))), part), "segments")
    whole, filters = settle(segments)
    open_segments = spark.sparkContext.broadcast(filters)
    release_shuffles(spark)

    def split(ids: np.ndarray, found: Segments) -> Segments:
        return found.blocks(still_open(found, ids, open_segments.value))

    blocks, filters = settle(written(each(lambda ids, found: part_rows(split(ids, found), ids), part), "segment-blocks"))
    open_blocks = spark.sparkContext.broadcast(filters)
    release_shuffles(spark)

    def strings(ids: np.ndarray, found: Segments) -> pa.RecordBatch:
        parts = split(ids, found)
        row, at, name = parts.strings(still_open(parts, ids, open_blocks.value))
        return pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(ids[row]), pa.array(at)], ["name", "doc_id", "start"])

    def later() -> DataFrame:
        single = each(strings, "name long, doc_id long, start long")
        earliest = single.groupBy("name").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        found = single.join(earliest, "name").where(F.struct("doc_id", "start") > F.col("first"))
        return written(found.select("doc_id", "start", (F.col("start") + LENGTH).alias("end")), "repeated-strings")

    found = whole.union(blocks).union(later())
    release_shuffles(spark)
    return found


def without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """What is left of each text without its ranges, the number of bytes removed and of runs they form."""
    kept, removed, runs = [], [], []
    for text, own in zip(texts.cast(pa.binary()), ranges, strict=True):
        data, n, spans = text.as_py() or b"", 0, 0
        if own.is_valid:
            # Where rows repeat an id, a range may lie beyond the end of the shorter text.
            starts, ends = (np.minimum(own.values.field(name).to_numpy(), len(data)) for name in ("start", "end"))
            depth = np.cumsum(np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1))
            gone = depth[:-1] > 0
            n, spans = int(gone.sum()), int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
            data = np.frombuffer(data, np.uint8)[~gone].tobytes()
        kept.append(data)
        removed.append(n)
        runs.append(spans)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"])


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with a column ``rest`` of (kept, n_removed, n_spans).

    A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in a document with a smaller id, or in the
    same one further ahead. Matches don't cross documents. A null text counts as empty; a text without an id is left as it
    is. Ids are taken to be distinct: rows that repeat one lose what any of them should. ``kept`` is binary, since a cut may split a character.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = repeats(texts).groupBy(F.col("doc_id").alias("range_doc")).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    cut = arrow_udf(without, "struct<kept:binary,n_removed:long,n_spans:long>")
    joined = docs.join(ranges, docs["doc_id"] == ranges["range_doc"], "left")
    return joined.select(*[docs[c] for c in docs.columns], cut(docs["text"], ranges["ranges"]).alias("rest"))


def deduplicate_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes, those removed as repeats and their runs, and the SHA-256 of the bytes that stay."""
    rows = drop_repeated_strings(load(spark, folder).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return rows.select("doc_id", size.alias("n_bytes"), "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256"))
