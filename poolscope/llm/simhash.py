"""Near-duplicate documents by SimHash, found through a vantage-point tree over fingerprints.

Equal fingerprints are one class first, so copies cost nothing. A tree grown from a bounded sample splits the
classes by their Hamming distance to vantage points. By the triangle inequality two fingerprints within ``r`` bits
differ by at most ``r`` in their distance to any point, so a class near a border goes to both sides and every
linked pair meets in some shard. Shards compare their members exactly and report one link per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.text import load, steps
from poolscope.operators.components import connected_components
from poolscope.session import numbered, written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Shingles hashed at once, fingerprints that the tree is grown from, and members that a shard compares at once.
STEP_SHINGLES = 50_000
TREE_SAMPLE = 20_000
SHARD_MEMBERS = 32_000


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if over half of the shingles' hashes have it; 0 for a text without words."""
    words = text.encode().lower().split()
    total, ones = max(1, len(words) - size + 1) if words else 0, np.zeros(64, np.int64)
    for start in range(0, total, STEP_SHINGLES):
        stop = min(total, start + STEP_SHINGLES)
        shingles = map(b" ".join, zip(*(words[start + k : stop + k] for k in range(size)), strict=True)) if len(words) >= size else [b" ".join(words)]
        hashed = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", stop - start)
        ones += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        prints = np.array([fingerprint(text or "") for text in batch["text"].to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(prints.view(np.int64))], ["row", "doc_id", "bits"])


class VantageTree:
    """Splits fingerprints by distance to vantage points; a border zone as wide as ``max_bits`` belongs to both sides."""

    def __init__(self, sample: np.ndarray, leaf: int, max_bits: int = MAX_BITS, rng: np.random.Generator | None = None) -> None:
        rng, self.max_bits, self.point = rng or np.random.default_rng(SEED), max_bits, None
        if len(sample) <= leaf:
            return
        best = None
        for point in rng.choice(sample, min(16, len(sample)), replace=False):
            distance = np.bitwise_count(sample ^ point)
            border = int(np.median(distance))
            inner, outer = self.sides(distance, border)
            cost = inner.mean() ** 2 + outer.mean() ** 2
            if best is None or cost < best[0]:
                best = cost, point, border, inner, outer
        cost, point, border, inner, outer = best
        if max(inner.mean(), outer.mean()) > 0.9:  # too dense to be split by distance
            return
        self.point, self.border = point, border
        self.inner, self.outer = (VantageTree(sample[side], leaf, max_bits, rng) for side in (inner, outer))

    def sides(self, distance: np.ndarray, border: int) -> tuple[np.ndarray, np.ndarray]:
        """Any two within ``max_bits`` share a side: one has all up to the border and half the zone, the other the rest."""
        return distance <= border + self.max_bits // 2, distance > border - (self.max_bits + 1) // 2

    def shards(self, prints: np.ndarray, rows: np.ndarray | None = None, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
        """(number of a shard, positions of the fingerprints that belong to it)."""
        rows = np.arange(len(prints)) if rows is None else rows
        if self.point is None:
            yield path, rows
            return
        inner, outer = self.sides(np.bitwise_count(prints[rows] ^ self.point), self.border)
        yield from self.inner.shards(prints, rows[inner], 2 * path)
        yield from self.outer.shards(prints, rows[outer], 2 * path + 1)


def linked(prints: np.ndarray, max_bits: int = MAX_BITS, rows: int = 128) -> np.ndarray:
    """For each fingerprint the first position in its group of those linked through at most ``max_bits`` differing bits."""
    group = np.arange(len(prints))
    for start in range(0, len(prints), rows):
        near = np.bitwise_count(prints[start : start + rows, None] ^ prints[None, start:]) <= max_bits
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            met = np.unique(group[start:][near[i]])
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    return group


def shard_links(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("first_row")
    group, rows = linked(shard["bits"].to_numpy().view(np.uint64)), shard["first_row"].to_numpy()
    return pd.DataFrame({"a": rows, "b": rows[group]})[group != np.arange(len(group))]


def grouped(rows: DataFrame) -> DataFrame:
    """(row, doc_id, bits, first) for each of ``rows`` (row, doc_id, text), whose ``row`` is unique.

    ``first`` is the (no_id, doc_id, row) that stands for the group: the smallest id, rows without one last. Two rows
    are linked if their fingerprints differ in at most ``MAX_BITS`` bits, and a group is what links connect.
    """
    rows = rows.select("row", F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = written(rows.mapInArrow(fingerprint_rows, "row long, doc_id long, bits long"), "fingerprints")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    classes = written(prints.groupBy("bits").agg(smallest, F.min("row").alias("first_row")), "fingerprint-classes")
    n = classes.count()
    share = int(1_000_000 * min(1.0, TREE_SAMPLE / max(1, n)))
    sample = classes.where(F.pmod(F.xxhash64("bits"), F.lit(1_000_000)) < share).select("bits").toPandas()["bits"].to_numpy(np.int64).view(np.uint64)
    tree = classes.sparkSession.sparkContext.broadcast(VantageTree(np.sort(sample), max(8, int(SHARD_MEMBERS * len(sample) / max(1, n)))))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, rows in tree.value.shards(batch["bits"].to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard)), *batch.take(pa.array(rows)).columns], ["shard", "bits", "first_row"])

    placed = written(classes.select("bits", "first_row").mapInArrow(place, "shard long, bits long, first_row long"), "fingerprint-shards")
    # A shard too dense to be split by distance is cut into blocks, each pair of which is compared in a task of its own.
    blocks = placed.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD_MEMBERS)).alias("blocks"))
    own, other = F.pmod(F.xxhash64("first_row"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = placed.join(blocks, "shard").select("shard", "bits", "first_row", own.alias("own"), other.alias("other"))
    links = paired.groupBy("shard", F.least("own", "other"), F.greatest("own", "other")).applyInPandas(lambda _, shard: shard_links(shard), "a long, b long")
    found = connected_components(links)
    named = classes.join(found, F.col("first_row") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "first_row").alias("component"))
    named = written(named, "fingerprint-groups")
    groups = named.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(named.select("bits", "component").join(groups, "component"), "bits").select("row", "doc_id", "bits", "first")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, bits, component_id) for every row; component_id is the smallest id reachable over links.

    Null texts count as empty; all texts without words have fingerprint 0. Rows without an id and rows that repeat one
    are documents of their own; component_id is null where no document of the group has an id.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return grouped(rows).select("doc_id", "bits", F.col("first.doc_id").alias("component_id"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and the smallest id of its group of near duplicates."""
    found = near_duplicates(load(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: one row of each group stays, that with the smallest id, with all its columns."""
    rows = numbered(docs, "numbered-documents")
    first = grouped(rows.select("row", "doc.doc_id", "doc.text")).where("row = first.row").select("row")
    return rows.join(first, "row", "left_semi").select("doc.*")
