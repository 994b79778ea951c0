"""Training documents that hold passages of benchmark items, also edited ones.

Short word n-grams of the items seed the search. Seeds that the corpus uses far
more often than the item's other ones say little and are left out. Where a document has a seed, the words around it are aligned
with the whole item (Smith-Waterman), so replaced, missing and added words only
lower the similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from poolscope.llm.text import load, mix, steps, word_hashes
from poolscope.session import numbered

# Edits spread evenly over a copy leave runs of three words up to the least similarity that counts, but rarely longer ones.
SEED_WORDS = 3

# A seed is common, and left out, if the corpus holds it this many times as often as the middle seed of its item
# (that one taken as at least 10). Leaked copies raise all seeds of their item alike.
COMMON = 10

# Alignment: points for an equal word, a replaced one and a missing or added one.
EQUAL, REPLACED, GAP = 2, -1, -1

# Share of the points of a verbatim copy from which a passage counts as the item.
MIN_SIMILARITY = 0.6

# Items are broadcast in blocks of about this many characters, each met by a pass over the corpus.
BLOCK_CHARS = 20_000_000


def seeds(rows: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of every run of ``SEED_WORDS`` words within one text."""
    n = max(0, len(hashed) - SEED_WORDS + 1)
    grams = hashed[:n]
    for k in range(1, SEED_WORDS):
        grams = mix(grams, hashed[k : k + n])
    whole = np.flatnonzero(rows[:n] == rows[SEED_WORDS - 1 : SEED_WORDS - 1 + n])
    return whole, grams[whole]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Similarity of the best local alignment (1: the whole item, verbatim) and the position after its last word."""
    row, slope, best, end = np.zeros(len(passage) + 1, np.int32), np.arange(len(passage) + 1, dtype=np.int32) * -GAP, 0, 0
    for word in item:
        here = np.maximum(row + GAP, 0)
        here[1:] = np.maximum(here[1:], row[:-1] + np.where(passage == word, EQUAL, REPLACED))
        row = np.maximum.accumulate(here + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (EQUAL * len(item)), end


@dataclass
class Items:
    """A block of items: their word hashes, and their seeds sorted by hash with item and position of each."""

    ids: list
    words: list[np.ndarray]
    seed: np.ndarray
    item: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Items:
        rows, hashed = word_hashes(pa.array(texts, pa.string()))
        starts = np.searchsorted(rows, np.arange(len(ids) + 1))
        where, grams = seeds(rows, hashed)
        order = np.argsort(grams, kind="stable")
        where = where[order]
        return cls(ids, [hashed[a:b] for a, b in zip(starts, starts[1:])], grams[order], rows[where], where - starts[rows[where]])

    def rare(self, counts: dict[int, int]) -> Items:
        """Without the seeds that are common in the corpus; each item keeps at least half of its own."""
        first = np.searchsorted(self.seed, self.seed)  # equal seeds are counted at the first of them
        often = np.zeros(len(self.seed), np.int64)
        often[list(counts)] = list(counts.values())
        often = often[first]
        # Seeds by item and count; the middle of each item's slice is its median.
        order, size = np.lexsort((often, self.item)), np.bincount(self.item, minlength=len(self.ids))
        start, by_item = np.cumsum(size) - size, np.append(often[order], 0)
        middle = (by_item[start + np.maximum(size - 1, 0) // 2] + by_item[start + size // 2]) / 2
        keep = often <= COMMON * np.maximum(middle[self.item], 10)
        return Items(self.ids, self.words, self.seed[keep], self.item[keep], self.at[keep])

    def found(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``grams``, first position among the seeds) of the n-grams that are seeds."""
        marks = np.zeros(1 << 20, bool)  # most n-grams end here, without a search
        marks[self.seed & np.uint64((1 << 20) - 1)] = True
        maybe = np.flatnonzero(marks[grams & np.uint64((1 << 20) - 1)])
        first = np.searchsorted(self.seed, grams[maybe])
        real = first < len(self.seed)
        real[real] = self.seed[first[real]] == grams[maybe[real]]
        return maybe[real], first[real]

    def passages(self, hashed: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """(item, similarity, end) of each item that the words of one document hold."""
        where, first = self.found(grams)
        last = np.searchsorted(self.seed, grams[where], side="right")
        reach = last - first
        hit = np.repeat(first - np.cumsum(reach) + reach, reach) + np.arange(reach.sum())
        begin = np.repeat(where, reach) - self.at[hit]
        for item in np.unique(self.item[hit]):
            size = len(self.words[item])
            begins = np.unique(begin[self.item[hit] == item])
            # Seeds whose surroundings meet share one window, half an item wider than the copy at either end.
            best = (0.0, 0)
            for near in np.split(begins, np.flatnonzero(np.diff(begins) > 2 * size) + 1):
                start = max(0, near[0] - size // 2)
                passage = hashed[start : near[-1] + size + size // 2 + 1]
                if np.isin(self.words[item], passage).mean() < MIN_SIMILARITY:
                    continue  # no alignment has more equal words than these
                similarity, end = align(self.words[item], passage)
                best = max(best, (similarity, start + end))
            if best[0] >= MIN_SIMILARITY:
                yield item, *best


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, end_word) for each document and benchmark item that it holds.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). ``end_word`` is the number of the document's words up
    to the end of the best copy. Null texts hold nothing. Items under ``SEED_WORDS`` words are never found: clean documents hold them too. Repeated
    documents and items count each; the order and number of copies within a document do not matter.
    """
    spark, found = docs.sparkSession, None
    docs, items = docs.select("doc_id", "text"), benchmark.select("item_id", "text").where("text is not null")
    schema = StructType([docs.schema["doc_id"], items.schema["item_id"]]).add("similarity", "double").add("end_word", "long")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        more = leaks_of_block(spark, docs, Items.of([r["item_id"] for r in rows], [r["text"] for r in rows]), schema)
        found = more if found is None else found.union(more)
    return found if found is not None else spark.createDataFrame([], schema)


def leaks_of_block(spark: SparkSession, docs: DataFrame, block: Items, schema: StructType) -> DataFrame:
    every = spark.sparkContext.broadcast(block)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(every.value.seed) + 1, np.int64)
        for batch in steps(batches):
            total += np.bincount(every.value.found(seeds(*word_hashes(batch["text"]))[1])[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["seed", "n"])

    counts = docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    rare = spark.sparkContext.broadcast(block.rare({r["seed"]: r["n"] for r in counts.collect()}))
    item_type = to_arrow_type(schema["item_id"].dataType)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rows, hashed = word_hashes(batch["text"])
            where, grams = seeds(rows, hashed)
            hit = np.unique(rows[where[rare.value.found(grams)[0]]])
            out: list[tuple[int, int, float, int]] = []
            for row in hit:
                (a, b), (c, d) = np.searchsorted(rows, [row, row + 1]), np.searchsorted(rows[where], [row, row + 1])
                out += [(row, *passage) for passage in rare.value.passages(hashed[a:b], grams[c:d])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array([o[0] for o in out], pa.int64())),
                    pa.array([rare.value.ids[o[1]] for o in out], item_type),
                    pa.array([o[2] for o in out], pa.float64()),
                    pa.array([o[3] for o in out], pa.int64()),
                ],
                ["doc_id", "item_id", "similarity", "end_word"],
            )

    return docs.mapInArrow(search, schema)


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, also an edited one, with the item and its similarity."""
    return leaks(load(spark, folder), load(spark, folder, "benchmark"))


def keep_unleaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; each row counts by itself, with or without an id."""
    rows = numbered(docs, "numbered-documents")
    leaked = leaks(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(leaked, "row", "left_anti").select("doc.*")
