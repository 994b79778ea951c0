"""Removal of lines that many documents share, over levelled sorted runs of line keys.

A run has the number of documents that hold each line key, and the largest id among them. Runs are bucketed and sorted by
key, so Spark merges and joins them bucket by bucket, without a shuffle. Each batch of documents is joined with the runs
when it arrives: lines that no run holds stay, and of the others the document with the smaller id is noted as a repeat.
Then the batch becomes a run of level 0. When a level is full, its runs are merged into one of the next level, so every key
is rewritten only a logarithmic number of times. Runs outlive the call: a later one can go on from their folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from poolscope.llm.text import load, steps
from poolscope.session import work_dir, written
from poolscope.streaming.upsert import read_or_empty

# A line counts as boilerplate from this many code points and documents on.
MIN_LENGTH = 40
MIN_DOCUMENTS = 5

# Batches that a whole table is added in, and runs of one level that are merged into the next.
BATCHES = 4
RUNS_PER_LEVEL = 3

# What each finished call leaves: its number, the number of buckets, and the names of all runs by level and of all repeats.
CALLS = "call bigint, buckets int, levels array<array<string>>, repeats array<string>"

BLANK = " \t\n\v\f\r"


def line_keys(lines: pa.StringArray) -> list[bytes | None]:
    """A 128-bit key of each line without outer white space and with A-Z in lower case; null where it is too short."""
    bare = pc.ascii_lower(pc.utf8_trim(lines, BLANK))
    long_enough = pc.greater_equal(pc.utf8_length(bare), MIN_LENGTH)
    return [xxhash.xxh3_128_digest(line) if line is not None else None for line in pc.if_else(long_enough, bare, None).to_pylist()]


def document_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One (key, doc_id) row for each distinct line key of each document."""
    for batch in steps(batches):
        lines = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
        ids = batch["doc_id"].take(pc.list_parent_indices(lines)).to_pylist()
        pairs = list({(key, doc) for key, doc in zip(line_keys(lines.flatten()), ids, strict=True) if key is not None})
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in pairs], pa.binary()), pa.array([d for _, d in pairs], pa.int64())], ["key", "doc_id"])


class LineRuns:
    """The runs and repeats in ``folder``, where an earlier call may have left some; a new folder if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark, self.folder = spark, folder or work_dir(spark, "line-runs")
        newest = read_or_empty(spark, f"{self.folder}/calls", CALLS).orderBy(F.desc("call")).first()
        self.call = newest["call"] if newest else 0
        self.buckets = newest["buckets"] if newest else int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = newest["levels"] if newest else [[]]
        self.repeats: list[str] = newest["repeats"] if newest else []

    def read(self, names: list[str]) -> DataFrame:
        """One row per key of the runs with these names."""
        merged = None
        for name in names:
            # The catalog entry tells Spark of the buckets; the plan keeps that when the entry is gone.
            self.spark.sql(
                f"CREATE TABLE {name} (key BINARY, documents BIGINT, last_doc BIGINT) USING parquet "
                f"CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{name}'"
            )
            run = self.spark.table(name)
            self.spark.sql(f"DROP TABLE {name}")
            merged = run if merged is None else merged.union(run)
        return merged if len(names) == 1 else merged.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))

    def write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        run.write.bucketBy(self.buckets, "key").sortBy("key").option("path", f"{self.folder}/{name}").saveAsTable(name, format="parquet")
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def add(self, lines: DataFrame) -> None:
        """Note which (key, doc_id) rows of a batch of new documents are repeats, and add the batch as a run."""
        older = [name for level in self.levels for name in level]
        name = self.write(lines.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc")))
        run = self.read([name])
        # Dealt by key anew, because Spark splits a frequent key over tasks only where both sides are shuffled.
        shared = run.where("documents > 1").select("key", "last_doc").repartition("key")
        repeats = lines.join(shared, "key").where("doc_id < last_doc").select("key", "doc_id")
        if older:
            known = self.read(older).select("key", F.col("last_doc").alias("known_doc"))
            again = run.join(known, "key").where("last_doc != known_doc")
            repeats = repeats.union(again.select("key", F.least("last_doc", "known_doc")))
        self.repeats.append(f"repeats_{name}")
        repeats.write.parquet(f"{self.folder}/{self.repeats[-1]}")
        self.levels[0].append(name)
        for level, names in enumerate(self.levels):
            if len(names) >= RUNS_PER_LEVEL:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self.write(self.read(names)))
                names.clear()

    def add_documents(self, docs: DataFrame, batches: int = BATCHES) -> None:
        """Add the lines of ``docs`` (doc_id, text) batch by batch. If this fails, the folder stands as before."""
        batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
        known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        lines = written(known.mapInArrow(document_keys, "key binary, doc_id long").select("key", "doc_id", batch), "line-keys")
        for k in range(batches):
            self.add(lines.where(F.col("batch") == k).select("key", "doc_id"))
        self.call += 1
        state = self.spark.createDataFrame([(self.call, self.buckets, self.levels, self.repeats)], CALLS)
        state.coalesce(1).write.mode("append").parquet(f"{self.folder}/calls")

    def dropped(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """``line_doc, line_keys``: the lines each document loses, since ``min_documents`` hold them and a later one keeps them."""
        frequent = self.read([name for level in self.levels for name in level]).where(F.col("documents") >= min_documents)
        repeats = self.spark.read.schema("key binary, doc_id long").parquet(*[f"{self.folder}/{name}" for name in self.repeats])
        lost = repeats.join(frequent.select("key").repartition("key"), "key")
        return lost.groupBy(F.col("doc_id").alias("line_doc")).agg(F.collect_set("key").alias("line_keys"))


def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose keys are listed, and its numbers of lines before and dropped."""
    kept, before, gone = [], [], []
    for text, keys in zip(texts, dropped, strict=True):
        text, n = text.as_py() or "", 0
        before.append(text.count("\n") + 1)
        if keys.is_valid:
            lines, keys = text.split("\n"), set(keys.as_py())
            stay = [line for line, key in zip(lines, line_keys(pa.array(lines, pa.string())), strict=True) if key not in keys]
            text, n = "\n".join(stay), len(lines) - len(stay)
        kept.append(text)
        gone.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` (doc_id, text) with a column ``lines`` of (text, n_lines, n_dropped).

    A line of at least ``MIN_LENGTH`` code points found in ``MIN_DOCUMENTS`` documents stays only in the document
    with the largest id among them. Null and empty texts are one empty line. Rows that repeat an id are documents
    of their own, all of which keep the lines of that id; rows without an id keep all their lines. Other columns stay.
    """
    runs = LineRuns(docs.sparkSession)
    runs.add_documents(docs, batches)
    return strip_lines(docs, runs)


def strip_lines(docs: DataFrame, runs: LineRuns) -> DataFrame:
    """``docs``, all of which were added to ``runs``, as :func:`drop_repeated_lines` returns them."""
    gone = runs.dropped()
    strip = arrow_udf(without_lines, "struct<text:string,n_lines:long,n_dropped:long>")
    joined = docs.join(gone, docs["doc_id"] == gone["line_doc"], "left")
    return joined.select(*[docs[c] for c in docs.columns], strip(docs["text"], gone["line_keys"]).alias("lines"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's numbers of lines and of dropped lines, and the SHA-256 of the text that stays."""
    docs = drop_repeated_lines(load(spark, folder).select("doc_id", "text"))
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def keep_first_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; their other columns stay, and ``n_chars``, where given, follows the text."""
    rows = drop_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("lines.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("lines.text").cast(docs.schema["n_chars"].dataType))
    return rows.select(row.alias("row")).select("row.*")
