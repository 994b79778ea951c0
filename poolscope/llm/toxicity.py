"""Toxicity of texts by a factorization machine over hashed words.

Beside a weight for each word the machine learns a short vector; the products of the vectors of two words that meet in
a text add to its score. So a pair such as an insult and the name of a group counts for more than its words alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from poolscope.llm.text import fold, load, steps, word_hashes

BUCKETS = 1 << 20

# The machine is fitted on about this many labelled texts, chosen by a hash of their id.
LABELLED_TEXTS = 20_000

# Words that fewer of these texts hold are left out.
MIN_TEXTS = 5

FACTORS = 4
ROUNDS = 100
RATE = 0.05

# How much weights and vectors are held down. A word whose share of toxic texts is less than TELLING standard deviations
# from that of all texts is held down more, by the fourth power of what is missing, up to so many times: alone it says
# little, but it may say much beside another word.
SHRINK = 1e-4
TELLING = 4.0
MOST_SHRINK = 1_000.0


def terms(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of the distinct hashed words of each text."""
    rows, hashed = word_hashes(texts)
    pairs = np.unique(rows * BUCKETS + (hashed & np.uint64(BUCKETS - 1)).astype(np.int64))
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class FactorizationMachine:
    """``place`` maps a bucket to its row of ``weights`` and ``factors``; row 0 is for words not learned and stays 0."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.StringArray) -> np.ndarray:
        rows, buckets = terms(texts)
        at = self.place[buckets]
        rows, at = rows[at > 0], at[at > 0]
        return sigmoid(self.bias + self.margin(rows, at, len(texts)))

    def margin(self, rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """Sum of weights and of products of pairs for each row."""
        together = np.stack([np.bincount(rows, column[at], n) for column in self.factors.T], axis=1)
        alone = np.bincount(rows, (self.factors**2).sum(axis=1)[at], n)
        return np.bincount(rows, self.weights[at], n) + 0.5 * ((together**2).sum(axis=1) - alone)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
    """Fit by gradient steps on all texts at once (Adam), with the rarer label weighted up to a third of the total."""
    n = len(labels)
    share = float(np.clip(labels.mean() if n else 0.0, 1e-3, 1 - 1e-3))
    known = np.bincount(buckets, minlength=BUCKETS) >= MIN_TEXTS
    place = np.zeros(BUCKETS, np.int32)
    place[known] = np.arange(1, known.sum() + 1)
    at = place[buckets]
    rows, at = rows[at > 0], at[at > 0]
    size = int(place.max()) + 1
    texts, toxic = np.maximum(1, np.bincount(at, minlength=size)), np.bincount(at, labels[rows], size)
    deviation = np.maximum(np.abs(toxic - share * texts) / np.sqrt(share * (1 - share) * texts), 1e-9)
    shrink = SHRINK * np.clip((TELLING / deviation) ** 4, 1, MOST_SHRINK)
    weight = np.where(labels == 1, max(1.0, 0.5 * (1 - share) / share), 1.0) / max(1, n)
    rng = np.random.default_rng(1)
    # The words' values by column: their weight, then their vector. Those of word 0, which stands for all not learned, stay 0.
    bias, values = float(np.log(share / (1 - share))), np.zeros((1 + FACTORS, size))
    values[1:, 1:] = rng.normal(0, 0.02, (FACTORS, size - 1))
    # Sums over the words of each text, and over the texts of each word, are sums of neighbours in either order.
    held, text_starts = np.unique(rows, return_index=True)
    by_word = np.argsort(at, kind="stable")
    text_of_word, word_starts = np.searchsorted(held, rows)[by_word], np.searchsorted(at[by_word], np.arange(1, size))
    of_texts = lambda column: np.add.reduceat(column[at], text_starts)
    of_words = lambda column: np.concatenate([[0], np.add.reduceat(column[text_of_word], word_starts)])
    empty = np.setdiff1d(np.arange(n), held)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, ROUNDS + 1 if len(held) else 1):
        weights, *together = map(of_texts, values)
        margin = weights + 0.5 * (np.square(together).sum(axis=0) - of_texts(np.square(values[1:]).sum(axis=0)))
        error = (sigmoid(bias + margin) - labels[held]) * weight[held]
        slope = np.stack([of_words(error), *(of_words(error * column) for column in together)])
        slope[1:] -= values[1:] * slope[0]
        slope += shrink * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        bias -= RATE * (error.sum() + ((sigmoid(bias) - labels[empty]) * weight[empty]).sum())
    return FactorizationMachine(place, float(bias), values[0], np.ascontiguousarray(values[1:].T))


def fit(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learn from the texts of ``docs`` (doc_id, text) whose ``labels`` (doc_id, toxic) are 0 or 1.

    About ``LABELLED_TEXTS`` of them are read, and only their hashed words reach the driver. Without labels every text
    scores the same low value. Rows that repeat an id, in either table, count each.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    share = int(1_000_000 * min(1.0, LABELLED_TEXTS / max(1, known.count())))
    chosen = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1_000_000)) < share
    texts = docs.select("doc_id", "text").where(chosen).join(known.where(chosen), "doc_id").select("toxic", "text")

    def hashed(batches):
        for batch in steps(batches):
            rows, buckets = terms(batch["text"])
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets, pa.int32()))], ["toxic", "terms"])

    table = texts.mapInArrow(hashed, "toxic double, terms array<int>").toArrow()
    lists = table["terms"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False) if len(lists) else np.zeros(0, np.int64)
    return train(np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy().astype(np.int64), table["toxic"].to_numpy())


def toxicity(spark: SparkSession, machine: FactorizationMachine, text: str | Column = "text") -> Column:
    """Column with the probability that a text is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(machine)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(b["text"]) for b in steps([pa.RecordBatch.from_arrays([texts], ["text"])])]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones in four of five folds.

    Returns doc_id, held_out (the document is in the fold not learned from), score, and predicted (1 from 0.5 on).
    """
    docs = load(spark, folder)
    machine = fit(docs.where(fold("doc_id", 5) != 0), load(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity(spark, machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
