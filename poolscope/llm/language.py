"""Language identification by word frequencies, backing off to character n-grams.

A word that the training texts hold scores its log frequency in each language.
An unseen word is read through its character n-grams instead: at each position
the longest n-gram known to any language scores, down to single letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from poolscope.llm.text import fold, load, steps, flatten

UNDETERMINED = "und"
RESULT = "struct<lang:string,score:double>"

# The model learns from about this many texts of each language, chosen by a
# hash of their id, and keeps the most frequent words and n-grams of each.
TEXTS_PER_LANGUAGE = 20_000
WORDS_PER_LANGUAGE = 50_000
GRAMS_PER_LANGUAGE = 50_000
LONGEST_GRAM = 4

# Longer runs of letters are no words: they count, but teach no n-grams.
LONGEST_WORD = 40

# An unseen word says less than a known one; each shorter n-gram says less again.
GRAM_WEIGHT = 0.5
SHORTER_WEIGHT = 0.6


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of ``*_scores`` per word or n-gram, one column per language.

    ``grams`` holds the sorted keys (:func:`gram_keys`) of the known n-grams.
    """

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: np.ndarray
    gram_scores: np.ndarray

    def unseen(self, words: list[str]) -> np.ndarray:
        """Mean log frequency of the longest known n-grams at the positions of each word."""
        letters = code_points("".join(f"^{word}$" for word in words))
        word = np.cumsum(letters == ord("^")) - 1
        scores, open_ = np.zeros((len(letters), len(self.languages))), np.arange(len(letters))
        for size in range(LONGEST_GRAM, 0, -1):
            keys = gram_keys(letters, size)[open_]
            at = np.minimum(np.searchsorted(self.grams, keys), max(0, len(self.grams) - 1))
            known = self.grams[at] == keys if len(self.grams) else np.zeros(len(keys), bool)
            scores[open_[known]] = self.gram_scores[at[known]] * (GRAM_WEIGHT * SHORTER_WEIGHT ** (LONGEST_GRAM - size))
            open_ = open_[~known]
        sums = np.stack([np.bincount(word, column, len(words)) for column in scores.T], axis=1)
        return sums / np.bincount(word, minlength=len(words))[:, None]

    def score(self, texts: pa.StringArray) -> pa.StructArray:
        """The likeliest language of each text and its posterior probability (equal priors; ties to the first by name)."""
        rows, codes, found = flatten(split(texts))
        lettered = np.bincount(rows, minlength=len(texts)) > 0
        if not self.languages:
            lettered[:] = False
        table = np.zeros((len(found), len(self.languages)))
        if self.languages and len(found):
            names = found.to_pylist()
            known = np.fromiter((self.words.get(word, -1) for word in names), np.int64, len(names))
            table[known >= 0] = self.word_scores[known[known >= 0]]
            new = np.flatnonzero(known < 0)
            table[new] = self.unseen([names[i] for i in new]) if len(new) else 0
        total = np.stack([np.bincount(rows, table[codes, k], len(texts)) for k in range(len(self.languages))] or [np.zeros(len(texts))], axis=1)
        posterior = np.exp(total - total.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        names = np.array(self.languages or [UNDETERMINED], dtype=object)
        best = posterior.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.where(lettered, names[best], UNDETERMINED), pa.string()),
                pa.array(np.where(lettered, posterior[np.arange(len(texts)), best], 0.0)),
            ],
            ["lang", "score"],
        )


def split(texts: pa.StringArray) -> pa.ListArray:
    """The runs of letters of each text, in lower case."""
    return pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL]+")


def count_words(batches):
    for batch in steps(batches):
        rows, codes, found = flatten(split(batch["text"]))
        langs = batch["lang"].dictionary_encode()
        pair = langs.indices.to_numpy()[rows].astype(np.int64) * max(1, len(found)) + codes
        pairs, n = np.unique(pair, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(pairs // max(1, len(found)))), found.take(pa.array(pairs % max(1, len(found)))), pa.array(n)],
            ["lang", "item", "n"],
        )


def code_points(string: str) -> np.ndarray:
    return np.frombuffer(string.encode("utf-32-le"), np.uint32).astype(np.uint64)


def gram_keys(letters: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key of the n-gram of ``size`` letters at each position (past the end it runs on into zeros)."""
    padded, key = np.concatenate([letters, np.zeros(size, np.uint64)]), np.full(len(letters), size, np.uint64)
    for k in range(size):
        key = key * np.uint64(0x9E3779B97F4A7C15) + padded[k : k + len(letters)]
    return key


def log_frequencies(counts: DataFrame, totals: dict[str, int], keep: int) -> tuple[list[str], np.ndarray]:
    """The most frequent items of ``counts`` with a smoothed log frequency in each language.

    Of each language at most ``keep`` items reach the driver: those above a count taken from the histogram of its
    counts. An item scores 0 in the language where it is most frequent, below 0 elsewhere.
    """
    least: dict[str, int] = {}
    items = dict.fromkeys(totals, 0)
    for r in sorted(counts.groupBy("lang", "n").agg(F.count("*").alias("items")).collect(), key=lambda r: -r["n"]):
        items[r["lang"]] += r["items"]
        if items[r["lang"]] <= keep:
            least[r["lang"]] = r["n"]
    frequent = F.col("n") >= F.create_map(*[F.lit(x) for k in totals for x in (k, least.get(k, 1 << 62))])[F.col("lang")]
    each = [F.sum(F.when(F.col("lang") == k, F.col("n") / n).otherwise(0.0)).alias(f"l{i}") for i, (k, n) in enumerate(totals.items())]
    rows = counts.groupBy("item").agg(F.max(frequent).alias("frequent"), *each).where("frequent").drop("frequent").toPandas().sort_values("item")
    shares = rows[[f"l{i}" for i in range(len(totals))]].to_numpy(float)
    scores = np.log(shares + 0.5 / np.array([max(n, 2) for n in totals.values()]))
    return rows["item"].tolist(), scores - scores.max(axis=1, keepdims=True)


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn a model from rows with a text and a language; of each language about ``TEXTS_PER_LANGUAGE`` texts are read."""
    labelled = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and doc_id is not null")
    texts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").collect()}
    empty = np.zeros((0, len(texts)))
    if not texts:
        return LanguageModel([], {}, empty, np.zeros(0, np.uint64), empty)
    million = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for k, n in texts.items() for x in (k, int(1_000_000 * min(1.0, TEXTS_PER_LANGUAGE / n)))])
    chosen = labelled.where((million < share[F.col("lang")]) & F.col("text").isNotNull()).select("lang", "text")
    counts = chosen.mapInArrow(count_words, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).persist()
    totals = dict.fromkeys(texts, 1) | {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    words, word_scores = log_frequencies(counts, totals, WORDS_PER_LANGUAGE)
    grams = [f"transform(sequence(1, greatest(1, length(item) + 3 - {n})), i -> substring(concat('^', item, '$'), i, {n}))" for n in range(1, LONGEST_GRAM + 1)]
    spelled = counts.where(F.length("item") <= LONGEST_WORD).select("lang", "n", F.explode(F.expr(f"concat({', '.join(grams)})")).alias("item"))
    spelled = spelled.groupBy("lang", "item").agg(F.sum("n").alias("n")).persist()
    known, gram_scores = log_frequencies(spelled, totals, GRAMS_PER_LANGUAGE)
    spelled.unpersist()
    counts.unpersist()
    keys = np.array([gram_keys(code_points(gram), len(gram))[0] for gram in known], np.uint64)
    order = np.argsort(keys)
    return LanguageModel(list(texts), {word: i for i, word in enumerate(words)}, word_scores, keys[order], gram_scores[order])


def identify(spark: SparkSession, model: LanguageModel, text: str | Column = "text") -> Column:
    """Column of (lang, score) for a text column: ``und`` and 0 where the text is null or has no letter."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(b["text"]) for b in steps([pa.RecordBatch.from_arrays([texts], ["text"])])]
        return pa.concat_arrays(parts) if parts else pa.StructArray.from_arrays([pa.array([], pa.string()), pa.array([], pa.float64())], ["lang", "score"])

    return predict(text)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three folds of the labelled ones.

    Returns doc_id, held_out (the document is in the fold not learned from), lang_pred and score.
    """
    docs = load(spark, folder)
    model = fit(docs.where(fold("doc_id", 3) != 1))
    return docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), identify(spark, model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is clear; all columns stay.

    Goes: a text that is null or has no letter, and one whose best language has a probability below ``min_score``.
    """
    found = identify(docs.sparkSession, fit(docs))
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= min_score))
