"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns the documents it keeps; its result is written and
read back before the next one starts, so a lost executor costs at most one stage. The last stage returns the documents'
token pieces, with their ids and their places in training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from poolscope.llm import benchmarks, language, lines, packing, simhash
from poolscope.llm.text import load
from poolscope.session import release_shuffles, written


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear."""
    return language.keep_identified(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that many of them share."""
    return lines.keep_first_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    release_shuffles(spark)
    return benchmarks.keep_unleaked(docs, load(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces, with their ids and their places in sequences."""
    release_shuffles(spark)  # those of the stages before take as much disk as the token ids
    return packing.pack(docs, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identified),
    ("shared lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = load(spark, folder)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus-stage")
    return docs
