"""Quality rules as a ledger of bits: measure each document once, then judge it by any policy.

Every rule is evaluated once and sets its bit in ``failures`` where the text fails it; the measurements stand beside
it. A policy is a version of a mask of rules, so a new policy, or a policy without one of its rules, is decided by
bit operations on the ledger, without reading a text again. Spark's own functions do all of the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.text import BLANKS, load

# Rules by bit: name, and the condition on the measurements under which a text fails. New rules go at the end.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_word_runs", "100 * n_repeat_words > 50 * n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 30 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
]

# The rules that a document must pass, by version of the policy.
POLICIES = {"base": ["few_words", "repeated_word_runs"], "full": [name for name, _ in RULES]}

# Up to so many different repeated runs are looked up in a list; more are found by sorting all runs of the text.
LISTED_RUNS = 100


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << k for k, (name, _) in enumerate(RULES) if name in rules)


def once(name: str, value: str, result: str) -> str:
    """SQL for ``result``, in which ``name`` stands for ``value``, computed once however often it is used."""
    return f"transform(array({value}), {name} -> {result})[0]"


def repeated_words() -> str:
    """SQL for how many of the words ``w`` stand in a run of three words that the text holds at least twice."""
    runs = "transform(sequence(0, greatest(size(w) - 3, 0)), i -> xxhash64(get(w, i), get(w, i + 1), get(w, i + 2)))"
    twice = once("s", "sort_array(h)", "array_distinct(filter(transform(s, (x, k) -> if(x = get(s, k + 1), x, null)), x -> x is not null))")
    listed = "filter(transform(h, (x, k) -> if(array_contains(d, x), k, null)), k -> k is not null)"
    side_by_side = "filter(transform(r, (x, k) -> if(x.h = get(r, k - 1).h or x.h = get(r, k + 1).h, x.k, null)), k -> k is not null)"
    sorted_runs = once("r", "sort_array(transform(h, (x, k) -> struct(x as h, k as k)))", side_by_side)
    places = f"if(size(d) <= {LISTED_RUNS}, {listed}, {sorted_runs})"
    covered = once("p", places, "size(array_distinct(flatten(transform(p, k -> array(k, k + 1, k + 2)))))")
    return once("h", runs, once("d", twice, f"if(size(d) = 0, 0, {covered})"))


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, failures, measurements) for each row of ``docs``; a null text counts as one without words."""
    long = lambda sql: f"cast({sql} as bigint)"
    of_words = once("w", f"filter(split(text, '[{BLANKS}]+'), x -> x <> '')", f"struct({long('size(w)')} as n_words, {long(repeated_words())} as n_repeat_words)")
    of_lines = once("l", f"filter(split(text, '\\n'), x -> x rlike '[^{BLANKS}]')", f"struct({long('size(l)')} as n_lines, {long('size(l) - size(array_distinct(l))')} as n_dup_lines)")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    measured = texts.select(
        "doc_id",
        F.expr(of_words.replace("\\", "\\\\")).alias("w"),
        F.expr(of_lines.replace("\\", "\\\\")).alias("l"),
        F.length(F.regexp_replace("text", f"[{BLANKS}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols")
    bits = reduce(Column.bitwiseOR, [F.when(F.expr(fails), 1 << k).otherwise(0).cast("long") for k, (_, fails) in enumerate(RULES)])
    return measured.withColumn("failures", bits)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy how many rows of the ledger fail it, and how many only it keeps out."""
    failed = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    patterns = rows.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))  # at most one row for each set of rules
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).cast("long").alias("bit")) for name in POLICIES[policy]])).alias("r")
    hit = F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)
    alone = F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)
    return patterns.select("failed", "n", rules).groupBy("r.rule").agg(F.sum(hit).alias("failing"), F.sum(alone).alias("failing_only_this"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, whether it fails the base policy, and whether the full policy keeps it."""
    rows = ledger(load(spark, folder))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("full").alias("kept"), "failures",
    )
