"""Language-model scores from a log-frequency Bloom filter.

The filter holds n-gram counts as powers of two: an n-gram is stored once for each level up to log2 of its count. Asking
for one level after another until one is missing gives the count back, without storing the n-gram. Counts of pairs are
rounded up or down by chance, so that their sums stay right. Those of single words also have their next binary digits.
The filter grows with the corpus, so no worker holds it whole. Texts are scored in batches: each sends its distinct words and
pairs to the parts of the filter that they belong to, and gets their counts back in the same order.

After any word, the probabilities of all words add up to one: what the filter may report of pairs never seen is a known
share, and is taken off the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.text import fold, hashes, load, mix, steps, words
from poolscope.session import written

# The filter is an array of 64-bit words. What is stored sets up to four bits in each of so many words, and takes about as
# many bits of the filter as given; then about one in a hundred n-grams never stored is reported.
PROBES = 2
STORED_BITS = 12
MASKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(5).integers(0, 64, (1 << 12, 4), dtype=np.uint64), axis=1)

# Binary digits of a word's count after its first, and the level that stands for the first of them.
DIGITS = 7
DIGIT_LEVEL = 64

# Parts of the filter that a task holds together have about this size.
FILTER_BYTES = 4 << 20

# Documents whose n-grams are counted in one part of the filter.
DOCUMENTS_PER_PART = 4_000

# Text bytes counted or scored together, and what a text adds to them in any case.
COUNTED_BYTES = 12 << 20
ROW_BYTES = 64

# A word counts as if it had been followed this many times more, by words in proportion to their own frequency.
PRIOR = 8.0

# Stands at the end of each text, and before its first word.
END = np.uint64(0x5851F42D4C957F2D)


def tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash of the token, hash of the one before it) of every word and end in order."""
    rows, codes, found = words(texts)
    ends = np.searchsorted(rows, np.arange(len(texts)), side="right")
    here = np.insert(hashes(found)[codes] if len(codes) else np.zeros(0, np.uint64), ends, END)
    return np.insert(rows, ends, np.arange(len(texts))), here, np.concatenate([[END], here[:-1]]).astype(np.uint64)


def pack(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones, and so on. Most high bytes are 0, which Spark compresses when it sends them."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: Iterable[bytes], kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(size, len(x) // size).T).view(kind).ravel() for x in data]


def pack_keys(keys: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Sorted keys up to each of ``ends`` and after the last, as differences."""
    return [pack(np.diff(own, prepend=np.uint64(0))) for own in np.split(keys, ends)]


def unpack_keys(data: Iterable[bytes]) -> list[np.ndarray]:
    return [np.cumsum(own, dtype=np.uint64) for own in unpack(data, np.uint64)]


def counted(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of ``n`` of each."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the filter that a key belongs to; parts are ranges of keys."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def probes(keys: np.ndarray, level: np.ndarray | int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hash that chooses a word of the filter, bits in it) that stand for a level of each key, for one probe after the other."""
    state = mix(keys, np.asarray(level, np.uint64) + np.zeros(len(keys), np.uint64))
    for k in range(PROBES):
        yield state >> np.uint64(24 - 8 * k), MASKS[(state >> np.uint64(12 * k) & np.uint64(len(MASKS) - 1)).astype(np.int64)]
        state = state * np.uint64(0xD6E8FEB86659FD93)


def power(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The exponent of a power of two near ``n``: the lower or the higher one, by the key, such that ``n`` is the average."""
    low = np.floor(np.log2(n)).astype(np.int64)
    chance = (mix(keys, keys) >> np.uint64(11)).astype(np.float64) / 2.0**53
    return low + (chance < n / 2.0**low - 1)


def filter_part(words: np.ndarray, word_n: np.ndarray, pairs: np.ndarray, pair_n: np.ndarray) -> bytes:
    """The part of the filter for ``words`` and ``pairs`` seen so many times."""
    top = np.floor(np.log2(word_n)).astype(np.int64)
    digits = np.where(top > DIGITS, word_n >> np.maximum(top - DIGITS, 0), word_n << np.maximum(DIGITS - top, 0))
    keys, top = np.concatenate([words, pairs]), np.concatenate([top, power(pairs, pair_n)])
    stored = [(keys[top + 1 >= level], level) for level in range(1, int(top.max(initial=-1)) + 2)]
    stored += [(words[digits >> (DIGITS - 1 - k) & 1 == 1], DIGIT_LEVEL + k) for k in range(DIGITS)]
    bits = np.zeros(max(1, sum(len(own) for own, _ in stored) * STORED_BITS // 64), np.uint64)
    for own, level in stored:
        for word, mask in probes(own, level):
            np.bitwise_or.at(bits, (word % np.uint64(len(bits))).astype(np.int64), mask)
    return bits.tobytes()


def false_count(part: bytes) -> float:
    """The average count that a part of the filter reports for pairs never stored: each level holds with the same chance."""
    bits = np.frombuffer(part, np.uint64)[:4096]  # its words are filled by chance, so some tell of all
    share = float(np.mean([(bits & mask == mask).mean() for mask in MASKS[:512]])) ** PROBES
    return share / (1 - 2 * share)  # 1 at the first level, and with each further one twice as much


@dataclass
class CountFilter:
    """Parts of the filter, one after the other from the part ``first`` on; there are ``parts`` in all."""

    bits: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first: int
    parts: int

    @classmethod
    def of(cls, held: list[bytes], first: int = 0, parts: int | None = None) -> CountFilter:
        size = np.array([len(part) // 8 for part in held], np.int64)
        return cls(np.frombuffer(b"".join(held), np.uint64), np.cumsum(size) - size, size, first, parts or len(held))

    def holds(self, keys: np.ndarray, part: np.ndarray, level: np.ndarray | int) -> np.ndarray:
        """Whether the level of each key is stored in its part."""
        held, start, size = np.ones(len(keys), bool), self.start[part], self.size[part].astype(np.uint64)
        for word, mask in probes(keys, level):
            held &= self.bits[start + (word % size).astype(np.int64)] & mask == mask
        return held

    def levels(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest level stored of each key, probed one by one until one is missing, and the key's part; 0 for keys of other parts."""
        level, part = np.zeros(len(keys), np.uint16), part_of(keys, self.parts) - self.first
        open_ = np.flatnonzero((part >= 0) & (part < len(self.size)))
        while len(open_):
            open_ = open_[self.holds(keys[open_], part[open_], level[open_] + 1)]
            level[open_] += 1
            open_ = open_[level[open_] < DIGIT_LEVEL - 1]
        return level, part

    def codes(self, words: np.ndarray) -> np.ndarray:
        """The count of each word as level and digits, for :func:`counts`."""
        level, part = self.levels(words)
        digits = np.zeros(len(words), np.uint16)
        for k in range(DIGITS):
            open_ = np.flatnonzero(level > k + 1)
            digits[open_] |= self.holds(words[open_], part[open_], DIGIT_LEVEL + k).astype(np.uint16) << np.uint16(DIGITS - 1 - k)
        return level << np.uint16(DIGITS) | digits

    def token_codes(self, here: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Two rows: the count of each token, and that of its pair with the one before it."""
        distinct, place = np.unique(here, return_inverse=True)
        return np.stack([self.codes(distinct)[place], self.levels(mix(before, here))[0] << np.uint16(DIGITS)])


def counts(codes: np.ndarray) -> np.ndarray:
    """How often a word was seen: exact up to 255, then in the middle of the numbers with the same digits."""
    level, digits = (codes >> DIGITS).astype(np.float64), codes & (2**DIGITS - 1)
    return np.where(level > 0, 2.0 ** (level - 1) * (1 + (digits + 0.5 * (level > DIGITS + 1)) / 2**DIGITS), 0.0)


def joined(bits: dict[int, bytes], first: int, end: int, parts: int) -> CountFilter:
    """The parts from ``first`` to before ``end``; those without ``bits`` are empty."""
    return CountFilter.of([bits.get(k, bytes(8)) for k in range(first, end)], first, parts)


@dataclass
class LanguageModel:
    """``groups`` are the (first, end) of the parts of the filter that a task holds together; ``built`` has the parts.

    ``false_pairs`` is the sum of the counts that the filter reports after any word for those that never followed it.
    """

    built: DataFrame
    parts: int
    groups: list[tuple[int, int]]
    tokens: int
    distinct: int
    false_pairs: float

    @property
    def sizes(self) -> tuple[int, int, float]:
        return self.tokens, self.distinct, self.false_pairs

    def filter(self, first: int, end: int) -> CountFilter:
        rows = self.built.where(F.col("part").between(first, end - 1)).select("part", "bits").toLocalIterator()
        return joined({r["part"]: bytes(r["bits"]) for r in rows}, first, end, self.parts)


def log_probability(codes: np.ndarray, tokens: int, distinct: int, false_pairs: float) -> np.ndarray:
    """log10 of each token's probability after the one before it: how often it followed, smoothed by its own share.

    ``codes`` are those of whole texts. Each has the end token last, which also stands before its first word.
    """
    seen, pair = counts(codes[0]), np.floor(2.0 ** ((codes[1] >> DIGITS) - 1.0))
    own, first = (seen + 1) / (tokens + distinct + 1), np.roll(seen, 1)
    return np.log10(np.minimum(1.0, (pair + PRIOR * own) / (first + PRIOR + false_pairs)))


def fit(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """A model of the texts of ``docs``, and its parts (part, bits, keys, counts) with the exact counts of all their tokens."""
    parts = max(16, docs.count() // DOCUMENTS_PER_PART)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, max_bytes=COUNTED_BYTES):
            _, here, before = tokens(batch["text"])
            columns = [pa.array(np.arange(parts, dtype=np.int32))]
            for keys in (here, mix(before, here)):
                keys, n = np.unique(keys, return_counts=True)
                ends = np.searchsorted(part_of(keys, parts), np.arange(1, parts))
                columns += [pa.array(pack_keys(keys, ends), pa.binary()), pa.array([pack(own) for own in np.split(n, ends)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "word", "word_n", "pair", "pair_n"])

    def build(table: pa.Table) -> pa.Table:
        flat = lambda name, get, *kind: np.concatenate(get((x.as_py() for x in table[name]), *kind))
        word, pair = (counted(flat(kind, unpack_keys), flat(f"{kind}_n", unpack, np.int64)) for kind in ("word", "pair"))
        bits = filter_part(*word, *pair)
        columns = {"part": table["part"][:1].combine_chunks(), "bits": pa.array([bits], pa.binary()), "false_count": [false_count(bits)]}
        return pa.table(columns | {"tokens": [int(word[1].sum())], "words": [len(word[0])], "keys": [word[0].tobytes()], "counts": [pack(word[1])]})

    counts = docs.select("text").mapInArrow(count, "part int, word binary, word_n binary, pair binary, pair_n binary")
    schema = "part int, bits binary, false_count double, tokens long, words long, keys binary, counts binary"
    built = written(counts.groupBy("part").applyInArrow(build, schema), "ngram-filter")
    found = built.select("part", F.length("bits").alias("size"), "false_count", "tokens", "words").collect()
    size, false = {r["part"]: r["size"] for r in found}, sum(r["false_count"] for r in found) / parts
    groups, held = [(0, 0)], 0
    for part in range(parts):
        held += size.get(part, 1)
        if held > FILTER_BYTES and groups[-1][0] < part:
            groups, held = [*groups, (part, part)], size.get(part, 1)
        groups[-1] = (groups[-1][0], part + 1)
    distinct = sum(r["words"] for r in found)
    return LanguageModel(built, parts, groups, sum(r["tokens"] for r in found), distinct, false * distinct), built.select("part", "bits", "keys", "counts")


def scored(docs: DataFrame, model: LanguageModel, seen: DataFrame) -> DataFrame:
    """``docs`` (doc_id, held_out, text) as (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    ``score`` is the model's log10 probability of the text. ``base_score`` takes every token by itself, with exact
    counts of which each is raised by one. A null text counts as empty, and repeated rows are scored each.
    """
    sizes, parts, groups, total = model.sizes, model.parts, model.groups, model.tokens
    firsts = np.array([first for first, _ in groups[1:]], np.int64)
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES).cast("long"))).first()[0] or 0
    # Texts are dealt by what they hold, so that a batch is the same whenever it is read.
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // COUNTED_BYTES + 1)).alias("batch")
    docs = docs.select(batch, "doc_id", "held_out", "text")

    def ask(table: pa.Table) -> pa.Table:
        _, here, before = tokens(table["text"].combine_chunks())
        asked = [pack_keys(keys, np.searchsorted(part_of(keys, parts), firsts)) for keys in (np.unique(here), np.unique(mix(before, here)))]
        return pa.table({"batch": np.repeat(table["batch"][0].as_py(), len(groups)), "group": np.arange(len(groups)), "words": asked[0], "pairs": asked[1]})

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.table({"batch": [], "group": [], "codes": [], "counts": [], "levels": []}, pa.schema(answered))
        held = held.sort_by("part")
        filled = joined(dict(zip(held["part"].to_pylist(), held["bits"].to_pylist())), *groups[asked["group"][0].as_py()], parts)
        known = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_py(), np.uint64) for x in held["keys"])])
        known_n = np.concatenate([np.zeros(0, np.int64), *unpack((x.as_py() for x in held["counts"]), np.int64), [0]])
        columns = [asked["batch"], asked["group"]]
        for name in ("words", "pairs"):
            keys = unpack_keys(x.as_py() for x in asked[name])
            ends = np.cumsum([len(own) for own in keys])[:-1]
            keys, place = np.unique(np.concatenate(keys), return_inverse=True)
            if name == "words":
                at = np.searchsorted(known, keys)
                at[np.append(known, np.uint64(0))[at] != keys] = len(known)
                found = [filled.codes(keys), known_n[at]]
            else:
                found = [filled.levels(keys)[0].astype(np.uint8)]
            columns += [pa.array([pack(own) for own in np.split(values[place], ends)], pa.binary()) for values in found]
        return pa.table(columns, pa.schema(answered))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("group")
        codes, n, levels = (np.concatenate(unpack((x.as_py() for x in answers[name]), kind)) for name, kind in (("codes", np.uint16), ("counts", np.int64), ("levels", np.uint8)))
        rows, here, before = tokens(texts["text"].combine_chunks())
        _, word = np.unique(here, return_inverse=True)
        _, pair = np.unique(mix(before, here), return_inverse=True)
        chances = log_probability(np.stack([codes[word], levels[pair].astype(np.uint16) << np.uint16(DIGITS)]), *sizes)
        add_up = lambda values: np.bincount(rows, values, len(texts))
        base = np.log10((n + 1) / (sizes[0] + sizes[1] + 1))
        known = add_up(n[word] > 0).astype(np.int64)
        columns = [texts["doc_id"], texts["held_out"], np.bincount(rows, minlength=len(texts)), known, np.full(len(texts), total), add_up(base[word]), add_up(chances)]
        return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answered = [("batch", pa.int64()), ("group", pa.int64()), ("codes", pa.binary()), ("counts", pa.binary()), ("levels", pa.binary())]
    group_of = docs.sparkSession.createDataFrame([(part, k) for k, own in enumerate(groups) for part in range(*own)], "part int, group long")
    asked = docs.groupBy("batch").applyInArrow(ask, "batch long, group long, words binary, pairs binary")
    held = seen.join(F.broadcast(group_of), "part")
    answers = asked.groupBy("group").cogroup(held.groupBy("group")).applyInArrow(answer, "batch long, group long, codes binary, counts binary, levels binary")
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, schema)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of six of seven folds of the documents."""
    docs = load(spark, folder).select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "text")
    model, seen = fit(docs.where(~F.coalesce("held_out", F.lit(False))))
    return scored(docs, model, seen)
