"""Packing of tokenised documents into sequences of fixed length, with as few sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, and it has at most one row per length
however many documents there are. A linear program over fillings (configurations) is solved on it by
multiplicative weights: each length has a price that falls where it gets covered too early, and a knapsack finds the
fillings of largest price. The solution is rounded, and what is left is filled best-fit. Each piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from poolscope.llm.text import flatten, load, steps
from poolscope.session import written

SEQUENCE = 1024
END_OF_TEXT = 2

# The tokenizer's ranks, its rule for splitting text, and its one special token.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

# A space that follows white space and isn't followed by a letter or sign belongs to a longer run, which is one token.
SPACE_RUN = r"[\t-\r\x1c-\x1f\x85\pZ] (?:[\t-\r\x1c-\x1f\x85\pZ]|$)"

# Text bytes tokenised together; the more, the fewer words are encoded again.
TOKENISED_BYTES = 12 << 20

# Rounds of the linear program, and how far one may move a length's price for each share of it covered too early.
ROUNDS = 50
PRICE_STEP = 0.05

# Tasks whose pieces are packed together; their counts by length are broadcast.
TASKS_TOGETHER = 1024

# Pieces in a sequence: (length, number) by falling length. A plan says how often to use which filling.
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[int, Filling]]


@cache
def tokenizer(folder: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and the number of bytes of each of its ids."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    size = np.zeros(max(*ranks.values(), *SPECIAL.values()) + 1, np.int64)
    for token, rank in [*ranks.items(), *SPECIAL.items()]:
        size[rank] = len(token)
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL), size


def encode_chunks(chunks: pa.StringArray, folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids of all chunks, where those of each begin, their number). No token crosses into a word with a space before it, so such words are encoded as one text."""
    encoding, id_bytes = tokenizer(folder)
    plain = pc.match_substring_regex(chunks, r"^ [^\t-\r\x1c-\x1f\x85\pZ]+$").to_numpy(zero_copy_only=False)
    order, n = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]), int(plain.sum())
    words = chunks.take(pa.array(order[:n]))
    joined = encoding.encode_to_numpy("".join(words.to_pylist()), allowed_special="all")
    ends = np.searchsorted(np.cumsum(id_bytes[joined]), np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64))) + 1
    others = [encoding.encode(chunk, allowed_special="all") for chunk in chunks.take(pa.array(order[n:])).to_pylist()]
    sizes = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, others), np.int64, len(others))]).astype(np.int64)
    ids = np.concatenate([joined, np.fromiter(chain.from_iterable(others), np.uint32)])
    begin, size = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    begin[order], size[order] = np.cumsum(sizes) - sizes, sizes
    return ids, begin, size


def token_ids(texts: pa.StringArray, folder: str) -> Iterator[np.ndarray]:
    """The ids of each text, then the end-of-text id.

    No token crosses a single space, so the words between spaces are encoded once each and put together again.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, SPACE_RUN)
    split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    first = np.zeros(pc.sum(pc.list_value_length(split)).as_py() or 0, bool)
    first[split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()] = True
    spaced = pc.binary_join_element_wise(pa.array(np.where(first, "", " "), pa.string()), split.flatten(), "")
    rows, codes, chunks = flatten(pa.ListArray.from_arrays(pc.subtract(split.offsets, split.offsets[0]), spaced))
    ids, begin, size = encode_chunks(chunks, folder)
    take = size[codes]
    joined = ids[np.repeat(begin[codes] - np.cumsum(take) + take, take) + np.arange(take.sum())]
    ends = np.cumsum(np.bincount(rows, take, len(texts))).astype(np.int64)
    for row, (start, end) in enumerate(zip(np.concatenate([[0], ends]), ends)):
        own = tokenizer(folder)[0].encode_to_numpy(texts[row].as_py(), allowed_special="all") if whole[row].as_py() else joined[start:end]
        yield np.append(own, END_OF_TEXT).astype("<u4")


def cut(length: int, size: int = SEQUENCE) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole sequences, before them what is left over."""
    first = (length - 1) % size + 1
    return [(0, first), *((start, size) for start in range(first, length, size))]


def knapsack(prices: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(largest total price of pieces that fit into each room, the length of one of them or 0 if a smaller room is as good).

    ``prices`` are those of one piece of each of the ``lengths``, which rise. Rooms go up to the size of a sequence.
    """
    best, last = np.zeros(SEQUENCE + 1), np.zeros(SEQUENCE + 1, np.int64)
    for room in range(int(lengths[0]), SEQUENCE + 1):
        fit = np.searchsorted(lengths, room, side="right")
        values = best[room - lengths[:fit]] + prices[:fit]
        k = int(values.argmax())
        best[room], last[room] = (values[k], lengths[k]) if values[k] > best[room - 1] else (best[room - 1], 0)
    return best, last


def filling_with(length: int, last: np.ndarray) -> Filling:
    """The filling of largest price among those that hold a piece of ``length``."""
    held, room = [length], SEQUENCE - length
    while room:
        held += [int(last[room])] * bool(last[room])
        room -= max(1, int(last[room]))
    return tuple(sorted(Counter(held).items(), reverse=True))


def program(pieces: np.ndarray) -> tuple[dict[Filling, float], float]:
    """(how often to use each filling so that all pieces are covered, a lower bound of the number of sequences).

    Each round prices the lengths and covers a further share of each by the best filling that holds it. Prices start at
    the lengths themselves. They fall where other lengths' fillings have covered more than the round's share.
    """
    lengths = np.flatnonzero(pieces) + 1
    wanted, prices, covered = pieces[lengths - 1].astype(float), lengths.astype(float), np.zeros(len(lengths))
    place, times, bound = {int(k): i for i, k in enumerate(lengths)}, defaultdict(float), 0.0
    for turn in range(1, ROUNDS + 1 if len(lengths) else 1):
        best, last = knapsack(prices, lengths)
        bound = max(bound, float(wanted @ prices) / best[-1])  # prices under which no filling costs more than one
        for i in np.argsort(covered, kind="stable"):
            if (share := turn / ROUNDS - covered[i]) > 0:
                filling = filling_with(int(lengths[i]), last)
                more = share * wanted[i] / dict(filling)[int(lengths[i])]
                times[filling] += more
                for length, each in filling:
                    covered[place[length]] += more * each / wanted[place[length]]
        prices *= np.exp(-PRICE_STEP * (covered - turn / ROUNDS))
    return times, bound


def take(left: np.ndarray, filling: Filling, most: int) -> int:
    """Use ``filling`` up to ``most`` times, as far as there are pieces ``left``; returns how often."""
    n = min(most, *(int(left[length - 1]) // each for length, each in filling))
    for length, each in filling:
        left[length - 1] -= n * each
    return n


def best_fit(left: np.ndarray) -> Plan:
    """Fill each sequence with the longest piece left that fits, as often as there are pieces for the same filling."""
    plan, left = [], left.copy()
    while left.any():
        filling, room, longest = [], SEQUENCE, SEQUENCE + 1
        while (fits := np.flatnonzero(left[: min(room, longest - 1)])).size:
            longest = int(fits[-1]) + 1
            each = min(room // longest, int(left[longest - 1]))
            filling.append((longest, each))
            room -= each * longest
        plan.append((take(left, tuple(filling), int(left.sum())), tuple(filling)))
    return plan


def fillings(pieces: np.ndarray) -> Plan:
    """How often to use which filling for ``pieces[k]`` pieces of length k + 1.

    The program's numbers are rounded so that their sum stays, full fillings first. Best-fit takes what is left, or all
    pieces if that needs fewer sequences.
    """
    left, plan, owed = pieces.copy(), [], 0.0
    for filling, times in sorted(program(pieces)[0].items(), key=lambda x: (-sum(length * each for length, each in x[0]), -x[1], x[0])):
        owed += times
        if n := take(left, filling, int(owed)):
            plan.append((n, filling))
        owed -= int(owed)
    plan += best_fit(left)
    return min(plan, best_fit(pieces), key=lambda plan: sum(n for n, _ in plan))


class Places:
    """Where the piece of each rank among those of its length goes, from a list of fillings."""

    def __init__(self, plan: Plan, first_sequence: int = 0) -> None:
        ranks, sequence, rows = defaultdict(int), first_sequence, []
        for n, filling in plan:
            offset = 0
            for length, each in filling:
                rows.append((length, ranks[length], sequence, each, offset))
                ranks[length] += n * each
                offset += each * length
            sequence += n
        self.length, self.rank, self.sequence, self.each, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        self.end = sequence

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of pieces given by length and rank."""
        key = self.length.astype(np.float64) * 2.0**43 + self.rank
        at = np.searchsorted(key, length.astype(np.float64) * 2.0**43 + rank, side="right") - 1
        nth = rank - self.rank[at]
        return self.sequence[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * length


def tokenised(docs: DataFrame, folder: str, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, crc32 of the ids, and the ids themselves if wanted.

    ``task`` and ``nth`` number the pieces of each length within the task that made them.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = [0] * (SEQUENCE + 1)
        for batch in steps(batches, max_bytes=TOKENISED_BYTES):
            out = []
            for row, ids in enumerate(token_ids(batch["text"], folder)):
                for k, (start, length) in enumerate(cut(len(ids))):
                    own = ids[start : start + length]
                    out.append((row, k, start, length, zlib.crc32(own.tobytes()), before[length], own if with_ids else None))
                    before[length] += 1
            row, k, start, length, crc, nth, ids = zip(*out, strict=True)
            columns = [batch["doc_id"].take(pa.array(row)), pa.array(k, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc, nth))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth"]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])], [*names, *(["ids"] if with_ids else [])])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long, nth long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema).withColumn("task", F.spark_partition_id())


def finder(shared: Broadcast, first: int) -> Callable[..., Column]:
    """A function of the columns task, length and nth that gives a piece's place; ``first`` is the group's first task."""

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def place(task: pa.Array, length: pa.Array, nth: pa.Array) -> pa.Array:
        places, before = shared.value
        length = length.to_numpy()
        found = places.of(length, before[task.to_numpy() - first, length - 1] + nth.to_numpy())
        return pa.StructArray.from_arrays([*map(pa.array, found)], ["sequence_id", "offset"])

    return place


def pack(docs: DataFrame, tokenizer_folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """The pieces of every document with their place: sequence_id and offset, each sequence gapless from 0.

    A null text counts as empty and is the end-of-text id alone. Documents of up to ``SEQUENCE`` tokens stay whole.
    Rows that repeat an id are packed each. The tokenizer's folder defaults to the variable TOKENIZER_DIR.

    A piece's rank among those of its length is its number within its task plus the pieces of the tasks before, so
    pieces get their places while they are read, and token ids are never shuffled. Very many tasks are packed in groups.
    """
    pieces = written(tokenised(docs, tokenizer_folder or os.environ["TOKENIZER_DIR"], with_ids), "pieces")
    tasks = (pieces.agg(F.max("task")).first()[0] or 0) + 1
    placed, sequences = None, 0
    for first in range(0, tasks, TASKS_TOGETHER):
        group = pieces.where(F.col("task").between(first, first + TASKS_TOGETHER - 1))
        sizes = np.zeros((min(TASKS_TOGETHER, tasks - first), SEQUENCE), np.int64)
        counts = group.groupBy("task", "length").count().toArrow()
        sizes[counts["task"].to_numpy() - first, counts["length"].to_numpy() - 1] = counts["count"].to_numpy()
        places = Places(fillings(sizes.sum(axis=0)), sequences)
        shared, sequences = docs.sparkSession.sparkContext.broadcast((places, np.cumsum(sizes, axis=0) - sizes)), places.end
        place = finder(shared, first)
        more = group.withColumn("place", place("task", "length", "nth")).select(*(c for c in pieces.columns if c not in ("task", "nth")), "place.*")
        placed = more if placed is None else placed.union(more)
    return placed


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of ``SEQUENCE`` tokens."""
    return pack(load(spark, folder))
