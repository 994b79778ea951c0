"""Text steps shared by the corpus operators: loading, splitting, hashing, hold-out folds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text bytes that one vectorised step works on; a longer text is a step of its own.
STEP_BYTES = 4 << 20

# The white space that separates words, as a character class for regular expressions.
BLANKS = r"\x20\x09-\x0D"

# What may stand around a word without being part of it.
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…–—¿¡"


def load(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(doc_id: str | Column, folds: int) -> Column:
    """The hold-out fold of a row: crc32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def steps(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow ``batches`` in slices of at most ``max_bytes`` of text, so memory doesn't follow the batch size."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Non-empty strings of string lists as (row of each, code of each, distinct strings the codes index)."""
    rows = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(full).dictionary_encode()
    return rows[full.to_numpy(zero_copy_only=False)], coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Words between white space with A-Z in lower case, as :func:`flatten` gives them."""
    return flatten(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hashes(strings: pa.StringArray) -> np.ndarray:
    """Unsigned 64-bit hash of each string."""
    return np.fromiter((xxhash.xxh64_intdigest(s) for s in strings.to_pylist()), np.uint64, len(strings))


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word in order, without case and outer punctuation."""
    rows, codes, found = words(texts)
    bare = pc.utf8_trim(pc.utf8_lower(found), PUNCTUATION)
    full = pc.greater(pc.binary_length(bare), 0).to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    return rows[full], hashes(bare)[codes[full]]


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs of 64-bit hashes; the order within a pair counts."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0xC2B2AE3D27D4EB4F) + (a >> np.uint64(29)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
