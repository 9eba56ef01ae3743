"""Words, hashes and sliding windows of texts, for code that runs inside tasks.

Words are maximal runs of characters other than the six ASCII white-space
characters. Texts are handled as UTF-8 bytes, so `bytes.lower` folds A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MULTIPLIER = 0x9E3779B97F4A7C13
REMEMBERED_WORDS = 200_000
BROADCAST_ROWS = 2_000_000


class WordHashes(dict):
    """64-bit hashes of words; remembers a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` consecutive word hashes.

    A polynomial over the hashes, built by doubling: a window is two halves,
    the second one shifted. Fewer words than `width` give no window.
    """
    size = len(hashes) - width + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total, taken, power, run, factor = np.zeros(size, np.uint64), 0, 1, hashes, MULTIPLIER
    shift = 1
    while taken < width:
        if width & power:
            total = total + np.uint64(shift) * run[taken:taken + size]
            taken += power
            shift = shift * factor % 2**64
        if taken < width:
            run = run[:-power] + np.uint64(factor) * run[power:]
            power, factor = 2 * power, factor * factor % 2**64
    return scrambled(total)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one none."""
    if 0 < len(hashes) < width:
        return window_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(window_hashes(hashes, width))


def row_groups(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of a few rows, so that Python objects exist for one piece at a time."""
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in batch.column(name).cast(pa.binary()).to_pylist()]


def as_long(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)


def join_small(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join texts by doc_id with a table that has a row for some of them.

    Up to two million values go to every executor, so that texts stay where
    they are; beyond that, both sides meet in a shuffle. A row counts as one
    value, and so does each element of its lists.
    """
    lists = (F.greatest(F.size(f.name), F.lit(0)) for f in found.schema if isinstance(f.dataType, ArrayType))
    few = (found.agg(F.sum(sum(lists, F.lit(1)))).first()[0] or 0) <= BROADCAST_ROWS
    return docs.join(F.broadcast(found) if few else found, "doc_id", how)
