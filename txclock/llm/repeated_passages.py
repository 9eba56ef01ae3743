"""Remove passages that repeat across documents, found through a count-min prefilter.

A window is a run of 50 words of one document. Grouping every window of a large
corpus would move many times its size, and nearly all windows occur once. So a
first pass counts in a sketch and a second one groups only what may repeat:

* Each window is represented by its anchor, the 25-word run in it with the
  smallest hash. Equal windows have equal anchors, and neighbouring windows
  mostly share theirs, so there are about 13 times fewer anchors than windows.
* Every task counts its anchors in a count-min sketch. The sketches merge by
  addition, and an estimate is never below the true count.
* The second pass emits windows whose anchor is estimated to occur more than
  once. Exact grouping by the window's hash then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored
from txclock.llm.text import WordHashes, as_long, column_bytes, scrambled, window_hashes

SLICES = 64


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:size], values[width - span:width - span + size])


def _windows_and_anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    part = (width + 1) // 2
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return window_hashes(hashes, width), _sliding_minimum(window_hashes(hashes, part), width - part + 1)


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's cell in each of the sketch's two rows."""
    shift = np.uint64(64 - bits)
    anchors = scrambled(anchors * np.uint64(0x9FB21C651E98DF25))
    return anchors >> shift, (1 << bits) + (scrambled(anchors) >> shift)


def repeated_cells(docs: DataFrame, width: int, sketch_bits: int) -> np.ndarray:
    """The merged sketch, kept as one bit per cell: whether its count is above one.

    It takes 2 * 2^sketch_bits bits whatever the corpus holds. A fuller sketch
    lets more single windows through to the exact grouping and loses none.
    """
    slice_cells = (2 << sketch_bits) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in column_bytes(batch, "text"):
                anchors = _windows_and_anchors(words.of(text.split()), width)[1]
                # a run of windows with one anchor is one occurrence of it
                found.append(anchors[np.concatenate([[True], anchors[1:] != anchors[:-1]])] if len(anchors) else anchors)
            for cells in _cells(np.concatenate(found), sketch_bits):
                cells, counts = np.unique(cells.astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict({"cell": cells, "n": np.minimum(counts, 2).astype(np.int8)})

    counted = docs.select("text").mapInArrow(count, "cell long, n byte").groupBy("cell").agg(F.sum("n").alias("n"))
    slices = counted.where("n > 1").groupBy((F.col("cell") / slice_cells).cast("int").alias("slice")).agg(
        F.collect_list((F.col("cell") % slice_cells).cast("int")).alias("cells"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, cells in zip(batch.column("slice").to_pylist(), batch.column("cells"), strict=True):
                bits = np.zeros(slice_cells, bool)
                bits[cells.values.to_numpy()] = True
                yield pa.RecordBatch.from_pydict({"slice": [k], "bits": [np.packbits(bits).tobytes()]})

    sketch = np.zeros((SLICES, slice_cells // 8), np.uint8)
    for row in slices.mapInArrow(pack, "slice long, bits binary").toLocalIterator():
        sketch[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return sketch.reshape(-1)


def repeated_windows(docs: DataFrame, width: int, sketch_bits: int) -> DataFrame:
    """Windows (doc_id, pos) whose words also stand in a document with a smaller doc_id."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, width, sketch_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, often = WordHashes(), sketch.value
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), column_bytes(batch, "text"), strict=True):
                windows, anchors = _windows_and_anchors(words.of(text.split()), width)
                keep = np.ones(len(anchors), bool)
                for cells in _cells(anchors, sketch_bits):
                    keep &= (often[(cells >> np.uint64(3)).astype(np.int64)] >> (~cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at = np.flatnonzero(keep)
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(as_long(windows[at])), pa.repeat(pa.scalar(doc_id, pa.int64()), len(at)),
                         pa.array(at.astype(np.int32))], ["hash", "doc_id", "pos"])

    found = docs.mapInArrow(candidates, "hash long, doc_id long, pos int")
    firsts = found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return found.join(firsts.where("first < last").select("hash", "first"), "hash").where("doc_id > first").select(
        "doc_id", "pos")


def without_repeated_passages(docs: DataFrame, width: int = 50, sketch_bits: int = 26) -> DataFrame:
    """Texts without the words that an earlier document already has in a passage.

    `docs` needs doc_id and text; other columns are ignored. Each word covered
    by a window of `width` words that also starts in a document with a smaller
    doc_id goes; windows are judged on the input. Returns (doc_id, n_words,
    n_removed, kept): the kept words joined by one space. A null text has no
    words, a text shorter than a window stays whole. Rows without a doc_id are
    left out; a repeated row gives a repeated result.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    starts = repeated_windows(docs, width, sketch_bits).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("pos")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, at in zip(column_bytes(batch, "text"), batch.column("starts"), strict=True):
                words = text.split()
                n_words.append(len(words))
                if at.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = at.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + width, -1)
                    words = [w for w, covered in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not covered]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(stored(starts), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
