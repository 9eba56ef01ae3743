"""Pack tokenised documents into training sequences, similar documents side by side.

Each document's hashed token counts are projected to a few dimensions. The place
of that point along a Hilbert curve puts similar documents next to each other,
so a sort by it gives the order of packing. Sequences are cut from the tokens in
this order, across the ends of documents; only the very last one can be short.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.sorted_parts import running, sorted_parts
from txclock.llm.stored import stored
from txclock.llm.text import BROADCAST_ROWS, REMEMBERED_WORDS

DIMENSIONS, BITS, CELLS, SPREAD = 4, 15, 1 << 12, 6.0
UNEVEN_SPACE = re.compile(r" (?:\s|$)")
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONGEST_WORD = 5_000


class TokenIds:
    """Token ids of texts; remembers those of a bounded number of words.

    For byte-level BPE vocabularies, which start a new piece at each single
    space: a text's ids are those of its words, each with the space before it.
    tiktoken, which is much faster, encodes new words. The tokenizers library
    encodes what tiktoken cannot take: very long words, special tokens, and
    texts with other white space after a space.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # the vocabulary writes a byte as its own character if that is visible, or else as one from 256 on
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        letters = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(letters.__getitem__, token)): k for token, k in vocabulary.items() if token not in self.special}
        self.fast = tiktoken.Encoding("words", pat_str=WORD_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str, short: bool) -> bytes:
        ids = (self.fast.encode_ordinary(text) if short and len(text) <= LONGEST_WORD
               else self.tokenizer.encode(text, add_special_tokens=False).ids)
        return array(self.type.char, ids).tobytes()

    def of(self, texts: list[str]) -> list[bytes]:
        found = []
        for text in texts:
            if UNEVEN_SPACE.search(text) or any(s in text for s in self.special):
                found.append(self._ids(text, False))
                continue
            first, *words = text.split(" ")
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            for word in words:
                if word not in self.known:
                    self.known[word] = self._ids(" " + word, True)
            found.append(self._ids(first, True) + b"".join(map(self.known.__getitem__, words)))
        return found


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Each point's place along the Hilbert curve through a grid of 2^bits cells a side.

    `points` has one row of whole numbers per point; their number times `bits`
    must stay below 64. Neighbours along the curve are neighbours in the grid.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns and reflections of each quadrant
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flips = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def _curve_points(ids: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """Documents as grid points: hashed token counts, damped and scaled to length one, then projected."""
    flat = np.zeros((len(ids), DIMENSIONS))
    for k, own in enumerate(ids):
        counts = np.sqrt(np.bincount(own * np.int64(2654435761) >> 7 & CELLS - 1, minlength=CELLS))
        flat[k] = counts @ directions / max(np.sqrt(len(own)), 1)
    return np.clip((flat + SPREAD) / (2 * SPREAD) * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the tokens of all documents into sequences of `length` tokens.

    `docs` needs doc_id and text; other columns are ignored. A document's tokens
    are those of its text and `end_id`; a null or empty text has only the latter.
    Returns a row per piece, the part of a document that lies in one sequence:
    doc_id, start (the document's tokens before it), length, ids (binary,
    little-endian 32-bit), doc_tokens, sequence_id and offset. Pieces fill a
    sequence without gaps; all sequences but the last are full. Rows without a
    doc_id are left out; repeated rows are packed as documents of their own.

    `tokenizer_file` is a byte-level BPE vocabulary of the tokenizers library, by
    default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    directions = np.random.default_rng(1).standard_normal((CELLS, DIMENSIONS))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(vocabulary.value)
        end = np.array([end_id], tokens.type).tobytes()
        for batch in batches:
            held = [x + end for x in tokens.of([t or "" for t in batch.column("text").to_pylist()])]
            ids = [np.frombuffer(x, tokens.type).astype(np.int64) for x in held]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hilbert_keys(_curve_points(ids, directions), BITS)),
                 pa.array([len(x) for x in ids], pa.int64()), pa.array(held, pa.binary())],
                ["doc_id", "place", "doc_tokens", "ids"])

    tokenised = stored(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        tokenise, "doc_id long, place long, doc_tokens long, ids binary").withColumn("row", F.monotonically_increasing_id()))
    order = [F.col("place"), F.col("row")]
    places = running(sorted_parts(tokenised.select("place", "row", "doc_tokens"), *order), [], order, {"end": F.col("doc_tokens")})
    places = stored(places.select("row", (F.col("end") - F.col("doc_tokens")).alias("begin")))
    few = places.count() <= BROADCAST_ROWS  # 16 bytes a row

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, begin, size, held in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "begin", "doc_tokens", "ids")), strict=True):
                ids = np.frombuffer(held, np.dtype(f"<u{len(held) // size}")).astype("<u4")
                start = 0
                while start < size:
                    sequence, offset = divmod(begin + start, length)
                    taken = min(length - offset, size - start)
                    rows.append((doc, start, taken, ids[start:start + taken].tobytes(), size, sequence, offset))
                    start += taken
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.binary() if name == "ids" else pa.int64()) for name, column in
                                              zip(names, zip(*rows, strict=True) if rows else [[]] * 7, strict=True)], names)

    return tokenised.drop("place").join(F.broadcast(places) if few else places, "row").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
