"""Look up corpus-wide values for the terms of documents, without a row per occurrence.

A block holds the documents of one batch: its distinct terms once, and for each
document which of them it has and how often. Only the distinct terms travel to
the table of values and back, so a frequent term costs one row per block and
not one per occurrence, and no term's rows meet in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored
from txclock.llm.text import column_bytes, row_groups


def term_blocks(docs: DataFrame, terms_of: Callable, term_type: str) -> DataFrame:
    """Blocks of the documents (doc_id, text, learn).

    `terms_of(text)` gives a text's terms and either their counts or None for
    one each. `learned` sums a term's counts over the block's documents whose
    `learn` is true. The result is stored, as several steps read it. Terms are
    Python objects for a few texts at a time; a block's terms are held by Arrow.
    """
    arrow_type, held_type = {"string": (pa.string(), pa.binary()), "long": (pa.int64(), pa.int64())}[term_type]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, held_counts, sizes = [pa.DictionaryArray.from_arrays(pa.array([], pa.int32()), pa.array([], held_type))], [np.empty(0, np.int32)], []
            for part in row_groups(batch):
                found = [terms_of(text) for text in column_bytes(part, "text")]
                numbered = pa.array(chain.from_iterable(terms for terms, _ in found), held_type).dictionary_encode()
                texts = np.split(numbered.indices.to_numpy(), np.cumsum([len(terms) for terms, _ in found])[:-1])
                distinct = [np.unique(own, return_counts=True) if n is None else (own, n) for own, (_, n) in zip(texts, found, strict=True)]
                held.append(pa.DictionaryArray.from_arrays(np.concatenate([own for own, _ in distinct]), numbered.dictionary))
                held_counts.append(np.concatenate([n for _, n in distinct]).astype(np.int32))
                sizes += [len(own) for own, _ in distinct]
            numbered = pa.chunked_array(held).unify_dictionaries()
            own, counts, terms = np.concatenate([x.indices.to_numpy() for x in numbered.chunks]), np.concatenate(held_counts), numbered.chunk(0).dictionary
            taken = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False).astype(bool), sizes)
            learned = np.bincount(own[taken], weights=counts[taken], minlength=len(terms)).astype(np.int64)
            whole = [0, len(terms)]
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), "learn": [batch.column("learn").to_pylist()],
                "sizes": [sizes], "own": [zlib.compress(own, 1)], "counts": [zlib.compress(counts, 1)],
                "terms": pa.ListArray.from_arrays(whole, terms.cast(arrow_type)), "learned": pa.ListArray.from_arrays(whole, learned)})

    blocks = docs.select("doc_id", "text", "learn").mapInArrow(
        encode, "doc_ids array<long>, learn array<boolean>, sizes array<long>, own binary, counts binary, "
                f"terms array<{term_type}>, learned array<long>")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()))


def block_terms(blocks: DataFrame) -> DataFrame:
    """One row (block, pos, term, learned) for each distinct term of a block."""
    return blocks.select("block", F.posexplode(F.arrays_zip("terms", "learned")).alias("pos", "t")).select(
        "block", "pos", F.col("t.terms").alias("term"), F.col("t.learned").alias("learned"))


def document_sums(blocks: DataFrame, values: DataFrame) -> DataFrame:
    """Per document (doc_id, learn, n_terms) and the sum of each value over its terms.

    `values` has a row for every term of the blocks: `term` and double columns.
    """
    names = [c for c in values.columns if c != "term"]
    found = block_terms(blocks).select("block", "pos", "term").join(values, "term").groupBy("block").agg(
        F.collect_list(F.struct("pos", *names)).alias("found"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                own, counts = (np.frombuffer(zlib.decompress(batch.column(c)[k].as_py()), np.int32) for c in ("own", "counts"))
                sizes, rows = batch.column("sizes")[k].values.to_numpy(), batch.column("found")[k].values
                tables = [np.zeros(int(own.max(initial=-1)) + 1) for _ in names]
                if rows is not None:
                    for table, name in zip(tables, names, strict=True):
                        table[rows.field("pos").to_numpy()] = rows.field(name).to_numpy()
                # few documents at a time, as there is a number for each of their terms
                sums, bounds = np.zeros((1 + len(names), len(sizes))), np.append(0, np.cumsum(sizes))
                for start in range(0, len(sizes), 256):
                    some = sizes[start:start + 256]
                    part, of = slice(bounds[start], bounds[start + len(some)]), np.repeat(np.arange(len(some)), some)
                    for total, weights in zip(sums, chain([counts[part]], (table[own[part]] * counts[part] for table in tables)), strict=True):
                        total[start:start + len(some)] = np.bincount(of, weights=weights, minlength=len(some))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[k].values, batch.column("learn")[k].values, pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                    ["doc_id", "learn", "n_terms", *names])

    return (blocks.select("block", "doc_ids", "learn", "sizes", "own", "counts").join(found, "block", "left")
            .mapInArrow(add, "doc_id long, learn boolean, n_terms long, " + ", ".join(f"{c} double" for c in names)))
