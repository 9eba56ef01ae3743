"""Tell well-formed, harmless text from the rest by its perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of characters, of order
five. Its counts are tables spread over the cluster, and every probability comes
from joins on n-grams. Documents get a copy of the model if its size allows, or
else look their n-grams up block by block. Trusted
texts that the model does not learn from show which perplexities are usual.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored
from txclock.llm.term_blocks import block_terms, document_sums, term_blocks
from txclock.llm.text import as_long, column_bytes, join_small, row_groups, scrambled, window_hashes

CHARACTERS = 0x110000
STEADY_CHARACTERS = 200
HELD_OUT = 3
CARRIED_NGRAMS = 5_000_000  # 16 bytes each, and as much again at most for contexts
COUNTED_NGRAMS = 50_000


def character_ngrams(text: bytes, order: int) -> tuple[list[bytes], np.ndarray]:
    """Distinct runs of `order` characters and their counts; line breaks pad the start."""
    padded = b"\n" * (order - 1) + text
    codes = np.frombuffer(padded.decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.append(np.flatnonzero(np.frombuffer(padded, np.uint8) & 0xC0 != 0x80), len(padded))
    _, first, counts = np.unique(window_hashes(scrambled(codes + np.uint64(1)), order), return_index=True, return_counts=True)
    return [padded[a:b] for a, b in zip(starts[first].tolist(), starts[first + order].tolist(), strict=True)], counts


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """The three discounts of an order, from how many n-grams occur one to four times."""
    n1, n2, n3, n4 = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in (
        (1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))


def _order(counts: DataFrame, shorter: DataFrame | None, small: bool) -> tuple[DataFrame, DataFrame]:
    """Probabilities of n-grams (gram, p), and per context (context, left) the mass left for shorter ones.

    `shorter` has the probabilities of the n-grams without their first
    character, which all occur there. Below them, all characters are alike.
    """
    d1, d2, d3 = _discounts(counts)
    discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
    counts = counts.withColumn("d", F.least(discount, "n"))
    totals = stored(counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("left")))
    counts = counts.join(F.broadcast(totals) if small else totals, "context")
    below = F.lit(1 / CHARACTERS)
    if shorter is not None:
        counts, below = counts.join(shorter.toDF("suffix", "below"), "suffix"), F.col("below")
    return (stored(counts.select("gram", ((F.col("n") - F.col("d")) / F.col("total") + F.col("left") * below).alias("p"))),
            totals.select("context", "left"))


def train(trained: DataFrame, order: int) -> dict[int, tuple[DataFrame, DataFrame]]:
    """The two tables of each order, from counts (term, n) of the longest n-grams.

    These use plain counts; shorter ones count the different characters before
    them. What is left at the end is shared by all characters alike.
    """
    counts = {order: trained.select(F.col("term").alias("gram"), "n")}
    for k in range(order, 0, -1):
        counts[k] = stored(counts[k].select("gram", "n", F.substring("gram", 1, k - 1).alias("context"), F.substring("gram", 2, k - 1).alias("suffix")))
        counts[k - 1] = counts[k].groupBy(F.col("suffix").alias("gram")).agg(F.count("*").alias("n"))
    tables = {0: (None, None)}
    for k in range(1, order + 1):
        tables[k] = _order(counts[k], tables[k - 1][0], k <= 2)
    return tables


def log_probabilities(tables: dict[int, tuple[DataFrame, DataFrame]], asked: DataFrame, order: int) -> DataFrame:
    """(term, log_p) for each n-gram in `asked` (term).

    One that never occurred goes on to the next shorter order, so few rows get
    that far. Tables by single characters are small and go to every executor.
    """
    found, rest = [], asked.select("term", F.col("term").alias("gram"), F.lit(1.0).alias("scale"))
    for k in range(order, 0, -1):
        p, left = (F.broadcast(t) if few else t for t, few in zip(tables[k], (k == 1, k <= 2), strict=True))
        looked = stored(rest.join(p, "gram", "left"))
        found.append(looked.where("p is not null").select("term", F.log(F.col("scale") * F.col("p")).alias("log_p")))
        rest = looked.where("p is null").withColumn("context", F.substring("gram", 1, k - 1)).join(left, "context", "left").select(
            "term", F.substring("gram", 2, k - 1).alias("gram"), (F.col("scale") * F.coalesce("left", F.lit(1.0))).alias("scale"))
    found.append(rest.select("term", F.log(F.col("scale") / CHARACTERS).alias("log_p")))
    return stored(reduce(DataFrame.unionByName, found))


def ngram_counts(batch: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    """(term, n) of a batch of texts; a task holds few texts and little more than 50,000 n-grams as Python objects."""
    total: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([t.decode() for t in total], pa.string()), pa.array(map(int, total.values()), pa.int64())], ["term", "n"])

    for text in chain.from_iterable(column_bytes(part, "text") for part in row_groups(batch)):
        total.update(dict(zip(*(list(x) for x in character_ngrams(text, order)), strict=True)))
        if len(total) >= COUNTED_NGRAMS:
            yield counted()
            total.clear()
    yield counted()


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """(term, n): how often runs of `order` characters occur in the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(ngram_counts(batch, order) for batch in batches)

    return stored(docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")))


def _hashed(table: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A table of n-grams of one length, as sorted hashes and their values."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer("".join(batch.column(0).to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
            hashes = window_hashes(scrambled(codes + np.uint64(1)), length)[::length] if length else np.zeros(batch.num_rows, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(as_long(hashes)), batch.column(1)], ["hash", "value"])

    found = table.mapInArrow(encode, "hash long, value double").toArrow()
    hashes, values = (found.column(c).to_numpy() for c in ("hash", "value"))
    hashes = hashes.view(np.uint64)
    return np.sort(hashes), values[np.argsort(hashes)]


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, missing: float) -> np.ndarray:
    known, values = table
    if not len(known):
        return np.full(len(hashes), missing)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, values[at], missing)


def _log_p(text: bytes, model: list, order: int) -> tuple[int, float]:
    """A text's characters and log-probability; each of its n-grams is looked up once."""
    codes = np.frombuffer((b"\n" * (order - 1) + text).decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes = scrambled(codes + np.uint64(1))
    hashes = [np.zeros(len(codes) + 1, np.uint64), *(window_hashes(codes, k) for k in range(1, order + 1))]
    _, at, counts = np.unique(hashes[order], return_index=True, return_counts=True)
    p, scale, open_ = np.zeros(len(at)), np.ones(len(at)), np.arange(len(at))
    for k in range(order, 0, -1):
        grams, contexts = model[k - 1]
        start = at[open_] + order - k
        found = _look_up(grams, hashes[k][start], 0.0)
        p[open_] = scale[open_] * found
        open_, start = open_[found == 0], start[found == 0]
        scale[open_] *= _look_up(contexts, hashes[k - 1][start], 1.0)
    p[open_] = scale[open_] / CHARACTERS
    return int(counts.sum()), float(counts @ np.log(p))


def text_perplexity(docs: DataFrame, order: int, carried_ngrams: int = CARRIED_NGRAMS) -> DataFrame:
    """Per document (doc_id, n_chars, log_p): log-probability under the documents whose `learn` is true.

    A model of up to `carried_ngrams` n-grams goes to every task, so that texts
    stay where they are. A larger one stays in tables, which the distinct
    n-grams of blocks of documents are joined with.
    """
    tables = train(count_ngrams(docs.where("learn"), order), order)
    if sum(tables[k][0].count() for k in range(1, order + 1)) > carried_ngrams:
        blocks = term_blocks(docs, partial(character_ngrams, order=order), "string")
        asked = stored(block_terms(blocks).select("term").distinct())
        return document_sums(blocks, log_probabilities(tables, asked, order)).select("doc_id", F.col("n_terms").alias("n_chars"), "log_p")
    model = docs.sparkSession.sparkContext.broadcast([(_hashed(tables[k][0], k), _hashed(tables[k][1], k - 1)) for k in range(1, order + 1)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [_log_p(text, model.value, order) for part in row_groups(batch) for text in column_bytes(part, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in scored], pa.int64()),
                                              pa.array([p for _, p in scored], pa.float64())], ["doc_id", "n_chars", "log_p"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_chars long, log_p double")


def classify_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, order: int = 5) -> DataFrame:
    """Keep or reject every document by its perplexity among texts of its language.

    `docs` needs doc_id, text and lang, `trusted` the doc_id of texts known to be
    good; other columns are ignored. The model learns from two thirds of the
    trusted texts; the others, chosen by a hash of the text so that copies stay
    together, set the cut-offs. A text's nats per character are steadied with
    200 characters of its language's median, since short texts vary. A text is
    rejected when it lies above its language's quantile of held-out texts.
    Returns (doc_id, lang, n_chars, perplexity, threshold, keep).

    A quantile needs enough texts, 100 for 0.99. Languages with fewer, null
    among them, use the quantile of all languages' distances from their medians.
    If even all together are too few, Cantelli's inequality gives the limit: no
    distribution of the same mean and deviation has more texts above it.
    With no held-out text at all, everything stays. A null or empty text has
    perplexity null and stays. Rows without a doc_id are left out.
    """
    docs = docs.where("doc_id is not null")
    good = trusted.select("doc_id", F.lit(True).alias("good")).distinct()
    marked = join_small(docs.select("doc_id", "text", "lang"), good, "left").fillna(False, ["good"])
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    scored = stored(text_perplexity(marked.withColumn("learn", F.col("good") & ~held_out), order).join(
        marked.select("doc_id", "lang", (F.col("good") & held_out).alias("held_out")).dropDuplicates(["doc_id"]), "doc_id"))
    scored = scored.withColumn("rate", -F.col("log_p") / F.nullif("n_chars", F.lit(0)))
    known = scored.where("held_out and n_chars > 0")
    median = F.percentile_approx("rate", 0.5, 1000)
    middle, overall = known.groupBy("lang").agg(median.alias("median")), known.agg(median.alias("median_all"))

    def steady(frame: DataFrame) -> DataFrame:
        frame = frame.join(F.broadcast(middle), frame["lang"].eqNullSafe(middle["lang"]), "left").drop(middle["lang"])
        frame = frame.crossJoin(F.broadcast(overall)).withColumn("median", F.coalesce("median", "median_all"))
        return frame.withColumn("above", (F.col("rate") - F.col("median")) * F.col("n_chars") / (F.col("n_chars") + STEADY_CHARACTERS))

    high, enough = F.percentile_approx("above", quantile, 10000), F.count("*") * (1 - quantile) >= 1 - 1e-9
    highs = steady(known).groupBy("lang").agg(F.when(enough, high).alias("high"))
    high_all = steady(known).agg(F.when(enough, high).otherwise(
        F.avg("above") + math.sqrt(quantile / (1 - quantile)) * F.stddev_pop("above")).alias("high_all"))
    judged = steady(scored)
    judged = judged.join(F.broadcast(highs), judged["lang"].eqNullSafe(highs["lang"]), "left").drop(highs["lang"]).crossJoin(
        F.broadcast(high_all)).withColumn("high", F.coalesce("high", "high_all"))
    return judged.select("doc_id", "lang", "n_chars", F.exp(F.col("median") + F.col("above")).alias("perplexity"),
                         F.exp(F.col("median") + F.col("high")).alias("threshold"),
                         F.coalesce(F.col("above") <= F.col("high"), F.lit(True)).alias("keep"))
