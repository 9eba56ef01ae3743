"""Choose sampling rates for documents so that domains reach target shares of tokens.

A naive Bayes model of hashed words, learned from all labelled documents, gives
each document soft memberships in the domains. Rates then solve a nonnegative
least-squares problem: the expected tokens of each domain, summed over all
documents, should equal the targets. Projected gradient steps run on the
cluster; a few numbers per pair of domains travel in each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored
from txclock.llm.text import WordHashes, column_bytes

FEATURE_BITS = 15


def _features(text: bytes, words: WordHashes) -> np.ndarray:
    return (words.of(text.split()) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def word_weights(labelled: DataFrame, domains: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of 2^15 word cells in each domain, and of the domains.

    `labelled` has (text, domain). The result's size depends on the number of
    domains alone.
    """
    cells = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = WordHashes(), np.zeros((len(domains), cells + 1), np.int64)
        for batch in batches:
            for text, domain in zip(column_bytes(batch, "text"), batch.column("domain").to_pylist(), strict=True):
                k = domains.index(domain)
                counts[k, :cells] += np.bincount(_features(text, words), minlength=cells)
                counts[k, cells] += 1
        domain, cell = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"domain": domain, "cell": cell, "n": counts[domain, cell]})

    counts = np.zeros((len(domains), cells + 1))
    held = labelled.where(F.col("domain").isin(domains)).mapInArrow(count, "domain long, cell long, n long")
    for row in held.groupBy("domain", "cell").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["domain"], row["cell"]] = row["n"]
    words, docs = counts[:, :cells] + 0.1, counts[:, cells] + 1
    return np.log(words / words.sum(axis=1, keepdims=True)), np.log(docs / docs.sum())


def memberships(docs: DataFrame, weights: np.ndarray, priors: np.ndarray) -> DataFrame:
    """(doc_id, n_tokens, p): domain posteriors. Evidence grows with the root of the length."""
    model = docs.sparkSession.sparkContext.broadcast((weights, priors))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (table, prior) = WordHashes(), model.value
        for batch in batches:
            sizes, held = [], []
            for text in column_bytes(batch, "text"):
                own = _features(text, words)
                logits = prior + table[:, own].sum(axis=1) / np.sqrt(max(len(own), 1))
                odds = np.exp(logits - logits.max())
                sizes.append(len(own))
                held.append(odds / odds.sum())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(held, pa.list_(pa.float64()))], ["doc_id", "n_tokens", "p"])

    return docs.select("doc_id", "text").mapInArrow(classify, "doc_id long, n_tokens long, p array<double>")


def fitted_rates(soft: DataFrame, shares: np.ndarray, tolerance: float) -> DataFrame:
    """Add to (doc_id, n_tokens, p) the rate that brings token totals to the target shares.

    All rates start at one. Each pass over the documents moves a weight per
    domain along the gradient, scaled by how the domains' totals depend on each
    other; a document's rate is one less its memberships times these weights,
    projected to zero or more. This comes within the tolerance, a share of all
    tokens, in a few passes. Targets out of reach end in the compromise with the
    least squared distance, which a slight pull of the weights to zero keeps finite.
    """
    k, pull = len(shares), tolerance / 10

    def rates(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = batch.column("p").flatten().to_numpy().reshape(batch.num_rows, k)
        return p, np.maximum(0, 1 - p @ weights)

    def measured(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Tokens by domain, how they react to the weights, and half the sum of squared rates."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(k + k * k + 1)
            for batch in batches:
                (p, rate), n = rates(batch, weights), batch.column("n_tokens").to_numpy()
                sums += np.concatenate([(n * rate) @ p, (p.T @ (p * (n * (rate > 0))[:, None])).ravel(), [n @ rate**2 / 2]])
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(sums)), "v": sums})

        sums = np.zeros(k + k * k + 1)
        for row in soft.mapInArrow(add, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).collect():
            sums[row["at"]] = row["v"]
        return sums[:k], sums[k:-1].reshape(k, k), sums[-1]

    weights = np.zeros(k)
    tokens, reaction, squares = measured(weights)
    total = max(tokens.sum(), 1.0)
    target = shares * tokens.sum()

    def distance(weights: np.ndarray, squares: float) -> float:
        return squares + target @ weights + pull * total * weights @ weights / 2

    while True:
        gap = tokens - target - pull * total * weights
        if np.abs(gap).max() <= tolerance / 10 * total:
            break
        step, before = np.linalg.solve(reaction + pull * total * np.eye(k), gap), distance(weights, squares)
        while True:
            tokens, reaction, squares = measured(weights + step)
            if distance(weights + step, squares) <= before - 1e-4 * (gap @ step):
                break
            step /= 2
            if np.abs(step).max() < 1e-9 * (1 + np.abs(weights).max()):  # as close as numbers can tell
                step[:] = 0
                break
        weights = weights + step
        if not step.any():
            break

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_tokens", "p")), pa.array(rates(batch, weights)[1])],
                                             ["doc_id", "n_tokens", "p", "rate"])

    return soft.mapInArrow(apply, "doc_id long, n_tokens long, p array<double>, rate double")


def mix_sources(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                tolerance: float = 1e-4) -> DataFrame:
    """Rates at which to sample documents so that domains reach their target weights.

    `docs` needs doc_id and text, `labelled` has texts of known domain (text,
    domain), which need not be among them; other columns are ignored. `targets` maps domains to weights, which are scaled to sum to
    one; the total of tokens stays what it is. Returns (doc_id, n_tokens,
    memberships, rate): memberships by domain, and how often to take the
    document on average. Domains without labelled texts have memberships by
    prior alone, so their targets may stay out of reach; the result is then the
    least-squares compromise. A null text has no tokens. Rows without a doc_id
    are left out; a repeated row gives a repeated result.
    """
    domains = sorted(targets)
    shares = np.array([targets[d] for d in domains], float)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    soft = stored(memberships(docs, *word_weights(labelled.select("text", "domain"), domains)))
    names = F.array(*map(F.lit, domains))
    return fitted_rates(soft, shares / shares.sum(), tolerance).select(
        "doc_id", "n_tokens", F.map_from_arrays(names, "p").alias("memberships"), "rate")
