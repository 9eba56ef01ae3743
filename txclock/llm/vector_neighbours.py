"""Group near-duplicate embeddings through a neighbour graph refined by NN-descent.

Neighbour lists start from vectors that stand next to each other when sorted by
parts of a random-hyperplane signature. Each round joins neighbours of
neighbours and keeps pairs that come close enough to lead to a link. Lists of
linked vectors are saturated: they are enlarged to the whole group at the end,
block against block, which gives exact link counts. Then new signatures and a
comparison of a new sample of vectors with all others look for links between
groups; the search goes on until neither finds any.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.components import connected_components
from txclock.llm.stored import stored

SIGNATURE_BITS = 256
ORDERS = 24
NEXT = 8
LIST_SIZE = 10
BLOCK = 512
AUDITED = 256


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    held = np.stack([np.frombuffer(v, np.float64) for v in vectors.to_pylist()])
    return held / np.linalg.norm(held, axis=1, keepdims=True)


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of those that can link: finite, not zero, with a label."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for values in batch.column("embedding"):
                held = values.values.to_numpy(zero_copy_only=False).astype(np.float64) if values.is_valid else np.zeros(0)
                scale = np.abs(held).max(initial=0.0)
                good = len(held) and np.isfinite(scale) and scale > 0
                packed.append((held / scale).tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary())],
                                             ["vec_id", "label", "vector"])

    known = vectors.where("vec_id is not null and label is not null").select("vec_id", F.col("label").cast("string"), "embedding")
    return known.mapInArrow(pack, "vec_id long, label string, vector binary").where("vector is not null")


def adjacent_pairs(nodes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Pairs (a, b) of one label that are neighbours in some order of their signatures."""
    angle = np.arccos(threshold) / np.pi * SIGNATURE_BITS
    most_different = int(angle + 6.5 * np.sqrt(angle))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            ids, labels, signatures = (batch.column(c).to_pylist() for c in ("id", "label", "vector"))
            signed = []
            for vector in signatures:
                values = np.frombuffer(vector, np.float64)
                if len(values) not in planes:
                    planes[len(values)] = np.random.default_rng(seed).standard_normal((len(values), SIGNATURE_BITS))
                signed.append(values @ planes[len(values)] > 0)
            bits = np.stack(signed)
            packed = [row.tobytes() for row in np.packbits(bits, axis=1)]
            for order in range(ORDERS):
                turned = np.packbits(np.roll(bits, -order * SIGNATURE_BITS // ORDERS, axis=1)[:, :56], axis=1)
                key = np.pad(turned, ((0, 0), (1, 0))).copy().view(">i8").reshape(-1).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"label": [f"{order} {len(v)} {x}" for v, x in zip(signatures, labels, strict=True)],
                                                  "key": key, "id": ids, "signature": packed})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label = batch.column("id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False)
            bits = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint64).reshape(len(ids), -1)
            for step in range(1, min(NEXT + 1, len(ids))):
                apart = np.bitwise_count(bits[step:] ^ bits[:-step]).sum(axis=1)
                near = (apart <= most_different) & (label[step:] == label[:-step])
                a, b = ids[step:][near], ids[:-step][near]
                yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    signed = nodes.select("id", "label", "vector").mapInArrow(sign, "label string, key long, id long, signature binary")
    return signed.repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id").mapInArrow(
        meet, "a long, b long").distinct()


def cosines(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b, cosine) of at least `least`."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = np.einsum("ij,ij->i", _matrix(batch.column("x")), _matrix(batch.column("y")))
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(cosine)], ["a", "b", "cosine"])

    vectors = nodes.select("id", "vector")
    return (pairs.join(vectors.toDF("a", "x"), "a").join(vectors.toDF("b", "y"), "b").where("length(x) = length(y)")
            .mapInArrow(compare, "a long, b long, cosine double").where(F.col("cosine") >= least))


def across_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) that are not in one group already."""
    left, right = groups.toDF("a", "of_a"), groups.toDF("b", "of_b")
    return pairs.join(left, "a", "left").join(right, "b", "left").where(
        F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def neighbours_of_neighbours(graph: DataFrame, groups: DataFrame) -> DataFrame:
    """New pairs two steps apart in the nearest-neighbour lists, unless in one group already."""
    both = graph.select("a", "b", "cosine").union(graph.select("b", "a", "cosine"))
    nearest = both.groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("cosine", "b")), asc=False), 1, LIST_SIZE)
                                    .alias("near")).select("a", F.explode("near.b").alias("b"))
    two_steps = nearest.toDF("a", "via").join(nearest.toDF("via", "b"), "via").where("a < b").select("a", "b").distinct()
    return across_groups(two_steps, groups).join(graph, ["a", "b"], "left_anti")


def missing_links(nodes: DataFrame, groups: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Links (a, b) across groups that a full comparison of a sample of vectors finds; each seed draws another sample."""
    placed = nodes.join(groups.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sample = placed.orderBy(F.xxhash64("id", F.lit(seed))).limit(AUDITED).collect()
    by_label = {}
    for row in sample:
        by_label.setdefault((row["label"], len(row["vector"])), []).append((row["id"], row["component"], bytes(row["vector"])))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()])
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for (label, size), asked in by_label.items():
                of_label = np.flatnonzero((labels == label) & (sizes == size))
                if len(of_label):
                    rows = batch.take(pa.array(of_label))
                    ids, components, packed = zip(*asked, strict=True)
                    linked = _matrix(pa.array(packed)) @ _matrix(rows.column("vector")).T >= threshold
                    linked &= np.array(components)[:, None] != rows.column("component").to_numpy()[None, :]
                    i, j = np.nonzero(linked)
                    yield pa.RecordBatch.from_pydict({"a": np.array(ids)[i], "b": rows.column("id").to_numpy()[j]})

    return placed.select("id", "label", "vector", "component").mapInArrow(audit, "a long, b long")


def link_counts(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links): for each vector of a group, how many copies of others it links with."""
    placed = nodes.join(groups.toDF("id", "component"), "id")
    sizes = placed.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    packed = stored(placed.join(sizes, "component").groupBy("component", F.pmod(F.hash("id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("id", "vector", "copies")).alias("held")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = left.values, right.values
                linked = _matrix(left.field("vector")) @ _matrix(right.field("vector")).T >= threshold
                yield pa.RecordBatch.from_arrays([left.field("id"), pa.array(linked @ right.field("copies").to_numpy())], ["id", "n_links"])

    pairs = packed.select("component", F.col("held").alias("left")).join(packed.select("component", F.col("held").alias("right")), "component")
    return pairs.select("left", "right").mapInArrow(count, "id long, n_links long").groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine reaches the threshold, and group them.

    `vectors` needs vec_id, embedding and label; other columns are ignored.
    Returns (vec_id, n_links, component_id, kept): the number of other vectors
    linked directly, the smallest vec_id reachable by links, and whether that
    is the vector itself. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do those without a label or of
    different lengths. Equal vectors are compared once. Rows without a vec_id
    are left out; vec_id must be unique.
    """
    known = stored(valid_vectors(vectors))
    nodes = stored(known.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    near_enough = 2 * threshold**2 - 1  # the least cosine of two vectors that both link with a third
    graph = stored(cosines(adjacent_pairs(nodes, threshold, 0), nodes, near_enough))
    for seed in count(1):  # ends, as each further round has joined groups
        while True:
            groups = stored(connected_components(graph.where(F.col("cosine") >= threshold).select("a", "b")))
            more = stored(cosines(neighbours_of_neighbours(graph, groups), nodes, near_enough))
            if more.isEmpty():
                break
            graph = stored(graph.union(more))
        found = cosines(across_groups(adjacent_pairs(nodes, threshold, seed), groups), nodes, near_enough)
        missed = missing_links(nodes, groups, threshold, seed).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(threshold))
        found = stored(found.union(missed))
        if found.where(F.col("cosine") >= threshold).isEmpty():
            break
        graph = stored(graph.union(found).groupBy("a", "b").agg(F.max("cosine").alias("cosine")))
    counted = nodes.select("id", "label", "vector", "copies").join(groups.toDF("id", "component"), "id", "left").join(
        link_counts(nodes, groups, threshold), "id", "left")
    placed = known.join(counted, ["label", "vector"]).select(
        "vec_id", (F.coalesce("n_links", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (vectors.where("vec_id is not null").select("vec_id").join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
