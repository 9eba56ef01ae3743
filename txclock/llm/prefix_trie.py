"""A trie of conversations: which ones start alike, and what storing shared starts once would save.

A node stands for the turns with which one or more conversations start. Its
identifier combines hashes of these turns and their positions, so all
conversations find their nodes without being compared. Totals of subtrees are
summed in bands of a fixed number of depths: within a band, each node adds to
its ancestors there; then what hangs below each band is summed in the same way,
with bands as the steps. Rounds grow with the logarithm of the longest
conversation, and a node never adds to more ancestors than a band has depths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txclock.llm.sorted_parts import running, sorted_parts
from txclock.llm.stored import stored

NODE = "struct<a:bigint,b:bigint>"


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _steps(turns: DataFrame) -> DataFrame:
    """A row per turn: conv_id, depth, the node that it leads to, the node before it and its text's bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role, F.lit(1)).alias("y"),
        F.octet_length(text).cast("long").alias("bytes"))
    order = [F.col("turn").asc_nulls_first(), F.col("x")]
    parts = sorted_parts(hashed, F.col("conv_id"), *order)
    placed = stored(running(parts, ["conv_id"], order, {"depth": F.lit(1).cast("long")}))
    own = {"a": F.xxhash64("depth", "x", "y"), "b": F.xxhash64("y", "depth", "x")}
    led = running(placed, ["conv_id"], [F.col("depth")], own, "bit_xor")
    before = F.struct(*(F.col(k).bitwiseXOR(v).alias(k) for k, v in own.items()))
    return stored(led.select("conv_id", "depth", F.struct("a", "b").alias("node"), before.alias("parent"), "bytes"))


def _in_bands(steps: DataFrame, height: int) -> DataFrame:
    """Add `up`, the nodes on the way from the top of the band, and `top`, the node above that band."""
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / height)).orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return steps.select("*", F.collect_list("node").over(band).alias("up"), F.first("parent").over(band).alias("top"))


def _subtree_sums(steps: DataFrame, values: DataFrame, deepest: int, height: int) -> DataFrame:
    """Per node, the sums of `leaves` and `saved` over its subtree.

    `steps` has (conv_id, depth, node, parent) up to depth `deepest`, and
    `values` (node, leaves, saved) for every node.
    """
    def sums(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(F.col(key).alias("node")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    banded = stored(_in_bands(steps, height))
    paths = banded.groupBy("node").agg(F.first("up").alias("up"), F.first("top").alias("top"), F.first("depth").alias("depth"))
    valued = stored(paths.join(values, "node"))
    within = sums(valued.select(F.explode("up").alias("over"), "leaves", "saved"), "over")
    if deepest <= height:
        return within
    lowest = F.col("depth") % height == 0
    bands = banded.where(lowest).select("conv_id", (F.col("depth") / height).cast("long").alias("depth"), "node",
                                        F.col("top").alias("parent"))
    below = valued.where(lowest).select("node").join(sums(valued, "top"), "node", "left").fillna(0)
    hanging = _subtree_sums(bands, below, deepest // height, height)
    across = valued.select("node", "up").join(hanging, "node").select(F.explode("up").alias("over"), "leaves", "saved")
    return sums(within.select(F.col("node").alias("over"), "leaves", "saved").union(across), "over")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 32) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and at which node each conversation ends.

    `turns` needs conv_id, turn, role and text. Turns are taken in order of
    `turn`, null first; equal ones in an order that follows from their contents.
    A null role or text counts as empty. Rows without a conv_id are left out.
    `conversations` (conv_id) may name further conversations, which have no
    turns. `height` is the number of depths in a band.

    Returns two tables. Nodes: node (an identifier), conv_id (the smallest of
    the conversations that start with these turns), depth, parent_conv_id,
    n_convs, n_children, n_leaves and saved_bytes: text bytes that the subtree
    would not have to repeat. The root has depth 0 and no parent. Ends: conv_id
    and node. Without conversations, both are empty.
    """
    steps = _steps(turns)
    ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    if conversations is not None:
        turnless = conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(NODE).alias("node"))
        ends = ends.union(turnless).groupBy("conv_id").agg(F.max("node").alias("node"))
    ends = stored(ends.select("conv_id", F.coalesce("node", _root()).alias("node")))

    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                      F.count(F.lit(1)).alias("n_convs"), F.first("bytes").alias("bytes"))
    root = ends.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        _root().alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast(NODE).alias("parent"), "n_convs",
        F.lit(0).cast("long").alias("bytes"))
    nodes = stored(nodes.unionByName(root))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]).join(above, "parent", "left"))

    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    subtrees = _subtree_sums(steps.drop("bytes"), values, deepest, height)
    whole = values.groupBy().agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select(_root().alias("node"), "*")
    nodes = nodes.join(subtrees.unionByName(whole), "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"))
    return nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node (node, ends_sha256): SHA-256 of the ids of the conversations that end there.

    Ids are written in decimal, ascending, with commas between. Tasks join the
    ids of their stretch of a node; one task per node then reads a row for each
    stretch, so that no list of all ids of a node is ever built.
    """
    parts = sorted_parts(ends, F.col("node"), F.col("conv_id"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    stretches = parts.groupBy("node", "part").agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == node:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield from _digest_rows(done)
        if state:
            yield from _digest_rows([(*node, state.hexdigest())])

    return (stretches.select("node.a", "node.b", "part", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "part")
            .mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256"))


def _digest_rows(rows: list[tuple[int, int, str]]) -> Iterator[pa.RecordBatch]:
    if rows:
        a, b, digests = zip(*rows, strict=True)
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "ends_sha256": digests})
