"""Join documents whose word shingles overlap, skipping work through set relations.

The join is exact. Prefix filtering puts the rarest shingles of every set into
an inverted index. Two relations between sets then save most comparisons:

* An index list is cut into two blocks by the position that the shingle has in
  its sets. Late entries leave too few further shingles to reach the threshold
  among themselves, so a late block is skipped unless early entries join it.
* Sets that resemble each other get their answers from one of them, the head of
  their family. Each set is compared with heads first. A member that is linked
  to its head has its answer; only the others are compared with the rest of the
  family, block against block, and only pairs of different groups with other
  families.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.components import connected_components
from txclock.llm.stored import stored
from txclock.llm.text import WordHashes, as_long, column_bytes, join_small, row_groups, shingle_set

CELL_BITS = 22
BLOCK = 256
COUNTED_TOGETHER = 1 << 18


def _sets(batch: pa.RecordBatch, words: WordHashes, width: int) -> Iterator[np.ndarray]:
    for part in row_groups(batch):
        for text in column_bytes(part, "text"):
            yield shingle_set(words.of(text.lower().split()), width)


def frequency_classes(docs: DataFrame, width: int) -> np.ndarray:
    """For each of 2^22 hash cells, the binary logarithm of its count of frequent shingles.

    Any common order of shingles gives a right prefix filter; this one puts
    frequent shingles last. Passages that many texts share then stay out of the
    index, where every two of these texts would meet. A task reports the cells
    that stand out among its own, so little is moved, and the array has 4 MB
    whatever the corpus holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = WordHashes(), np.zeros(1 << CELL_BITS, np.int32)
        held, size = [], 0
        for shingles in chain(chain.from_iterable(_sets(batch, words, width) for batch in batches), [None]):
            if shingles is not None:
                held.append((shingles >> np.uint64(64 - CELL_BITS)).astype(np.int32))
                size += len(shingles)
            if held and (shingles is None or size >= COUNTED_TOGETHER):
                cells, n = np.unique(np.concatenate(held), return_counts=True)
                counts[cells] += n.astype(np.int32)
                held, size = [], 0
        cells = np.flatnonzero(counts > 3 + 3 * counts.mean())
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": counts[cells].astype(np.int64)})

    counted = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    classes = np.zeros(1 << CELL_BITS, np.uint8)
    for row in counted.select("cell", F.log2("n").cast("int").alias("class")).toLocalIterator():
        classes[row["cell"]] = row["class"]
    return classes


def set_summaries(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Per document: set size n, set id and bitmap; per batch of documents, their rarest shingles.

    Equal sets have the same id, a 64-bit hash. The bitmap has at least two
    bits for each shingle. A set of n shingles can only reach the threshold
    with a set that shares one of its n - ceil(threshold * n) + 1 rarest ones.
    Of equal sets in a task, one brings its shingles to the index. `pack` is
    filled in a batch's first row and holds these shingles for the whole batch.
    """
    classes = docs.sparkSession.sparkContext.broadcast(frequency_classes(docs, width))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, order, seen = WordHashes(), classes.value, set()
        for batch in batches:
            sizes, ids, bitmaps, prefixes = [], [], [], []
            for shingles in _sets(batch, words, width):
                n, key = len(shingles), xxhash.xxh3_64_intdigest(shingles.tobytes())
                kept = n - math.ceil(threshold * n - 1e-9) + 1 if n and key not in seen else 0
                seen.add(key)
                rank = (order[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (
                    shingles >> np.uint64(8))
                sizes.append(n)
                ids.append(key)
                bits = np.zeros(8 << max(0, (n // 4).bit_length()), bool)
                bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
                bitmaps.append(np.packbits(bits, bitorder="little").tobytes() if kept else b"")
                prefixes.append(as_long(shingles[np.argsort(rank, kind="stable")[:kept]]))
            pack = {"ids": as_long(np.array(ids, np.uint64)), "sizes": sizes, "kept": [len(x) for x in prefixes],
                    "tokens": b"".join(x.tobytes() for x in prefixes)}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(pack["ids"]), pa.array(bitmaps, pa.binary()),
                 pa.array([pack, *[None] * (len(sizes) - 1)][:len(sizes)], pack_type)], ["doc_id", "n", "id", "bitmap", "pack"])

    pack_type = pa.struct([("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("kept", pa.list_(pa.int32())),
                           ("tokens", pa.binary())])
    return docs.select("doc_id", "text").mapInArrow(
        summarise, "doc_id long, n int, id long, bitmap binary, "
                   "pack struct<ids:array<long>,sizes:array<int>,kept:array<int>,tokens:binary>").withColumn(
        "pack_id", F.when(F.col("pack").isNotNull(), F.monotonically_increasing_id()))


def repeated_entries(summaries: DataFrame) -> DataFrame:
    """Index entries (token, id, n, pos) without tokens that only one set has.

    Most shingles occur once. Each pack first sends its distinct tokens alone,
    six bytes each and sorted into slots by their leading bits. A slot answers
    with one bit per token: whether another pack has it too. Only then do
    entries with their sets become rows.
    """
    packs = summaries.where("pack is not null").select("pack_id", "pack.*")
    size = packs.agg(F.coalesce(F.sum(F.length("tokens")), F.lit(0))).first()[0]
    slot_bits = max(10, (size >> 24).bit_length())

    def slots(tokens: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct tokens, where each token went, their counts, the slots used and their bounds."""
        distinct, place, counts = np.unique(np.frombuffer(tokens, np.uint64), return_inverse=True, return_counts=True)
        used, starts = np.unique(distinct >> np.uint64(64 - slot_bits), return_index=True)
        return distinct, place, counts, used.astype(np.int64), np.append(starts, len(distinct))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack_id, tokens in zip(batch.column("pack_id").to_pylist(), batch.column("tokens").to_pylist(), strict=True):
                distinct, _, _, used, bounds = slots(tokens)
                short = (distinct << np.uint64(slot_bits) >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6]
                yield pa.RecordBatch.from_pydict({
                    "slot": used, "pack_id": np.full(len(used), pack_id, np.int64),
                    "tokens": pa.array([short[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        held = table.column("tokens").to_pylist()
        ends = np.cumsum([len(x) // 6 for x in held])
        wide = np.zeros((ends[-1], 8), np.uint8)
        wide[:, :6] = np.frombuffer(b"".join(held), np.uint8).reshape(-1, 6)
        _, place, counts = np.unique(wide.view(np.uint64).reshape(-1), return_inverse=True, return_counts=True)
        bits = [np.packbits(x).tobytes() for x in np.split(counts[place] > 1, ends[:-1])]
        return pa.table({"pack_id": table.column("pack_id"), "slot": table.column("slot"), "often": pa.array(bits, pa.binary())})

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = batch.column("tokens")[row].as_py()
                _, place, counts, used, bounds = slots(tokens)
                often, at = counts > 1, dict(zip(used.tolist(), zip(bounds, bounds[1:]), strict=True))
                for reply in batch.column("replies")[row].as_py():
                    i, j = at[reply["slot"]]
                    often[i:j] |= np.unpackbits(np.frombuffer(reply["often"], np.uint8), count=j - i).astype(bool)
                ids, sizes, kept = (batch.column(c)[row].values.to_numpy() for c in ("ids", "sizes", "kept"))
                of = np.repeat(np.arange(len(ids)), kept)
                pos = np.arange(len(of)) - np.repeat(np.cumsum(kept) - kept, kept)
                keep = np.flatnonzero(often[place])
                yield pa.RecordBatch.from_pydict({"token": np.frombuffer(tokens, np.int64)[keep], "id": ids[of[keep]],
                                                  "n": sizes[of[keep]], "pos": pos[keep].astype(np.int32)})

    sent = packs.select("pack_id", "tokens").where("length(tokens) > 0").mapInArrow(
        send, "slot long, pack_id long, tokens binary")
    answers = stored(sent.groupBy("slot").applyInArrow(answer, "pack_id long, slot long, often binary"))
    replies = answers.groupBy("pack_id").agg(F.collect_list(F.struct("slot", "often")).alias("replies"))
    return packs.join(replies, "pack_id").mapInArrow(enter, "token long, id long, n int, pos int")


def index_lists(summaries: DataFrame, threshold: float) -> DataFrame:
    """Entries (token, id, n, pos) of the inverted index that can belong to a similar pair.

    A pair meets at its first common shingle, after which a set has n - pos
    shingles left, that one included. Each list has an early and a late block:
    in the late one, so few are left that two of its sets never reach the
    threshold with each other. A list without early entries is skipped whole,
    and so is an entry that stands alone.
    """
    share = threshold / (1 + threshold)
    late = (F.col("n") - F.col("pos") < 2 * share * F.col("n") - 1e-6).alias("late")
    entries = repeated_entries(summaries).select("token", late, "id", "n", "pos")

    def useful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter a partition sorted by token and block; one entry waits for the next batch."""
        held, has_twin, list_is_late = None, False, False
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            token, is_late = table.column("token").to_numpy(), table.column("late").to_numpy().copy()
            if held is not None:
                is_late[0] = list_is_late
            ids = table.column("id").to_numpy()
            repeated = np.concatenate([[False], (token[1:] == token[:-1]) & (ids[1:] == ids[:-1])])
            if repeated.any():
                table, token, is_late = table.filter(pa.array(~repeated)), token[~repeated], is_late[~repeated]
            same = token[1:] == token[:-1]
            begins = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(token)), 0))
            keep = (np.concatenate([[has_twin], same]) | np.concatenate([same, [False]])) & ~is_late[begins]
            last = len(token) - 1
            yield from table.slice(0, last).filter(pa.array(keep[:last])).to_batches()
            held, list_is_late = table.slice(last).to_batches()[0], bool(is_late[begins[last]])
            has_twin = bool(same[-1]) if last else has_twin
        if held is not None and has_twin and not list_is_late:
            yield held

    return (entries.repartition("token").sortWithinPartitions("token", "late", "id")
            .mapInArrow(useful, "token long, late boolean, id long, n int, pos int").drop("late"))


def _reachable(threshold: float, left: str, right: str):
    """Whether two index entries can be the first common shingle of a similar pair."""
    share = threshold / (1 + threshold)
    n_left, n_right = F.col(f"{left}.n"), F.col(f"{right}.n")
    rest = F.least(n_left - F.col(f"{left}.pos"), n_right - F.col(f"{right}.pos"))
    return rest >= share * (n_left + n_right) - 1e-6


def possible_pairs(pairs: DataFrame, summaries: DataFrame, threshold: float) -> DataFrame:
    """Drop pairs (a, b) whose bitmaps prove that they stay below the threshold.

    A bit that only one set has stands for a shingle that the other lacks.
    """
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(row_groups, batches)):
            keep = []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in ("n", "m", "x", "y")), strict=True):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                size = min(len(x), len(y))
                x, y = (np.bitwise_or.reduce(z.reshape(-1, size), axis=0) for z in (x, y))
                common = min(n - np.bitwise_count(x & ~y).sum(), m - np.bitwise_count(y & ~x).sum())
                keep.append(common >= threshold * (n + m - common) - 1e-6)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    known = summaries.where(F.length("bitmap") > 0).select("id", "n", "bitmap").dropDuplicates(["id"])
    return (pairs.join(known.toDF("a", "n", "x"), "a").join(known.toDF("b", "m", "y"), "b")
            .mapInArrow(test, "a long, b long"))


def similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the shared and joint set size to pairs (a, b); `sets` has (id, shingles)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(row_groups, batches)):
            common, joint = [], []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common.append(len(np.intersect1d(x, y, assume_unique=True)))
                joint.append(len(x) + len(y) - common[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(joint, pa.int64())],
                ["a", "b", "common", "joint"])

    return (pairs.select("a", "b").join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .mapInArrow(compare, "a long, b long, common long, joint long"))


def block_links(blocks: DataFrame, threshold_percent: int) -> DataFrame:
    """Links between two blocks of sets, for each set of the left one at most one per right block.

    `blocks` has arrays `left` and `right` of (id, shingles). One link is
    enough, as the sets of the right block belong to one group already or are
    on the left side of another pair of blocks.
    """
    def packed(sets: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        held = [np.frombuffer(x["shingles"], np.uint64) for x in sets]
        sizes = np.array([len(x) for x in held])
        return np.concatenate(held), np.repeat(np.arange(len(held)), sizes), sizes

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(row_groups(x, 1) for x in batches):
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
                (x, of_x, n), (y, of_y, m) = packed(left), packed(right)
                shared = np.intersect1d(x, y)
                common = np.zeros((len(n), len(m)), np.float32)
                for start in range(0, len(shared), 4096):
                    part = shared[start:start + 4096]
                    held = []
                    for values, owner, size in ((x, of_x, len(n)), (y, of_y, len(m))):
                        at = np.minimum(np.searchsorted(part, values), len(part) - 1)
                        hit, matrix = part[at] == values, np.zeros((size, len(part)), np.float32)
                        matrix[owner[hit], at[hit]] = 1
                        held.append(matrix)
                    common += held[0] @ held[1].T
                linked = common * 100 >= (n[:, None] + m[None, :] - common) * threshold_percent
                ids, others = np.array([z["id"] for z in left]), np.array([z["id"] for z in right])
                yield from (pa.RecordBatch.from_pydict({"a": ids[i], "b": others[j]}) for i, j in _spanning(linked))

    return blocks.select("left", "right").mapInArrow(compare, "a long, b long")


def _spanning(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of a matrix of links, enough to connect what it connects."""
    rows, columns = np.nonzero(linked)
    parent = list(range(sum(linked.shape)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for k, (i, j) in enumerate(zip(rows.tolist(), columns.tolist(), strict=True)):
        i, j = root(i), root(linked.shape[0] + j)
        if i != j:
            parent[i] = j
            kept.append(k)
    yield rows[kept], columns[kept]


def similar_documents(docs: DataFrame, threshold_percent: int = 75, width: int = 5) -> DataFrame:
    """Group documents that are linked by word-shingle similarity.

    `docs` needs doc_id and text; other columns are ignored. Two documents link
    when 100 * |common shingles| >= threshold_percent * |all their shingles|.
    Returns (doc_id, n_shingles, component_id): the smallest doc_id reachable
    by links. A null, empty or blank text has no shingles and links with
    nothing; rows without a doc_id are left out; a repeated row gives a
    repeated result.
    """
    threshold = threshold_percent / 100
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    summaries = stored(set_summaries(docs, threshold, width))
    lists = stored(index_lists(summaries, threshold))

    # a list's head is the set that most lists hold: edited copies have shingles of their own
    degrees = lists.groupBy("id").agg(F.count("*").alias("degree"))
    firsts = lists.select("token", "id", "n").join(degrees, "id").groupBy("token").agg(
        F.max(F.struct("degree", "id", "n")).alias("head"))
    family_floor = 2 * threshold - 1
    of_like_size = F.least("n", "head.n") >= family_floor * F.greatest("n", "head.n")
    to_heads = lists.join(firsts, "token").where(of_like_size & (F.col("head.id") != F.col("id"))).select(
        F.col("head.id").alias("a"), F.col("id").alias("b")).distinct()
    head_pairs = stored(possible_pairs(to_heads, summaries, max(family_floor, 0.1)))
    sets = stored(_needed_sets(docs, summaries, head_pairs, width))
    is_link = F.col("common") * 100 >= F.col("joint") * threshold_percent
    compared = stored(similarities(head_pairs, sets))
    links = compared.where(is_link).select("a", "b")
    groups = stored(connected_components(links)).withColumnRenamed("node", "id")

    # a set follows the head it resembles most, and that one's head if it has one: groups that resemble each other are
    # one family, so that their members meet in blocks instead of pairs
    closeness = F.col("common") / F.col("joint")
    nearest = stored(compared.where(closeness >= family_floor).groupBy("b").agg(
        F.max(F.struct(closeness.alias("s"), "a"))["a"].alias("family")).withColumnRenamed("b", "id"))
    families = nearest.join(nearest.toDF("family", "next"), "family", "left").select("id", F.coalesce("next", "family").alias("family"))
    heads = families.select("family").distinct().join(families.select(F.col("id").alias("family")), "family", "left_anti")
    families = stored(families.union(heads.select("family", "family")))
    placed = families.join(groups, "id", "left").select("id", "family", F.coalesce("component", "id").alias("component"))
    placed = stored(placed.join(groups.toDF("family", "main"), "family", "left")
                         .withColumn("waits", F.col("component") != F.coalesce("main", "family")))
    waiting = placed.where("waits").groupBy("family").agg(F.count("*").alias("waiting"))
    counts = placed.groupBy("family").agg(F.count("*").alias("members")).join(waiting, "family")
    members = placed.join(counts, "family").join(sets, "id").withColumn(
        "block", F.pmod(F.hash("id"), F.ceil(F.col("members") / BLOCK).cast("int")))
    packed = members.groupBy("family", "block", "waits").agg(F.collect_list(F.struct("id", "shingles")).alias("sets"))
    packed = stored(packed)
    blocks = packed.where("waits").select("family", F.col("sets").alias("left")).join(
        packed.select("family", F.col("sets").alias("right")), "family")
    links = stored(links.union(block_links(blocks, threshold_percent)))
    groups = stored(connected_components(links)).withColumnRenamed("node", "id")

    # what is left are pairs of different groups and families that share a list
    entries = (lists.join(groups, "id", "left").join(families, "id", "left")
               .select("token", "id", "n", "pos", F.coalesce("component", "id").alias("component"),
                       F.coalesce("family", "id").alias("family")))
    several = entries.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    entries = stored(entries.join(several.where("x < y").select("token"), "token"))
    across = ((F.col("l.token") == F.col("r.token")) & (F.col("l.component") < F.col("r.component"))
              & (F.col("l.family") != F.col("r.family")) & _reachable(threshold, "l", "r"))
    open_pairs = entries.alias("l").join(entries.alias("r"), across).select(
        F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()
    open_pairs = stored(possible_pairs(open_pairs, summaries, threshold))
    more = similarities(open_pairs, _needed_sets(docs, summaries, open_pairs, width)).where(is_link).select("a", "b")
    groups = stored(connected_components(links.union(more))).withColumnRenamed("node", "id")

    grouped = summaries.where("n > 0").select("doc_id", "id").join(groups, "id", "left").select(
        "doc_id", "id", F.coalesce("component", "id").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("id", "component_id").distinct()
    return summaries.join(labels, "id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _needed_sets(docs: DataFrame, summaries: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The shingle sets (id, shingles) of all that occur in pairs (a, b), one for each id."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in chain.from_iterable(map(row_groups, batches)):
            packed = [s.tobytes() for s in _sets(batch, words, width)]
            keys = np.array([xxhash.xxh3_64_intdigest(s) for s in packed], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(as_long(keys)), pa.array(packed, pa.binary())], ["id", "shingles"])

    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    wanted = summaries.where("n > 0").join(ids, "id", "left_semi").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    return join_small(docs, wanted.select("doc_id"), "left_semi").mapInArrow(pack, "id long, shingles binary").join(ids, "id", "left_semi")
