"""First-poll-wins storage of the bundle feed.

Consecutive polls overlap, and the first sight of a block can lack a member or
show another reward. Blocks are keyed by height and members by hash,
independently, so a later poll can still add a member to a stored block.
"The first poll" is the earliest by (polled_at, run_id, poll_seq), then the
first occurrence within the response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.functions import is_valid_hash
from txclock.schemas import BUNDLE_BLOCK_COLUMNS, BUNDLE_TX_COLUMNS


def first_by_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """Pick one row per ``key``: the smallest ``order`` tuple. One aggregate over a
    sortable struct, so repeats collapse map-side before the shuffle on the key."""
    best = df.groupBy(key).agg(F.min(F.struct(
        F.struct(*[F.col(c) for c in order]).alias("o"),
        F.struct(*[F.col(c) for c in payload]).alias("p"))).alias("m"))
    return best.select(key, *[F.col(f"m.p.{c}").alias(c) for c in payload])


def first_poll_members(txs: DataFrame) -> DataFrame:
    """One member row per valid hash over all runs (``txs`` carries poll columns)."""
    valid = txs.filter(is_valid_hash("hash"))
    return first_by_key(valid, "hash", ["polled_at", "run_id", "poll_seq", "block_pos", "tx_pos"],
                         BUNDLE_TX_COLUMNS[1:]).select(*BUNDLE_TX_COLUMNS)


def first_poll_blocks(blocks: DataFrame) -> DataFrame:
    """One block row per numeric height over all runs; ``bundle_count`` is never filled."""
    keyed = blocks.filter(F.col("block_number").isNotNull())
    payload = ["miner_reward", "miner", "coinbase_transfer", "gas_used", "gas_price"]
    out = first_by_key(keyed, "block_number", ["polled_at", "run_id", "poll_seq", "block_pos"], payload)
    return out.withColumn("bundle_count", F.lit(None).cast("long")).select(*BUNDLE_BLOCK_COLUMNS)


def latest_blocks(blocks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest stored block numbers, highest first (a distributed top-k)."""
    return blocks.orderBy(F.col("block_number").desc()).limit(k)


def feed_revisions(flat_blocks: DataFrame) -> DataFrame:
    """Blocks whose reward or member count differed between the polls that returned them.

    ``flat_blocks`` has one row per returned block with its poll's ``member_count``.
    """
    b = flat_blocks.filter(F.col("block_number").isNotNull())
    per_poll = b.groupBy("block_number", "poll_seq").agg(
        F.min(F.struct("polled_at", "run_id")).alias("at"),
        F.max("member_count").alias("members"),
        F.collect_set("miner_reward").alias("rewards"))
    order = F.struct(F.col("at.polled_at"), F.col("at.run_id"), F.col("poll_seq"))
    agg = per_poll.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("polls"),
        F.size(F.array_distinct(F.flatten(F.collect_list("rewards")))).cast("long").alias("reward_versions"),
        F.count_distinct("members").alias("member_counts"),
        F.min_by("members", order).cast("long").alias("first_members"),
        F.max_by("members", order).cast("long").alias("last_members"))
    return agg.filter((F.col("reward_versions") > 1) | (F.col("member_counts") > 1))
