"""Bundle feed ingestion, bundle features and bundle reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txclock.functions.hashes import pack_hashes
from txclock.operators import bundles as bd
from txclock.operators import feed as fd
from txclock.operators import reports as rp
from txclock.plans.context import Captures
from txclock.session import scratch_path
from txclock.sinks import insert_if_absent, read_as, replace_table, store_rejects
from txclock.sources import bundle_feed as bf


def flatten_bundle_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bf.flatten_bundle_blocks(Captures(spark, tables_dir).polls)


def flatten_bundle_txs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bf.flatten_bundle_txs(Captures(spark, tables_dir).polls)


def poll_ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bf.poll_metrics(Captures(spark, tables_dir).polls)


def bundle_members(c: Captures) -> DataFrame:
    return c.members


def bundle_blocks(c: Captures) -> DataFrame:
    return c.bundle_blocks


def ingest_bundle_feed(spark: SparkSession, tables_dir: str, members_path: str | None = None,
                       blocks_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Store bundle members, one per hash, and blocks, one per height; the first poll wins.

    The two keys are independent, so a later poll can add a member to an already
    stored block. Tables without a path go to fresh folders below the cluster's
    checkpoint folder. Returns the stored members.
    """
    c = Captures(spark, tables_dir)
    members = bundle_members(c)
    members_path = members_path or scratch_path(spark, "bundle-members")
    insert_if_absent(members, members_path, ["hash"])
    insert_if_absent(bundle_blocks(c), blocks_path or scratch_path(spark, "bundle-blocks"), ["block_number"])
    store_rejects(rejects_path or scratch_path(spark, "feed-rejects"), c.feed_rejects)
    c.release()
    return read_as(members, members_path)


def ingest_bundle_blocks(spark: SparkSession, tables_dir: str, blocks_path: str | None = None,
                         rejects_path: str | None = None) -> DataFrame:
    """Store bundle blocks, one per height, first poll wins, and what the feed has to reject."""
    c = Captures(spark, tables_dir)
    blocks = bundle_blocks(c)
    blocks_path = blocks_path or scratch_path(spark, "bundle-blocks")
    insert_if_absent(blocks, blocks_path, ["block_number"])
    store_rejects(rejects_path or scratch_path(spark, "feed-rejects"), c.feed_rejects)
    return read_as(blocks, blocks_path)


def bundle_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.bundle_sizes(bundle_members(Captures(spark, tables_dir))).orderBy("block_number", "bundle")


def _members_timing(spark, tables_dir, timing=None):
    c = Captures(spark, tables_dir)
    if timing is not None:
        return bundle_members(c), timing
    return pack_hashes(bundle_members(c)), pack_hashes(c.timing())


def bundle_lit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.bundle_lit_stats(*_members_timing(spark, tables_dir))


def bundle_endpoint_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.bundle_endpoint_flags(*_members_timing(spark, tables_dir))


def bundle_within_n(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    return bd.bundle_within_n(*_members_timing(spark, tables_dir), n=n)


def bundles_table(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    return Captures(spark, tables_dir).bundles(n)


def refresh_bundles(spark: SparkSession, tables_dir: str, out_path: str | None = None, n: int = 1) -> DataFrame:
    """Recompute every bundle's features and class and replace the stored table."""
    b = bundles_table(spark, tables_dir, n)
    out_path = out_path or scratch_path(spark, "bundles")
    replace_table(b, out_path, partition_by=["run_id"])
    return read_as(b, out_path)


def mev_report(spark: SparkSession, tables_dir: str, bundles_path: str | None = None) -> DataFrame:
    """Per run, bundles by class; from the stored bundle table where its path is given."""
    return rp.mev_report(spark.read.parquet(bundles_path) if bundles_path else bundles_table(spark, tables_dir, 1))


def _browse(spark, tables_dir, cls, stored):
    """``stored`` names the stored bundle, member and timing tables, or is None to build them."""
    if stored:
        return rp.browse_class(*map(spark.read.parquet, stored), cls)
    c = Captures(spark, tables_dir)
    return rp.browse_class(c.bundles(1), c.members, c.timing(), cls)


def browse_sandwiches(spark: SparkSession, tables_dir: str, stored: tuple[str, str, str] | None = None) -> DataFrame:
    return _browse(spark, tables_dir, "sandwich", stored)


def browse_backruns(spark: SparkSession, tables_dir: str, stored: tuple[str, str, str] | None = None) -> DataFrame:
    return _browse(spark, tables_dir, "backrun", stored)


def order_bundle_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.order_bundle_members(bundle_members(Captures(spark, tables_dir)))


def latest_bundle_blocks(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return fd.latest_blocks(bundle_blocks(Captures(spark, tables_dir)), k)


def mev_report_by_miner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and block miner: bundles by class (the four classes add up to total)."""
    c = Captures(spark, tables_dir)
    b = c.bundles(1)
    miners = bundle_blocks(c).select("block_number", "miner")
    j = b.join(miners, "block_number", "left")
    cls = F.col("mev_class")
    return j.groupBy("run_id", "miner").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(cls == "sandwich").alias("sandwich"),
        F.count_if(cls == "frontrun").alias("frontrun"), F.count_if(cls == "backrun").alias("backrun"),
        F.count_if(cls == "other").alias("other"))


def miner_bundle_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks = bundle_blocks(Captures(spark, tables_dir))
    return blocks.groupBy("miner").agg(
        F.count(F.lit(1)).alias("block_count"), F.sum("miner_reward").alias("miner_reward"),
        F.sum("coinbase_transfer").alias("coinbase_transfer"), F.sum("gas_used").alias("gas_used"))


def top_bundle_targets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` addresses most called by bundle members (routers and other on-chain programs).

    One router can be the target of ~40% of members, so members are first
    counted per (address, bundle) and only those partial counts meet per
    address; the final top-k is a distributed take-ordered.
    """
    m = bundle_members(Captures(spark, tables_dir)).filter(F.col("to_address").isNotNull())
    per_bundle = m.groupBy("to_address", "block_number", "bundle").agg(F.count(F.lit(1)).alias("n"))
    per_addr = per_bundle.groupBy("to_address").agg(
        F.sum("n").cast("long").alias("member_count"), F.count(F.lit(1)).alias("bundle_count"))
    top = per_addr.orderBy(F.col("member_count").desc(), F.col("to_address").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("member_count").desc(), F.col("to_address").asc()))
                      .cast("int").alias("rank"), "to_address", "member_count", "bundle_count")


def bundle_feed_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captures(spark, tables_dir)
    blocks = bf.flatten_bundle_blocks(c.polls)
    # a member counts for the block that it names itself
    sizes = bf.flatten_bundle_txs(c.polls).groupBy("block_number", "poll_seq").agg(F.count("*").alias("member_count"))
    return fd.feed_revisions(blocks.join(sizes, ["block_number", "poll_seq"], "left").fillna(0, ["member_count"]))


def dark_share_by_miner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and bundle-block miner: timed transactions in their blocks and the share
    that bypassed the public mempool, to see which miners carry private order flow."""
    c = Captures(spark, tables_dir)
    blocks = c.bundle_blocks.select("block_number", "miner")
    t = c.timing().select("run_id", "block_number", "is_dark").join(blocks, "block_number")
    return t.groupBy("run_id", "miner").agg(
        F.count_distinct("block_number").alias("block_count"), F.count(F.lit(1)).alias("tx_count"),
        F.count_if("is_dark").alias("dark_count")).withColumn(
        "dark_share", F.col("dark_count") / F.col("tx_count"))
