"""Reports over the timing and bundle tables.

Each report is one aggregation; per-run reports keep a row for every run with
timing rows, filtering through conditional aggregates rather than a WHERE so
that a run with nothing qualifying still reports a count of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def warm_anchored() -> Column:
    """Warm rows whose arrival block is known."""
    return F.col("is_warm") & (F.col("arrival_block") > 0)


def block_delay() -> Column:
    return F.col("block_number") - F.col("arrival_block")


def delay_distribution(timing: DataFrame, by_run: bool = True) -> DataFrame:
    """Histogram of block delay over warm rows with a known arrival block."""
    keys = ["run_id"] if by_run else []
    return (timing.filter(F.coalesce(warm_anchored(), F.lit(False)))
            .groupBy(*keys, block_delay().alias("block_delay"))
            .agg(F.count(F.lit(1)).alias("count")))


def stats_filter(mempool_only: bool) -> Column:
    cond = warm_anchored() & (F.col("block_number") > 0)
    if mempool_only:
        cond = cond & ~F.col("is_dark") & (F.col("delay_ms") > 0)
    return F.coalesce(cond, F.lit(False))


def _stats_aggs(q: Column) -> list[Column]:
    bd = F.when(q, block_delay()).cast("double")
    ms = F.when(q, F.col("delay_ms")).cast("double")
    return [
        F.min(F.when(q, F.col("arrival_time"))).alias("from_time"),
        F.max(F.when(q, F.col("arrival_time"))).alias("to_time"),
        F.count_if(q).cast("long").alias("tx_count"),
        F.avg(bd).alias("avg_inclusion_delay_blocks"),
        F.stddev_pop(bd).alias("stdev_inclusion_delay_blocks"),
        F.avg(ms).alias("avg_inclusion_delay_ms"),
        F.stddev_pop(ms).alias("stdev_inclusion_delay_ms"),
    ]


def delay_stats(timing: DataFrame, mempool_only: bool = False, by_run: bool = True) -> DataFrame:
    """Arrival range, count, mean and population deviation of delay (blocks and ms).

    Dark rows count with their zero delays unless ``mempool_only``.
    """
    aggs = _stats_aggs(stats_filter(mempool_only))
    return timing.groupBy("run_id").agg(*aggs) if by_run else timing.agg(*aggs)


def mempool_delay_stats(timing: DataFrame, by_run: bool = True) -> DataFrame:
    return delay_stats(timing, mempool_only=True, by_run=by_run)


def mev_report(bundles: DataFrame) -> DataFrame:
    """Per run: bundle total and class counts, over all bundles and within n blocks."""
    cls = F.col("mev_class")
    cl = F.col("is_within_n")

    def n(cond):
        return F.count_if(cond).cast("long")

    return bundles.groupBy("run_id").agg(
        n(F.lit(True)).alias("total"), n(cls == "sandwich").alias("sandwich"),
        n(cls == "frontrun").alias("frontrun"), n(cls == "backrun").alias("backrun"),
        n(cl).alias("total_cl"), n(cl & (cls == "sandwich")).alias("sandwich_cl"),
        n(cl & (cls == "frontrun")).alias("frontrun_cl"), n(cl & (cls == "backrun")).alias("backrun_cl"))


BROWSE_COLUMNS = [
    "run_id", "block_number", "bundle", "tx_count", "is_first_dark", "is_last_dark", "not_dark_count",
    "min_delay_ms", "max_delay_ms", "sum_delay_ms", "is_within_n", "hash", "member_index", "eoa_address",
    "to_address", "gas_used", "gas_price", "coinbase_transfer", "total_miner_reward", "inclusion_block",
    "arrival_block", "delay_ms",
]


def browse_class(bundles: DataFrame, members: DataFrame, timing: DataFrame, mev_class: str) -> DataFrame:
    """Every member of the bundles of one class, with bundle features and its timing.

    The class filter runs first, so only that class's bundles meet the member
    and timing tables. Members without a timing row in the run are left out;
    cold ones stay. Newest block first, then bundle, then member index.
    """
    b = bundles.filter(F.col("mev_class") == mev_class).drop("mev_class")
    m = members.select("hash", "block_number", "bundle", "member_index", "eoa_address", "to_address",
                       "gas_used", "gas_price", "coinbase_transfer", "total_miner_reward")
    t = timing.select("run_id", "hash", F.col("block_number").alias("inclusion_block"), "arrival_block",
                      "delay_ms")
    same_bundle = b["block_number"].eqNullSafe(m["block_number"]) & b["bundle"].eqNullSafe(m["bundle"])
    j = b.join(m, same_bundle).drop(m["block_number"], m["bundle"]).join(t, ["run_id", "hash"])
    return j.select(*BROWSE_COLUMNS).orderBy(F.col("block_number").desc(), "bundle", "member_index")
