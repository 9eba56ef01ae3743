"""Reports over the timing and bundle tables that a collector has stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.functions import ms_between
from txclock.operators.analytics import gas_price_band
from txclock.operators.bundles import KEY, build_bundles

DEC = "decimal(38,0)"


def stored_bundles(members: DataFrame, timing: DataFrame, n: int = 1) -> DataFrame:
    """Features and class of every stored bundle; the timing table counts as one run."""
    run = members.sparkSession.range(1).select(F.lit("stored").alias("run_id"))
    return build_bundles(members, timing.withColumn("run_id", F.lit("stored")), n, runs=run).drop("run_id")


def mev_revenue(bundles: DataFrame, members: DataFrame, timing: DataFrame) -> DataFrame:
    """Per day and class: bundles, how many were within n blocks, members and what they paid.

    A bundle's day is the date of its block's earliest inclusion, null without timing.
    """
    paid = members.groupBy(*KEY).agg(F.sum("coinbase_transfer").alias("coinbase_transfer"), F.sum("total_miner_reward").alias("total_miner_reward"))
    days = timing.groupBy("block_number").agg(F.to_date(F.min("inclusion_time")).alias("day"))
    return bundles.join(paid, KEY).join(days, "block_number", "left").groupBy("day", "mev_class").agg(
        F.count(F.lit(1)).alias("bundles"), F.count_if("is_within_n").alias("within_n"), F.sum("tx_count").alias("tx_count"),
        F.sum("coinbase_transfer").cast(DEC).alias("coinbase_transfer"), F.sum("total_miner_reward").cast(DEC).alias("total_miner_reward"))


def class_audit(bundles: DataFrame, members: DataFrame) -> DataFrame:
    """Per class: bundles of several transactions whose two ends share their sender or called address."""
    ends = (members.join(bundles.filter("tx_count > 1").select(*KEY, "tx_count"), KEY)
            .filter((F.col("member_index") == 0) | (F.col("member_index") == F.col("tx_count") - 1)))
    kinds = F.explode(F.create_map(F.lit("sender"), F.lower("eoa_address"), F.lit("target"), F.lower("to_address"))).alias("kind", "address")
    shared = (ends.select(*KEY, "member_index", kinds).filter("address is not null").groupBy(*KEY, "kind", "address")
              .agg((F.bool_or(F.col("member_index") == 0) & F.bool_or(F.col("member_index") > 0)).alias("shared")).filter("shared")
              .groupBy(*KEY).agg(F.bool_or(F.col("kind") == "sender").alias("sender"), F.bool_or(F.col("kind") == "target").alias("target")))
    return bundles.join(shared, KEY, "left").groupBy("mev_class").agg(
        F.count(F.lit(1)).alias("bundles"), F.count_if(F.col("tx_count") > 1).alias("multi_tx"), F.count_if("sender").alias("same_sender"),
        F.count_if("target").alias("same_target"), F.count_if(F.col("sender") & F.col("target")).alias("same_both"))


def delay_by_hour_of_day(timing: DataFrame) -> DataFrame:
    """How long public transactions waited, by hour of day and power-of-two price band in gwei."""
    rows = timing.filter("is_warm and not is_dark and delay_ms > 0 and arrival_block > 0")
    return rows.groupBy(F.hour("arrival_time").alias("hour"), gas_price_band(F.col("gas_price")).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.avg("delay_ms").alias("avg_delay_ms"),
        F.avg(F.col("block_number") - F.col("arrival_block")).alias("avg_delay_blocks"))


def consensus_timing(timing: DataFrame) -> DataFrame:
    """One row per hash over all runs; dark only if no run saw it before its block.

    The earliest lit arrival counts (the earliest dark one if there is none), and
    the earliest inclusion; ties go to the lowest run.
    """
    merged = timing.groupBy("hash").agg(
        F.count(F.lit(1)).alias("run_count"), F.count_if("is_dark").alias("dark_runs"),
        F.min(F.struct("is_dark", "arrival_time", "run_id", "arrival_block", "is_warm")).alias("a"),
        F.min(F.struct("inclusion_time", "run_id", "block_number", "tx_index", "gas", "gas_price")).alias("i"))
    delay = F.when(F.col("a.is_dark"), F.lit(0)).otherwise(ms_between("a.arrival_time", "i.inclusion_time"))
    return merged.select("hash", "run_count", "dark_runs", "a.is_dark", "a.is_warm", F.col("a.run_id").alias("arrival_run"), "a.arrival_time",
                         "a.arrival_block", "i.block_number", "i.tx_index", "i.gas", "i.gas_price", "i.inclusion_time",
                         delay.cast("long").alias("delay_ms"))
