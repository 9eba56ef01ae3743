"""Delay reports over the timing table.

Each report reads the stored table where ``timing_path`` names it, and else
builds the rows from the folder of captures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txclock.operators import analytics as an
from txclock.operators import reports as rp
from txclock.plans.context import Captures
from txclock.schemas import TX_TIMING


def _timing(spark, tables_dir, timing_path):
    return spark.read.schema(TX_TIMING).parquet(timing_path) if timing_path else Captures(spark, tables_dir).timing_plan()


def delay_distribution(spark: SparkSession, tables_dir: str, timing_path: str | None = None) -> DataFrame:
    return rp.delay_distribution(_timing(spark, tables_dir, timing_path)).orderBy("run_id", "block_delay")


def delay_stats(spark: SparkSession, tables_dir: str, timing_path: str | None = None) -> DataFrame:
    return rp.delay_stats(_timing(spark, tables_dir, timing_path))


def mempool_delay_stats(spark: SparkSession, tables_dir: str, timing_path: str | None = None) -> DataFrame:
    return rp.mempool_delay_stats(_timing(spark, tables_dir, timing_path))


def dark_share_by_block(spark: SparkSession, tables_dir: str, timing_path: str | None = None) -> DataFrame:
    return an.dark_share_by_block(_timing(spark, tables_dir, timing_path))


def hourly_inclusion_counts(spark: SparkSession, tables_dir: str, timing_path: str | None = None) -> DataFrame:
    return an.hourly_inclusion_counts(_timing(spark, tables_dir, timing_path))


def delay_by_gas_price_band(spark: SparkSession, tables_dir: str, timing_path: str | None = None) -> DataFrame:
    return an.delay_by_gas_price_band(_timing(spark, tables_dir, timing_path))


def approx_delay_percentiles(spark: SparkSession, tables_dir: str, timing_path: str | None = None) -> DataFrame:
    return an.approx_delay_percentiles(_timing(spark, tables_dir, timing_path))


def observer_dark_disagreement(spark: SparkSession, tables_dir: str, timing_path: str | None = None) -> DataFrame:
    return an.observer_dark_disagreement(_timing(spark, tables_dir, timing_path))


def inclusion_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out public transactions with their block delay and the model's prediction."""
    from txclock.operators.delay_model import delay_features, fit_and_predict
    c = Captures(spark, tables_dir)
    feats = delay_features(c.timing_plan(number_inclusions=False), c.heads, c.first_blocks, c.startup_backlog, c.few_blocks)
    return fit_and_predict(feats)
