"""Jobs over the tables that a collector has stored: ``stored_timing`` and ``stored_bundle_txs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txclock.operators import price_model, reordering, stored_reports
from txclock.plans.timing_jobs import timing_table
from txclock.session import scratch_path
from txclock.sinks import read_as, replace_table
from txclock.sources.tables import read_table


def reordering_by_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far miners departed from arrival order in each block."""
    return reordering.reordering_by_block(read_table(spark, tables_dir, "stored_timing"))


def refresh_stored_bundles(spark: SparkSession, tables_dir: str, bundles_path: str | None = None) -> DataFrame:
    """Recompute all bundles of the stored members and replace the bundle table."""
    bundles = stored_reports.stored_bundles(read_table(spark, tables_dir, "stored_bundle_txs"), read_table(spark, tables_dir, "stored_timing"))
    bundles_path = bundles_path or scratch_path(spark, "stored-bundles")
    replace_table(bundles, bundles_path)
    return read_as(bundles, bundles_path)


def stored_mev_revenue(spark: SparkSession, tables_dir: str, bundles_path: str | None = None) -> DataFrame:
    """What bundles of each class paid miners, day by day, after a refresh of the bundle table."""
    return stored_reports.mev_revenue(refresh_stored_bundles(spark, tables_dir, bundles_path),
                                      read_table(spark, tables_dir, "stored_bundle_txs"), read_table(spark, tables_dir, "stored_timing"))


def audit_mev_classes(spark: SparkSession, tables_dir: str, bundles_path: str | None = None) -> DataFrame:
    """Whether classes agree with addresses: the attacker should hold both ends of a sandwich."""
    return stored_reports.class_audit(refresh_stored_bundles(spark, tables_dir, bundles_path), read_table(spark, tables_dir, "stored_bundle_txs"))


def delay_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting times by hour and price, as advice on fees."""
    return stored_reports.delay_by_hour_of_day(read_table(spark, tables_dir, "stored_timing"))


def inclusion_delay_model_metrics(spark: SparkSession, tables_dir: str, predictions_path: str | None = None) -> DataFrame:
    """Errors of the waiting-time model on later transactions; stores each one's actual and predicted wait."""
    rows = price_model.waiting_transactions(read_table(spark, tables_dir, "stored_timing"))
    predicted = price_model.predict_waits(rows).select("hash", "block_delay", "predicted", "baseline")
    predictions_path = predictions_path or scratch_path(spark, "predicted-waits")
    replace_table(predicted, predictions_path)
    return price_model.prediction_errors(rows, read_as(predicted, predictions_path))


def consensus_timing(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the timing of all observer runs and store it, one row per transaction."""
    merged = stored_reports.consensus_timing(timing_table(spark, tables_dir))
    out_path = out_path or scratch_path(spark, "consensus-timing")
    replace_table(merged, out_path)
    return read_as(merged, out_path)
