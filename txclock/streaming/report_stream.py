"""Streaming reports over the timing rows the streaming timing job emits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txclock.operators.reports import delay_distribution
from txclock.schemas import TX_TIMING
from txclock.sinks import read_stored, replace_table


def run_delay_distribution_stream(spark: SparkSession, timing_path: str, work_dir: str) -> DataFrame:
    """Keep the per-run block-delay histogram current over a growing timing table.

    A streaming aggregation: counts live in the checkpointed state store, so
    each timing row counts once across restarts. Each batch replaces the
    stored histogram with the complete current counts.
    """
    w = work_dir.rstrip("/")
    rows = spark.readStream.schema(TX_TIMING).parquet(timing_path)
    hist = delay_distribution(rows)

    def store(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, f"{w}/delay_distribution")

    q = (hist.writeStream.outputMode("complete").foreachBatch(store)
         .option("checkpointLocation", f"{w}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return read_stored(spark, f"{w}/delay_distribution").select(
        "run_id", F.col("block_delay").cast("long"), F.col("count").cast("long"))
