"""Timing rows dumped from older collector databases.

The dump uses the old column names (``index`` for the position in the block)
and 0/1 flags. Two dumps overlap, so a hash can appear twice, in either case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.schemas import DEC

ARCHIVE_COLUMNS = [
    "hash", "block_number", "tx_index", "gas", "gas_price", "arrival_time", "inclusion_time",
    "is_warm", "is_dark", "delay_ms", "arrival_index", "inclusion_index", "arrival_block",
]


def typed_archive_rows(raw: DataFrame) -> DataFrame:
    """Rename and widen to the timing table's types; 0/1 flags become booleans."""
    return raw.select(
        F.lower("hash").alias("hash"),
        F.col("block_number").cast("long").alias("block_number"),
        F.col("index").cast("int").alias("tx_index"),
        F.col("gas").cast("long").alias("gas"),
        F.col("gas_price").cast(DEC).alias("gas_price"),
        F.col("arrival_time").cast("timestamp_ntz").alias("arrival_time"),
        F.col("inclusion_time").cast("timestamp_ntz").alias("inclusion_time"),
        (F.col("is_warm") != 0).alias("is_warm"),
        (F.col("is_dark") != 0).alias("is_dark"),
        F.col("delay_ms").cast("long").alias("delay_ms"),
        F.col("arrival_index").cast("long").alias("arrival_index"),
        F.col("inclusion_index").cast("long").alias("inclusion_index"),
        F.col("arrival_block").cast("long").alias("arrival_block"),
    )


def import_timing_archive(raw: DataFrame) -> DataFrame:
    """One typed row per hash: earliest arrival (nulls last), then lowest indexes.

    Picked with one aggregate over a sortable struct, so duplicates collapse
    map-side before the shuffle on hash.
    """
    t = typed_archive_rows(raw)
    order = F.struct(
        F.col("arrival_time").isNull().alias("k0"), F.col("arrival_time").alias("k1"),
        F.col("inclusion_index").isNull().alias("k2"), F.col("inclusion_index").alias("k3"),
        F.col("arrival_index").isNull().alias("k4"), F.col("arrival_index").alias("k5"))
    payload = F.struct(*[F.col(c) for c in ARCHIVE_COLUMNS[1:]])
    best = t.groupBy("hash").agg(F.min(F.struct(order.alias("o"), payload.alias("p"))).alias("m"))
    return best.select("hash", *[F.col(f"m.p.{c}").alias(c) for c in ARCHIVE_COLUMNS[1:]])
