"""Reject rows: every input row or nested item that an ingest step sets aside.

A bad row never stops a load; it lands here with where it came from and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txclock.schemas import REJECTS


def reject_rows(df: DataFrame, source: str, origin: Column, ref_id: Column, reason: Column,
                item: Column | None = None, sub_item: Column | None = None) -> DataFrame:
    """Project rejected rows onto the common reject schema."""
    none = F.lit(None).cast("int")
    return df.select(
        F.lit(source).alias("source"),
        origin.cast("string").alias("origin"),
        ref_id.cast("long").alias("ref_id"),
        (item if item is not None else none).cast("int").alias("item"),
        (sub_item if sub_item is not None else none).cast("int").alias("sub_item"),
        reason.alias("reason"),
    )


def union_rejects(*frames: DataFrame) -> DataFrame:
    """Union reject frames; repeated identical input rows give one reject row."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select([F.col(f.name).cast(f.dataType) for f in REJECTS.fields]).dropDuplicates()
