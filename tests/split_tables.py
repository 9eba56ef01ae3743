"""Write captured tables as several part files each, to drive streams in many batches."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txclock.sources.tables import read_table


def split_by(spark: SparkSession, tables_dir: str, out_dir: str, name: str, order_col: str, parts: int) -> None:
    """Write ``name`` as ``parts`` files in ``order_col`` order, oldest file first."""
    df = read_table(spark, tables_dir, name)
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        df.write.parquet(os.path.join(out_dir, name + ".parquet", "part-0"))
        return
    os.makedirs(os.path.join(out_dir, name + ".parquet"), exist_ok=True)
    width = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.filter((F.col(order_col) >= lo + i * width) & (F.col(order_col) < lo + (i + 1) * width))
        target = os.path.join(out_dir, "_staging", name, f"chunk-{i:04d}")
        chunk.coalesce(1).write.parquet(target)
        for f in os.listdir(target):
            if f.endswith(".parquet"):
                os.replace(os.path.join(target, f), os.path.join(out_dir, name + ".parquet", f"part-{i:04d}.parquet"))
