"""Keep intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txclock.session import scratch_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame) -> DataFrame:
    """Compute a frame once, and return it as read from the shared checkpoint folder.

    Lost executors cost no more than the current step. Columns are compressed
    and later steps read only those they need. Spark frees the step's shuffle
    files when it ends, so disks hold the shuffles of one step at a time.
    """
    spark = frame.sparkSession
    path, before = scratch_path(spark, "step"), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
