"""Session helpers: a sensible SparkSession and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "txclock", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the timing jobs.

    The session time zone is pinned to UTC because every captured time is a
    UTC wall-clock value stored as TIMESTAMP_NTZ. AQE stays on so that joins
    against small per-run or per-bucket tables become broadcasts only after
    their real size has been measured, and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Jobs
    that need a scratch table or a streaming checkpoint put it below this
    folder so that it survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint root."""
    return f"{checkpoint_root(spark)}/txclock-{name}-{uuid.uuid4().hex}"


def materialize(df, cut_lineage: bool = True):
    """Compute ``df`` once for frames that several steps reuse.

    With ``cut_lineage`` and a checkpoint folder configured (the cluster's
    shared ``spark.checkpoint.dir``), the rows are written there, so losing an
    executor does not force recomputing the whole upstream plan. Otherwise the
    frame is cached (memory, spilling to disk) and a lost block is recomputed
    from its lineage.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root and cut_lineage:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
