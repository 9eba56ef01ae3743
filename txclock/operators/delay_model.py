"""A block-delay model for fee advice: how many blocks a public transaction will wait.

Training rows are lit timing rows that waited (delay_ms > 0) with a known
arrival block, excluding each run's start-up backlog (whose arrival times are
only the observer's start). Features, all computed with Spark expressions:

* ``log2_gwei``: log2 of the gas price in gwei,
* ``log_gas``: natural log of the gas limit,
* ``since_head_s``: seconds from the arrival block's head to the arrival,
* ``arrivals_before``: first sightings of the previous block interval (how
  busy the mempool was, as far as it is known at the arrival).

A gradient-boosted tree regressor (Spark ML) with absolute loss (waits are
heavy-tailed, so it targets the median wait) is fitted on a deterministic
hash split; the held-out rows come back with their prediction. Fitting passes
over the features many times, so they are stored first.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.functions import epoch_micros
from txclock.session import scratch_path
from txclock.sinks import read_as, replace_table

FEATURES = ["log2_gwei", "log_gas", "since_head_s", "arrivals_before"]
# One row in five (by hash) is held out for evaluation.
HOLDOUT_BUCKETS = 5


def delay_features(timing: DataFrame, heads: DataFrame, first_blocks: DataFrame, backlog: DataFrame,
                   broadcast_blocks: bool = False) -> DataFrame:
    """The rows to learn from and to predict, with their features and the split.

    ``broadcast_blocks`` sends the tables with a row per run or block to the
    timing rows, which then stay where they are; set it only when heads were counted.
    """
    head_at = heads.groupBy("run_id", "block_number").agg(F.min("seen_at").alias("head_at"))
    busy = (first_blocks.filter(F.col("arrival_block").isNotNull())
            .groupBy("run_id", (F.col("arrival_block") + 1).alias("arrival_block"))
            .agg(F.count(F.lit(1)).alias("arrivals_before")))
    blocks = head_at.withColumnRenamed("block_number", "arrival_block").join(busy, ["run_id", "arrival_block"], "full")
    per_run = backlog.select("run_id", F.col("backlog_hashes").alias("_b"))
    if broadcast_blocks:
        blocks, per_run = F.broadcast(blocks), F.broadcast(per_run)
    rows = (timing.filter(~F.col("is_dark") & (F.col("delay_ms") > 0) & (F.col("arrival_block") > 0)
                          & (F.col("gas_price") > 0) & (F.col("gas") > 0))
            .join(per_run, "run_id", "left")
            .filter(F.col("arrival_index") >= F.coalesce("_b", F.lit(0))))
    return rows.join(blocks, ["run_id", "arrival_block"], "left").select(
        "run_id", "hash",
        (F.col("block_number") - F.col("arrival_block")).cast("double").alias("block_delay"),
        F.log2(F.col("gas_price").cast("double") / F.lit(1e9)).alias("log2_gwei"),
        F.log(F.col("gas").cast("double")).alias("log_gas"),
        F.coalesce((epoch_micros("arrival_time") - epoch_micros("head_at")) / F.lit(1e6), F.lit(0.0))
         .alias("since_head_s"),
        F.coalesce("arrivals_before", F.lit(0)).cast("double").alias("arrivals_before"),
        (F.pmod(F.xxhash64("hash"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"))


def fit_and_predict(features: DataFrame, max_iter: int = 30, max_depth: int = 4) -> DataFrame:
    """Fit on the training rows; return held-out rows with ``predicted_block_delay``."""
    # only held-out rows are named in the result
    features = features.withColumn("hash", F.when(F.col("held_out"), F.col("hash")))
    path = scratch_path(features.sparkSession, "delay-features")
    replace_table(features, path)
    features = read_as(features, path)
    train = features.filter(~F.col("held_out"))
    test = features.filter(F.col("held_out"))
    out_cols = ["run_id", "hash", "block_delay", *FEATURES]
    if train.limit(1).count() == 0:
        return test.select(*out_cols, F.lit(None).cast("double").alias("predicted_block_delay"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip"),
        GBTRegressor(featuresCol="features", labelCol="block_delay", maxIter=max_iter, maxDepth=max_depth,
                     lossType="absolute", seed=7),
    ]).fit(train)
    return model.transform(test).select(*out_cols, F.col("prediction").alias("predicted_block_delay"))
