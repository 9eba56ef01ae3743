"""Predict how many blocks a public transaction waits, from its price and recent prices.

What counts is a bid's distance to the going price. The going price at an
arrival is the median gas price of the last block included before it. A
decision tree groups similar transactions; each group predicts the median wait
of its training rows, which keeps the mean absolute error low although a few
transactions wait very long.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.functions import epoch_micros
from txclock.operators.ordering import last_value_before
from txclock.session import materialize

HOUR_MICROS = 3_600_000_000
FEATURES = ["relative_price", "log2_gwei", "log_gas"]


def waiting_transactions(timing: DataFrame) -> DataFrame:
    """Public warm transactions that waited: features known at their arrival, wait in blocks, and the split.

    ``held_out`` marks arrivals in the last fifth of the time span.
    ``relative_price`` is the log2 ratio to the going price, 0 before the first block.
    """
    rows = timing.filter("is_warm and not is_dark and delay_ms > 0 and arrival_block > 0").select(
        "hash", (F.col("block_number") - F.col("arrival_block")).alias("block_delay"), epoch_micros("arrival_time").alias("at"),
        epoch_micros("inclusion_time").alias("included_at"), F.log2(F.greatest(F.col("gas_price").cast("double"), F.lit(1.0)) / 1e9).alias("log2_gwei"),
        F.log(F.greatest(F.col("gas").cast("double"), F.lit(1.0))).alias("log_gas"), F.lit(0).alias("chain"))
    going = rows.groupBy("chain", F.col("included_at").alias("at")).agg(F.median("log2_gwei").alias("going"))
    priced = last_value_before(rows.drop("included_at"), going, "going", "going", "chain", "at", HOUR_MICROS)
    span = rows.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return priced.crossJoin(F.broadcast(span)).select(
        "hash", "block_delay", F.coalesce(F.col("log2_gwei") - F.col("going"), F.lit(0.0)).alias("relative_price"), "log2_gwei", "log_gas",
        ((F.col("at") - F.col("first")) * 5 > (F.col("last") - F.col("first")) * 4).alias("held_out"))


def predict_waits(rows: DataFrame, max_depth: int = 6, min_rows: int = 40) -> DataFrame:
    """Held-out rows with ``predicted`` and ``baseline``, the training rows' median wait.

    Groups have at least ``min_rows`` training rows. Nothing to learn from gives nulls.
    """
    rows = materialize(rows)
    train, test = rows.filter(~F.col("held_out")), rows.filter("held_out")
    median = F.expr("percentile_disc(0.5) within group (order by block_delay)")
    if train.isEmpty():
        return test.withColumns({"predicted": F.lit(None).cast("double"), "baseline": F.lit(None).cast("long")})
    tree = DecisionTreeRegressor(labelCol="damped", maxDepth=max_depth, minInstancesPerNode=min_rows, leafCol="leaf", maxBins=64, seed=7)
    damped = F.log1p(F.greatest("block_delay", F.lit(0)).cast("double"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), tree]).fit(train.withColumn("damped", damped))
    waits = model.transform(train).groupBy("leaf").agg(median.cast("double").alias("predicted"))
    return (model.transform(test).join(F.broadcast(waits), "leaf").crossJoin(F.broadcast(train.agg(median.alias("baseline"))))
            .select(*rows.columns, "predicted", "baseline"))


def prediction_errors(rows: DataFrame, predicted: DataFrame) -> DataFrame:
    """One row: sizes of both parts, and the mean absolute errors of the constant and of the model."""
    counts = rows.agg(F.count_if(~F.col("held_out")).alias("train_rows"), F.count_if("held_out").alias("test_rows"))
    errors = predicted.agg(F.avg(F.abs(F.col("block_delay") - F.col("baseline"))).alias("baseline_mae_blocks"),
                           F.avg(F.abs(F.col("block_delay") - F.col("predicted"))).alias("mae_blocks"))
    return counts.crossJoin(errors)
