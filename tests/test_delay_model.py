"""The block-delay model: learns a built-in signal, and runs over the captured tables."""

import os
import random

from pyspark.sql import functions as F

from txclock.operators.delay_model import FEATURES, fit_and_predict
from txclock.plans.context import Captures
from txclock.plans.report_jobs import inclusion_delay_model


def test_model_learns_gas_price_signal(spark):
    # made-up rows for the test: cheaper transactions wait longer, plus noise
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        gwei = rng.uniform(0, 8)
        delay = max(1.0, round(9 - gwei + rng.gauss(0, 0.7)))
        rows.append(("r", f"h{i}", float(delay), gwei, rng.uniform(9, 12), rng.uniform(0, 12),
                     float(rng.randint(0, 50)), i % 5 == 0))
    feats = spark.createDataFrame(rows, "run_id string, hash string, block_delay double, log2_gwei double, "
                                  "log_gas double, since_head_s double, arrivals_before double, held_out boolean")
    out = fit_and_predict(feats)
    assert out.count() == 800
    median = out.agg(F.percentile("block_delay", 0.5)).first()[0]
    mae = out.agg(F.avg(F.abs(F.col("block_delay") - F.col("predicted_block_delay")))).first()[0]
    base = out.agg(F.avg(F.abs(F.col("block_delay") - F.lit(median)))).first()[0]
    assert mae < 0.5 * base


def test_features_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def delay(i):
        seen.add(1)
        return float(i % 7 + 1)

    feats = spark.range(500).select(
        F.lit("r").alias("run_id"), F.concat(F.lit("h"), "id").alias("hash"),
        F.udf(delay, "double")("id").alias("block_delay"), *[(F.col("id") % 9).cast("double").alias(c) for c in FEATURES],
        (F.col("id") % 5 == 0).alias("held_out"))
    out = fit_and_predict(feats, max_iter=2)
    assert {r["hash"] for r in out.collect()} == {f"h{i}" for i in range(0, 500, 5)}
    assert seen.value == 500


def test_timing_rows_are_the_same_without_inclusion_numbers(spark, data_dir):
    captures = Captures(spark, os.path.join(data_dir, "sf0.001"))
    numbered = captures.timing_plan().drop("inclusion_index")
    plain = captures.timing_plan(number_inclusions=False).drop("inclusion_index")
    assert numbered.count() > 0
    assert numbered.exceptAll(plain).isEmpty() and plain.exceptAll(numbered).isEmpty()


def test_model_runs_over_captures(spark, data_dir):
    out = inclusion_delay_model(spark, os.path.join(data_dir, "sf0.01"))
    assert set(FEATURES) <= set(out.columns)
    assert out.filter(F.col("predicted_block_delay").isNull()).count() == 0
    assert out.count() > 50
