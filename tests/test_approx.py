"""Approximate reports stay within their stated error of the exact answer."""

import math
import os
import random

from pyspark.sql import functions as F

from txclock.operators.analytics import approx_delay_percentiles, approx_distinct_pending
from txclock.plans.context import Captures


def test_distinct_pending_within_five_percent(spark, data_dir):
    s = Captures(spark, os.path.join(data_dir, "sf0.01")).sightings
    got = {(r.run_id, r.hour): (r.sightings, r.approx_hashes) for r in approx_distinct_pending(s).collect()}
    exact = s.groupBy("run_id", F.date_trunc("hour", "seen_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("hash").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        n, approx = got[(r.run_id, r.hour)]
        assert n == r.n and abs(approx - r.d) <= 0.05 * r.d


def test_delay_percentiles_rank_error(spark):
    # made-up timing rows for the test: skewed waits, some cold or dark rows that must not count
    rng = random.Random(11)
    rows = [("r", rng.random() > 0.1, rng.random() < 0.2, int(rng.expovariate(1 / 8000)) + 1) for _ in range(5000)]
    t = spark.createDataFrame(rows, "run_id string, is_warm boolean, is_dark boolean, delay_ms long")
    got = approx_delay_percentiles(t).first()
    vals = sorted(d for _, warm, dark, d in rows if warm and not dark)
    n = len(vals)
    assert got.tx_count == n
    for q, v in ((0.5, got.p50_ms), (0.9, got.p90_ms), (0.99, got.p99_ms)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n
