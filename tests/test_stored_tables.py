"""Reordering and the waiting-time model on rows that the tests build."""

import os
import random

from pyspark.sql import functions as F

from txclock.operators.price_model import predict_waits, prediction_errors, waiting_transactions
from txclock.operators.reordering import reordering_by_block
from txclock.plans.stored_jobs import inclusion_delay_model_metrics


def _blocks(spark, rows):
    return spark.createDataFrame([(*r, True, False) for r in rows], "block_number long, arrival_index long, inclusion_index long, is_warm boolean, is_dark boolean")


def test_inversions_equal_brute_force_with_ties_and_pieces(spark):
    rng = random.Random(5)
    rows = [(b, rng.randrange(40), rng.randrange(10**9) if b % 2 else rng.randrange(40)) for b in range(12) for _ in range(1 + b * 9)]
    rows += [(20, k, k) for k in range(50)] + [(21, k, -k) for k in range(50)]
    rows += [rows[-1], rows[-1]]
    expected = {}
    for b in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == b]
        n = sum(x[0] < y[0] and x[1] > y[1] for x in own for y in own)
        expected[b] = (len(own), n, n / (len(own) * (len(own) - 1) / 2) if len(own) > 1 else None)
    for piece_bits in (2, 16):
        got = {r[0]: tuple(r)[1:] for r in reordering_by_block(_blocks(spark, rows), piece_bits).collect()}
        assert got == expected
    assert expected[20][2] == 0


def test_a_block_of_a_million_transactions_forms_no_pairs(spark):
    n = 1_000_000
    block = spark.range(n).select(F.lit(7).cast("long").alias("block_number"), F.col("id").alias("arrival_index"), (n - F.col("id")).alias("inclusion_index"),
                                  F.lit(True).alias("is_warm"), F.lit(False).alias("is_dark"))
    assert tuple(reordering_by_block(block).first()) == (7, n, n * (n - 1) // 2, 1.0)


def _market(spark, follows_price: bool):
    """Made-up transactions: the going price drifts, and low bids wait longer if the price matters."""
    rng, rows = random.Random(9), []
    for k in range(6000):
        going = 30 + 20 * ((k // 500) % 3)
        price = going * 2 ** rng.gauss(0, 1)
        wait = 1 + (price < going * 0.7) * rng.randrange(3, 9) if follows_price else rng.choice([1, 1, 2, 5])
        rows.append((f"h{k}", k // 10 + wait, k // 10, int(price * 1e9), 21000, k * 1_200_000, (k // 10 + wait) * 12_000_000))
    frame = spark.createDataFrame(rows, "hash string, block_number long, arrival_block long, gas_price long, gas long, a long, i long")
    at = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    return frame.withColumns({"arrival_time": F.timestamp_add("MICROSECOND", F.col("a"), at), "inclusion_time": F.timestamp_add("MICROSECOND", F.col("i"), at),
                              "delay_ms": F.lit(5), "is_warm": F.lit(True), "is_dark": F.lit(False)}).where("arrival_block > 0")


def test_the_model_learns_from_recent_prices_and_harms_nothing_without_a_signal(spark):
    for follows_price, limit in ((True, 0.6), (False, 1.05)):
        rows = waiting_transactions(_market(spark, follows_price))
        errors = prediction_errors(rows, predict_waits(rows)).first()
        assert errors["test_rows"] > 1000 and errors["mae_blocks"] < limit * errors["baseline_mae_blocks"]


def test_the_going_price_comes_from_earlier_inclusions_only(spark):
    frame = _market(spark, True).where("a < 60000000")
    rows = {r["hash"]: r for r in frame.collect()}
    for r in waiting_transactions(frame).collect():
        own = rows[r["hash"]]
        assert (r["relative_price"] == 0) == (not any(x["i"] < own["a"] for x in rows.values())) or len(rows) < 2


def test_predictions_are_stored_and_empty_tables_give_nulls(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "waits")
    errors = inclusion_delay_model_metrics(spark, os.path.join(data_dir, "sf0.1"), path).first()
    assert spark.read.parquet(path).count() == errors["test_rows"] >= 1000
    assert errors["mae_blocks"] < errors["baseline_mae_blocks"]
    none = waiting_transactions(_market(spark, True).limit(0))
    assert tuple(prediction_errors(none, predict_waits(none)).first()) == (0, 0, None, None)
