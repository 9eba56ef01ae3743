import pytest
from pyspark.sql import functions as F

from tests.fixtures import TIMING_EXPECTED, at, timing_frames
from txclock.operators.timing import build_timing


def _rows(df):
    return {r["hash"]: (r["block_number"], r["tx_index"], r["is_dark"], r["is_warm"], r["arrival_block"],
                        r["delay_ms"], r["arrival_index"], r["inclusion_index"]) for r in df.collect()}


@pytest.mark.parametrize("width", [1 << 20, 4, 1])
def test_timing_fixture(spark, width):
    s, h, i = timing_frames(spark)
    t = build_timing(s, h, i, backlog=2, margin=0, bucket_width=width)
    assert _rows(t) == TIMING_EXPECTED


def test_backlog_threshold_is_inclusive_for_dark(spark):
    s, h, i = timing_frames(spark)
    t = build_timing(s, h, i, backlog=6, margin=0)
    warm = {r["hash"] for r in t.filter("is_warm").collect()}
    assert warm == {"d2", "f", "d3"}


def test_per_run_backlog_table(spark):
    s, h, i = timing_frames(spark)
    per_run = spark.createDataFrame([("r1", 6)], "run_id string, backlog long")
    t = build_timing(s, h, i, backlog=per_run, margin=0)
    assert {r["hash"] for r in t.filter("is_warm").collect()} == {"d2", "f", "d3"}


def test_times_cut_to_ms_after_delay(spark):
    s, h, i = timing_frames(spark)
    t = build_timing(s, h, i, backlog=2, margin=0).filter(F.col("hash") == "f").first()
    assert t["arrival_time"] == at(26000)
    assert t["delay_ms"] == 10999


def test_order_by_arrival(spark):
    from txclock.operators.ordering import order_by_arrival
    s, h, i = timing_frames(spark)
    t = order_by_arrival(build_timing(s, h, i, backlog=2, margin=0))
    assert [r.arrival_index for r in t.collect()] == [1, 2, 3, 4, 6, 9, 10]


def test_gas_price_band_is_exact_at_powers_of_two(spark):
    from decimal import Decimal

    from txclock.operators.analytics import gas_price_band
    cases = [(2 ** 5 * 10 ** 9, 5), (2 ** 5 * 10 ** 9 - 1, 4), (10 ** 9, 0), (10 ** 9 - 1, -1), (1, -30),
             (2 ** 34 * 10 ** 9, 34), (18446744073709551615, 34), (0, None), (None, None)]
    df = spark.createDataFrame([(Decimal(v) if v is not None else None,) for v, _ in cases], "gp decimal(38,0)")
    got = [r.b for r in df.select(gas_price_band(df.gp).alias("b")).collect()]
    assert got == [b for _, b in cases]
