"""Reports over warm rows and over two runs with known answers, and jobs that store tables."""

import os

import pytest

from tests.fixtures import at, timing_frames
from txclock.operators import analytics, reports
from txclock.operators.timing import build_timing
from txclock.plans import report_jobs, timing_jobs


@pytest.fixture(scope="module")
def warm_timing(spark):
    """Five warm rows: two dark ones, and delays of 1, 1 and 3 blocks."""
    return build_timing(*timing_frames(spark), backlog=2, margin=0)


def test_delay_distribution(warm_timing):
    got = {r["block_delay"]: r["count"] for r in reports.delay_distribution(warm_timing).collect()}
    assert got == {0: 2, 1: 2, 3: 1}


@pytest.mark.parametrize("mempool_only, count", [(False, 5), (True, 3)])
def test_delay_stats(warm_timing, mempool_only, count):
    got = reports.delay_stats(warm_timing, mempool_only).first()
    assert got["tx_count"] == count
    assert got["avg_inclusion_delay_blocks"] == pytest.approx(5 / count)
    assert got["avg_inclusion_delay_ms"] == pytest.approx(53999 / count)
    assert (got["from_time"], got["to_time"]) == (at(3000), at(26000) if mempool_only else at(37000))


def test_two_observers_disagree(spark):
    timing = spark.createDataFrame([("r1", "a", True, 7), ("r2", "a", False, 7), ("r1", "b", True, 8), ("r2", "b", True, 8)],
                                   "run_id string, hash string, is_dark boolean, block_number long")
    assert [tuple(r) for r in analytics.observer_dark_disagreement(timing).collect()] == [("a", 2, 1, 7)]
    first = spark.createDataFrame([("r1", "a", at(5)), ("r2", "a", at(2)), ("r1", "b", at(1))],
                                  "run_id string, hash string, first_seen_at timestamp_ntz")
    got = {r["hash"]: (r["run_count"], r["first_run"], r["spread_ms"])
           for r in analytics.observer_first_sightings(first).collect()}
    assert got == {"a": (2, "r2", 3), "b": (1, "r1", 0)}


def test_a_second_run_adds_nothing_and_reports_read_the_stored_table(spark, data_dir, scratch_dir):
    tables, paths = os.path.join(data_dir, "odd"), [os.path.join(scratch_dir, n) for n in ("timing", "rejects")]
    if not os.path.exists(tables):
        tables = os.path.join(data_dir, "sf0.001")
    sizes = []
    for _ in range(2):
        timing = timing_jobs.capture_to_timing(spark, tables, *paths)
        sizes.append((timing.count(), spark.read.parquet(paths[1]).count()))
    assert sizes[0] == sizes[1] and min(sizes[0]) > 0
    stored, built = (sorted(map(str, report_jobs.dark_share_by_block(spark, tables, p).collect())) for p in (paths[0], None))
    assert stored == built
