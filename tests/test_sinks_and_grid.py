"""Insert-if-absent storage, first-poll-wins ingest and the reordering grid."""

import os
from datetime import datetime

from tests.fixtures import full_hash, timing_frames
from txclock.operators.feed import first_poll_blocks, first_poll_members, latest_blocks
from txclock.operators.timing import build_timing
from txclock.plans.archive_jobs import reorder_grid
from txclock.schemas import BUNDLE_POLLS
from txclock.sinks import absent_rows, insert_if_absent, read_stored
from txclock.sources import bundle_feed as bf


def test_timing_written_twice_keeps_seven_rows(spark, scratch_dir):
    s, h, i = timing_frames(spark)
    t = build_timing(s, h, i, backlog=2, margin=0)
    path = os.path.join(scratch_dir, "tx_timing")
    insert_if_absent(t, path, ["run_id", "hash"], partition_by=["run_id"])
    insert_if_absent(t, path, ["run_id", "hash"], partition_by=["run_id"])
    assert read_stored(spark, path).count() == 7


def test_stored_keys_do_not_pass_through_the_driver(spark, scratch_dir):
    path = os.path.join(scratch_dir, "keyed")
    insert_if_absent(spark.createDataFrame([("a", 1), (None, 2)], "k string, v int"), path, ["k"])
    new = absent_rows(spark.createDataFrame([("a", 3), (None, 4), ("b", 5)], "k string, v int"), path, ["k"])
    assert [tuple(r) for r in new.collect()] == [("b", 5)]
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()


def _block(n, reward, members):
    txs = ",".join('{"transaction_hash":"%s","tx_index":%d,"bundle_index":0,"block_number":%d}'
                   % (full_hash(m), k, n) for k, m in enumerate(members))
    return '{"block_number":%d,"miner_reward":"%d","miner":"0xM","transactions":[%s]}' % (n, reward, txs)


def test_overlapping_polls_first_wins_and_new_member_added(spark, scratch_dir):
    p1 = '{"blocks":[%s,%s,%s]}' % (_block(200, 1, ["a"]), _block(201, 1, ["b"]), _block(202, 1, ["c"]))
    p2 = '{"blocks":[%s,%s,%s]}' % (_block(201, 1, ["b"]), _block(202, 9, ["c", "d"]), _block(203, 1, ["e"]))
    rows = [(1, "r", datetime(2024, 1, 1, 0, 0, 1), p1), (2, "r", datetime(2024, 1, 1, 0, 0, 2), p2)]
    parsed = bf.parse_bundle_polls(spark.createDataFrame(rows, BUNDLE_POLLS))
    bpath, mpath = os.path.join(scratch_dir, "blocks"), os.path.join(scratch_dir, "members")
    for _ in range(2):
        insert_if_absent(first_poll_blocks(bf.flatten_bundle_blocks(parsed)), bpath, ["block_number"])
        insert_if_absent(first_poll_members(bf.flatten_bundle_txs(parsed, with_poll=True)), mpath, ["hash"])
    blocks = {r.block_number: r.miner_reward for r in read_stored(spark, bpath).collect()}
    assert blocks == {200: 1, 201: 1, 202: 1, 203: 1}
    members = read_stored(spark, mpath)
    assert members.filter("block_number = 202").count() == 2 and members.count() == 5
    assert [r.block_number for r in latest_blocks(read_stored(spark, bpath), 3).collect()] == [203, 202, 201]


def test_reorder_grid(spark):
    cells = spark.createDataFrame([(0, 0, "A"), (1, 0, "B"), (0, 1, "C"), (1, 1, "D")], "x int, y int, value string")
    order = spark.createDataFrame([(0, 2), (1, 0), (6, 1), (7, 1), (2, 9)], "arrival_index long, inclusion_index long")
    got = {(r.x, r.y): r.value for r in reorder_grid(order, cells).collect()}
    assert got == {(0, 0): "B", (1, 0): "D", (0, 1): "A", (1, 1): None}
