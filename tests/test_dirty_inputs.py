"""Odd rows: text after JSON, line breaks after hashes, null keys, members of another block."""

import os

from pyspark.sql import functions as F

from txclock.functions.hashes import HASH_PATTERN
from txclock.plans import bundle_jobs
from txclock.sinks import insert_if_absent, read_stored
from txclock.sources.bundle_feed import parse_bundle_polls


def test_only_strict_json_with_an_array_of_blocks_is_usable(spark):
    expected = {
        '{"blocks":[],"latest_block_number":5}': None, '{"blocks":[]} ': None,
        '{"blocks":[{"block_number":1,"transactions":{}},{"block_number":2,"transactions":[]}]}': None,
        '{"blocks":{}}': "no_blocks", '{"blocks":"x"}': "no_blocks", "null": "no_blocks", '{"a":1}': "no_blocks",
        '{"blocks":[]} x': "unparseable", "{'blocks':[]}": "unparseable", '{"blocks":[': "unparseable", None: "null_response",
    }
    polls = spark.createDataFrame([(i, "r", r) for i, r in enumerate(expected)], "poll_seq long, run_id string, response string")
    got = parse_bundle_polls(polls.withColumn("polled_at", F.lit(None).cast("timestamp_ntz"))).orderBy("poll_seq").collect()
    assert [row["reason"] for row in got] == list(expected.values())
    assert len(got[2]["j"]["blocks"]) == 2


def test_a_hash_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("0x" + "a" * 64,), ("0x" + "a" * 64 + "\n",)], "hash string")
    assert [r[0] for r in rows.select(F.rlike("hash", F.lit(HASH_PATTERN))).collect()] == [True, False]


def test_rows_with_null_keys_are_stored_once(spark, scratch_dir):
    rows = spark.createDataFrame([("feed", None), ("feed", 1)], "source string, item int")
    path = os.path.join(scratch_dir, "rejects")
    for _ in range(2):
        insert_if_absent(rows, path, ["source", "item"])
    assert read_stored(spark, path).count() == 2


def test_a_member_counts_for_the_block_it_names(spark, scratch_dir):
    block = '{"blocks":[{"block_number":7,"miner_reward":1,"transactions":[%s]}]}'
    member = '{"transaction_hash":"0x' + "b" * 64 + '","block_number":%d,"bundle_index":0,"tx_index":0}'
    rows = [(1, "r", block % (member % 7)), (2, "r", block % (member % 8))]
    polls = spark.createDataFrame(rows, "poll_seq long, run_id string, response string").withColumn(
        "polled_at", F.expr("timestamp_ntz'2026-01-01 00:00:00'"))
    polls.write.parquet(os.path.join(scratch_dir, "bundle_polls.parquet"))
    got = bundle_jobs.bundle_feed_revisions(spark, scratch_dir).collect()
    assert [(r["block_number"], r["first_members"], r["last_members"]) for r in got] == [(7, 1, 0)]
