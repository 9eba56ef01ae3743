"""Raw-input parsing: hex quantities, hashes, the bundle feed JSON and legacy lines."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import full_hash, raw_capture_frames
from txclock.schemas import BLOCK_BODIES, BLOCK_HEADS, BUNDLE_POLLS, LEGACY_LINES, MEMPOOL_SIGHTINGS
from txclock.sources import bundle_feed as bf
from txclock.sources.captures import body_entry_rejects, decode_block_inclusions, parse_sightings
from txclock.sources.legacy import legacy_order

T0 = datetime(2024, 1, 1)
H = full_hash("x")


def test_hex_quantities_decode_and_reject(spark):
    heads = spark.createDataFrame([(1, T0, 10, "r")], BLOCK_HEADS)
    body = [(H, "0x0", "0x5208", "0xffffffffffffffff"), (full_hash("y"), "0x1", "0x1z", "0x1"),
            (full_hash("z"), "0x2", "0x", "0x1"), (full_hash("w"), "0x3", "0x" + "1" * 17, "0x1"),
            ("0xnothex", "0x4", "0x1", "0x1"), (full_hash("v").upper().replace("0X", "0x"), "0X5", "0x1", "0x1")]
    bodies = spark.createDataFrame([(1, "r", "0xa", body)], BLOCK_BODIES)
    rows = decode_block_inclusions(heads, bodies).orderBy("pos").collect()
    assert [(r.pos, r.gas, r.gas_price) for r in rows] == [(0, 21000, Decimal("18446744073709551615"))]
    rejects = {(r.item, r.reason) for r in body_entry_rejects(bodies).collect()}
    assert rejects == {(1, "bad_quantity"), (2, "bad_quantity"), (3, "bad_quantity"), (4, "bad_hash"),
                       (5, "bad_quantity")}


def test_null_body_and_missing_head_give_no_rows(spark):
    heads = spark.createDataFrame([(1, T0, 10, "r"), (2, T0, 11, "r")], BLOCK_HEADS)
    bodies = spark.createDataFrame([(1, "r", "0xa", None), (3, "r", "0xc", [(H, "0x0", "0x1", "0x1")])],
                                   BLOCK_BODIES)
    assert decode_block_inclusions(heads, bodies).count() == 0


def test_sightings_lower_case_dedup_and_reject(spark):
    # made-up hashes for the test: one upper-case, one padded, one short, one null
    rows = [(1, T0, H.upper().replace("0X", "0x"), "r"), (1, T0, H.upper().replace("0X", "0x"), "r"),
            (2, T0, " " + H, "r"), (3, T0, H[:-1], "r"), (4, T0, None, "r")]
    good, bad = parse_sightings(spark.createDataFrame(rows, MEMPOOL_SIGHTINGS))
    assert [(r.seq, r.hash) for r in good.collect()] == [(1, H)]
    assert sorted(r.ref_id for r in bad.collect()) == [2, 3, 4]


def test_sighting_matches_inclusion_without_case(spark):
    from txclock.operators.timing import build_timing
    s, h, b = raw_capture_frames(spark)
    good, _ = parse_sightings(s)
    t = build_timing(good, h, decode_block_inclusions(h, b), backlog=2, margin=0)
    row = t.filter(F.col("hash") == full_hash("c")).first()
    assert row.is_dark is False and row.delay_ms == 10000


def _polls(spark, responses):
    rows = [(i + 1, "r", datetime(2024, 1, 1, 0, 0, i), r) for i, r in enumerate(responses)]
    return bf.parse_bundle_polls(spark.createDataFrame(rows, BUNDLE_POLLS))


def test_feed_numbers_exact_and_rejects(spark):
    ok = ('{"blocks":[{"block_number":5,"miner_reward":12,"miner":"0xAB","coinbase_transfers":"12",'
          '"gas_used":"7","gas_price":"20000000000000000000","transactions":[{"transaction_hash":"%s",'
          '"tx_index":0,"bundle_index":"1","block_number":"5","coinbase_transfer":1.5}]}],'
          '"latest_block_number":"9"}' % H.upper().replace("0X", "0x"))
    parsed = _polls(spark, [ok, ok[:40], '{"error":"rate limit","code":429}', None])
    blocks = bf.flatten_bundle_blocks(parsed).collect()
    assert [(b.block_number, b.miner_reward, b.coinbase_transfer, b.gas_price, b.miner) for b in blocks] == [
        (5, Decimal(12), Decimal(12), Decimal("20000000000000000000"), "0xab")]
    txs = bf.flatten_bundle_txs(parsed).collect()
    assert [(t.hash, t.bundle, t.block_number, t.coinbase_transfer) for t in txs] == [(H, 1, 5, None)]
    reasons = {(r.ref_id, r.reason) for r in bf.bundle_feed_rejects(parsed).collect()}
    assert reasons == {(2, "unparseable"), (3, "no_blocks"), (4, "null_response")}
    m = {r.poll_seq: (r.block_count, r.latest_block_number) for r in bf.poll_metrics(parsed).collect()}
    assert m == {1: (1, 9), 2: (None, None), 3: (None, None), 4: (None, None)}


def test_odd_feed_elements_cost_only_themselves(spark):
    member = '{"transaction_hash":"%s","tx_index":1,"gas_price":123456789012345678901234567890}' % H
    parsed = _polls(spark, [
        '{"blocks":["x"]}',
        '{"blocks":[{"block_number":5,"transactions":[%s,"y"]},7,null,{"block_number":"6"}],"latest_block_number":9}' % member,
        '{"a":1,"a":2,"blocks":[{"block_number":7,"block_number":8}]}',
        "{'blocks':[]}", '{"blocks":{}}', '{"blocks":"[]"}', '{"blocks":[],}', '{"blocks":[]} x', '[{"blocks":[]}]', '{"blocks":[]}'])
    assert [(r.poll_seq, r.block_number) for r in bf.flatten_bundle_blocks(parsed).orderBy("poll_seq", "block_pos").collect()] == [
        (1, None), (2, 5), (2, None), (2, None), (2, 6), (3, 8)]
    assert [(t.hash, t.gas_price) for t in bf.flatten_bundle_txs(parsed).collect()] == [(H, Decimal("123456789012345678901234567890")), (None, None)]
    assert {(r.ref_id, r.item, r.sub_item, r.reason) for r in bf.bundle_feed_rejects(parsed).collect()} == {
        (1, 0, None, "bad_block_number"), (2, 1, None, "bad_block_number"), (2, 2, None, "bad_block_number"), (2, 0, 1, "bad_hash"),
        (4, None, None, "unparseable"), (5, None, None, "no_blocks"), (6, None, None, "no_blocks"), (7, None, None, "unparseable"),
        (8, None, None, "unparseable"), (9, None, None, "no_blocks")}
    assert {r.poll_seq: r.block_count for r in bf.poll_metrics(parsed).collect() if r.block_count is not None} == {1: 1, 2: 4, 3: 1, 10: 0}


def test_legacy_lines(spark):
    lines = ["hash,block_number,tx_index,arrival_time,inclusion_time,delay_ms,arrival_index,inclusion_index",
             "a,b,c,d,e,f,5,0", "a,b,c,d,e,f,5", "a,b,c,d,e,f,5,0,9", "a,b,c,d,e,f,x,1", "",
             "a,b,c,d,e,f, 7 ,-1", "a,b,c,d,e,f, 8 , 2"]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], LEGACY_LINES)
    good, bad = legacy_order(df)
    assert sorted((r.line_no, r.arrival_index, r.inclusion_index) for r in good.collect()) == [(2, 5, 0), (8, 8, 2)]
    assert {(r.ref_id, r.reason) for r in bad.collect()} == {
        (3, "field_count"), (4, "field_count"), (5, "bad_index"), (6, "field_count"), (7, "bad_index")}
