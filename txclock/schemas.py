"""Fixed schemas of the captured inputs and of the stored tables.

Inputs are always read under these schemas (never inferred), so a stray file
with another layout fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

TS = T.TimestampNTZType()
DEC = T.DecimalType(38, 0)

MEMPOOL_SIGHTINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("seen_at", TS),
    T.StructField("hash", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

BLOCK_HEADS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("seen_at", TS),
    T.StructField("block_number", T.LongType()),
    T.StructField("run_id", T.StringType()),
])

RAW_BODY_ENTRY = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("transactionIndex", T.StringType()),
    T.StructField("gas", T.StringType()),
    T.StructField("gasPrice", T.StringType()),
])

BLOCK_BODIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("transactions", T.ArrayType(RAW_BODY_ENTRY)),
])

BUNDLE_POLLS = T.StructType([
    T.StructField("poll_seq", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("polled_at", TS),
    T.StructField("response", T.StringType()),
])

LEGACY_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TIMING_ARCHIVE = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.DecimalType(20, 0)),
    T.StructField("arrival_time", TS),
    T.StructField("inclusion_time", TS),
    T.StructField("is_warm", T.ByteType()),
    T.StructField("is_dark", T.ByteType()),
    T.StructField("delay_ms", T.IntegerType()),
    T.StructField("arrival_index", T.LongType()),
    T.StructField("inclusion_index", T.LongType()),
    T.StructField("arrival_block", T.LongType()),
])

BITMAP_CELLS = T.StructType([
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

STORED_TIMING = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.DecimalType(20, 0)),
    T.StructField("arrival_time", TS),
    T.StructField("inclusion_time", TS),
    T.StructField("is_warm", T.BooleanType()),
    T.StructField("is_dark", T.BooleanType()),
    T.StructField("delay_ms", T.LongType()),
    T.StructField("arrival_index", T.LongType()),
    T.StructField("inclusion_index", T.LongType()),
    T.StructField("arrival_block", T.LongType()),
])

STORED_BUNDLE_TXS = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("bundle", T.IntegerType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("eoa_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("gas_price", DEC),
    T.StructField("coinbase_transfer", DEC),
    T.StructField("total_miner_reward", DEC),
])

# What bundle features need of a member.
BUNDLE_MEMBERS = T.StructType(STORED_BUNDLE_TXS.fields[:4])

RAW_TABLES = {
    "mempool_sightings": MEMPOOL_SIGHTINGS,
    "block_heads": BLOCK_HEADS,
    "block_bodies": BLOCK_BODIES,
    "bundle_polls": BUNDLE_POLLS,
    "legacy_lines": LEGACY_LINES,
    "timing_archive": TIMING_ARCHIVE,
    "bitmap_cells": BITMAP_CELLS,
    "stored_timing": STORED_TIMING,
    "stored_bundle_txs": STORED_BUNDLE_TXS,
}

# One decoded block body entry, as carried in the capture log.
INCLUDED_TX = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", DEC),
])

CAPTURE_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("seen_at", TS),
    T.StructField("kind", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("transactions", T.ArrayType(INCLUDED_TX)),
])

TIMING_COLUMNS = [
    "run_id", "hash", "block_number", "tx_index", "gas", "gas_price", "arrival_time",
    "inclusion_time", "is_warm", "is_dark", "delay_ms", "arrival_index", "inclusion_index",
    "arrival_block",
]

TX_TIMING = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", DEC),
    T.StructField("arrival_time", TS),
    T.StructField("inclusion_time", TS),
    T.StructField("is_warm", T.BooleanType()),
    T.StructField("is_dark", T.BooleanType()),
    T.StructField("delay_ms", T.LongType()),
    T.StructField("arrival_index", T.LongType()),
    T.StructField("inclusion_index", T.LongType()),
    T.StructField("arrival_block", T.LongType()),
])

BUNDLE_TX_COLUMNS = [
    "hash", "member_index", "bundle", "block_number", "eoa_address", "to_address",
    "gas_used", "gas_price", "coinbase_transfer", "total_miner_reward",
]

BUNDLE_BLOCK_COLUMNS = [
    "block_number", "miner_reward", "miner", "coinbase_transfer", "gas_used", "gas_price",
    "bundle_count",
]

BUNDLE_COLUMNS = [
    "run_id", "block_number", "bundle", "tx_count", "is_first_dark", "is_last_dark",
    "not_dark_count", "min_delay_ms", "max_delay_ms", "sum_delay_ms", "is_within_n", "mev_class",
]

REJECTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("ref_id", T.LongType()),
    T.StructField("item", T.IntegerType()),
    T.StructField("sub_item", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
