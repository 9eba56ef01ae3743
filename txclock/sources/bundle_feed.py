"""The bundle feed: raw poll responses parsed under a fixed JSON schema.

A response is ``{"blocks": [...], "latest_block_number": n}``. Every numeric
field is read as text and converted exactly, because amounts are written both
as numbers and as quoted strings and can exceed 2^64 wei. Unusable responses
(null, cut short, error objects) are rejected with a reason, never dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txclock.functions import is_valid_hash, json_decimal, json_int, json_long
from txclock.sources.rejects import reject_rows

S = T.StringType()

FEED_TX = T.StructType([T.StructField(n, S) for n in (
    "transaction_hash", "tx_index", "bundle_index", "block_number", "eoa_address", "to_address",
    "gas_used", "gas_price", "coinbase_transfer", "total_miner_reward")])

FEED_BLOCK = T.StructType([T.StructField(n, S) for n in (
    "block_number", "miner_reward", "miner", "coinbase_transfers", "gas_used", "gas_price")]
    + [T.StructField("transactions", T.ArrayType(FEED_TX))])

CORRUPT = "_corrupt_record"

FEED_RESPONSE = T.StructType([
    T.StructField("blocks", T.ArrayType(FEED_BLOCK)),
    T.StructField("latest_block_number", S),
    T.StructField(CORRUPT, S),
])

# The same shapes with list elements as raw text, so that each can be parsed on its own.
RAW_BLOCK = T.StructType([*FEED_BLOCK.fields[:-1], T.StructField("transactions", T.ArrayType(S))])
RAW_RESPONSE = T.StructType([T.StructField("blocks", T.ArrayType(S))])


def _block_by_block(response: str) -> Column:
    """The blocks of a response in which some value is not of its expected shape.

    Spark gives up a whole list for one such element. Here an element that is
    no object becomes one without values, and the others stay.
    """
    def block(text: Column) -> Column:
        members = F.transform(F.from_json(text, RAW_BLOCK)["transactions"], lambda t: F.from_json(t, FEED_TX))
        return F.from_json(text, RAW_BLOCK).withField("transactions", members)

    return F.transform(F.from_json(response, RAW_RESPONSE)["blocks"], block)


def parse_bundle_polls(polls: DataFrame) -> DataFrame:
    """Polls plus the parsed response ``j`` and the reason it is unusable (or null).

    A response is usable when it is strict JSON with an array of blocks. An odd
    field within it is null and costs nothing else; of a repeated name the last
    value counts.
    """
    j = F.from_json("response", FEED_RESPONSE,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    parsed = polls.select("poll_seq", "run_id", "polled_at", "response", j.alias("j"))
    blocks = F.when(F.col("j")[CORRUPT].isNull(), F.col("j.blocks")).otherwise(_block_by_block("response"))
    parsed = parsed.withColumn("j", F.struct(blocks.alias("blocks"), "j.latest_block_number"))
    # the first test refuses repeated names, the second all but objects
    is_json = F.try_parse_json("response").isNotNull() | F.from_json(
        "response", "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    # the parser stops at the end of the first value and ignores what follows
    text_after_object = F.col("response").rlike(r"^\s*\{") & ~F.col("response").rlike(r"\}\s*\z")
    reason = (F.when(F.col("response").isNull(), F.lit("null_response"))
              .when(~is_json | text_after_object, F.lit("unparseable"))
              .when(F.col("j.blocks").isNull(), F.lit("no_blocks")))
    return parsed.withColumn("reason", reason).drop("response")


def poll_metrics(parsed: DataFrame) -> DataFrame:
    """Per poll: blocks returned and latest height reported (null when unusable)."""
    usable = F.col("reason").isNull()
    return parsed.select(
        "poll_seq", "run_id", "polled_at",
        F.when(usable, F.size("j.blocks").cast("long")).alias("block_count"),
        F.when(usable, json_long(F.col("j.latest_block_number"))).alias("latest_block_number"))


def _blocks(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("reason").isNull())
            .select("poll_seq", "run_id", "polled_at",
                    F.posexplode("j.blocks").alias("block_pos", "b")))


def flatten_bundle_blocks(parsed: DataFrame) -> DataFrame:
    """One row per returned block per usable poll, before any de-duplication."""
    b = F.col("b")
    return _blocks(parsed).select(
        "poll_seq", F.col("block_pos").cast("int").alias("block_pos"), "run_id", "polled_at",
        json_long(b.getField("block_number")).alias("block_number"),
        json_decimal(b.getField("miner_reward")).alias("miner_reward"),
        F.lower(b.getField("miner")).alias("miner"),
        json_decimal(b.getField("coinbase_transfers")).alias("coinbase_transfer"),
        json_long(b.getField("gas_used")).alias("gas_used"),
        json_decimal(b.getField("gas_price")).alias("gas_price"))


def flatten_bundle_txs(parsed: DataFrame, with_poll: bool = False) -> DataFrame:
    """One row per bundle member per usable poll; the block number is the member's own.

    ``with_poll`` keeps ``run_id`` and ``polled_at`` for first-poll-wins ordering.
    """
    ex = _blocks(parsed).select("poll_seq", "run_id", "polled_at", "block_pos",
                                F.posexplode("b.transactions").alias("tx_pos", "t"))
    t = F.col("t")
    cols = [
        "poll_seq", F.col("block_pos").cast("int").alias("block_pos"),
        F.col("tx_pos").cast("int").alias("tx_pos"),
        F.lower(t.getField("transaction_hash")).alias("hash"),
        json_int(t.getField("tx_index")).alias("member_index"),
        json_int(t.getField("bundle_index")).alias("bundle"),
        json_long(t.getField("block_number")).alias("block_number"),
        F.lower(t.getField("eoa_address")).alias("eoa_address"),
        F.lower(t.getField("to_address")).alias("to_address"),
        json_long(t.getField("gas_used")).alias("gas_used"),
        json_decimal(t.getField("gas_price")).alias("gas_price"),
        json_decimal(t.getField("coinbase_transfer")).alias("coinbase_transfer"),
        json_decimal(t.getField("total_miner_reward")).alias("total_miner_reward"),
    ]
    if with_poll:
        cols += ["run_id", "polled_at"]
    return ex.select(*cols)


def bundle_feed_rejects(parsed: DataFrame) -> DataFrame:
    """Unusable responses, blocks without a numeric height, members without a valid hash."""
    responses = reject_rows(parsed.filter(F.col("reason").isNotNull()), "bundle_polls",
                            F.col("run_id"), F.col("poll_seq"), F.col("reason"))
    blocks = flatten_bundle_blocks(parsed)
    bad_blocks = reject_rows(blocks.filter(F.col("block_number").isNull()), "bundle_polls",
                             F.col("run_id"), F.col("poll_seq"), F.lit("bad_block_number"),
                             item=F.col("block_pos"))
    txs = flatten_bundle_txs(parsed, with_poll=True)
    bad_txs = reject_rows(txs.filter(~is_valid_hash("hash")), "bundle_polls", F.col("run_id"),
                          F.col("poll_seq"), F.lit("bad_hash"), item=F.col("block_pos"),
                          sub_item=F.col("tx_pos"))
    return responses.unionByName(bad_blocks).unionByName(bad_txs)
