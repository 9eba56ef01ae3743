"""Captured mempool sightings, block heads and block bodies.

The observer numbers every notification it receives (``seq``), one numbering
per run shared by sightings and heads; that number, not the local clock, gives
the capture order. Hashes compare without case, so they are lower-cased here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txclock.functions import decode_hex_quantity, hex_to_decimal, is_hex_quantity, is_valid_hash
from txclock.schemas import DEC
from txclock.sources.rejects import reject_rows


def parse_sightings(raw: DataFrame, unique: bool = True) -> tuple[DataFrame, DataFrame]:
    """Valid, lower-cased sightings (one per run and seq) and the rejected ones.

    A hash is valid when, lower-cased but not trimmed, it is 0x plus 64 hex
    digits; null, short and padded hashes are rejected as ``bad_hash``. Rows
    repeated verbatim share (run_id, seq) and collapse to one, which shuffles
    every row; without ``unique``, for steps that repeats cannot change, they stay.
    """
    norm = raw.select("run_id", "seq", "seen_at", F.lower("hash").alias("hash"))
    ok = is_valid_hash("hash")
    good = norm.filter(ok)
    if unique:
        good = good.dropDuplicates(["run_id", "seq"])
    bad = reject_rows(norm.filter(~ok), "mempool_sightings", F.col("run_id"), F.col("seq"),
                      F.lit("bad_hash"))
    return good, bad


def _entry_reason(e) -> F.Column:
    h = F.lower(e.getField("hash"))
    return (F.when(~is_valid_hash(h), F.lit("bad_hash"))
            .when(~(is_hex_quantity(e.getField("transactionIndex"))
                    & is_hex_quantity(e.getField("gas"))
                    & is_hex_quantity(e.getField("gasPrice"))), F.lit("bad_quantity")))


def _decoded_entry(e) -> dict[str, F.Column]:
    return {
        "hash": F.lower(e.getField("hash")),
        "tx_index": decode_hex_quantity(e.getField("transactionIndex"), T.IntegerType()),
        "gas": decode_hex_quantity(e.getField("gas"), T.LongType()),
        "gas_price": hex_to_decimal(e.getField("gasPrice")).cast(DEC),
    }


def body_entry_rejects(bodies: DataFrame) -> DataFrame:
    """Body entries with a malformed hash or hex quantity, one row per entry."""
    ex = bodies.select("run_id", "seq", F.posexplode("transactions").alias("pos", "e"))
    ex = ex.withColumn("reason", _entry_reason(F.col("e")))
    return reject_rows(ex.filter(F.col("reason").isNotNull()), "block_bodies", F.col("run_id"),
                       F.col("seq"), F.col("reason"), item=F.col("pos"))


def decode_block_inclusions(heads: DataFrame, bodies: DataFrame) -> DataFrame:
    """One row per valid body entry, stamped with its head's time and height.

    A body belongs to the head with the same (run_id, seq); null bodies and
    bodies without a head give no rows. ``pos`` is the array position. The
    join moves each body once; the unnest then runs inside the same stage.
    """
    h = heads.select("run_id", "seq", "seen_at", "block_number")
    b = bodies.select("run_id", "seq", "transactions").filter(F.col("transactions").isNotNull())
    ex = (b.join(h, ["run_id", "seq"])
          .select("run_id", "seq", "seen_at", "block_number",
                  F.posexplode("transactions").alias("pos", "e")))
    ex = ex.filter(_entry_reason(F.col("e")).isNull())
    d = _decoded_entry(F.col("e"))
    return ex.select("run_id", "seq", F.col("pos").cast("int").alias("pos"), "seen_at",
                     "block_number", d["hash"].alias("hash"), d["tx_index"].alias("tx_index"),
                     d["gas"].alias("gas"), d["gas_price"].alias("gas_price"))


def capture_log(sightings: DataFrame, heads: DataFrame, bodies: DataFrame) -> DataFrame:
    """Merge a run's sightings and heads (with their decoded bodies) into one log.

    Pending rows carry the hash; head rows carry the height and the body's valid
    entries in array order (null when the body is null or missing, empty when
    no entry is valid). Higher-order functions keep the arrays intact: no
    explode and regroup.
    """
    valid = F.filter("transactions", lambda e: _entry_reason(e).isNull())
    as_struct = F.transform(valid, lambda e: F.struct(
        F.lower(e.getField("hash")).alias("hash"),
        decode_hex_quantity(e.getField("transactionIndex"), T.IntegerType()).alias("tx_index"),
        decode_hex_quantity(e.getField("gas"), T.LongType()).alias("gas"),
        hex_to_decimal(e.getField("gasPrice")).cast(DEC).alias("gas_price")))
    body = bodies.select("run_id", "seq", as_struct.alias("transactions"))
    head_rows = (heads.join(body, ["run_id", "seq"], "left")
                 .select("run_id", "seq", "seen_at", F.lit("head").alias("kind"),
                         F.lit(None).cast("string").alias("hash"), "block_number", "transactions"))
    pending_rows = sightings.select(
        "run_id", "seq", "seen_at", F.lit("pending").alias("kind"), "hash",
        F.lit(None).cast("long").alias("block_number"),
        F.lit(None).cast(head_rows.schema["transactions"].dataType).alias("transactions"))
    return pending_rows.unionByName(head_rows)
