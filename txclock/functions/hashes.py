"""Hashes and addresses: compared without case, so lower-cased on read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A transaction hash: 0x followed by exactly 64 lower-case hex digits (after lower-casing).
HASH_PATTERN = r"^0x[0-9a-f]{64}\z"


def normalise_hash(col: Column | str) -> Column:
    """Lower-case a hash. It is not trimmed: a padded hash stays invalid."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def normalise_address(col: Column | str) -> Column:
    """Lower-case an address (mixed-case checksummed forms compare equal)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def pack_hashes(rows: DataFrame) -> DataFrame:
    """Valid hashes as their 32 bytes, half as much to shuffle as the text; they compare and group alike."""
    return rows.withColumn("hash", F.unhex(F.substring("hash", 3, 64)))


def hash_text(packed: Column | str) -> Column:
    """The text of a packed hash."""
    return F.concat(F.lit("0x"), F.lower(F.hex(packed)))


def unpack_hashes(rows: DataFrame) -> DataFrame:
    """Packed hashes as text again."""
    return rows.withColumn("hash", hash_text("hash"))


def is_valid_hash(col: Column | str) -> Column:
    """True when the (already lower-cased) hash is 0x plus 64 hex digits; null-safe false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(HASH_PATTERN), F.lit(False))
