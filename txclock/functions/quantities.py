"""Hex quantities from block bodies (``0x``-prefixed, unsigned, at most 64 bits).

Spark's ``conv`` reads ``0x`` as 0, stops silently at a bad digit and fails
beyond 64 bits, so a quantity is validated first and only then decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A valid quantity: 0x followed by 1 to 16 hex digits, either case.
QUANTITY_PATTERN = r"^0x[0-9a-fA-F]{1,16}\z"


def is_hex_quantity(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(QUANTITY_PATTERN), F.lit(False))


def hex_to_decimal(col: Column | str) -> Column:
    """Decode a valid quantity to DECIMAL(38,0); 0xffffffffffffffff stays exact."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.substring(c, 3, 16)
    return F.when(is_hex_quantity(c),
                  F.conv(digits, 16, 10).cast(T.DecimalType(38, 0)))


def decode_hex_quantity(col: Column | str, dtype: T.DataType) -> Column:
    """Decode a valid quantity into ``dtype``; values that do not fit become null."""
    return hex_to_decimal(col).try_cast(dtype)
