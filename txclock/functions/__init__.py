"""Column expressions shared by the batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from txclock.functions.hashes import is_valid_hash, normalise_hash, normalise_address
from txclock.functions.quantities import decode_hex_quantity, is_hex_quantity, hex_to_decimal
from txclock.functions.numbers import json_integer, json_decimal, json_long, json_int
from txclock.functions.times import (
    epoch_micros, truncate_to_ms, ms_between, round_half_away, add_ms, truncate_to,
)

__all__ = [
    "is_valid_hash", "normalise_hash", "normalise_address",
    "decode_hex_quantity", "is_hex_quantity", "hex_to_decimal",
    "json_integer", "json_decimal", "json_long", "json_int",
    "epoch_micros", "truncate_to_ms", "ms_between", "round_half_away", "add_ms", "truncate_to",
]
