"""Numbers from the bundle feed, written either as JSON numbers or quoted strings.

The JSON schema reads every numeric field as text, so huge amounts (beyond
2^64 wei) arrive digit for digit; only integer text is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer as text: optional minus sign, then ASCII digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"


def json_integer(col: Column | str, dtype: T.DataType) -> Column:
    """Integer text to ``dtype``; non-integers, overflow and nulls give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.coalesce(c.rlike(INTEGER_TEXT), F.lit(False)), c.try_cast(dtype))


def json_decimal(col: Column | str) -> Column:
    return json_integer(col, T.DecimalType(38, 0))


def json_long(col: Column | str) -> Column:
    return json_integer(col, T.LongType())


def json_int(col: Column | str) -> Column:
    return json_integer(col, T.IntegerType())
