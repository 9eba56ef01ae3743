"""Time arithmetic on TIMESTAMP_NTZ values holding UTC wall-clock times.

Everything is integer microsecond arithmetic, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 for a TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _c(col))


def round_half_away(micros: Column) -> Column:
    """Whole milliseconds from microseconds, halves rounded away from zero."""
    return F.signum(micros).cast("long") * F.floor((F.abs(micros) + F.lit(500)) / F.lit(1000)).cast("long")


def ms_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole milliseconds, halves away from zero."""
    return round_half_away(F.timestamp_diff("MICROSECOND", _c(start), _c(end)))


def truncate_to_ms(col: Column | str) -> Column:
    """Cut a TIMESTAMP_NTZ to millisecond precision (toward the past)."""
    c = _c(col)
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(c), F.lit(1000)), c)


def add_ms(col: Column | str, ms: int) -> Column:
    return F.timestamp_add("MILLISECOND", F.lit(ms), _c(col))


def truncate_to(col: Column | str, unit_micros: int) -> Column:
    """Cut a TIMESTAMP_NTZ down to a whole unit (e.g. 3_600_000_000 for an hour)."""
    c = _c(col)
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(c), F.lit(unit_micros)), c)
