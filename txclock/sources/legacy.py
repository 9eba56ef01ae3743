"""Old comma-separated timing exports and the picture used to show reordering.

An export line has eight fields (hash, block_number, tx_index, arrival_time,
inclusion_time, delay_ms, arrival_index, inclusion_index), no quoting; the
first line of each file is a header. Only the two order numbers are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.sources.rejects import reject_rows

# An order number: ASCII digits, optionally surrounded by spaces.
ORDER_NUMBER = r"^ *[0-9]+ *\z"


def legacy_order(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(file, line_no, arrival_index, inclusion_index) for valid data lines, plus rejects."""
    data = lines.dropDuplicates(["file", "line_no"]).filter(F.col("line_no") != 1)
    fields = F.split(F.col("line"), ",", -1)
    f7, f8 = fields.getItem(6), fields.getItem(7)

    def number(f):
        return F.when(F.coalesce(f.rlike(ORDER_NUMBER), F.lit(False)), F.trim(f).try_cast("long"))

    parsed = data.select(
        "file", "line_no", F.size(fields).alias("n"),
        number(f7).alias("arrival_index"), number(f8).alias("inclusion_index"))
    reason = (F.when(F.col("n") != 8, F.lit("field_count"))
              .when(F.col("arrival_index").isNull() | F.col("inclusion_index").isNull(),
                    F.lit("bad_index")))
    parsed = parsed.withColumn("reason", reason)
    good = parsed.filter(F.col("reason").isNull()).select(
        "file", "line_no", "arrival_index", "inclusion_index")
    bad = reject_rows(parsed.filter(F.col("reason").isNotNull()), "legacy_lines", F.col("file"),
                      F.col("line_no"), F.col("reason"))
    return good, bad


def bitmap_cells(cells: DataFrame) -> DataFrame:
    """One row per picture cell; rows repeated for one cell are copies."""
    return cells.dropDuplicates(["x", "y"])
