"""Running totals over a sorted table, without a task that holds a whole group.

The table is range-sorted into parts. Totals run within each part, and what
earlier parts of the same group add up to is carried over. Only groups that
cross into another part need that, so there are fewer carried rows than parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txclock.llm.stored import stored

TOTALS = {"sum": (F.sum, lambda a, b: a + b), "bit_xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def sorted_parts(frame: DataFrame, *order: Column) -> DataFrame:
    """The table with `part`, the number of the stretch of the sort order in which a row lies; stored."""
    return stored(frame.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))


def running(parts: DataFrame, group: list[str], order: list[Column], values: dict[str, Column],
            total: str = "sum") -> DataFrame:
    """Add the running total of each value, the row's own included.

    `parts` comes from `sorted_parts` by `group` and then `order`. `total` is
    "sum" or "bit_xor"; values must be longs that are never null.
    """
    combine, add = TOTALS[total]
    within = Window.partitionBy("part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("part", *group).agg(*(combine(v).alias(f"_{name}") for name, v in values.items()))
    carried = sums.select("part", *group, *(combine(f"_{name}").over(earlier).alias(f"_{name}") for name in values))
    carried = carried.where(F.col(f"_{next(iter(values))}").isNotNull())
    summed = parts.select("*", *(combine(v).over(within).alias(name) for name, v in values.items()))
    summed = summed.join(F.broadcast(carried), ["part", *group], "left")
    return summed.select(*parts.columns, *(add(F.col(name), F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in values))
