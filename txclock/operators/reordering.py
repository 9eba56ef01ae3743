"""How far blocks depart from arrival order, counted by merging sorted pieces.

Two transactions are inverted when the one that arrived first was included
last. Both orders are numbered per block. Think of a merge sort of the
inclusion numbers: at each level, a group of numbers that agree in all higher
binary digits is split by the next digit, and every pair that changes places
there is one with digit 1 before digit 0. A running count per group finds them
all, so a block of n transactions costs n log n rows and forms no pairs. Long
groups are counted in pieces, of which only totals meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txclock.operators.ordering import number_in_order

PIECE_BITS = 16


def reordering_by_block(timing: DataFrame, piece_bits: int = PIECE_BITS) -> DataFrame:
    """Per block, the share of public transaction pairs included in the opposite order to their arrival.

    Takes warm rows that are not dark. Pairs that are equal in either index are
    not inverted. ``inverted_share`` is null for a block with one such row.
    ``piece_bits`` sets how many rows, as a power of two, one task sorts at once.
    """
    rows = timing.filter(F.col("is_warm") & ~F.col("is_dark")).select("block_number", "arrival_index", "inclusion_index")
    sizes = rows.groupBy("block_number").agg(F.count(F.lit(1)).alias("tx_count"))
    # ties follow the other order, so they never look inverted
    placed = number_in_order(rows, "arrived", "block_number", ("arrival_index", "inclusion_index"), "arrival_index")
    placed = number_in_order(placed, "included", "block_number", ("inclusion_index", "arrived"), "inclusion_index")
    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.col("tx_count").cast("double"))).cast("int"))
    digits = (placed.join(sizes.filter("tx_count > 1"), "block_number")
              .select("block_number", "arrived", "included", "tx_count", F.explode(levels).alias("level"))
              .select("block_number", "arrived", "tx_count", "level", F.shiftright("arrived", piece_bits).alias("piece"),
                      F.expr("shiftright(included, level + 1)").alias("group"), F.expr("shiftright(included, level) & 1").alias("digit")))

    group = ["block_number", "level", "group"]
    so_far = Window.partitionBy("piece", *group).orderBy("arrived").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = digits.withColumn("passed", F.sum("digit").over(so_far)).filter("digit = 0").select("block_number", "passed")
    pieces = digits.filter(F.col("tx_count") > 1 << piece_bits).groupBy(*group, "piece").agg(
        F.sum("digit").alias("ones"), F.sum(1 - F.col("digit")).alias("zeros"))
    earlier = Window.partitionBy(*group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    across = pieces.select("block_number", (F.col("zeros") * F.sum("ones").over(earlier)).alias("passed"))
    inverted = within.unionByName(across).groupBy("block_number").agg(F.sum("passed").alias("inverted_pairs"))

    pairs = F.col("tx_count") * (F.col("tx_count") - 1) / 2
    return (sizes.join(inverted, "block_number", "left").fillna(0, ["inverted_pairs"])
            .select("block_number", "tx_count", "inverted_pairs",
                    F.when(F.col("tx_count") > 1, F.col("inverted_pairs") / pairs).alias("inverted_share")))
