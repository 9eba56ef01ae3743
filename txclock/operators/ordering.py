"""Order-dependent steps without a single-partition window.

Capture order is ``seq`` within a run. A plain ``Window.orderBy`` over a whole
run would pull every row of the run into one task, so both helpers cut the
``seq`` axis into fixed-width buckets, do the ordered work inside each bucket
(one task per bucket), and stitch buckets together with a tiny per-bucket
table: running sums of counts for numbering, the last value of earlier
buckets for the as-of lookup. The per-bucket summary is a partial aggregate
of the input itself (one row per bucket leaves each task), so it never waits
on the sorted window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Capture positions per bucket. A bucket is sorted within one task; 2^17
# positions are sorted in memory and spread a run over many tasks, while the
# per-bucket table stays tiny (one row per 131,072 captured events).
DEFAULT_BUCKET_WIDTH = 1 << 17


def _bucket(seq: Column, width: int) -> Column:
    return F.floor(seq / F.lit(width)).cast("long")


def number_in_order(df: DataFrame, index_col: str, run_col: str = "run_id",
                    order_cols: tuple[str, ...] = ("seq", "pos"), seq_col: str = "seq",
                    bucket_width: int = DEFAULT_BUCKET_WIDTH, broadcast_summary: bool = False) -> DataFrame:
    """Add a zero-based, gap-free ``index_col`` per run, in ``order_cols`` order.

    ``seq_col`` must be the leading order column so that bucket order agrees
    with row order. Ties beyond ``order_cols`` are not expected (they would
    get an arbitrary order). ``broadcast_summary`` forces a broadcast of the
    per-bucket table; set it only when the bucket count has been checked
    (plans without adaptive execution, such as streaming micro-batches).
    """
    keyed = df.withColumn("_bucket", _bucket(F.col(seq_col), bucket_width))
    local = keyed.withColumn(
        "_local", F.row_number().over(
            Window.partitionBy(run_col, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])))
    counts = keyed.groupBy(run_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(run_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(run_col, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset"))
    if broadcast_summary:
        offsets = F.broadcast(offsets)
    return (local.join(offsets, [run_col, "_bucket"])
            .withColumn(index_col, (F.col("_offset") + F.col("_local") - 1).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def last_value_before(rows: DataFrame, marks: DataFrame, value_col: str, out_col: str,
                      run_col: str = "run_id", seq_col: str = "seq",
                      bucket_width: int = DEFAULT_BUCKET_WIDTH, broadcast_summary: bool = False) -> DataFrame:
    """Backward as-of lookup: for each row, ``value_col`` of the mark with the
    largest ``seq`` strictly below the row's ``seq`` in the same run (null if none).

    ``marks`` has (run_col, seq_col, value_col); ``rows`` keeps all its columns.
    The last mark is the latest one in capture order, not the highest value.
    """
    row_cols = rows.columns
    r = rows.withColumn("_is_row", F.lit(1)).withColumn("_v", F.lit(None).cast(marks.schema[value_col].dataType))
    m = marks.select(run_col, seq_col, F.col(value_col).alias("_v"), F.lit(0).alias("_is_row"))
    u = r.unionByName(m, allowMissingColumns=True).withColumn("_bucket", _bucket(F.col(seq_col), bucket_width))
    # rows sort before a mark with the same seq, so only strictly earlier marks count
    w_in = (Window.partitionBy(run_col, "_bucket").orderBy(F.col(seq_col), F.col("_is_row").desc())
            .rowsBetween(Window.unboundedPreceding, -1))
    filled = u.withColumn("_prev", F.last("_v", ignorenulls=True).over(w_in))
    is_mark = F.col("_is_row") == 0
    per_bucket = u.groupBy(run_col, "_bucket").agg(
        F.max(F.when(is_mark, F.struct(F.col(seq_col).alias("s"), F.col("_v").alias("v")))).alias("_last"))
    w_seed = Window.partitionBy(run_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_bucket.select(run_col, "_bucket",
                              F.last(F.col("_last.v"), ignorenulls=True).over(w_seed).alias("_seed"))
    if broadcast_summary:
        seeds = F.broadcast(seeds)
    return (filled.filter(~is_mark).join(seeds, [run_col, "_bucket"])
            .withColumn(out_col, F.coalesce("_prev", "_seed"))
            .select(*row_cols, out_col))


def order_by_arrival(df: DataFrame) -> DataFrame:
    """Rows sorted by arrival number (a range-partitioned, distributed sort)."""
    return df.orderBy("arrival_index")
