"""Archived timing rows, legacy exports, the reordering picture and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txclock.operators.ordering import number_in_order
from txclock.operators import reports as rp
from txclock.operators.feed import first_by_key
from txclock.plans.context import Captures
from txclock.schemas import TIMING_COLUMNS
from txclock.session import scratch_path
from txclock.sinks import insert_if_absent, read_as, store_rejects
from txclock.sources.archive import import_timing_archive as typed_archive
from txclock.sources.legacy import bitmap_cells, legacy_order
from txclock.sources.rejects import union_rejects
from txclock.sources.tables import read_table

ARCHIVE_TIMING_COLUMNS = [c for c in TIMING_COLUMNS if c != "run_id"]


def import_timing_archive(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store typed archive rows keyed by hash."""
    rows = typed_archive(read_table(spark, tables_dir, "timing_archive"))
    out_path = out_path or scratch_path(spark, "timing-archive")
    insert_if_absent(rows, out_path, ["hash"])
    return read_as(rows, out_path)


def merge_candidates(new_timing: DataFrame) -> DataFrame:
    """One new row per hash across runs: earliest inclusion, then lowest run, then index."""
    return first_by_key(new_timing, "hash", ["inclusion_time", "run_id", "inclusion_index"],
                         [c for c in TIMING_COLUMNS if c != "hash"]).select("hash", *[c for c in TIMING_COLUMNS if c != "hash"])


def merge_timing_rows(spark: SparkSession, tables_dir: str, stored_path: str | None = None) -> DataFrame:
    """Upsert newly captured timing rows into the stored table keyed by hash.

    A stored hash keeps its row. The archive is stored first, with a null run_id,
    and the new rows are appended. Without ``stored_path``, the table starts in a
    fresh folder below the cluster's checkpoint folder.
    """
    archive = typed_archive(read_table(spark, tables_dir, "timing_archive")).withColumn(
        "run_id", F.lit(None).cast("string"))
    stored_cols = ["hash", "run_id", *[c for c in ARCHIVE_TIMING_COLUMNS if c != "hash"]]
    new = merge_candidates(Captures(spark, tables_dir).timing_plan()).select(*stored_cols)
    stored_path = stored_path or scratch_path(spark, "merged-timing")
    insert_if_absent(archive.select(*stored_cols), stored_path, ["hash"])
    insert_if_absent(new, stored_path, ["hash"])
    return read_as(new, stored_path)


def _archive(spark, tables_dir):
    return typed_archive(read_table(spark, tables_dir, "timing_archive"))


def archive_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.delay_distribution(_archive(spark, tables_dir), by_run=False)


def archive_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.delay_stats(_archive(spark, tables_dir), by_run=False)


def archive_mempool_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.mempool_delay_stats(_archive(spark, tables_dir), by_run=False)


def load_legacy_order(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The order that legacy exports state; lines that state none are stored as rejects."""
    order, rejected = legacy_order(read_table(spark, tables_dir, "legacy_lines"))
    store_rejects(rejects_path or scratch_path(spark, "legacy-rejects"), rejected)
    return order


def order_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each old export in arrival order, the order in which its reordering picture is drawn.

    Files are ranked bucket by bucket, so no task sorts a whole export.
    """
    lines, _ = legacy_order(read_table(spark, tables_dir, "legacy_lines"))
    events = lines.select(F.col("file").alias("run_id"), F.col("arrival_index").alias("seq"),
                          F.col("line_no").alias("pos"), "inclusion_index")
    return number_in_order(events, "arrival_rank").select(
        F.col("run_id").alias("file"), F.col("arrival_rank").cast("long"), F.col("pos").alias("line_no"),
        F.col("seq").alias("arrival_index"), "inclusion_index").orderBy("file", "arrival_rank")


def reorder_grid(order: DataFrame, cells: DataFrame) -> DataFrame:
    """Move each cell at ``arrival_index mod (W*H)`` to cell ``inclusion_index``.

    W and H come from one global aggregate (a single row), joined to every
    order row. Targets past the end are dropped; on a collision the highest
    arrival index wins; cells nothing moved to are null.
    """
    dims = cells.agg((F.max("x") + 1).alias("w"), (F.max("y") + 1).alias("h"))
    o = order.crossJoin(dims).withColumn("src", F.pmod(F.col("arrival_index"), F.col("w") * F.col("h")))
    o = o.filter((F.col("inclusion_index") >= 0) & (F.col("inclusion_index") < F.col("w") * F.col("h")))
    o = o.select("arrival_index", (F.col("src") % F.col("w")).cast("int").alias("sx"),
                 (F.col("src") / F.col("w")).cast("long").cast("int").alias("sy"),
                 (F.col("inclusion_index") % F.col("w")).cast("int").alias("x"),
                 (F.col("inclusion_index") / F.col("w")).cast("long").cast("int").alias("y"))
    src = cells.select(F.col("x").alias("sx"), F.col("y").alias("sy"), "value")
    moved = o.join(src, ["sx", "sy"]).groupBy("x", "y").agg(
        F.max_by("value", "arrival_index").alias("value"))
    return cells.select("x", "y").join(moved, ["x", "y"], "left").select("x", "y", "value")


def reorder_bitmap(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """The picture reordered by one legacy export (the first file name when not given)."""
    order, _ = legacy_order(read_table(spark, tables_dir, "legacy_lines"))
    if file is None:
        files = order.select("file").distinct().orderBy("file").limit(1)
        order = order.join(files, "file")
    else:
        order = order.filter(F.col("file") == file)
    return reorder_grid(order, bitmap_cells(read_table(spark, tables_dir, "bitmap_cells")))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected input row or nested item of the ingest jobs, with its reason."""
    c = Captures(spark, tables_dir)
    legacy_bad = legacy_order(read_table(spark, tables_dir, "legacy_lines"))[1]
    return union_rejects(c.sighting_rejects, c.body_rejects, c.feed_rejects, legacy_bad)
