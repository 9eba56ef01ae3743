"""Timing jobs over a folder of captured tables.

Each function takes ``(spark, tables_dir)`` plus parameters and returns a
DataFrame. Jobs that store a table or rejects write to the paths they are given,
or else to a fresh folder below the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txclock.operators import analytics as an
from txclock.operators import timing as tm
from txclock.operators.ordering import DEFAULT_BUCKET_WIDTH
from txclock.plans.context import Captures
from txclock.session import scratch_path
from txclock.sinks import insert_if_absent, read_as, replace_table, store_rejects
from txclock.sources.captures import capture_log


def parse_sightings(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Valid sightings with lower-cased hashes, one per (run_id, seq); the others are stored as rejects."""
    c = Captures(spark, tables_dir)
    store_rejects(rejects_path or scratch_path(spark, "sighting-rejects"), c.sighting_rejects)
    return c.sightings.select("run_id", "seq", "seen_at", "hash")


def decode_block_inclusions(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """One row per valid body entry, stamped with its head; the others are stored as rejects."""
    c = Captures(spark, tables_dir)
    store_rejects(rejects_path or scratch_path(spark, "body-rejects"), c.body_rejects)
    return c.inclusions


def first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Captures(spark, tables_dir).first


def arrival_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Captures(spark, tables_dir).first_blocks.select("run_id", "hash", "first_seq", "arrival_block")


def match_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Captures(spark, tables_dir).matched.select(
        "run_id", "seq", "pos", "hash", "is_dark", "arrival_seq", "arrival_time", "arrival_block")


def first_inclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Captures(spark, tables_dir).kept.select("run_id", "seq", "pos", "hash", "is_dark")


def arrival_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captures(spark, tables_dir)
    return tm.arrival_numbering(c.arrivals, c.kept, c.bucket_width).select(
        "run_id", "arrival_index", "kind", "seq", "pos", "hash")


def inclusion_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captures(spark, tables_dir)
    return tm.inclusion_numbering(c.kept, c.bucket_width).select(
        "run_id", "inclusion_index", "seq", "pos", "hash", "is_dark")


def startup_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Captures(spark, tables_dir).startup_backlog


def timing_table(spark: SparkSession, tables_dir: str, backlog: int | None = None,
                 margin: int = tm.DEFAULT_MARGIN, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The timing table as a lazy plan (no write)."""
    return Captures(spark, tables_dir, backlog, margin, bucket_width).timing()


def capture_to_timing(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      rejects_path: str | None = None, backlog: int | None = None,
                      margin: int = tm.DEFAULT_MARGIN,
                      bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Build the timing table and store it keyed by (run_id, hash).

    Rows whose key is already stored are not written again, so a rerun over the
    same input leaves the table unchanged. Rejected sightings and body entries
    go to ``rejects_path``. The stored table is partitioned by run, so per-run
    reports prune to their run's files.
    """
    c = Captures(spark, tables_dir, backlog, margin, bucket_width)
    timing = c.timing_plan()
    out_path = out_path or scratch_path(spark, "timing")
    insert_if_absent(timing, out_path, ["run_id", "hash"], partition_by=["run_id"])
    store_rejects(rejects_path or scratch_path(spark, "timing-rejects"), c.sighting_rejects, c.body_rejects)
    c.release()
    return read_as(timing, out_path)


def unanchored_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captures(spark, tables_dir)
    return an.unanchored_sightings(c.first_blocks, c.kept)


def head_ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captures(spark, tables_dir)
    return an.head_ingest_metrics(c.heads, c.bodies, c.kept)


def never_mined_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captures(spark, tables_dir)
    return an.never_mined_sightings(c.first, c.inclusions)


def late_announced_dark(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captures(spark, tables_dir)
    return an.late_announced_dark(c.timing_plan(keep_source=True), c.arrivals)


def repeated_inclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.repeated_inclusions(Captures(spark, tables_dir).inclusions)


def missed_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Captures(spark, tables_dir)
    return an.missed_heads(c.heads, c.bodies)


def most_announced_hashes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return an.most_announced_hashes(Captures(spark, tables_dir).first, k)


def observer_first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.observer_first_sightings(Captures(spark, tables_dir).arrivals)


def approx_distinct_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_distinct_pending(Captures(spark, tables_dir).sightings)


def head_changes(spark: SparkSession, tables_dir: str, delay_ms: int = 4000) -> DataFrame:
    return an.head_changes(Captures(spark, tables_dir).heads, delay_ms)


def build_capture_log(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One log of sightings and heads (with decoded bodies) per run, in seq order.

    The log is stored partitioned by run and range-sorted by seq inside each
    run, so a reader (such as the streaming timing job) can consume each run's
    files in capture order.
    """
    c = Captures(spark, tables_dir)
    log = capture_log(c.sightings, c.heads, c.bodies)
    out_path = out_path or scratch_path(spark, "capture-log")
    ordered = log.repartitionByRange("run_id", "seq").sortWithinPartitions("run_id", "seq")
    replace_table(ordered, out_path, partition_by=["run_id"])
    return read_as(log, out_path)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observer run: row counts and time range of each capture feed."""
    c = Captures(spark, tables_dir)
    zero = F.lit(0).cast("long")
    none_ts = F.lit(None).cast("timestamp_ntz")
    cols = ["sighting_rows", "valid_hashes", "head_rows", "null_bodies", "poll_rows", "unusable_polls"]

    def part(df, **vals):
        return df.select("run_id", *[(vals.get(k, zero)).alias(k) for k in cols],
                         vals.get("t0", none_ts).alias("t0"), vals.get("t1", none_ts).alias("t1"))

    s = c.table("mempool_sightings").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("seen_at").alias("a"), F.max("seen_at").alias("b"))
    v = c.arrivals.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    body = c.bodies.select("run_id", "seq", F.col("transactions").isNotNull().alias("ok"))
    h = c.heads.join(body, ["run_id", "seq"], "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.coalesce("ok", F.lit(False))).alias("nb"),
        F.min("seen_at").alias("a"), F.max("seen_at").alias("b"))
    p = c.polls.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col("reason").isNotNull()).alias("u"))
    u = (part(s, sighting_rows=F.col("n"), t0=F.col("a"), t1=F.col("b"))
         .unionByName(part(v, valid_hashes=F.col("n")))
         .unionByName(part(h, head_rows=F.col("n"), null_bodies=F.col("nb"), t0=F.col("a"), t1=F.col("b")))
         .unionByName(part(p, poll_rows=F.col("n"), unusable_polls=F.col("u"))))
    return u.groupBy("run_id").agg(*[F.sum(k).cast("long").alias(k) for k in cols],
                                   F.min("t0").alias("from_time"), F.max("t1").alias("to_time"))
