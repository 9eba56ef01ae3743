"""From captured events to one timing row per mined transaction.

Terms: an inclusion is *lit* when its hash was sighted in the mempool earlier
in the same run (smaller ``seq``), else *dark* (it bypassed the public
mempool). Arrival numbers go, in capture order, to each hash's first sighting
and to each dark inclusion; inclusion numbers to each kept inclusion. A row is
*warm* when it arrived after the start-up backlog plus a margin; cold timings
are unreliable. Every step is per ``run_id``: counters restart with each
observer run.

Shuffles: sightings collapse per (run, hash) with map-side partial
aggregation, so a hash announced millions of times costs one row per task
before the shuffle. Inclusions meet first sightings in one equi-join on
(run, hash), and the window that keeps first lit inclusions reuses that
partitioning. Whole rows then travel twice: once in inclusion order and once in
arrival order, where first sightings take part as mere numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txclock.functions import ms_between, truncate_to_ms
from txclock.operators.ordering import DEFAULT_BUCKET_WIDTH, last_value_before, number_in_order
from txclock.schemas import TIMING_COLUMNS

DEFAULT_MARGIN = 10000


def first_arrivals(sightings: DataFrame) -> DataFrame:
    """Per (run_id, hash): first seq and the seen_at of that row.

    ``sightings`` are valid; repeated rows do no harm. The time is the one of
    the first *captured* sighting, not the earliest clock reading.
    """
    return sightings.groupBy("run_id", "hash").agg(
        F.min("seq").alias("first_seq"), F.min_by("seen_at", "seq").alias("first_seen_at"))


def first_sightings(sightings: DataFrame) -> DataFrame:
    """First arrivals with their sighting count; ``sightings`` are unique per (run_id, seq)."""
    return sightings.groupBy("run_id", "hash").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("seen_at", "seq").alias("first_seen_at"),
        F.count(F.lit(1)).alias("sighting_count"))


def arrival_blocks(first: DataFrame, heads: DataFrame,
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``arrival_block``: the height of the last head before the first sighting.

    It is the last head seen, not the highest, and heads with a null body count.
    """
    marks = heads.select("run_id", F.col("seq").alias("first_seq"), "block_number")
    return last_value_before(first, marks, "block_number", "arrival_block", seq_col="first_seq",
                             bucket_width=bucket_width)


def match_arrivals(inclusions: DataFrame, first: DataFrame) -> DataFrame:
    """Mark each inclusion lit or dark, with its arrival seq, time and block.

    Since ``first_seq`` is the smallest sighting seq of the hash, the inclusion
    is lit exactly when ``first_seq`` is below the inclusion's head seq; a later
    sighting never makes it lit. Dark rows take the head's time and height; lit
    rows have no block yet where ``first`` comes without one. Numbers that first
    sightings already have come along as ``known_index``.
    """
    block = F.col("arrival_block") if "arrival_block" in first.columns else F.lit(None).cast("long")
    known = ["arrival_index"] if "arrival_index" in first.columns else []
    fs = first.select("run_id", "hash", "first_seq", "first_seen_at", block.alias("_sighted_block"), *known)
    j = inclusions.join(fs, ["run_id", "hash"], "left")
    lit = F.coalesce(F.col("first_seq") < F.col("seq"), F.lit(False))
    return j.select(
        *inclusions.columns,
        (~lit).alias("is_dark"),
        F.when(lit, F.col("first_seq")).alias("arrival_seq"),
        F.when(lit, F.col("first_seen_at")).otherwise(F.col("seen_at")).alias("arrival_time"),
        F.when(lit, F.col("_sighted_block")).otherwise(F.col("block_number")).alias("arrival_block"),
        *[F.when(lit, F.col(c)).alias("known_index") for c in known])


def first_inclusions(matched: DataFrame) -> DataFrame:
    """Keep every dark inclusion and only the first lit inclusion of a hash per run.

    ``is_timed`` marks the one that the hash's timing row is made of: the first
    whose block is known. Dark inclusions precede the first sighting and lit
    ones follow it, so a lit one is timed only where no dark one can be.
    """
    w = Window.partitionBy("run_id", "hash", "is_dark").orderBy("seq", "pos")
    unplaced = F.col("is_dark") & F.col("arrival_block").isNull()
    timed = Window.partitionBy("run_id", "hash").orderBy(unplaced, "seq", "pos")
    return (matched.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("is_dark") | (F.col("_rn") == 1)).drop("_rn")
            .withColumn("is_timed", F.row_number().over(timed) == 1))


def arrival_events(first: DataFrame, kept: DataFrame) -> DataFrame:
    """The events that take an arrival number: first sightings (also of hashes
    never mined) and kept dark inclusions."""
    sight = first.select("run_id", F.lit("sighting").alias("kind"), F.col("first_seq").alias("seq"),
                         F.lit(None).cast("int").alias("pos"), "hash")
    dark = kept.filter(F.col("is_dark")).select("run_id", F.lit("dark").alias("kind"), "seq", "pos", "hash")
    return sight.unionByName(dark)


def arrival_numbering(first: DataFrame, kept: DataFrame,
                      bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Zero-based arrival numbers per run in (seq, pos) order."""
    return number_in_order(arrival_events(first, kept), "arrival_index", bucket_width=bucket_width)


def inclusion_numbering(kept: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Zero-based inclusion numbers per run in (seq, pos) order over kept inclusions."""
    return number_in_order(kept, "inclusion_index", bucket_width=bucket_width)


def place_arrivals(first: DataFrame, kept: DataFrame, heads: DataFrame, numbered: DataFrame,
                   bucket_width: int = DEFAULT_BUCKET_WIDTH, broadcast_summary: bool = False) -> DataFrame:
    """First sightings and kept inclusions with ``arrival_index`` and ``arrival_block``, from one pass in capture order.

    A lit inclusion stands right behind its first sighting and shares that
    one's number and block. ``numbered`` is ``kept`` with any further columns;
    ``kept`` itself serves to count. Rows of ``first`` have a null ``is_dark``
    and keep the columns they come with.
    """
    def in_order(inclusions: DataFrame) -> DataFrame:
        # at one seq: the sighting, its inclusion, the head, the head's dark inclusions
        dark = F.col("is_dark")
        events = (first.withColumns({"_at": F.col("first_seq"), "_turn": F.lit(0), "_new": F.lit(1)})
                  .unionByName(inclusions.withColumns({"_at": F.coalesce("arrival_seq", "seq"), "_new": dark.cast("int"),
                                                       "_turn": F.when(dark, 3).otherwise(1)}), allowMissingColumns=True)
                  .unionByName(heads.select("run_id", F.col("seq").alias("_at"), F.lit(2).alias("_turn"), F.lit(0).alias("_new"),
                                            F.col("block_number").alias("_head")), allowMissingColumns=True))
        return events.withColumn("_bucket", F.floor(F.col("_at") / F.lit(bucket_width)).cast("long"))

    per_bucket = in_order(kept).groupBy("run_id", "_bucket").agg(
        F.sum("_new").alias("_n"), F.max_by("_head", F.when(F.col("_head").isNotNull(), F.col("_at"))).alias("_last"))
    before = Window.partitionBy("run_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select("run_id", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                                F.last("_last", ignorenulls=True).over(before).alias("_seed"))
    upto = (Window.partitionBy("run_id", "_bucket").orderBy("_at", "_turn", "pos")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (in_order(numbered).withColumn("_count", F.sum("_new").over(upto))
              .withColumn("_block", F.last("_head", ignorenulls=True).over(upto)).filter(F.col("_turn") != 2)
              .join(F.broadcast(earlier) if broadcast_summary else earlier, ["run_id", "_bucket"]))
    return (placed.withColumn("arrival_index", (F.col("_offset") + F.col("_count") - 1).cast("long"))
            .withColumn("arrival_block", F.when(F.col("is_dark"), F.col("arrival_block"))
                        .otherwise(F.coalesce("arrival_block", "_block", "_seed")))
            .drop("_at", "_turn", "_new", "_head", "_bucket", "_count", "_block", "_offset", "_seed"))


def startup_backlog(first: DataFrame, heads: DataFrame, broadcast_runs: bool = False) -> DataFrame:
    """Per run: the first head and how many hashes were first seen before it.

    This is the start-up mempool backlog the timing jobs add their margin to.
    ``broadcast_runs`` sends the per-run first heads to the sightings, which
    otherwise meet per run in one task; set it only when runs were counted.
    """
    fh = heads.groupBy("run_id").agg(F.min(F.struct("seq", "seen_at")).alias("h"))
    per = first.join(F.broadcast(fh) if broadcast_runs else fh, "run_id", "left").groupBy("run_id").agg(
        F.count_if(F.col("h").isNull() | (F.col("first_seq") < F.col("h.seq"))).alias("backlog_hashes"))
    return (per.join(fh, "run_id", "full")
            .select("run_id", F.col("h.seq").alias("first_head_seq"),
                    F.col("h.seen_at").alias("first_head_at"),
                    F.coalesce("backlog_hashes", F.lit(0)).cast("long").alias("backlog_hashes")))


def _threshold(df: DataFrame, backlog: int | DataFrame, margin: int,
               broadcast_runs: bool = False) -> tuple[DataFrame, Column]:
    """T = backlog + margin, from a number or from a per-run (run_id, backlog) table."""
    if isinstance(backlog, DataFrame):
        per_run = backlog.select("run_id", F.col("backlog").cast("long").alias("_backlog"))
        if broadcast_runs:
            per_run = F.broadcast(per_run)
        return df.join(per_run, "run_id", "left"), F.coalesce(F.col("_backlog"), F.lit(0)) + F.lit(margin)
    return df, F.lit(int(backlog) + int(margin))


def timing_steps(sightings: DataFrame, inclusions: DataFrame) -> dict[str, DataFrame]:
    """The intermediate frames of the timing job, for reuse by reports."""
    first = first_sightings(sightings)
    matched = match_arrivals(inclusions, first)
    return {"first": first, "matched": matched, "kept": first_inclusions(matched)}


def build_timing(sightings: DataFrame, heads: DataFrame, inclusions: DataFrame,
                 backlog: int | DataFrame, margin: int = DEFAULT_MARGIN,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH, keep_source: bool = False) -> DataFrame:
    """The timing table: one row per (run_id, hash) of a mined transaction.

    ``sightings`` are valid, de-duplicated sightings; ``inclusions`` decoded body
    entries; ``backlog`` a number or a per-run table (run_id, backlog).
    Lit rows first seen before any head get both numbers but no row. The delay
    is taken from full-precision times before both are cut to milliseconds.
    Among repeated dark inclusions of a hash, the lowest inclusion number wins.
    ``keep_source`` adds the winning inclusion's head ``inclusion_seq``, array
    position ``inclusion_pos`` and full-precision ``head_seen_at``.
    """
    steps = timing_steps(sightings, inclusions)
    return timing_from_kept(steps["first"], steps["kept"], heads, backlog, margin, bucket_width, keep_source)


def timing_from_kept(first: DataFrame, kept: DataFrame, heads: DataFrame, backlog: int | DataFrame,
                     margin: int = DEFAULT_MARGIN, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                     keep_source: bool = False, broadcast_runs: bool = False, number_inclusions: bool = True) -> DataFrame:
    """Number arrivals and inclusions and finish the timing rows from kept inclusions.

    Without ``number_inclusions``, ``inclusion_index`` is null and whole rows travel once less.
    """
    numbered = (inclusion_numbering(kept, bucket_width) if number_inclusions
                else kept.withColumn("inclusion_index", F.lit(None).cast("long")))
    placed = place_arrivals(first.select("run_id", "first_seq"), kept, heads, numbered, bucket_width)
    t = placed.filter(F.col("is_dark").isNotNull())
    return finish_timing(t, backlog, margin, keep_source, broadcast_runs)


def finish_timing(t: DataFrame, backlog: int | DataFrame, margin: int, keep_source: bool = False,
                  broadcast_runs: bool = False) -> DataFrame:
    """From numbered kept inclusions (with arrival_index and inclusion_index) to timing rows:
    one inclusion per (run_id, hash), drop of unanchored rows, warm flag, delay."""
    t = t.filter(F.col("is_timed") & F.col("arrival_block").isNotNull())
    t, threshold = _threshold(t, backlog, margin, broadcast_runs)
    t = t.withColumn("is_warm", F.when(F.col("is_dark"), F.col("arrival_index") >= threshold)
                     .otherwise(F.col("arrival_index") > threshold))
    t = t.withColumn("delay_ms", F.when(F.col("is_dark"), F.lit(0).cast("long"))
                     .otherwise(ms_between("arrival_time", "seen_at")))
    extra = [F.col("seq").alias("inclusion_seq"), F.col("pos").alias("inclusion_pos"),
             F.col("seen_at").alias("head_seen_at")] if keep_source else []
    out = t.select(
        "run_id", "hash", "block_number", "tx_index", "gas", "gas_price",
        truncate_to_ms("arrival_time").alias("arrival_time"),
        truncate_to_ms("seen_at").alias("inclusion_time"),
        "is_warm", "is_dark", F.col("delay_ms").cast("long").alias("delay_ms"),
        "arrival_index", "inclusion_index", "arrival_block", *extra)
    return out.select(*TIMING_COLUMNS, *[c for c in out.columns if c not in TIMING_COLUMNS])
