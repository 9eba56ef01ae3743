"""Monitoring and analysis queries over sightings, inclusions and timing rows.

Top-k per run is computed in two rounds (top k inside hash-salted sub-groups,
then top k of those per run), so no task ever holds a whole run's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txclock.functions import ms_between, truncate_to
from txclock.operators.ordering import DEFAULT_BUCKET_WIDTH, last_value_before

HOUR_MICROS = 3_600_000_000
# Sub-groups per run for the first round of a per-run top-k.
TOPK_SALT = 64
# Heights per chunk when enumerating a run's height range.
HEIGHT_CHUNK = 4096


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, salt_col: str) -> DataFrame:
    """Exact top ``k`` rows per ``group`` with a ``rank`` column from 1."""
    salt = F.pmod(F.xxhash64(salt_col), F.lit(TOPK_SALT))
    w1 = Window.partitionBy(group, salt).orderBy(*order)
    pre = df.withColumn("_rk", F.row_number().over(w1)).filter(F.col("_rk") <= k).drop("_rk")
    w2 = Window.partitionBy(group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k)


def most_announced_hashes(first: DataFrame, k: int = 10) -> DataFrame:
    out = top_k_per_group(first, "run_id", [F.col("sighting_count").desc(), F.col("hash").asc()], k, "hash")
    return out.select("run_id", "rank", "hash", "sighting_count")


def unanchored_sightings(first_blocks: DataFrame, kept: DataFrame) -> DataFrame:
    """Mined lit transactions dropped from timing: first seen before any head."""
    lit = kept.filter(~F.col("is_dark")).select("run_id", "hash", F.col("block_number").alias("included_block"))
    fb = first_blocks.filter(F.col("arrival_block").isNull()).select("run_id", "hash", "first_seq", "first_seen_at")
    return fb.join(lit, ["run_id", "hash"]).select("run_id", "hash", "first_seq", "first_seen_at", "included_block")


def head_ingest_metrics(heads: DataFrame, bodies: DataFrame, kept: DataFrame) -> DataFrame:
    """Per head: entries in its body and inclusions that took an inclusion number."""
    b = bodies.select("run_id", "seq", F.coalesce(F.size("transactions"), F.lit(0)).cast("long").alias("entry_count"))
    k = kept.groupBy("run_id", "seq").agg(F.count(F.lit(1)).alias("tx_count"))
    return (heads.select("run_id", "seq", "block_number").join(b, ["run_id", "seq"], "left")
            .join(k, ["run_id", "seq"], "left")
            .select("run_id", "seq", "block_number",
                    F.coalesce("entry_count", F.lit(0)).cast("long").alias("entry_count"),
                    F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count")))


def never_mined_sightings(first: DataFrame, inclusions: DataFrame) -> DataFrame:
    mined = inclusions.select("run_id", "hash")
    return first.join(mined, ["run_id", "hash"], "left_anti").select(
        "run_id", "hash", "first_seq", "first_seen_at", "sighting_count")


def late_announced_dark(timing_src: DataFrame, first: DataFrame) -> DataFrame:
    """Dark rows whose hash was announced only after its block.

    ``timing_src`` is the timing table with its inclusion's head seq and time.
    No sighting of a dark row precedes its block, so its first one, in
    ``first``, is also the first late one.
    """
    dark = timing_src.filter(F.col("is_dark")).select("run_id", "hash", "inclusion_seq", "head_seen_at")
    late = dark.join(first, ["run_id", "hash"]).filter(F.col("first_seq") > F.col("inclusion_seq"))
    return late.select("run_id", "hash", "inclusion_seq", F.col("first_seq").alias("late_seq"),
                       ms_between(F.col("head_seen_at"), F.col("first_seen_at")).alias("lag_ms"))


def repeated_inclusions(inclusions: DataFrame) -> DataFrame:
    agg = inclusions.groupBy("run_id", "hash").agg(
        F.count(F.lit(1)).alias("inclusion_count"),
        F.count_distinct("seq").alias("head_count"),
        F.count_distinct("block_number").alias("block_count"),
        F.min(F.struct("seq", "pos", "block_number")).alias("m"))
    return agg.filter(F.col("inclusion_count") > 1).select(
        "run_id", "hash", "inclusion_count", "head_count", "block_count", F.col("m.block_number").alias("first_block"))


def missed_heads(heads: DataFrame, bodies: DataFrame) -> DataFrame:
    """Heights never announced inside a run's range, and heights with no fetched body.

    The range is enumerated in chunks of heights, one row per chunk first, so
    long runs spread over many tasks.
    """
    rng = heads.groupBy("run_id").agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi"))
    chunks = rng.select("run_id", "lo", "hi", F.explode(F.sequence(
        F.floor(F.col("lo") / HEIGHT_CHUNK).cast("long"), F.floor(F.col("hi") / HEIGHT_CHUNK).cast("long"))).alias("c"))
    chunks = chunks.repartition("run_id", "c")
    heights = chunks.select("run_id", F.explode(F.sequence(
        F.greatest(F.col("lo"), F.col("c") * HEIGHT_CHUNK),
        F.least(F.col("hi"), F.col("c") * HEIGHT_CHUNK + HEIGHT_CHUNK - 1))).alias("block_number"))
    announced = heads.select("run_id", "block_number")
    no_head = heights.join(announced, ["run_id", "block_number"], "left_anti").withColumn("problem", F.lit("no_head"))
    b = bodies.select("run_id", "seq", F.col("transactions").isNotNull().alias("fetched"))
    hb = heads.select("run_id", "seq", "block_number").join(b, ["run_id", "seq"], "left")
    no_body = (hb.groupBy("run_id", "block_number").agg(F.bool_or(F.coalesce("fetched", F.lit(False))).alias("any"))
               .filter(~F.col("any")).select("run_id", "block_number", F.lit("no_body").alias("problem")))
    return no_head.unionByName(no_body)


def dark_share_by_block(timing: DataFrame) -> DataFrame:
    return timing.groupBy("run_id", "block_number").agg(
        F.count(F.lit(1)).alias("tx_count"), F.count_if("is_dark").alias("dark_count")).withColumn(
        "dark_share", F.col("dark_count") / F.col("tx_count"))


def hourly_inclusion_counts(timing: DataFrame) -> DataFrame:
    return timing.groupBy("run_id", truncate_to("inclusion_time", HOUR_MICROS).alias("hour")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.count_if("is_dark").alias("dark_count"),
        F.count_if(~F.col("is_dark")).alias("lit_count"), F.count_if("is_warm").alias("warm_count"))


def _public_waiters(timing: DataFrame) -> Column:
    return F.coalesce(F.col("is_warm") & ~F.col("is_dark") & (F.col("delay_ms") > 0), F.lit(False))


def gas_price_band(gas_price: Column) -> Column:
    """Largest integer b with 2^b <= gas_price / 10^9, exact; null for 0 or null.

    A floating estimate is corrected with exact decimal comparisons
    (10^9 = 1953125 * 2^9, so 2^b * 10^9 = 1953125 * 2^(b+9)).
    """
    gp = gas_price.cast("decimal(38,0)")
    est = F.floor(F.log2(gp.cast("double") / F.lit(1e9))).cast("int")

    def fits(b: Column) -> Column:
        e = b + 9
        big = F.lit(1953125).cast("decimal(38,0)") * F.pow(F.lit(2.0), e).cast("decimal(38,0)")
        small = gp * F.pow(F.lit(2.0), -e).cast("decimal(38,0)")
        return F.when(e >= 0, big <= gp).otherwise(small >= F.lit(1953125))

    band = F.when(fits(est + 1), est + 1).when(fits(est), est).otherwise(est - 1)
    return F.when(gp > 0, band)


def delay_by_gas_price_band(timing: DataFrame) -> DataFrame:
    q = _public_waiters(timing) & F.coalesce(F.col("arrival_block") > 0, F.lit(False))
    return timing.filter(q).groupBy("run_id", gas_price_band(F.col("gas_price")).alias("band")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.avg(F.col("delay_ms").cast("double")).alias("avg_delay_ms"),
        F.avg((F.col("block_number") - F.col("arrival_block")).cast("double")).alias("avg_delay_blocks"))


def approx_delay_percentiles(timing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of mempool waiting time; rank error at most n / accuracy."""
    p = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return timing.filter(_public_waiters(timing)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tx_count"), p.alias("p")).select(
        "run_id", "tx_count", F.col("p")[0].cast("long").alias("p50_ms"),
        F.col("p")[1].cast("long").alias("p90_ms"), F.col("p")[2].cast("long").alias("p99_ms"))


def approx_distinct_pending(sightings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct announced hashes per run and hour with a HyperLogLog++ sketch."""
    return sightings.groupBy("run_id", truncate_to("seen_at", HOUR_MICROS).alias("hour")).agg(
        F.count(F.lit(1)).alias("sightings"), F.approx_count_distinct("hash", rsd).cast("long").alias("approx_hashes"))


def observer_first_sightings(first: DataFrame) -> DataFrame:
    agg = first.groupBy("hash").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.min(F.struct("first_seen_at", "run_id")).alias("lo"),
        F.max("first_seen_at").alias("hi"))
    return agg.select("hash", "run_count", F.col("lo.run_id").alias("first_run"),
                      F.col("lo.first_seen_at").alias("first_seen_at"),
                      ms_between(F.col("lo.first_seen_at"), F.col("hi")).alias("spread_ms"))


def observer_dark_disagreement(timing: DataFrame) -> DataFrame:
    agg = timing.groupBy("hash").agg(F.count(F.lit(1)).alias("run_count"),
                                     F.count_if("is_dark").alias("dark_runs"),
                                     F.min("block_number").alias("block_number"))
    return agg.filter((F.col("dark_runs") > 0) & (F.col("dark_runs") < F.col("run_count")))


def head_changes(heads: DataFrame, delay_ms: int = 4000,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Heads announcing a new height (the run's first included), with the bundle due time.

    The previous head comes from the bucketed as-of lookup, not a whole-run window.
    """
    h = heads.select("run_id", "seq", "block_number", "seen_at")
    prev = last_value_before(h, h.select("run_id", "seq", "block_number"), "block_number", "_prev",
                             bucket_width=bucket_width)
    return prev.filter(~F.col("_prev").eqNullSafe(F.col("block_number"))).select(
        "run_id", "seq", "block_number", "seen_at",
        F.timestamp_add("MILLISECOND", F.lit(delay_ms), F.col("seen_at")).alias("bundle_due_at"))
