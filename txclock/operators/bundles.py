"""Bundle features and MEV classes.

A bundle is the set of members sharing (block_number, bundle). Its class comes
from which ends were dark (never seen in the public mempool) and whether some
member waited in the mempool: dark first and last around a lit middle is a
sandwich, dark first only a frontrun, dark last only a backrun. Only warm
timing rows count for the end flags and the lit statistics.

All features come from one join of members to timing rows on ``hash`` and one
aggregation per (run, bundle); single-feature functions reuse the same
column expressions so they cannot drift from the fused version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txclock.schemas import BUNDLE_COLUMNS

KEY = ["block_number", "bundle"]


def bundle_sizes(members: DataFrame) -> DataFrame:
    """Members per bundle, whether or not they have timing; nulls form their own groups."""
    return members.groupBy(*KEY).agg(F.count(F.lit(1)).alias("tx_count"))


def _with_size(members: DataFrame) -> DataFrame:
    """Each member with its bundle's size. The count is a partial aggregate joined
    back (null keys match null keys), so a hot bundle key never becomes one
    sorting task; AQE can split the skewed side of the join."""
    sizes = bundle_sizes(members).select(*[F.col(c).alias(f"_s_{c}") for c in KEY], "tx_count")
    cond = (F.col("block_number").eqNullSafe(F.col("_s_block_number"))
            & F.col("bundle").eqNullSafe(F.col("_s_bundle")))
    return members.join(sizes, cond).drop("_s_block_number", "_s_bundle")


def _matched(members: DataFrame, timing: DataFrame) -> DataFrame:
    """Members with their bundle size, joined to every run's timing row of the hash."""
    m = _with_size(members).select("hash", *KEY, "member_index", "tx_count")
    t = timing.select("run_id", "hash", F.col("block_number").alias("t_block"), "is_warm", "is_dark",
                      "delay_ms", "arrival_block")
    return m.join(t, "hash")


def _qualifies() -> Column:
    return F.col("is_warm") & ~F.col("is_dark") & (F.col("delay_ms") > 0)


def _warm_dark_at(index: Column) -> Column:
    return F.bool_or(F.coalesce((F.col("member_index") == index) & F.col("is_warm") & F.col("is_dark"),
                                F.lit(False)))


def _feature_aggs(n: int) -> list[Column]:
    q = _qualifies()
    return [
        _warm_dark_at(F.lit(0)).alias("is_first_dark"),
        _warm_dark_at(F.col("tx_count") - 1).alias("is_last_dark"),
        F.count_if(q).alias("not_dark_count"),
        F.min(F.when(q, F.col("delay_ms"))).alias("min_delay_ms"),
        F.max(F.when(q, F.col("delay_ms"))).alias("max_delay_ms"),
        F.sum(F.when(q, F.col("delay_ms"))).alias("sum_delay_ms"),
        F.count_if(F.coalesce(F.col("t_block") - F.col("arrival_block") > F.lit(n), F.lit(False)))
         .alias("_late_members"),
    ]


def timing_runs(timing: DataFrame) -> DataFrame:
    """Runs that have timing rows."""
    return timing.select("run_id").distinct()


def _per_run_bundles(members: DataFrame, timing: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Every (run, bundle) pair: each run with timing rows sees every bundle.

    This product is the shape of the result itself (one row per run and
    bundle). The run side is the number of observer runs; Spark sizes it at
    run time and broadcasts it when small.
    """
    return bundle_sizes(members).crossJoin(runs if runs is not None else timing_runs(timing))


def _key_match(left: DataFrame, right: DataFrame, extra: list[str]) -> Column:
    cond = [left[c].eqNullSafe(right[c]) for c in KEY] + [left[c] == right[c] for c in extra]
    out = cond[0]
    for c in cond[1:]:
        out = out & c
    return out


def classify(not_dark: Column, min_delay: Column, first_dark: Column, last_dark: Column) -> Column:
    """MEV class from the four bundle features."""
    waited = (not_dark > 0) & (min_delay > 0)
    return (F.when(waited & first_dark & last_dark, F.lit("sandwich"))
            .when(waited & first_dark, F.lit("frontrun"))
            .when(waited & last_dark, F.lit("backrun"))
            .otherwise(F.lit("other")))


def build_bundles(members: DataFrame, timing: DataFrame, n: int = 1, runs: DataFrame | None = None) -> DataFrame:
    """One row per run with timing rows and per bundle: features and ``mev_class``.

    End positions are member indexes 0 and tx_count - 1, not the lowest and
    highest present. The within-n test ignores warmth and uses the timing
    row's block; a bundle with no matched member is within n. ``runs`` (run_id)
    overrides the runs taken from ``timing``.
    """
    feats = _matched(members, timing).groupBy("run_id", *KEY).agg(*_feature_aggs(n))
    base = _per_run_bundles(members, timing, runs)
    j = base.join(feats, _key_match(base, feats, ["run_id"]), "left")
    first = F.coalesce(feats["is_first_dark"], F.lit(False))
    last = F.coalesce(feats["is_last_dark"], F.lit(False))
    nd = F.coalesce(feats["not_dark_count"], F.lit(0)).cast("long")
    mn = F.coalesce(feats["min_delay_ms"], F.lit(0)).cast("long")
    out = j.select(
        base["run_id"], base["block_number"], base["bundle"], base["tx_count"].cast("long").alias("tx_count"),
        first.alias("is_first_dark"), last.alias("is_last_dark"), nd.alias("not_dark_count"),
        mn.alias("min_delay_ms"),
        F.coalesce(feats["max_delay_ms"], F.lit(0)).cast("long").alias("max_delay_ms"),
        F.coalesce(feats["sum_delay_ms"], F.lit(0)).cast("long").alias("sum_delay_ms"),
        (F.coalesce(feats["_late_members"], F.lit(0)) == 0).alias("is_within_n"),
        classify(nd, mn, first, last).alias("mev_class"))
    return out.select(*BUNDLE_COLUMNS)


def bundle_lit_stats(members: DataFrame, timing: DataFrame) -> DataFrame:
    """Per run and bundle with a member that waited in the mempool (warm, lit, delay > 0)."""
    q = _qualifies()
    m = members.select("hash", *KEY)
    t = timing.select("run_id", "hash", "is_warm", "is_dark", "delay_ms").filter(q)
    return (m.join(t, "hash").groupBy("run_id", *KEY).agg(
        F.count(F.lit(1)).alias("not_dark_count"), F.min("delay_ms").cast("long").alias("min_delay_ms"),
        F.max("delay_ms").cast("long").alias("max_delay_ms"),
        F.sum("delay_ms").cast("long").alias("sum_delay_ms")))


def bundle_endpoint_flags(members: DataFrame, timing: DataFrame) -> DataFrame:
    """Per run and bundle: are positions 0 and tx_count - 1 held by warm dark members?"""
    b = build_bundles(members, timing)
    return b.select("run_id", *KEY, "tx_count", "is_first_dark", "is_last_dark")


def bundle_within_n(members: DataFrame, timing: DataFrame, n: int = 1) -> DataFrame:
    """Per run and bundle: no member waited more than ``n`` blocks."""
    return build_bundles(members, timing, n).select("run_id", *KEY, "is_within_n")


def order_bundle_members(members: DataFrame) -> DataFrame:
    """Rank each block's members by bundle, then position in the bundle, then hash."""
    w = Window.partitionBy("block_number").orderBy(
        F.col("bundle").asc_nulls_first(), F.col("member_index").asc_nulls_first(),
        F.col("hash").asc_nulls_first())
    return members.select("hash", "block_number", "bundle", "member_index",
                          F.row_number().over(w).cast("long").alias("member_rank"))
