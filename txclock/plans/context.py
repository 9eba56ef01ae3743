"""Lazily built frames over one folder of captured tables.

Every job reads the raw tables under fixed schemas and shares these
definitions, so the timing rules live in one place. Most properties are lazy
plans that Catalyst optimises together with whatever consumes them; the timing
table counts the runs first, and ``timing()`` stores its rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txclock.functions.hashes import pack_hashes, unpack_hashes
from txclock.operators import bundles as bd
from txclock.operators import feed as fd
from txclock.operators import timing as tm
from txclock.operators.ordering import DEFAULT_BUCKET_WIDTH
from txclock.session import materialize
from txclock.sources import bundle_feed as bf
from txclock.sources.captures import (body_entry_rejects, decode_block_inclusions, parse_sightings)
from txclock.sources.tables import read_table
from txclock.streaming.common import MAX_BROADCAST_ROWS


class Captures:
    """The captured feeds of a tables folder and everything derived from them.

    ``backlog`` is the start-up backlog of the timing rules; when None, each
    run's measured backlog (hashes first seen before its first head) is used.
    Frames reused by several steps are computed once: the timing table is
    checkpointed into the shared checkpoint folder (cutting its lineage), the
    smaller intermediates are cached until ``release()``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, backlog: int | None = None,
                 margin: int = tm.DEFAULT_MARGIN, bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.spark = spark
        self.tables_dir = tables_dir
        self.backlog = backlog
        self.margin = margin
        self.bucket_width = bucket_width
        self._bundles: dict[int, DataFrame] = {}

    def release(self) -> None:
        """Drop the cached intermediates of this folder's jobs."""
        for name in ("_packed_arrivals", "_packed_kept", "members"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()
        for df in self._bundles.values():
            df.unpersist()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def heads(self) -> DataFrame:
        return self.table("block_heads")

    @cached_property
    def bodies(self) -> DataFrame:
        return self.table("block_bodies")

    @cached_property
    def _sightings(self) -> tuple[DataFrame, DataFrame]:
        return parse_sightings(self.table("mempool_sightings"))

    @property
    def sightings(self) -> DataFrame:
        return self._sightings[0]

    @property
    def sighting_rejects(self) -> DataFrame:
        return self._sightings[1]

    @cached_property
    def body_rejects(self) -> DataFrame:
        return body_entry_rejects(self.bodies)

    @cached_property
    def inclusions(self) -> DataFrame:
        return decode_block_inclusions(self.heads, self.bodies)

    @property
    def first(self) -> DataFrame:
        """First sightings with the number of sightings of each hash."""
        return tm.first_sightings(self.sightings)

    # hashes take part in the steps of the timing job as bytes, and leave them as text

    @cached_property
    def _packed_arrivals(self) -> DataFrame:
        """First arrivals, one row per (run, hash), computed once: the only scan of the sightings."""
        valid, _ = parse_sightings(self.table("mempool_sightings"), unique=False)
        return materialize(tm.first_arrivals(pack_hashes(valid)), cut_lineage=False)

    @property
    def arrivals(self) -> DataFrame:
        """First arrivals, one row per (run, hash)."""
        return unpack_hashes(self._packed_arrivals)

    @property
    def _packed_first_blocks(self) -> DataFrame:
        return tm.arrival_blocks(self._packed_arrivals, self.heads, self.bucket_width)

    @property
    def first_blocks(self) -> DataFrame:
        """First arrivals with their arrival block."""
        return unpack_hashes(self._packed_first_blocks)

    @property
    def _packed_matched(self) -> DataFrame:
        return tm.match_arrivals(pack_hashes(self.inclusions), self._packed_first_blocks)

    @property
    def matched(self) -> DataFrame:
        return unpack_hashes(self._packed_matched)

    @cached_property
    def _packed_kept(self) -> DataFrame:
        """Kept inclusions with their lit or dark flag, computed once."""
        return materialize(tm.first_inclusions(
            tm.match_arrivals(pack_hashes(self.inclusions), self._packed_arrivals)), cut_lineage=False)

    @property
    def kept(self) -> DataFrame:
        """Kept inclusions with their lit or dark flag."""
        return unpack_hashes(self._packed_kept.drop("arrival_block", "is_timed"))

    @cached_property
    def few_runs(self) -> bool:
        """Whether per-run tables may travel; a join on the run alone would bring a whole run to one task."""
        return self.heads.select("run_id").distinct().count() <= MAX_BROADCAST_ROWS

    @cached_property
    def startup_backlog(self) -> DataFrame:
        return tm.startup_backlog(self._packed_arrivals, self.heads, self.few_runs)

    def backlog_param(self):
        if self.backlog is not None:
            return self.backlog
        return self.startup_backlog.select("run_id", F.col("backlog_hashes").alias("backlog"))

    def timing(self, keep_source: bool = False) -> DataFrame:
        if keep_source:
            return self._timing_with_source
        return self._timing_with_source.drop("inclusion_seq", "inclusion_pos", "head_seen_at")

    @cached_property
    def few_blocks(self) -> bool:
        """Whether tables with a row per announced block may travel."""
        return self.heads.count() <= MAX_BROADCAST_ROWS

    def _packed_timing_plan(self, keep_source: bool = False, number_inclusions: bool = True) -> DataFrame:
        return tm.timing_from_kept(self._packed_arrivals, self._packed_kept, self.heads, self.backlog_param(), self.margin,
                                   self.bucket_width, keep_source, broadcast_runs=self.few_runs, number_inclusions=number_inclusions)

    def timing_plan(self, keep_source: bool = False, number_inclusions: bool = True) -> DataFrame:
        """The timing table as a plan, for jobs that read it once."""
        return unpack_hashes(self._packed_timing_plan(keep_source, number_inclusions))

    @cached_property
    def _packed_timing(self) -> DataFrame:
        """The timing table (plus each row's head seq and time), computed once."""
        return materialize(self._packed_timing_plan(keep_source=True))

    @property
    def _timing_with_source(self) -> DataFrame:
        return unpack_hashes(self._packed_timing)

    # bundle feed

    @cached_property
    def polls(self) -> DataFrame:
        return bf.parse_bundle_polls(self.table("bundle_polls"))

    @cached_property
    def feed_rejects(self) -> DataFrame:
        return bf.bundle_feed_rejects(self.polls)

    @cached_property
    def members(self) -> DataFrame:
        """Bundle members, one per hash, first poll wins; computed once."""
        return materialize(fd.first_poll_members(bf.flatten_bundle_txs(self.polls, with_poll=True)),
                           cut_lineage=False)

    @cached_property
    def bundle_blocks(self) -> DataFrame:
        return fd.first_poll_blocks(bf.flatten_bundle_blocks(self.polls))

    def bundles(self, n: int = 1) -> DataFrame:
        if n not in self._bundles:
            self._bundles[n] = materialize(bd.build_bundles(pack_hashes(self.members), pack_hashes(self.timing()), n), cut_lineage=False)
        return self._bundles[n]
