"""Each job equals its plain-SQL statement over the sf0.01 tables."""

import os

import pytest

from tests.sql_compare import canon, duck_rows
from txclock.plans import archive_jobs, archive_sql, bundle_jobs, bundle_sql, report_jobs, stored_jobs, stored_sql, timing_jobs, timing_sql

CASES = {
    "capture_to_timing": (timing_jobs.capture_to_timing, timing_sql.CAPTURE_TO_TIMING_SQL),
    "parse_sightings": (timing_jobs.parse_sightings, timing_sql.PARSE_SIGHTINGS_SQL),
    "decode_block_inclusions": (timing_jobs.decode_block_inclusions, timing_sql.DECODE_BLOCK_INCLUSIONS_SQL),
    "first_sightings": (timing_jobs.first_sightings, timing_sql.FIRST_SIGHTINGS_SQL),
    "arrival_blocks": (timing_jobs.arrival_blocks, timing_sql.ARRIVAL_BLOCKS_SQL),
    "match_arrivals": (timing_jobs.match_arrivals, timing_sql.MATCH_ARRIVALS_SQL),
    "first_inclusions": (timing_jobs.first_inclusions, timing_sql.FIRST_INCLUSIONS_SQL),
    "arrival_numbering": (timing_jobs.arrival_numbering, timing_sql.ARRIVAL_NUMBERING_SQL),
    "inclusion_numbering": (timing_jobs.inclusion_numbering, timing_sql.INCLUSION_NUMBERING_SQL),
    "startup_backlog": (timing_jobs.startup_backlog, timing_sql.STARTUP_BACKLOG_SQL),
    "unanchored_sightings": (timing_jobs.unanchored_sightings, timing_sql.UNANCHORED_SIGHTINGS_SQL),
    "head_ingest_metrics": (timing_jobs.head_ingest_metrics, timing_sql.HEAD_INGEST_METRICS_SQL),
    "never_mined_sightings": (timing_jobs.never_mined_sightings, timing_sql.NEVER_MINED_SIGHTINGS_SQL),
    "late_announced_dark": (timing_jobs.late_announced_dark, timing_sql.LATE_ANNOUNCED_DARK_SQL),
    "repeated_inclusions": (timing_jobs.repeated_inclusions, timing_sql.REPEATED_INCLUSIONS_SQL),
    "missed_heads": (timing_jobs.missed_heads, timing_sql.MISSED_HEADS_SQL),
    "most_announced_hashes": (timing_jobs.most_announced_hashes, timing_sql.MOST_ANNOUNCED_HASHES_SQL),
    "observer_first_sightings": (timing_jobs.observer_first_sightings, timing_sql.OBSERVER_FIRST_SIGHTINGS_SQL),
    "head_changes": (timing_jobs.head_changes, timing_sql.HEAD_CHANGES_SQL),
    "build_capture_log": (timing_jobs.build_capture_log, timing_sql.BUILD_CAPTURE_LOG_SQL),
    "run_summary": (timing_jobs.run_summary, timing_sql.RUN_SUMMARY_SQL),
    "delay_distribution": (report_jobs.delay_distribution, timing_sql.DELAY_DISTRIBUTION_SQL),
    "delay_stats": (report_jobs.delay_stats, timing_sql.DELAY_STATS_SQL),
    "mempool_delay_stats": (report_jobs.mempool_delay_stats, timing_sql.MEMPOOL_DELAY_STATS_SQL),
    "dark_share_by_block": (report_jobs.dark_share_by_block, timing_sql.DARK_SHARE_BY_BLOCK_SQL),
    "hourly_inclusion_counts": (report_jobs.hourly_inclusion_counts, timing_sql.HOURLY_INCLUSION_COUNTS_SQL),
    "observer_dark_disagreement": (report_jobs.observer_dark_disagreement,
                                   timing_sql.OBSERVER_DARK_DISAGREEMENT_SQL),
    "flatten_bundle_blocks": (bundle_jobs.flatten_bundle_blocks, bundle_sql.FLATTEN_BUNDLE_BLOCKS_SQL),
    "flatten_bundle_txs": (bundle_jobs.flatten_bundle_txs, bundle_sql.FLATTEN_BUNDLE_TXS_SQL),
    "poll_ingest_metrics": (bundle_jobs.poll_ingest_metrics, bundle_sql.POLL_INGEST_METRICS_SQL),
    "ingest_bundle_feed": (bundle_jobs.ingest_bundle_feed, bundle_sql.INGEST_BUNDLE_FEED_SQL),
    "ingest_bundle_blocks": (bundle_jobs.ingest_bundle_blocks, bundle_sql.INGEST_BUNDLE_BLOCKS_SQL),
    "bundle_sizes": (bundle_jobs.bundle_sizes, bundle_sql.BUNDLE_SIZES_SQL),
    "refresh_bundles": (bundle_jobs.refresh_bundles, bundle_sql.REFRESH_BUNDLES_SQL),
    "bundle_lit_stats": (bundle_jobs.bundle_lit_stats, bundle_sql.BUNDLE_LIT_STATS_SQL),
    "bundle_endpoint_flags": (bundle_jobs.bundle_endpoint_flags, bundle_sql.BUNDLE_ENDPOINT_FLAGS_SQL),
    "bundle_within_n": (bundle_jobs.bundle_within_n, bundle_sql.BUNDLE_WITHIN_N_SQL),
    "mev_report": (bundle_jobs.mev_report, bundle_sql.MEV_REPORT_SQL),
    "browse_sandwiches": (bundle_jobs.browse_sandwiches, bundle_sql.BROWSE_SANDWICHES_SQL),
    "browse_backruns": (bundle_jobs.browse_backruns, bundle_sql.BROWSE_BACKRUNS_SQL),
    "order_bundle_members": (bundle_jobs.order_bundle_members, bundle_sql.ORDER_BUNDLE_MEMBERS_SQL),
    "latest_bundle_blocks": (bundle_jobs.latest_bundle_blocks, bundle_sql.LATEST_BUNDLE_BLOCKS_SQL),
    "mev_report_by_miner": (bundle_jobs.mev_report_by_miner, bundle_sql.MEV_REPORT_BY_MINER_SQL),
    "miner_bundle_rewards": (bundle_jobs.miner_bundle_rewards, bundle_sql.MINER_BUNDLE_REWARDS_SQL),
    "top_bundle_targets": (bundle_jobs.top_bundle_targets, bundle_sql.TOP_BUNDLE_TARGETS_SQL),
    "bundle_feed_revisions": (bundle_jobs.bundle_feed_revisions, bundle_sql.BUNDLE_FEED_REVISIONS_SQL),
    "dark_share_by_miner": (bundle_jobs.dark_share_by_miner, bundle_sql.DARK_SHARE_BY_MINER_SQL),
    "import_timing_archive": (archive_jobs.import_timing_archive, archive_sql.IMPORT_TIMING_ARCHIVE_SQL),
    "archive_delay_distribution": (archive_jobs.archive_delay_distribution,
                                   archive_sql.ARCHIVE_DELAY_DISTRIBUTION_SQL),
    "archive_delay_stats": (archive_jobs.archive_delay_stats, archive_sql.ARCHIVE_DELAY_STATS_SQL),
    "archive_mempool_delay_stats": (archive_jobs.archive_mempool_delay_stats,
                                    archive_sql.ARCHIVE_MEMPOOL_DELAY_STATS_SQL),
    "load_legacy_order": (archive_jobs.load_legacy_order, archive_sql.LOAD_LEGACY_ORDER_SQL),
    "order_by_arrival": (archive_jobs.order_by_arrival, archive_sql.ORDER_BY_ARRIVAL_SQL),
    "reorder_bitmap": (archive_jobs.reorder_bitmap, archive_sql.REORDER_BITMAP_SQL),
    "merge_timing_rows": (archive_jobs.merge_timing_rows, archive_sql.MERGE_TIMING_ROWS_SQL),
    "quarantine_rejects": (archive_jobs.quarantine_rejects, archive_sql.QUARANTINE_REJECTS_SQL),
    "delay_by_gas_price_band": (report_jobs.delay_by_gas_price_band, timing_sql.DELAY_BY_GAS_PRICE_BAND_SQL),
    "reordering_by_block": (stored_jobs.reordering_by_block, stored_sql.REORDERING_BY_BLOCK_SQL),
    "stored_bundles": (stored_jobs.refresh_stored_bundles, stored_sql.STORED_BUNDLES_SQL),
    "stored_mev_revenue": (stored_jobs.stored_mev_revenue, stored_sql.STORED_MEV_REVENUE_SQL),
    "audit_mev_classes": (stored_jobs.audit_mev_classes, stored_sql.AUDIT_MEV_CLASSES_SQL),
    "delay_by_hour_of_day": (stored_jobs.delay_by_hour_of_day, stored_sql.DELAY_BY_HOUR_OF_DAY_SQL),
    "consensus_timing": (stored_jobs.consensus_timing, stored_sql.CONSENSUS_TIMING_SQL),
}

SCALES = os.environ.get("TXCLOCK_SQL_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    got = canon(job(spark, tables).collect())
    want = canon(duck_rows(tables, sql))
    assert len(got) == len(want)
    assert got == want
