"""Readers for the captured feeds: fixed schemas, validation and reject rows."""

from txclock.sources.tables import read_table, table_path
from txclock.sources.captures import (
    parse_sightings, decode_block_inclusions, capture_log, body_entry_rejects,
)
from txclock.sources.bundle_feed import (
    parse_bundle_polls, flatten_bundle_blocks, flatten_bundle_txs, bundle_feed_rejects,
    poll_metrics,
)
from txclock.sources.legacy import legacy_order, bitmap_cells
from txclock.sources.archive import import_timing_archive

__all__ = [
    "read_table", "table_path", "parse_sightings", "decode_block_inclusions", "capture_log",
    "body_entry_rejects", "parse_bundle_polls", "flatten_bundle_blocks", "flatten_bundle_txs",
    "bundle_feed_rejects", "poll_metrics", "legacy_order", "bitmap_cells", "import_timing_archive",
]
