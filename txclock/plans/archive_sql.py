"""Plain SQL (DuckDB dialect) stating what the archive and legacy queries return."""

from txclock.plans.timing_sql import STATS_COLUMNS

ARCHIVE_CTES = """
WITH typed AS (
  SELECT lower(hash) AS hash, block_number, "index" AS tx_index, gas, CAST(gas_price AS DECIMAL(38,0)) AS gas_price,
         arrival_time, inclusion_time, is_warm <> 0 AS is_warm, is_dark <> 0 AS is_dark,
         CAST(delay_ms AS BIGINT) AS delay_ms, arrival_index, inclusion_index, arrival_block
  FROM timing_archive
),
arch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT typed.*, row_number() OVER (PARTITION BY hash
      ORDER BY arrival_time NULLS LAST, inclusion_index NULLS LAST, arrival_index NULLS LAST) AS rn FROM typed)
  WHERE rn = 1
)
"""

IMPORT_TIMING_ARCHIVE_SQL = ARCHIVE_CTES + "SELECT * FROM arch"

ARCHIVE_DELAY_DISTRIBUTION_SQL = ARCHIVE_CTES + """
SELECT block_number - arrival_block AS block_delay, count(*) AS count
FROM arch WHERE is_warm AND arrival_block > 0 GROUP BY ALL
"""

ARCHIVE_DELAY_STATS_SQL = ARCHIVE_CTES + """
SELECT """ + STATS_COLUMNS + """
FROM (SELECT *, coalesce(is_warm AND arrival_block > 0 AND block_number > 0, false) AS q FROM arch)
"""

ARCHIVE_MEMPOOL_DELAY_STATS_SQL = ARCHIVE_CTES + """
SELECT """ + STATS_COLUMNS + """
FROM (SELECT *, coalesce(is_warm AND NOT is_dark AND delay_ms > 0 AND arrival_block > 0
                         AND block_number > 0, false) AS q FROM arch)
"""

LEGACY_CTES = """
WITH d AS (SELECT DISTINCT file, line_no, line FROM legacy_lines WHERE line_no <> 1),
f AS (SELECT file, line_no, string_split(line, ',') AS parts FROM d),
p AS (
  SELECT file, line_no, len(parts) AS n,
    CASE WHEN regexp_full_match(parts[7], ' *[0-9]+ *') THEN TRY_CAST(trim(parts[7]) AS BIGINT) END AS arrival_index,
    CASE WHEN regexp_full_match(parts[8], ' *[0-9]+ *') THEN TRY_CAST(trim(parts[8]) AS BIGINT) END AS inclusion_index
  FROM f
),
ord AS (SELECT file, line_no, arrival_index, inclusion_index FROM p
        WHERE n = 8 AND arrival_index IS NOT NULL AND inclusion_index IS NOT NULL)
"""

LOAD_LEGACY_ORDER_SQL = LEGACY_CTES + "SELECT * FROM ord"

ORDER_BY_ARRIVAL_SQL = LEGACY_CTES + """
SELECT file, row_number() OVER (PARTITION BY file ORDER BY arrival_index, line_no) - 1 AS arrival_rank,
       line_no, arrival_index, inclusion_index FROM ord
"""

REORDER_BITMAP_SQL = LEGACY_CTES + """
, cells AS (SELECT DISTINCT x, y, value FROM bitmap_cells),
dims AS (SELECT max(x) + 1 AS w, max(y) + 1 AS h FROM cells),
one AS (SELECT * FROM ord WHERE file = (SELECT min(file) FROM ord)),
mv AS (
  SELECT CAST(o.inclusion_index % d.w AS INTEGER) AS x, CAST(o.inclusion_index // d.w AS INTEGER) AS y,
         arg_max(c.value, o.arrival_index) AS value
  FROM one o, dims d, cells c
  WHERE o.inclusion_index < d.w * d.h
    AND c.x = (o.arrival_index % (d.w * d.h)) % d.w AND c.y = (o.arrival_index % (d.w * d.h)) // d.w
  GROUP BY ALL
)
SELECT c.x, c.y, mv.value FROM cells c LEFT JOIN mv USING (x, y)
"""


def _with_timing(body: str) -> str:
    from txclock.plans.timing_sql import TIMING_CTES
    return TIMING_CTES + "," + ARCHIVE_CTES.replace("WITH typed AS", "typed AS", 1) + body


MERGE_TIMING_ROWS_SQL = _with_timing("""
, stored AS (
  SELECT hash, CAST(NULL AS VARCHAR) AS run_id, block_number, tx_index, gas, gas_price, arrival_time,
         inclusion_time, is_warm, is_dark, delay_ms, arrival_index, inclusion_index, arrival_block FROM arch),
fresh AS (
  SELECT hash, run_id, block_number, tx_index, gas, gas_price, arrival_time, inclusion_time, is_warm, is_dark,
         delay_ms, arrival_index, inclusion_index, arrival_block
  FROM (SELECT timing.*, row_number() OVER (PARTITION BY hash ORDER BY inclusion_time, run_id, inclusion_index) AS rn
        FROM timing) WHERE rn = 1)
SELECT * FROM stored
UNION ALL
SELECT * FROM fresh WHERE hash NOT IN (SELECT hash FROM stored)
""")


def _quarantine() -> str:
    from txclock.plans.bundle_sql import FEED_CTES, _field, _num
    from txclock.plans.timing_sql import TIMING_CTES
    legacy = LEGACY_CTES.replace("WITH d AS", "d AS", 1)
    return TIMING_CTES + "," + FEED_CTES + "," + legacy + """
, rej AS (
  SELECT 'mempool_sightings' AS source, run_id AS origin, seq AS ref_id, CAST(NULL AS INTEGER) AS item,
         CAST(NULL AS INTEGER) AS sub_item, 'bad_hash' AS reason
  FROM mempool_sightings WHERE NOT coalesce(regexp_full_match(lower(hash), '0x[0-9a-f]{64}'), false)
  UNION ALL
  SELECT 'block_bodies', run_id, seq, pos, NULL,
    CASE WHEN NOT coalesce(regexp_full_match(lower(t.hash), '0x[0-9a-f]{64}'), false) THEN 'bad_hash'
         ELSE 'bad_quantity' END
  FROM ent
  WHERE NOT coalesce(regexp_full_match(lower(t.hash), '0x[0-9a-f]{64}'), false)
     OR NOT (coalesce(regexp_full_match(t.transactionIndex, '0x[0-9a-fA-F]{1,16}'), false)
             AND coalesce(regexp_full_match(t.gas, '0x[0-9a-fA-F]{1,16}'), false)
             AND coalesce(regexp_full_match(t.gasPrice, '0x[0-9a-fA-F]{1,16}'), false))
  UNION ALL
  SELECT 'bundle_polls', run_id, poll_seq, NULL, NULL, reason FROM pp WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'bundle_polls', run_id, poll_seq, block_pos, NULL, 'bad_block_number' FROM fb WHERE block_number IS NULL
  UNION ALL
  SELECT 'bundle_polls', run_id, poll_seq, block_pos, tx_pos, 'bad_hash' FROM ft
  WHERE NOT coalesce(regexp_full_match(hash, '0x[0-9a-f]{64}'), false)
  UNION ALL
  SELECT 'legacy_lines', file, line_no, NULL, NULL,
    CASE WHEN n <> 8 THEN 'field_count' ELSE 'bad_index' END
  FROM p WHERE n <> 8 OR arrival_index IS NULL OR inclusion_index IS NULL
)
SELECT DISTINCT * FROM rej
"""


QUARANTINE_REJECTS_SQL = _quarantine()
