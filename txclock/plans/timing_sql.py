"""Plain SQL (DuckDB dialect) stating what the timing queries return.

Each constant is a brute-force restatement over the raw tables, registered as
views under their own names: global windows instead of bucketed numbering,
an as-of join instead of forward fill. Tests compare the Spark jobs with them.
The backlog is each run's measured start-up backlog and the margin is 10000.
"""

TIMING_CTES = """
WITH
s AS (
  SELECT DISTINCT run_id, seq, seen_at, lower(hash) AS hash
  FROM mempool_sightings
  WHERE regexp_full_match(lower(hash), '0x[0-9a-f]{64}')
),
fs AS (
  SELECT run_id, hash, min(seq) AS first_seq, arg_min(seen_at, seq) AS first_seen_at,
         count(*) AS sighting_count
  FROM s GROUP BY run_id, hash
),
fsb AS (
  SELECT f.*, h.block_number AS arrival_block
  FROM fs f ASOF LEFT JOIN block_heads h ON f.run_id = h.run_id AND f.first_seq > h.seq
),
ent AS (
  SELECT b.run_id, b.seq, CAST(u.pos - 1 AS INTEGER) AS pos, u.t AS t
  FROM block_bodies b, unnest(b.transactions) WITH ORDINALITY AS u(t, pos)
),
inc AS (
  SELECT e.run_id, e.seq, e.pos, h.seen_at, h.block_number, lower(e.t.hash) AS hash,
         TRY_CAST(TRY_CAST(e.t.transactionIndex AS UBIGINT) AS INTEGER) AS tx_index,
         TRY_CAST(TRY_CAST(e.t.gas AS UBIGINT) AS BIGINT) AS gas,
         CAST(TRY_CAST(e.t.gasPrice AS UBIGINT) AS DECIMAL(38,0)) AS gas_price
  FROM ent e JOIN block_heads h ON h.run_id = e.run_id AND h.seq = e.seq
  WHERE regexp_full_match(lower(e.t.hash), '0x[0-9a-f]{64}')
    AND regexp_full_match(e.t.transactionIndex, '0x[0-9a-fA-F]{1,16}')
    AND regexp_full_match(e.t.gas, '0x[0-9a-fA-F]{1,16}')
    AND regexp_full_match(e.t.gasPrice, '0x[0-9a-fA-F]{1,16}')
),
m AS (
  SELECT i.*, coalesce(NOT (f.first_seq < i.seq), true) AS is_dark,
         CASE WHEN f.first_seq < i.seq THEN f.first_seq END AS arrival_seq,
         CASE WHEN f.first_seq < i.seq THEN f.first_seen_at ELSE i.seen_at END AS arrival_time,
         CASE WHEN f.first_seq < i.seq THEN f.arrival_block ELSE i.block_number END AS arrival_block
  FROM inc i LEFT JOIN fsb f ON f.run_id = i.run_id AND f.hash = i.hash
),
k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.*, row_number() OVER (PARTITION BY run_id, hash, is_dark ORDER BY seq, pos) AS rn FROM m)
  WHERE is_dark OR rn = 1
),
ev AS (
  SELECT run_id, 'sighting' AS kind, first_seq AS seq, CAST(NULL AS INTEGER) AS pos, hash FROM fs
  UNION ALL
  SELECT run_id, 'dark' AS kind, seq, pos, hash FROM k WHERE is_dark
),
an AS (
  SELECT ev.*, row_number() OVER (PARTITION BY run_id ORDER BY seq, pos NULLS FIRST) - 1 AS arrival_index
  FROM ev
),
kn AS (
  SELECT k.*, row_number() OVER (PARTITION BY run_id ORDER BY seq, pos) - 1 AS inclusion_index FROM k
),
fh AS (
  SELECT run_id, min(seq) AS first_head_seq, arg_min(seen_at, seq) AS first_head_at
  FROM block_heads GROUP BY run_id
),
bl AS (
  SELECT f.run_id, count(*) FILTER (WHERE fh.first_head_seq IS NULL OR f.first_seq < fh.first_head_seq) AS backlog
  FROM fs f LEFT JOIN fh USING (run_id) GROUP BY f.run_id
),
t0 AS (
  SELECT kn.*, an.arrival_index, date_diff('microsecond', kn.arrival_time, kn.seen_at) AS d
  FROM kn JOIN an ON an.run_id = kn.run_id AND an.hash = kn.hash
   AND ((NOT kn.is_dark AND an.kind = 'sighting')
        OR (kn.is_dark AND an.kind = 'dark' AND an.seq = kn.seq AND an.pos = kn.pos))
),
t1 AS (
  SELECT t0.*,
    CASE WHEN is_dark THEN arrival_index >= coalesce(bl.backlog, 0) + 10000
         ELSE arrival_index > coalesce(bl.backlog, 0) + 10000 END AS is_warm,
    CASE WHEN is_dark THEN 0 ELSE sign(d) * ((abs(d) + 500) // 1000) END AS delay_ms
  FROM t0 LEFT JOIN bl USING (run_id)
  WHERE arrival_block IS NOT NULL
),
timing AS (
  SELECT run_id, hash, block_number, tx_index, gas, gas_price,
         date_trunc('millisecond', arrival_time) AS arrival_time,
         date_trunc('millisecond', seen_at) AS inclusion_time,
         is_warm, is_dark, CAST(delay_ms AS BIGINT) AS delay_ms, arrival_index, inclusion_index,
         arrival_block, seq AS inclusion_seq, seen_at AS head_seen_at
  FROM (SELECT t1.*, row_number() OVER (PARTITION BY run_id, hash ORDER BY inclusion_index) AS rn FROM t1)
  WHERE rn = 1
)
"""

CAPTURE_TO_TIMING_SQL = TIMING_CTES + """
SELECT run_id, hash, block_number, tx_index, gas, gas_price, arrival_time, inclusion_time, is_warm,
       is_dark, delay_ms, arrival_index, inclusion_index, arrival_block
FROM timing
"""

PARSE_SIGHTINGS_SQL = TIMING_CTES + "SELECT run_id, seq, seen_at, hash FROM s"

DECODE_BLOCK_INCLUSIONS_SQL = TIMING_CTES + """
SELECT run_id, seq, pos, seen_at, block_number, hash, tx_index, gas, gas_price FROM inc
"""

FIRST_SIGHTINGS_SQL = TIMING_CTES + "SELECT run_id, hash, first_seq, first_seen_at, sighting_count FROM fs"

ARRIVAL_BLOCKS_SQL = TIMING_CTES + "SELECT run_id, hash, first_seq, arrival_block FROM fsb"

MATCH_ARRIVALS_SQL = TIMING_CTES + """
SELECT run_id, seq, pos, hash, is_dark, arrival_seq, arrival_time, arrival_block FROM m
"""

FIRST_INCLUSIONS_SQL = TIMING_CTES + "SELECT run_id, seq, pos, hash, is_dark FROM k"

ARRIVAL_NUMBERING_SQL = TIMING_CTES + "SELECT run_id, arrival_index, kind, seq, pos, hash FROM an"

INCLUSION_NUMBERING_SQL = TIMING_CTES + "SELECT run_id, inclusion_index, seq, pos, hash, is_dark FROM kn"

STARTUP_BACKLOG_SQL = TIMING_CTES + """
SELECT r.run_id, fh.first_head_seq, fh.first_head_at, CAST(coalesce(bl.backlog, 0) AS BIGINT) AS backlog_hashes
FROM (SELECT run_id FROM fs UNION SELECT run_id FROM block_heads) r
LEFT JOIN fh USING (run_id) LEFT JOIN bl USING (run_id)
"""

UNANCHORED_SIGHTINGS_SQL = TIMING_CTES + """
SELECT f.run_id, f.hash, f.first_seq, f.first_seen_at, k.block_number AS included_block
FROM fsb f JOIN k ON k.run_id = f.run_id AND k.hash = f.hash AND NOT k.is_dark
WHERE f.arrival_block IS NULL
"""

HEAD_INGEST_METRICS_SQL = TIMING_CTES + """
SELECT h.run_id, h.seq, h.block_number, CAST(coalesce(len(b.transactions), 0) AS BIGINT) AS entry_count,
       CAST((SELECT count(*) FROM k WHERE k.run_id = h.run_id AND k.seq = h.seq) AS BIGINT) AS tx_count
FROM block_heads h LEFT JOIN block_bodies b ON b.run_id = h.run_id AND b.seq = h.seq
"""

NEVER_MINED_SIGHTINGS_SQL = TIMING_CTES + """
SELECT run_id, hash, first_seq, first_seen_at, sighting_count FROM fs
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.run_id = fs.run_id AND inc.hash = fs.hash)
"""

LATE_ANNOUNCED_DARK_SQL = TIMING_CTES + """
SELECT t.run_id, t.hash, t.inclusion_seq, x.seq AS late_seq,
       CAST(sign(date_diff('microsecond', t.head_seen_at, x.seen_at))
            * ((abs(date_diff('microsecond', t.head_seen_at, x.seen_at)) + 500) // 1000) AS BIGINT) AS lag_ms
FROM timing t
JOIN LATERAL (SELECT s.seq, s.seen_at FROM s WHERE s.run_id = t.run_id AND s.hash = t.hash
              AND s.seq > t.inclusion_seq ORDER BY s.seq LIMIT 1) x ON true
WHERE t.is_dark
"""

REPEATED_INCLUSIONS_SQL = TIMING_CTES + """
SELECT run_id, hash, count(*) AS inclusion_count, count(DISTINCT seq) AS head_count,
       count(DISTINCT block_number) AS block_count, arg_min(block_number, seq * 1000000 + pos) AS first_block
FROM inc GROUP BY run_id, hash HAVING count(*) > 1
"""

MISSED_HEADS_SQL = """
WITH r AS (SELECT run_id, min(block_number) lo, max(block_number) hi FROM block_heads GROUP BY run_id),
hb AS (
  SELECT h.run_id, h.block_number, bool_or(b.transactions IS NOT NULL) AS any_body
  FROM block_heads h LEFT JOIN block_bodies b ON b.run_id = h.run_id AND b.seq = h.seq
  GROUP BY h.run_id, h.block_number
)
SELECT r.run_id, CAST(g.h AS BIGINT) AS block_number, 'no_head' AS problem
FROM r, range(r.lo, r.hi + 1) AS g(h)
WHERE NOT EXISTS (SELECT 1 FROM block_heads x WHERE x.run_id = r.run_id AND x.block_number = g.h)
UNION ALL
SELECT run_id, block_number, 'no_body' FROM hb WHERE NOT coalesce(any_body, false)
"""

MOST_ANNOUNCED_HASHES_SQL = TIMING_CTES + """
SELECT run_id, CAST(rk AS INTEGER) AS rank, hash, sighting_count FROM (
  SELECT fs.*, row_number() OVER (PARTITION BY run_id ORDER BY sighting_count DESC, hash) AS rk FROM fs)
WHERE rk <= 10
"""

OBSERVER_FIRST_SIGHTINGS_SQL = TIMING_CTES + """
SELECT hash, count(*) AS run_count, arg_min(run_id, (first_seen_at, run_id)) AS first_run,
       min(first_seen_at) AS first_seen_at,
       CAST(sign(date_diff('microsecond', min(first_seen_at), max(first_seen_at)))
            * ((abs(date_diff('microsecond', min(first_seen_at), max(first_seen_at))) + 500) // 1000) AS BIGINT)
         AS spread_ms
FROM fs GROUP BY hash
"""

HEAD_CHANGES_SQL = """
SELECT run_id, seq, block_number, seen_at, seen_at + INTERVAL 4000 MILLISECOND AS bundle_due_at FROM (
  SELECT h.*, lag(block_number) OVER (PARTITION BY run_id ORDER BY seq) AS prev FROM block_heads h)
WHERE prev IS DISTINCT FROM block_number
"""

BUILD_CAPTURE_LOG_SQL = TIMING_CTES + """
SELECT run_id, seq, seen_at, 'pending' AS kind, hash, CAST(NULL AS BIGINT) AS block_number,
       CAST(NULL AS STRUCT(hash VARCHAR, tx_index INTEGER, gas BIGINT, gas_price DECIMAL(38,0))[]) AS transactions
FROM s
UNION ALL
SELECT h.run_id, h.seq, h.seen_at, 'head', CAST(NULL AS VARCHAR), h.block_number,
  CASE WHEN b.transactions IS NULL THEN NULL ELSE coalesce((
    SELECT list({'hash': i.hash, 'tx_index': i.tx_index, 'gas': i.gas, 'gas_price': i.gas_price} ORDER BY i.pos)
    FROM inc i WHERE i.run_id = h.run_id AND i.seq = h.seq), []) END
FROM block_heads h LEFT JOIN block_bodies b ON b.run_id = h.run_id AND b.seq = h.seq
"""

RUN_SUMMARY_SQL = TIMING_CTES + """
, runs AS (SELECT run_id FROM mempool_sightings UNION SELECT run_id FROM block_heads
           UNION SELECT run_id FROM block_bodies UNION SELECT run_id FROM bundle_polls),
pp AS (
  SELECT run_id, CASE WHEN response IS NULL THEN 'null_response'
                      WHEN NOT json_valid(response) OR json_type(response) <> 'OBJECT' THEN 'unparseable'
                      WHEN json_type(response, '$.blocks') IS DISTINCT FROM 'ARRAY' THEN 'no_blocks' END AS reason
  FROM bundle_polls),
times AS (SELECT run_id, seen_at FROM mempool_sightings UNION ALL SELECT run_id, seen_at FROM block_heads)
SELECT r.run_id,
  (SELECT count(*) FROM mempool_sightings x WHERE x.run_id = r.run_id) AS sighting_rows,
  (SELECT count(*) FROM fs WHERE fs.run_id = r.run_id) AS valid_hashes,
  (SELECT count(*) FROM block_heads x WHERE x.run_id = r.run_id) AS head_rows,
  (SELECT count(*) FROM block_heads x LEFT JOIN block_bodies b ON b.run_id = x.run_id AND b.seq = x.seq
    WHERE x.run_id = r.run_id AND b.transactions IS NULL) AS null_bodies,
  (SELECT count(*) FROM bundle_polls x WHERE x.run_id = r.run_id) AS poll_rows,
  (SELECT count(*) FROM pp WHERE pp.run_id = r.run_id AND pp.reason IS NOT NULL) AS unusable_polls,
  (SELECT min(seen_at) FROM times t WHERE t.run_id = r.run_id) AS from_time,
  (SELECT max(seen_at) FROM times t WHERE t.run_id = r.run_id) AS to_time
FROM runs r
"""

STATS_COLUMNS = """
  min(arrival_time) FILTER (WHERE q) AS from_time, max(arrival_time) FILTER (WHERE q) AS to_time,
  count(*) FILTER (WHERE q) AS tx_count,
  avg(block_number - arrival_block) FILTER (WHERE q) AS avg_inclusion_delay_blocks,
  stddev_pop(block_number - arrival_block) FILTER (WHERE q) AS stdev_inclusion_delay_blocks,
  avg(delay_ms) FILTER (WHERE q) AS avg_inclusion_delay_ms,
  stddev_pop(delay_ms) FILTER (WHERE q) AS stdev_inclusion_delay_ms
"""

DELAY_DISTRIBUTION_SQL = TIMING_CTES + """
SELECT run_id, block_number - arrival_block AS block_delay, count(*) AS count
FROM timing WHERE is_warm AND arrival_block > 0 GROUP BY ALL
"""

DELAY_STATS_SQL = TIMING_CTES + """
SELECT run_id, """ + STATS_COLUMNS + """
FROM (SELECT *, coalesce(is_warm AND arrival_block > 0 AND block_number > 0, false) AS q FROM timing)
GROUP BY run_id
"""

MEMPOOL_DELAY_STATS_SQL = TIMING_CTES + """
SELECT run_id, """ + STATS_COLUMNS + """
FROM (SELECT *, coalesce(is_warm AND NOT is_dark AND delay_ms > 0 AND arrival_block > 0
                         AND block_number > 0, false) AS q FROM timing)
GROUP BY run_id
"""

DARK_SHARE_BY_BLOCK_SQL = TIMING_CTES + """
SELECT run_id, block_number, count(*) AS tx_count, count(*) FILTER (WHERE is_dark) AS dark_count,
       (count(*) FILTER (WHERE is_dark)) / count(*) AS dark_share
FROM timing GROUP BY ALL
"""

HOURLY_INCLUSION_COUNTS_SQL = TIMING_CTES + """
SELECT run_id, date_trunc('hour', inclusion_time) AS hour, count(*) AS tx_count,
       count(*) FILTER (WHERE is_dark) AS dark_count, count(*) FILTER (WHERE NOT is_dark) AS lit_count,
       count(*) FILTER (WHERE is_warm) AS warm_count
FROM timing GROUP BY ALL
"""

OBSERVER_DARK_DISAGREEMENT_SQL = TIMING_CTES + """
SELECT hash, count(*) AS run_count, count(*) FILTER (WHERE is_dark) AS dark_runs, min(block_number) AS block_number
FROM timing GROUP BY hash
HAVING count(*) FILTER (WHERE is_dark) > 0 AND count(*) FILTER (WHERE is_dark) < count(*)
"""

DELAY_BY_GAS_PRICE_BAND_SQL = TIMING_CTES + """
, q AS (
  SELECT *, CAST(floor(log2(CAST(gas_price AS DOUBLE) / 1e9)) AS INTEGER) AS est
  FROM timing WHERE is_warm AND NOT is_dark AND delay_ms > 0 AND arrival_block > 0
),
fits AS (
  SELECT *,
    CASE WHEN est + 10 >= 0 THEN CAST(1953125 AS HUGEINT) * CAST(pow(2, est + 10) AS HUGEINT) <= CAST(gas_price AS HUGEINT)
         ELSE CAST(gas_price AS HUGEINT) * CAST(pow(2, -(est + 10)) AS HUGEINT) >= 1953125 END AS up,
    CASE WHEN est + 9 >= 0 THEN CAST(1953125 AS HUGEINT) * CAST(pow(2, est + 9) AS HUGEINT) <= CAST(gas_price AS HUGEINT)
         ELSE CAST(gas_price AS HUGEINT) * CAST(pow(2, -(est + 9)) AS HUGEINT) >= 1953125 END AS here
  FROM q
)
SELECT run_id,
  CASE WHEN gas_price IS NULL OR gas_price <= 0 THEN NULL WHEN up THEN est + 1 WHEN here THEN est ELSE est - 1 END AS band,
  count(*) AS tx_count, avg(delay_ms) AS avg_delay_ms, avg(block_number - arrival_block) AS avg_delay_blocks
FROM fits GROUP BY ALL
"""
