"""Plain SQL (DuckDB dialect) stating what the bundle feed and bundle queries return.

The feed is parsed with DuckDB's JSON functions, numbers taken as their text
and converted exactly; first-poll-wins uses a global row_number per key.
"""

from txclock.plans.timing_sql import TIMING_CTES


def _num(expr: str, typ: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END"


def _field(obj: str, name: str) -> str:
    return f"json_extract_string({obj}, '$.{name}')"


FEED_CTES = """
pp AS (
  SELECT poll_seq, run_id, polled_at, response,
    CASE WHEN response IS NULL THEN 'null_response'
         WHEN NOT json_valid(response) OR json_type(response) <> 'OBJECT' THEN 'unparseable'
         WHEN json_type(response, '$.blocks') IS DISTINCT FROM 'ARRAY' THEN 'no_blocks' END AS reason
  FROM bundle_polls
),
bk AS (
  SELECT p.poll_seq, p.run_id, p.polled_at, CAST(r.i AS INTEGER) AS block_pos,
         json_extract(p.response, '$.blocks[' || r.i || ']') AS b
  FROM pp p CROSS JOIN unnest(range(CAST(json_array_length(p.response, '$.blocks') AS BIGINT))) AS r(i)
  WHERE p.reason IS NULL
),
fb AS (
  SELECT poll_seq, block_pos, run_id, polled_at,
    """ + _num(_field("b", "block_number"), "BIGINT") + """ AS block_number,
    """ + _num(_field("b", "miner_reward"), "DECIMAL(38,0)") + """ AS miner_reward,
    lower(""" + _field("b", "miner") + """) AS miner,
    """ + _num(_field("b", "coinbase_transfers"), "DECIMAL(38,0)") + """ AS coinbase_transfer,
    """ + _num(_field("b", "gas_used"), "BIGINT") + """ AS gas_used,
    """ + _num(_field("b", "gas_price"), "DECIMAL(38,0)") + """ AS gas_price,
    coalesce(json_array_length(b, '$.transactions'), 0) AS member_count
  FROM bk
),
tx AS (
  SELECT bk.poll_seq, bk.run_id, bk.polled_at, bk.block_pos, CAST(r.j AS INTEGER) AS tx_pos,
         json_extract(bk.b, '$.transactions[' || r.j || ']') AS t
  FROM bk CROSS JOIN unnest(range(CAST(coalesce(json_array_length(bk.b, '$.transactions'), 0) AS BIGINT))) AS r(j)
),
ft AS (
  SELECT poll_seq, block_pos, tx_pos, run_id, polled_at,
    lower(""" + _field("t", "transaction_hash") + """) AS hash,
    """ + _num(_field("t", "tx_index"), "INTEGER") + """ AS member_index,
    """ + _num(_field("t", "bundle_index"), "INTEGER") + """ AS bundle,
    """ + _num(_field("t", "block_number"), "BIGINT") + """ AS block_number,
    lower(""" + _field("t", "eoa_address") + """) AS eoa_address,
    lower(""" + _field("t", "to_address") + """) AS to_address,
    """ + _num(_field("t", "gas_used"), "BIGINT") + """ AS gas_used,
    """ + _num(_field("t", "gas_price"), "DECIMAL(38,0)") + """ AS gas_price,
    """ + _num(_field("t", "coinbase_transfer"), "DECIMAL(38,0)") + """ AS coinbase_transfer,
    """ + _num(_field("t", "total_miner_reward"), "DECIMAL(38,0)") + """ AS total_miner_reward
  FROM tx
),
mem AS (
  SELECT hash, member_index, bundle, block_number, eoa_address, to_address, gas_used, gas_price,
         coinbase_transfer, total_miner_reward
  FROM (SELECT ft.*, row_number() OVER (PARTITION BY hash ORDER BY polled_at, run_id, poll_seq, block_pos, tx_pos) AS rn
        FROM ft WHERE regexp_full_match(hash, '0x[0-9a-f]{64}'))
  WHERE rn = 1
),
blk AS (
  SELECT block_number, miner_reward, miner, coinbase_transfer, gas_used, gas_price, CAST(NULL AS BIGINT) AS bundle_count
  FROM (SELECT fb.*, row_number() OVER (PARTITION BY block_number ORDER BY polled_at, run_id, poll_seq, block_pos) AS rn
        FROM fb WHERE block_number IS NOT NULL)
  WHERE rn = 1
),
sz AS (SELECT block_number, bundle, count(*) AS tx_count FROM mem GROUP BY ALL),
runs AS (SELECT DISTINCT run_id FROM timing),
mt AS (
  SELECT m.hash, m.block_number, m.bundle, m.member_index, s.tx_count, t.run_id, t.block_number AS t_block,
         t.is_warm, t.is_dark, t.delay_ms, t.arrival_block
  FROM mem m
  JOIN sz s ON s.block_number IS NOT DISTINCT FROM m.block_number AND s.bundle IS NOT DISTINCT FROM m.bundle
  JOIN timing t ON t.hash = m.hash
),
feat AS (
  SELECT run_id, block_number, bundle,
    bool_or(member_index = 0 AND is_warm AND is_dark) AS first_dark,
    bool_or(member_index = tx_count - 1 AND is_warm AND is_dark) AS last_dark,
    count(*) FILTER (WHERE is_warm AND NOT is_dark AND delay_ms > 0) AS nd,
    min(delay_ms) FILTER (WHERE is_warm AND NOT is_dark AND delay_ms > 0) AS mn,
    max(delay_ms) FILTER (WHERE is_warm AND NOT is_dark AND delay_ms > 0) AS mx,
    sum(delay_ms) FILTER (WHERE is_warm AND NOT is_dark AND delay_ms > 0) AS sm,
    count(*) FILTER (WHERE t_block - arrival_block > 1) AS late
  FROM mt GROUP BY ALL
),
bundles AS (
  SELECT r.run_id, s.block_number, s.bundle, s.tx_count,
    coalesce(f.first_dark, false) AS is_first_dark, coalesce(f.last_dark, false) AS is_last_dark,
    CAST(coalesce(f.nd, 0) AS BIGINT) AS not_dark_count, CAST(coalesce(f.mn, 0) AS BIGINT) AS min_delay_ms,
    CAST(coalesce(f.mx, 0) AS BIGINT) AS max_delay_ms, CAST(coalesce(f.sm, 0) AS BIGINT) AS sum_delay_ms,
    coalesce(f.late, 0) = 0 AS is_within_n,
    CASE WHEN coalesce(f.nd, 0) > 0 AND coalesce(f.mn, 0) > 0 THEN
      CASE WHEN coalesce(f.first_dark, false) AND coalesce(f.last_dark, false) THEN 'sandwich'
           WHEN coalesce(f.first_dark, false) THEN 'frontrun'
           WHEN coalesce(f.last_dark, false) THEN 'backrun' ELSE 'other' END
      ELSE 'other' END AS mev_class
  FROM sz s CROSS JOIN runs r
  LEFT JOIN feat f ON f.run_id = r.run_id AND f.block_number IS NOT DISTINCT FROM s.block_number
                  AND f.bundle IS NOT DISTINCT FROM s.bundle
)
"""

BUNDLE_CTES = TIMING_CTES + "," + FEED_CTES

FLATTEN_BUNDLE_BLOCKS_SQL = BUNDLE_CTES + """
SELECT poll_seq, block_pos, run_id, polled_at, block_number, miner_reward, miner, coinbase_transfer,
       gas_used, gas_price FROM fb
"""

FLATTEN_BUNDLE_TXS_SQL = BUNDLE_CTES + """
SELECT poll_seq, block_pos, tx_pos, hash, member_index, bundle, block_number, eoa_address, to_address,
       gas_used, gas_price, coinbase_transfer, total_miner_reward FROM ft
"""

POLL_INGEST_METRICS_SQL = BUNDLE_CTES + """
SELECT poll_seq, run_id, polled_at,
  CASE WHEN reason IS NULL THEN CAST(json_array_length(response, '$.blocks') AS BIGINT) END AS block_count,
  CASE WHEN reason IS NULL THEN """ + _num(_field("response", "latest_block_number"), "BIGINT") + """ END
    AS latest_block_number
FROM pp
"""

INGEST_BUNDLE_FEED_SQL = BUNDLE_CTES + "SELECT * FROM mem"

INGEST_BUNDLE_BLOCKS_SQL = BUNDLE_CTES + "SELECT * FROM blk"

BUNDLE_SIZES_SQL = BUNDLE_CTES + "SELECT block_number, bundle, tx_count FROM sz ORDER BY block_number, bundle"

REFRESH_BUNDLES_SQL = BUNDLE_CTES + "SELECT * FROM bundles"

BUNDLE_LIT_STATS_SQL = BUNDLE_CTES + """
SELECT run_id, block_number, bundle, CAST(nd AS BIGINT) AS not_dark_count, CAST(mn AS BIGINT) AS min_delay_ms,
       CAST(mx AS BIGINT) AS max_delay_ms, CAST(sm AS BIGINT) AS sum_delay_ms
FROM feat WHERE nd > 0
"""

BUNDLE_ENDPOINT_FLAGS_SQL = BUNDLE_CTES + """
SELECT run_id, block_number, bundle, tx_count, is_first_dark, is_last_dark FROM bundles
"""

BUNDLE_WITHIN_N_SQL = BUNDLE_CTES + "SELECT run_id, block_number, bundle, is_within_n FROM bundles"

MEV_REPORT_SQL = BUNDLE_CTES + """
SELECT run_id, count(*) AS total, count(*) FILTER (WHERE mev_class = 'sandwich') AS sandwich,
  count(*) FILTER (WHERE mev_class = 'frontrun') AS frontrun, count(*) FILTER (WHERE mev_class = 'backrun') AS backrun,
  count(*) FILTER (WHERE is_within_n) AS total_cl,
  count(*) FILTER (WHERE is_within_n AND mev_class = 'sandwich') AS sandwich_cl,
  count(*) FILTER (WHERE is_within_n AND mev_class = 'frontrun') AS frontrun_cl,
  count(*) FILTER (WHERE is_within_n AND mev_class = 'backrun') AS backrun_cl
FROM bundles GROUP BY run_id
"""


def _browse_sql(cls: str) -> str:
    return BUNDLE_CTES + f"""
SELECT b.run_id, b.block_number, b.bundle, b.tx_count, b.is_first_dark, b.is_last_dark, b.not_dark_count,
  b.min_delay_ms, b.max_delay_ms, b.sum_delay_ms, b.is_within_n, m.hash, m.member_index, m.eoa_address,
  m.to_address, m.gas_used, m.gas_price, m.coinbase_transfer, m.total_miner_reward,
  t.block_number AS inclusion_block, t.arrival_block, t.delay_ms
FROM bundles b JOIN mem m ON m.block_number = b.block_number AND m.bundle = b.bundle
JOIN timing t ON t.run_id = b.run_id AND t.hash = m.hash
WHERE b.mev_class = '{cls}'
ORDER BY b.block_number DESC, b.bundle, m.member_index
"""


BROWSE_SANDWICHES_SQL = _browse_sql("sandwich")
BROWSE_BACKRUNS_SQL = _browse_sql("backrun")

ORDER_BUNDLE_MEMBERS_SQL = BUNDLE_CTES + """
SELECT hash, block_number, bundle, member_index,
  row_number() OVER (PARTITION BY block_number ORDER BY bundle NULLS FIRST, member_index NULLS FIRST, hash NULLS FIRST)
    AS member_rank
FROM mem
"""

LATEST_BUNDLE_BLOCKS_SQL = BUNDLE_CTES + "SELECT * FROM blk ORDER BY block_number DESC LIMIT 3"

MEV_REPORT_BY_MINER_SQL = BUNDLE_CTES + """
SELECT b.run_id, k.miner, count(*) AS total, count(*) FILTER (WHERE mev_class = 'sandwich') AS sandwich,
  count(*) FILTER (WHERE mev_class = 'frontrun') AS frontrun, count(*) FILTER (WHERE mev_class = 'backrun') AS backrun,
  count(*) FILTER (WHERE mev_class = 'other') AS other
FROM bundles b LEFT JOIN blk k ON k.block_number = b.block_number GROUP BY ALL
"""

MINER_BUNDLE_REWARDS_SQL = BUNDLE_CTES + """
SELECT miner, count(*) AS block_count, CAST(sum(miner_reward) AS DECIMAL(38,0)) AS miner_reward,
  CAST(sum(coinbase_transfer) AS DECIMAL(38,0)) AS coinbase_transfer, CAST(sum(gas_used) AS BIGINT) AS gas_used
FROM blk GROUP BY miner
"""

TOP_BUNDLE_TARGETS_SQL = BUNDLE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY member_count DESC, to_address) AS INTEGER) AS rank, * FROM (
  SELECT to_address, count(*) AS member_count, count(DISTINCT (block_number, bundle)) AS bundle_count
  FROM mem WHERE to_address IS NOT NULL GROUP BY to_address)
ORDER BY member_count DESC, to_address LIMIT 10
"""

BUNDLE_FEED_REVISIONS_SQL = BUNDLE_CTES + """
, per_poll AS (
  SELECT fb.block_number, fb.poll_seq, min(fb.polled_at) AS polled_at, min(fb.run_id) AS run_id,
         coalesce(max(m.members), 0) AS members
  FROM fb LEFT JOIN (SELECT block_number, poll_seq, count(*) AS members FROM ft GROUP BY ALL) m
    ON m.block_number = fb.block_number AND m.poll_seq = fb.poll_seq
  WHERE fb.block_number IS NOT NULL GROUP BY fb.block_number, fb.poll_seq)
SELECT p.block_number, count(*) AS polls,
  (SELECT count(DISTINCT miner_reward) FROM fb x WHERE x.block_number = p.block_number) AS reward_versions,
  count(DISTINCT members) AS member_counts,
  CAST(arg_min(members, (polled_at, run_id, poll_seq)) AS BIGINT) AS first_members,
  CAST(arg_max(members, (polled_at, run_id, poll_seq)) AS BIGINT) AS last_members
FROM per_poll p GROUP BY p.block_number
HAVING count(DISTINCT members) > 1
    OR (SELECT count(DISTINCT miner_reward) FROM fb x WHERE x.block_number = p.block_number) > 1
"""

DARK_SHARE_BY_MINER_SQL = BUNDLE_CTES + """
SELECT t.run_id, k.miner, count(DISTINCT t.block_number) AS block_count, count(*) AS tx_count,
       count(*) FILTER (WHERE t.is_dark) AS dark_count, (count(*) FILTER (WHERE t.is_dark)) / count(*) AS dark_share
FROM timing t JOIN blk k ON k.block_number = t.block_number GROUP BY ALL
"""
