"""What the jobs over stored tables return, as plain DuckDB statements."""

from txclock.plans.timing_sql import CAPTURE_TO_TIMING_SQL

REORDERING_BY_BLOCK_SQL = """
WITH w AS (SELECT block_number, arrival_index a, inclusion_index i FROM stored_timing WHERE is_warm AND NOT is_dark),
n AS (SELECT block_number, count(*) c FROM w GROUP BY ALL),
v AS (SELECT x.block_number, count(*) c FROM w x JOIN w y ON x.block_number = y.block_number AND x.a < y.a AND x.i > y.i GROUP BY ALL)
SELECT n.block_number, n.c, coalesce(v.c, 0), CASE WHEN n.c > 1 THEN coalesce(v.c, 0) / (n.c * (n.c - 1) / 2) END
FROM n LEFT JOIN v USING (block_number)
"""

_BUNDLES = """
m AS (SELECT *, count(*) OVER (PARTITION BY block_number, bundle) AS size FROM stored_bundle_txs),
f AS (SELECT m.block_number, m.bundle, any_value(size) AS tx_count,
  coalesce(bool_or(member_index = 0 AND is_warm AND is_dark), false) AS first_dark,
  coalesce(bool_or(member_index = size - 1 AND is_warm AND is_dark), false) AS last_dark,
  count(*) FILTER (is_warm AND NOT is_dark AND delay_ms > 0) AS lit,
  coalesce(min(delay_ms) FILTER (is_warm AND NOT is_dark AND delay_ms > 0), 0) AS least,
  coalesce(max(delay_ms) FILTER (is_warm AND NOT is_dark AND delay_ms > 0), 0) AS most,
  coalesce(sum(delay_ms) FILTER (is_warm AND NOT is_dark AND delay_ms > 0), 0)::BIGINT AS total,
  count(*) FILTER (t.block_number - arrival_block > 1) = 0 AS within_n,
  sum(coinbase_transfer) AS paid, sum(total_miner_reward) AS earned
  FROM m LEFT JOIN stored_timing t USING (hash) GROUP BY m.block_number, m.bundle),
b AS (SELECT *, CASE WHEN lit = 0 THEN 'other' WHEN first_dark AND last_dark THEN 'sandwich' WHEN first_dark THEN 'frontrun'
  WHEN last_dark THEN 'backrun' ELSE 'other' END AS mev_class FROM f)
"""

STORED_BUNDLES_SQL = f"""
WITH {_BUNDLES}
SELECT block_number, bundle, tx_count, first_dark, last_dark, lit, least, most, total, within_n, mev_class FROM b
"""

STORED_MEV_REVENUE_SQL = f"""
WITH {_BUNDLES}, d AS (SELECT block_number, min(inclusion_time)::DATE AS day FROM stored_timing GROUP BY ALL)
SELECT day, mev_class, count(*), count(*) FILTER (within_n), sum(tx_count)::BIGINT, sum(paid), sum(earned)
FROM b LEFT JOIN d USING (block_number) GROUP BY day, mev_class
"""

AUDIT_MEV_CLASSES_SQL = f"""
WITH {_BUNDLES},
e AS (SELECT x.block_number, x.bundle, bool_or(lower(x.eoa_address) = lower(y.eoa_address)) AS s, bool_or(lower(x.to_address) = lower(y.to_address)) AS t
  FROM m x JOIN m y ON x.block_number = y.block_number AND x.bundle = y.bundle AND x.member_index = 0 AND y.member_index = x.size - 1
  WHERE x.size > 1 GROUP BY ALL)
SELECT mev_class, count(*), count(*) FILTER (tx_count > 1), count(*) FILTER (s), count(*) FILTER (t), count(*) FILTER (s AND t)
FROM b LEFT JOIN e USING (block_number, bundle) GROUP BY mev_class
"""

DELAY_BY_HOUR_OF_DAY_SQL = """
WITH p AS (SELECT range AS band, power(2::DOUBLE, range) * 1e9 AS low, power(2::DOUBLE, range + 1) * 1e9 AS high FROM range(-30, 45))
SELECT hour(arrival_time), band, count(*), avg(delay_ms), avg(block_number - arrival_block)
FROM stored_timing LEFT JOIN p ON gas_price >= low AND gas_price < high
WHERE is_warm AND NOT is_dark AND delay_ms > 0 AND arrival_block > 0 GROUP BY ALL
"""

CONSENSUS_TIMING_SQL = f"""
WITH t AS ({CAPTURE_TO_TIMING_SQL.strip().rstrip(';')}),
a AS (SELECT *, row_number() OVER (PARTITION BY hash ORDER BY is_dark, arrival_time, run_id) AS k FROM t),
i AS (SELECT *, row_number() OVER (PARTITION BY hash ORDER BY inclusion_time, run_id) AS k FROM t),
n AS (SELECT hash, count(*) AS runs, count(*) FILTER (is_dark) AS dark FROM t GROUP BY hash)
SELECT hash, runs, dark, a.is_dark, a.is_warm, a.run_id, a.arrival_time, a.arrival_block, i.block_number, i.tx_index, i.gas, i.gas_price,
  i.inclusion_time, CASE WHEN a.is_dark THEN 0 ELSE (epoch_us(i.inclusion_time) - epoch_us(a.arrival_time)) // 1000 END
FROM n JOIN a USING (hash) JOIN i USING (hash) WHERE a.k = 1 AND i.k = 1
"""
