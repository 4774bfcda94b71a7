"""DuckDB reference SQL for :mod:`coldshelf.queries.selection`."""

from coldshelf.queries.dataset_sql import CUTOFF, DATED_AMOUNTS, staging_with_source_id

_IS_STAGED = f"EXISTS (SELECT 1 FROM {staging_with_source_id('transactions_staging')} s WHERE s.source_id = t.id)"
_EXPIRED_TRANSACTIONS = f"""(
    SELECT * REPLACE (CAST(to_json(tags) AS VARCHAR) AS tags, CAST(to_json(device) AS VARCHAR) AS device)
    FROM wallet_transactions WHERE created_at < {CUTOFF}
)"""

FILTER_BEFORE_CUTOFF = f"SELECT * FROM charge_requests WHERE requested_at < {CUTOFF}"

PROJECT_KEYS = (
    f"SELECT table_name, id AS source_id FROM {DATED_AMOUNTS} WHERE row_time < {CUTOFF}"
)

FIRST_BATCH = f"SELECT id AS source_id FROM wallet_transactions WHERE created_at < {CUTOFF} ORDER BY id LIMIT 10000"

JOIN_BATCH_ROWS = f"SELECT * FROM {_EXPIRED_TRANSACTIONS} ORDER BY id LIMIT 10000"

BATCH_ASSIGN = f"""
SELECT id, row_number() OVER (ORDER BY id) AS row_no, (row_no - 1) // 10000 + 1 AS batch_no
FROM wallet_transactions WHERE created_at < {CUTOFF}
"""

SEMI_JOIN_DELETED = f"SELECT id, created_at, account_id, amount FROM wallet_transactions t WHERE {_IS_STAGED}"

ANTI_JOIN_SURVIVORS = f"""
SELECT id, created_at, account_id, amount, coalesce(created_at < {CUTOFF}, false) AS overdue
FROM wallet_transactions t WHERE NOT {_IS_STAGED}
"""

COUNT_MOVED = f"""
SELECT run_id, count(DISTINCT t.id) AS moved
FROM {staging_with_source_id("transactions_staging")} s LEFT JOIN wallet_transactions t ON t.id = s.source_id GROUP BY run_id
"""

UNION_RAGGED_ROWS = f"""
SELECT table_name, id, account_id, amount, approved_at, charge_request_id, created_at, device, fee_rate, fx_rate,
    kind, memo, note, requested_at, settled, status, tags, value_date
FROM (
    SELECT 'wallet_transactions' AS table_name, * FROM {_EXPIRED_TRANSACTIONS}
    UNION ALL BY NAME SELECT 'charge_requests' AS table_name, * FROM charge_requests WHERE requested_at < {CUTOFF}
)
"""
