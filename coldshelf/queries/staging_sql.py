"""DuckDB reference SQL for :mod:`coldshelf.queries.staging`."""

from coldshelf.queries.dataset_sql import (
    ALL_STAGING,
    CUTOFF,
    staging_with_source_id,
    largest_run,
    payload_fields,
    strip_trailing_zeros,
    integer_sum,
)

_STAGED = staging_with_source_id("transactions_staging")
_LARGEST_RUN = (
    f"(SELECT * FROM {_STAGED} WHERE run_id = {largest_run('transactions_staging')})"
)

STAGE_OLD_ROWS_FIELDS = f"""
SELECT id AS source_id, '00000000-0000-4000-8000-000000000001' AS run_id,
    TIMESTAMPTZ '2025-09-30 17:35:00+00' AS staged_at, 10 AS field_count, created_at AS source_created_at, amount, memo
FROM wallet_transactions WHERE created_at < {CUTOFF}
"""

STAGING_APPEND = f"""
SELECT run_id, count(*) AS staged_rows FROM (
    SELECT run_id FROM charge_requests_staging
    UNION ALL SELECT '00000000-0000-4000-8000-000000000001' FROM charge_requests WHERE requested_at < {CUTOFF}
) GROUP BY run_id
"""

RESUME_STAGING = f"""
WITH had AS (SELECT source_id, count(*) AS copies FROM {_LARGEST_RUN} WHERE source_id IS NOT NULL GROUP BY source_id)
SELECT source_id, copies, false AS added FROM had
UNION ALL
SELECT id, 1, true FROM wallet_transactions
WHERE created_at < TIMESTAMPTZ '2025-03-01 17:30:00+00' AND id NOT IN (SELECT source_id FROM had)
"""

FINALIZE_RUN = f"""
WITH run AS {_LARGEST_RUN}
SELECT id, created_at, amount FROM wallet_transactions
WHERE id IN (SELECT source_id FROM run)
    AND NOT EXISTS (SELECT 1 FROM run WHERE source_id IS NULL AND json_type(payload, '$.id') <> 'NULL')
"""

STAGING_CLEANUP = f"""
SELECT staging_table, run_id, count(*) AS staged_rows, min(id) AS first_id, max(id) AS last_id,
    {integer_sum("strlen(payload)")} AS payload_bytes
FROM {ALL_STAGING} GROUP BY staging_table, run_id
QUALIFY row_number() OVER (PARTITION BY staging_table ORDER BY count(*) DESC, run_id) > 1
"""

STAGING_DEDUPE = f"""
SELECT id, run_id, source_id, if(source_id IS NULL, 0, count(*) OVER copies - 1) AS dropped, created_at, payload
FROM {_STAGED} WINDOW copies AS (PARTITION BY run_id, source_id)
QUALIFY source_id IS NULL OR id = max(id) OVER copies
"""

MOVE_OLD_ROWS = f"""
SELECT *, (SELECT count(*) FROM wallet_transactions) - count(*) OVER () AS remaining
FROM (SELECT id, created_at, amount, memo FROM wallet_transactions WHERE created_at < {CUTOFF} ORDER BY id LIMIT 10000)
"""

MOVE_UNTIL_DRAINED = f"""
WITH moves AS (
    SELECT id, (row_number() OVER (ORDER BY id) - 1) // 10000 + 1 AS call_no
    FROM charge_requests WHERE requested_at < {CUTOFF}
),
calls AS (SELECT unnest(generate_series(1, count(*) // 10000 + 1)) AS call_no FROM moves)
SELECT call_no, count(id) AS moved, min(id) AS first_id, max(id) AS last_id,
    CAST((SELECT count(*) FROM charge_requests) - sum(count(id)) OVER (ORDER BY call_no) AS BIGINT) AS remaining
FROM calls LEFT JOIN moves USING (call_no) GROUP BY call_no
"""

STAGING_SCAN_RUN = f"""
SELECT id, run_id, payload FROM charge_requests_staging WHERE run_id = {largest_run("charge_requests_staging")}
"""

STAGING_PAGE = f"""
SELECT page_size, page_no, row_no, id, payload
FROM (SELECT id, payload, row_number() OVER (ORDER BY id) - 1 AS row_no FROM {_LARGEST_RUN})
JOIN (VALUES (10000, 0), (20, 2)) AS pages(page_size, page_no) ON row_no // page_size = page_no
"""

UNION_ALL = f"""
SELECT row_number() OVER (ORDER BY staging_table DESC, id) AS row_no, staging_table, id, run_id, created_at,
    strlen(payload) AS payload_bytes
FROM {ALL_STAGING}
"""

COUNT_STAGED = f"SELECT staging_table, run_id, count(*) AS staged_rows FROM {ALL_STAGING} GROUP BY ALL"

STAGING_RECONCILE = f"""
WITH live AS (
    SELECT 'transactions_staging' AS staging_table, id AS source_id, id AS live_id FROM wallet_transactions
    UNION ALL SELECT 'charge_requests_staging', id, id FROM charge_requests
)
SELECT staging_table, run_id, count(*) AS staged_rows, count(*) - count(source_id) AS keyless_rows,
    count(DISTINCT source_id) AS distinct_keys, count(DISTINCT live_id) AS deletable,
    staged_rows = distinct_keys AND distinct_keys = deletable AS consistent
FROM {ALL_STAGING} LEFT JOIN live USING (staging_table, source_id) GROUP BY staging_table, run_id
"""

STAGING_DRIFT = f"""
WITH last_copies AS (SELECT source_id, max(id) AS id FROM {_STAGED} GROUP BY run_id, source_id),
live AS (
    SELECT id AS source_id, unnest(['account_id', 'kind', 'amount', 'settled', 'memo']) AS column_name,
        unnest([account_id::VARCHAR, kind, {strip_trailing_zeros("amount::VARCHAR")}, settled::VARCHAR, memo]) AS live_value
    FROM wallet_transactions
)
SELECT run_id, source_id, column_name, cell AS staged_value, live_value
FROM last_copies JOIN {payload_fields("transactions_staging")} USING (id) JOIN live USING (source_id, column_name)
WHERE cell IS DISTINCT FROM live_value
"""
