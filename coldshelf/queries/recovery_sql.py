"""DuckDB reference SQL for :mod:`coldshelf.queries.recovery`."""

from coldshelf.queries.dataset_sql import (
    ALL_STAGING,
    ARCHIVE_CTES,
    CUTOFF,
    as_date,
    as_key,
    as_number,
    as_time,
    staging_with_source_id,
    payload_maps,
)

LEFTOVER_RUN_TRIAGE = f"""
WITH {ARCHIVE_CTES},
states AS (
    SELECT run_id, source_id, EXISTS (SELECT 1 FROM wallet_transactions t WHERE t.id = s.source_id) AS live,
        EXISTS (
            SELECT 1 FROM records r
            WHERE r.id = s.source_id AND folder = 'cold/wallet_transactions' AND contains(file_name, s.run_id)
        ) AS exported
    FROM (SELECT DISTINCT run_id, source_id FROM {staging_with_source_id("transactions_staging")}) s
)
SELECT run_id, count(source_id) AS staged_keys, count(*) FILTER (WHERE exported) AS exported_keys,
    count(*) FILTER (WHERE live) AS live_keys,
    count(source_id) FILTER (WHERE NOT live AND NOT exported) AS stranded_keys,
    CASE WHEN stranded_keys > 0 THEN 'rescue' WHEN exported_keys < staged_keys THEN 'export'
        WHEN live_keys > 0 THEN 'finalize' ELSE 'cleanup' END AS next_step
FROM states GROUP BY run_id
"""

LEFTOVER_RUN_RESCUE = f"""
WITH {ARCHIVE_CTES},
chosen AS (
    SELECT source_id, max(id) AS id, arg_max(run_id, id) AS run_id FROM {staging_with_source_id("transactions_staging")}
    WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM wallet_transactions)
        AND source_id NOT IN (SELECT id FROM newest WHERE folder = 'cold/wallet_transactions')
    GROUP BY source_id
)
SELECT source_id, id AS staging_id, run_id, {as_time("cells['created_at']")} AS created_at,
    {as_number("cells['amount']")} AS amount, nullif(cells['memo'], '') AS memo
FROM chosen JOIN {payload_maps("transactions_staging")} USING (id)
"""

OVERLAPPING_RUN_GROUPS = f"""
WITH RECURSIVE held AS (SELECT DISTINCT staging_table, run_id, source_id FROM {ALL_STAGING}),
shared AS (
    SELECT DISTINCT staging_table, a.run_id AS via, b.run_id AS other
    FROM held a JOIN held b USING (staging_table, source_id)
),
reach(staging_table, run_id, via) AS (
    SELECT staging_table, run_id, run_id FROM held
    UNION SELECT staging_table, run_id, other FROM reach JOIN shared USING (staging_table, via)
),
members AS (SELECT staging_table, run_id, min(via) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT staging_table, group_id, count(DISTINCT run_id) AS group_runs, count(DISTINCT source_id) AS group_keys
    FROM members JOIN held USING (staging_table, run_id) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (staging_table, group_id)
"""

ROLLBACK_MOVE = f"""
WITH chosen AS (
    SELECT source_id, max(id) AS id FROM {staging_with_source_id("charge_requests_staging")}
    WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM charge_requests) GROUP BY source_id
)
SELECT id, false AS restored, * EXCLUDE (id) FROM charge_requests
UNION ALL
SELECT source_id, true, {as_time("cells['requested_at']")}, {as_key("cells['account_id']")},
    {as_number("cells['amount']")}, cells['status'], {as_time("cells['approved_at']")},
    {as_date("cells['value_date']")}, {as_number("cells['fee_rate']", "DOUBLE")},
    {as_number("cells['fx_rate']", "DECIMAL(38,30)")}, cells['note']
FROM chosen JOIN {payload_maps("charge_requests_staging")} USING (id)
"""

ARCHIVE_RESTORE = f"""
WITH {ARCHIVE_CTES}
SELECT id, false AS restored, * EXCLUDE (id, fee_rate, fx_rate) FROM charge_requests
UNION ALL
SELECT id, true, {as_time("cells['requested_at']")} AS requested_at, {as_key("cells['account_id']")},
    {as_number("cells['amount']")}, nullif(cells['status'], ''), {as_time("cells['approved_at']")},
    {as_date("cells['value_date']")}, nullif(cells['note'], '')
FROM newest
WHERE folder = 'cold/charge_requests' AND requested_at >= TIMESTAMPTZ '2024-04-01 17:30:00+00'
    AND id NOT IN (SELECT id FROM charge_requests)
"""

RESTORE_DRILL = f"""
SELECT column_name, count(id) AS compared_rows,
    count(*) FILTER (
        WHERE created_at < {CUTOFF} AND CASE column_name WHEN 'kind' THEN kind WHEN 'memo' THEN memo END = ''
    ) AS differing_rows
FROM (SELECT column_name FROM (DESCRIBE wallet_transactions)) LEFT JOIN wallet_transactions ON true GROUP BY column_name
"""
