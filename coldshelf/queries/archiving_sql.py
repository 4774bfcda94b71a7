"""DuckDB reference queries for :mod:`coldshelf.queries.archiving`, computed from the unmodified source tables."""

from coldshelf.queries.dataset_sql import (
    CUTOFF,
    DATED_AMOUNTS,
    ACTIVE_HOLDS,
    LATEST_CHANGES,
    cutoff_for_run,
    cutoff_on_date,
    local_day,
    decimal_sum,
    month_label,
    parse_period,
    normalize_period,
)

ARCHIVE_ALL_FIELDS = f"""
WITH contents AS (
    SELECT 'wallet_transactions' AS table_name, id AS row_key, created_at AS row_time FROM wallet_transactions
    UNION ALL SELECT 'charge_requests', id, requested_at FROM charge_requests
    UNION ALL SELECT 'transaction_changes', change_id, changed_at FROM transaction_changes
),
counted AS (SELECT *, count(*) OVER (PARTITION BY table_name, row_key) AS copies FROM contents),
planned AS (
    SELECT table_name, {cutoff_for_run("TIMESTAMPTZ '2025-09-30 17:35:00+00'", "false", "months")} AS cutoff,
        coalesce(destination, '') <> '' AND concat_ws(' ', table_name, key_col, time_col) IN (
            'wallet_transactions id created_at', 'charge_requests id requested_at',
            'transaction_changes change_id changed_at') AS usable
    FROM (SELECT *, {normalize_period(parse_period("table_months"), "false")} AS months FROM retention_policies)
),
runs AS (
    SELECT table_name, cutoff, usable AND count(*) FILTER (WHERE row_time < cutoff AND copies > 1) = 0 AS ok,
        count(*) FILTER (WHERE row_time < cutoff) AS expired, count(copies) AS total
    FROM planned LEFT JOIN counted USING (table_name) GROUP BY table_name, cutoff, usable
)
SELECT table_name, CASE WHEN NOT ok THEN 'failed' WHEN expired = 0 THEN 'skipped' ELSE 'archived' END AS outcome,
    if(ok, cutoff, NULL) AS cutoff, if(ok, expired, NULL) AS moved, if(ok, total - expired, NULL) AS remaining
FROM runs
"""

ARCHIVE_TABLE = f"""
SELECT * REPLACE (
    nullif(kind, '') AS kind, nullif(memo, '') AS memo,
    CAST(to_json(tags) AS VARCHAR) AS tags, CAST(to_json(device) AS VARCHAR) AS device
)
FROM wallet_transactions WHERE created_at < {CUTOFF}
"""

ARCHIVE_FORCED_DAYS = """
SELECT id, if(gone, 'archive', 'live') AS place, requested_at, account_id, amount,
    if(gone, nullif(status, ''), status) AS status, approved_at, value_date, fee_rate, fx_rate,
    if(gone, nullif(note, ''), note) AS note
FROM (SELECT *, requested_at < TIMESTAMPTZ '2025-09-16 17:30:00+00' AS gone FROM charge_requests)
"""

ARCHIVE_ANY_TABLE = """
SELECT * REPLACE (nullif(o_orderstatus, '') AS o_orderstatus, nullif(o_orderpriority, '') AS o_orderpriority)
FROM orders WHERE o_orderdate < TIMESTAMP '1998-01-01 17:30:00'
"""

ARCHIVE_UNREFERENCED = f"""
SELECT
    CASE WHEN (requested_at < {CUTOFF}) IS NOT TRUE THEN 'live'
        WHEN id IN (SELECT charge_request_id FROM wallet_transactions WHERE (created_at < {CUTOFF}) IS NOT TRUE)
        THEN 'held' ELSE 'archive' END AS place,
    id, requested_at, amount
FROM charge_requests
"""

ARCHIVE_DAILY_SCHEDULE = f"""
WITH days AS (
    SELECT make_timestamptz(epoch_us(TIMESTAMP '2025-08-30 17:35:00' + to_days(CAST(range AS INT)))) AS as_of,
        day({local_day("as_of")}) = 1 AS executed, if(executed, {cutoff_for_run("as_of", "false", "6")}, NULL) AS cutoff
    FROM range(33)
),
taken AS (SELECT *, (SELECT count(*) FROM charge_requests WHERE requested_at < cutoff) AS gone FROM days)
SELECT as_of, executed, if(executed, NULL, 'not-first-day-yangon') AS reason, cutoff,
    if(executed, gone - lag(gone, 1, 0) OVER (PARTITION BY executed ORDER BY as_of), NULL) AS moved,
    if(executed, (SELECT count(*) FROM charge_requests) - gone, NULL) AS remaining
FROM taken
"""

MONTHLY_CATCH_UP = f"""
WITH runs AS (
    SELECT CAST(DATE '2025-05-01' + to_months(CAST(range AS INT)) AS DATE) AS run_month,
        {cutoff_on_date("run_month - INTERVAL 6 MONTH")} AS cutoff
    FROM range(6)
),
fates AS (
    SELECT run_month, cutoff, id, amount, coalesce(created_at < cutoff, false) AS gone,
        gone AND coalesce(created_at >= earlier, true) AS taken
    FROM (SELECT *, lag(cutoff) OVER (ORDER BY run_month) AS earlier FROM runs) LEFT JOIN wallet_transactions ON true
)
SELECT run_month, cutoff, count(id) FILTER (WHERE taken) AS moved, {decimal_sum("amount", "taken")} AS moved_amount,
    count(id) FILTER (WHERE NOT gone) AS remaining
FROM fates GROUP BY run_month, cutoff
"""

MONTHLY_RUNS_WITH_CHANGES = f"""
WITH runs AS (
    SELECT range AS run_no, CAST(DATE '2025-09-01' + to_months(CAST(range AS INT)) AS DATE) AS run_month,
        {cutoff_on_date("run_month - INTERVAL 6 MONTH")} AS cutoff,
        {cutoff_on_date("run_month - INTERVAL 1 DAY + INTERVAL 5 MINUTE")} AS as_of
    FROM range(1, 6)
),
states AS (
    SELECT 0 AS first_run, 0 AS change_id, 'insert' AS op, id, created_at, amount FROM wallet_transactions
    UNION ALL
    SELECT (SELECT min(run_no) FROM runs WHERE as_of >= changed_at), change_id, op, id, created_at, amount
    FROM transaction_changes
),
spans AS (
    SELECT *, lead(first_run, 1, 6) OVER (PARTITION BY id ORDER BY first_run, change_id) AS replaced_at
    FROM states WHERE first_run IS NOT NULL
)
SELECT min(run_month) AS run_month, id, created_at, amount
FROM spans JOIN runs ON run_no >= first_run AND run_no < replaced_at AND created_at < cutoff
WHERE op <> 'delete' GROUP BY id, first_run, created_at, amount
"""

APPLY_CHANGES = f"""
SELECT id, created_at, account_id, kind, amount, settled, memo, change_id AS last_change_id
FROM {LATEST_CHANGES} WHERE op <> 'delete'
UNION ALL
SELECT id, created_at, account_id, kind, amount, settled, memo, NULL
FROM wallet_transactions WHERE id NOT IN (SELECT id FROM transaction_changes)
"""

PARTITIONED_RETENTION = f"""
SELECT data_month,
    CASE archived_rows WHEN 0 THEN 'untouched' WHEN rows_before THEN 'dropped' ELSE 'trimmed' END AS action,
    rows_before, archived_rows, rows_before - archived_rows AS rows_after
FROM (
    SELECT {month_label("created_at")} AS data_month, count(*) AS rows_before,
        count(*) FILTER (WHERE created_at < {CUTOFF}) AS archived_rows
    FROM wallet_transactions GROUP BY data_month
)
"""

RESTART_AFTER_STOP = f"""
WITH counts AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE requested_at < {CUTOFF}) AS expired,
        {decimal_sum("amount", f"requested_at < {CUTOFF}")} AS amount
    FROM charge_requests
)
SELECT stopped_after, if(stopped_after = 'delete', total - expired, total) AS live_at_stop, expired AS staged_at_stop,
    expired AS archived_rows, expired AS archived_ids, amount AS archived_amount, total - expired AS live_rows,
    CAST(0 AS BIGINT) AS staged_rows
FROM counts, (VALUES ('stage'), ('export'), ('delete')) AS trials(stopped_after)
"""

LEGAL_HOLD = f"""
SELECT table_name, id, if(count(hold_id) > 0, 'held', 'archive') AS place, row_time, account_id, amount,
    count(hold_id) AS holds, min(hold_id) AS hold_id
FROM {DATED_AMOUNTS} LEFT JOIN {ACTIVE_HOLDS} USING (account_id)
WHERE row_time < {CUTOFF} GROUP BY table_name, id, row_time, account_id, amount
"""

ARCHIVE_MIXED_SOURCES = f"""
WITH planned(table_name, cutoff, in_catalog) AS (
    VALUES ('wallet_transactions', {CUTOFF}, true), ('charge_requests', TIMESTAMPTZ '2025-07-01 17:30:00+00', false)
),
counted AS (
    SELECT table_name, cutoff, in_catalog, count(id) AS total, count(*) FILTER (WHERE row_time < cutoff) AS expired,
        {decimal_sum("amount", "row_time < cutoff")} AS archived_amount
    FROM planned LEFT JOIN {DATED_AMOUNTS} USING (table_name) GROUP BY ALL
)
SELECT table_name, if(expired > 0, 'archived', 'skipped') AS outcome, cutoff, expired AS archived_rows, archived_amount,
    if(in_catalog, expired, 0) AS handed_keys, if(in_catalog, total, total - expired) AS source_rows
FROM counted
UNION ALL SELECT 'bonus_grants', 'failed', NULL, NULL, NULL, NULL, NULL
"""

RECLAIM_STORAGE_FIELDS = f"""
SELECT table_name, count(id) FILTER (WHERE (row_time < {CUTOFF}) IS NOT TRUE) AS live_rows,
    {decimal_sum("amount", f"(row_time < {CUTOFF}) IS NOT TRUE")} AS live_amount, live_rows AS stored_rows,
    count(id) - live_rows AS archived_rows
FROM (VALUES ('wallet_transactions'), ('charge_requests')) AS tables(table_name)
LEFT JOIN {DATED_AMOUNTS} USING (table_name) GROUP BY table_name
"""
