"""DuckDB reference SQL for :mod:`coldshelf.queries.previews`. Estimated columns are omitted."""

from coldshelf.queries.dataset_sql import (
    CUTOFF,
    DATED_AMOUNTS,
    REQUESTS_WITH_SCHEDULE_DECISION,
    cutoff_for_run,
    cutoff_on_date,
    local_day,
    local_month,
    decimal_sum,
    month_label,
    parse_period,
    normalize_period,
)

_ORDERS_CUTOFF = "TIMESTAMP '1998-01-01 17:30:00'"


def _table_profile_sql(table: str, key: str, time_col: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{key} {time_col}' AS columns,
        (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {table})) AS column_names,
        count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys, count(*) - count({time_col}) AS null_times,
        min({time_col}) AS oldest, max({time_col}) AS newest
    FROM {table}"""


def _key_check_sql(table: str, key: str, expiry_predicate: str) -> str:
    return f"""(
    WITH judged AS (SELECT {key} AS row_key, coalesce({expiry_predicate}, false) AS expired FROM {table}),
    taken AS (SELECT row_key, count(*) AS copies FROM judged WHERE expired AND row_key IS NOT NULL GROUP BY row_key)
    SELECT '{table}' AS table_name, count(*) FILTER (WHERE expired) AS expired_rows,
        count(*) FILTER (WHERE expired AND row_key IS NULL) AS null_key_rows,
        (SELECT count(*) FROM taken WHERE copies > 1) AS repeated_keys,
        count(copies) FILTER (WHERE NOT expired) AS collateral_rows
    FROM judged LEFT JOIN taken USING (row_key))"""


SOURCE_SCAN = f"""
WITH profiles AS (
    {_table_profile_sql("wallet_transactions", "id", "created_at")}
    UNION ALL {_table_profile_sql("charge_requests", "id", "requested_at")}
    UNION ALL {_table_profile_sql("transaction_changes", "change_id", "changed_at")}
),
checked AS (
    SELECT table_name,
        CASE WHEN coalesce(destination, '') = '' THEN 'no_destination' WHEN columns IS NULL THEN 'no_table'
        WHEN columns <> key_col || ' ' || time_col THEN 'bad_column' ELSE 'ok' END AS status
    FROM retention_policies LEFT JOIN profiles USING (table_name)
)
SELECT c.*, p.* EXCLUDE (table_name, columns)
FROM checked c LEFT JOIN profiles p ON p.table_name = c.table_name AND status = 'ok'
"""

SOURCE_KEY_GUARD = f"""
SELECT *, null_key_rows + repeated_keys + collateral_rows = 0 AS safe FROM (
    {_key_check_sql("orders", "o_orderkey", f"o_orderdate < {_ORDERS_CUTOFF}")}
    UNION ALL {_key_check_sql("lineitem", "l_orderkey || ' ' || l_linenumber", f"l_shipdate < {_ORDERS_CUTOFF}")}
    UNION ALL {_key_check_sql("events", "event_id", "ts < TIMESTAMP '2024-01-16 17:30:00'")}
    UNION ALL {_key_check_sql("transaction_changes", "id", f"created_at < {CUTOFF}")}
)
"""

RETENTION_DRY_RUN = f"""
WITH choices AS (
    SELECT table_name, keep_months, {cutoff_on_date("DATE '2025-10-01' - to_months(keep_months)")} AS cutoff
    FROM (VALUES ('wallet_transactions'), ('charge_requests')) AS t(table_name),
        (VALUES (1), (3), (6), (12), (24)) AS k(keep_months)
)
SELECT table_name, keep_months, cutoff, count(id) FILTER (WHERE row_time < cutoff) AS expired_rows,
    count(id) FILTER (WHERE row_time >= cutoff) AS kept_rows, count(id) - count(row_time) AS undated_rows,
    {decimal_sum("amount", "row_time < cutoff")} AS expired_amount,
    count(DISTINCT account_id) FILTER (WHERE row_time < cutoff) AS expired_accounts,
    CAST(ceil(expired_rows / 10000) AS BIGINT) AS batches
FROM choices LEFT JOIN {DATED_AMOUNTS} USING (table_name) GROUP BY table_name, keep_months, cutoff
"""

REQUEST_IMPACT_PREVIEW = f"""
WITH running AS (
    SELECT request_id, as_of, coalesce(test_days <> '', false) AS in_days,
        if(in_days, test_days, default_months) AS setting
    FROM {REQUESTS_WITH_SCHEDULE_DECISION} WHERE executed
),
cutoffs AS (
    SELECT request_id, {cutoff_for_run("as_of", "in_days", "applied")} AS cutoff
    FROM (SELECT *, {normalize_period(parse_period("setting"), "in_days")} AS applied FROM running)
)
SELECT *, (SELECT count(*) FROM wallet_transactions WHERE created_at < cutoff) AS would_move FROM cutoffs
"""

BOUNDARY_DAY_IMPACT = f"""
SELECT table_name, id, row_time, amount, CAST({local_month("row_time")} + INTERVAL 6 MONTH AS DATE) AS applied_run,
    CAST(applied_run + INTERVAL 1 MONTH AS DATE) AS documented_run
FROM {DATED_AMOUNTS} WHERE day({local_day("row_time")}) = 1
"""

EXPIRY_CALENDAR = f"""
WITH due AS (
    SELECT *, {local_month("row_time")} AS month,
        CAST(month + to_months(if(row_time < {cutoff_on_date("month")}, 6, 7)) AS DATE) AS due_run
    FROM {DATED_AMOUNTS} WHERE row_time IS NOT NULL
)
SELECT table_name, due_run, count(*) AS due_rows, {decimal_sum("amount")} AS due_amount,
    CAST(sum(count(*)) OVER (PARTITION BY table_name ORDER BY due_run) AS BIGINT) AS cumulative_rows,
    due_run < DATE '2025-10-01' AS overdue
FROM due GROUP BY table_name, due_run
"""

BROKEN_REFERENCES = f"""
SELECT t.id, charge_request_id, if(r.id IS NULL, 'already_missing', 'expires_now') AS problem, created_at,
    requested_at, t.amount
FROM wallet_transactions t LEFT JOIN charge_requests r ON r.id = charge_request_id
WHERE (created_at < {CUTOFF}) IS NOT TRUE AND charge_request_id IS NOT NULL
    AND (r.id IS NULL OR requested_at < {CUTOFF})
"""

CARRY_FORWARD_TOTALS = f"""
SELECT account_id, count(*) FILTER (WHERE expired) AS archived_rows, {decimal_sum("amount", "expired")} AS archived_amount,
    max(created_at) FILTER (WHERE expired) AS archived_until, count(*) - archived_rows AS kept_rows,
    {decimal_sum("amount", "NOT expired")} AS kept_amount, kept_rows = 0 AS emptied
FROM (SELECT *, coalesce(created_at < {CUTOFF}, false) AS expired FROM wallet_transactions)
GROUP BY account_id HAVING bool_or(expired)
"""

APPROX_EXPIRING_ACCOUNTS_FIELDS = f"""
SELECT coalesce(month, 'all') AS data_month, count(*) AS expired_rows
FROM (SELECT {month_label("created_at")} AS month FROM wallet_transactions WHERE created_at < {CUTOFF})
GROUP BY ROLLUP (month)
"""

EXPIRY_VOLUME_FORECAST_FIELDS = f"""
SELECT table_name, data_month, CASE WHEN data_month < DATE '2025-10-01' THEN (
    SELECT count(*) FROM {DATED_AMOUNTS} d WHERE d.table_name = t.table_name AND {local_month("row_time")} = data_month
) END AS actual_rows
FROM (VALUES ('wallet_transactions'), ('charge_requests')) AS t(table_name),
    (SELECT make_date(2025, range, 1) AS data_month FROM range(7, 13))
"""
