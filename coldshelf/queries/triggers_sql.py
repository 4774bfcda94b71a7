"""DuckDB reference SQL for :mod:`coldshelf.queries.triggers`."""

from coldshelf.queries.dataset_sql import (
    REQUESTS_WITH_SCHEDULE_DECISION,
    cutoff_for_run,
    local_day,
    month_label,
    parse_period,
    to_utc,
    normalize_period,
)

_DAY_EARLIER = "make_timestamptz(epoch_us(cutoff) - 86400000000)"

MONTH_START_GATE = f"""
SELECT request_id, {local_day("as_of")} AS local_date, executed,
    CASE WHEN NOT executed THEN 'not-first-day-yangon' END AS reason,
    CASE WHEN executed THEN NOT on_schedule END AS forced_run
FROM {REQUESTS_WITH_SCHEDULE_DECISION}
"""

PERIOD_SANITIZE = f"""
WITH typed AS (
    SELECT 'default_months' AS setting, default_months AS raw_value FROM run_requests
    UNION ALL SELECT 'test_days', test_days FROM run_requests
),
counted AS (
    SELECT setting, raw_value, count(*) AS requests, {parse_period("raw_value")} AS number
    FROM typed WHERE raw_value IS NOT NULL GROUP BY setting, raw_value
)
SELECT setting, raw_value, requests, number IS NOT NULL AS valid,
    CASE WHEN (setting, raw_value) <> ('test_days', '')
        THEN {normalize_period("number", "setting = 'test_days'")} END AS applied
FROM counted
"""

CUTOFF_MONTHS = f"""
SELECT request_id, applied_months, {cutoff_for_run("as_of", "false", "applied_months")} AS cutoff,
    {_DAY_EARLIER} AS documented_cutoff
FROM (SELECT *, {normalize_period(parse_period("default_months"), "false")} AS applied_months FROM run_requests)
"""

CUTOFF_DAYS = f"""
SELECT request_id, applied_days, {cutoff_for_run("as_of", "true", "applied_days")} AS cutoff,
    {_DAY_EARLIER} AS documented_cutoff
FROM (SELECT *, {normalize_period(parse_period("test_days"), "true")} AS applied_days FROM run_requests)
WHERE test_days <> ''
"""

POLICY_RESOLVE = f"""
WITH chosen AS (
    SELECT request_id, as_of, table_name, coalesce(test_days <> '', false) AS in_days,
        CASE WHEN in_days THEN 'test_days' WHEN table_months IS NOT NULL THEN 'table_months'
            WHEN default_months IS NOT NULL THEN 'default_months' ELSE 'built_in' END AS origin,
        coalesce(nullif(test_days, ''), table_months, default_months) AS setting
    FROM run_requests, retention_policies
)
SELECT request_id, table_name, origin, if(in_days, 'days', 'months') AS unit, applied,
    {cutoff_for_run("as_of", "in_days", "applied")} AS cutoff
FROM (SELECT *, {normalize_period(parse_period("setting"), "in_days")} AS applied FROM chosen)
"""

ARCHIVE_NAME = f"""
SELECT request_id, table_name,
    strftime({to_utc(cutoff_for_run("as_of", "false", "6"))}, '%Y-%m-%dT%H:%M:%S.%gZ') AS cutoff_iso,
    concat(table_name, '_archive_until_', cutoff_iso[:7], '_', epoch_us(as_of) // 1000, '_r', request_id, '.csv')
        AS file_name,
    destination || '/' || file_name AS file_path
FROM run_requests, retention_policies WHERE destination <> ''
"""

LOCAL_DATE = f"""
SELECT id, {local_day("created_at")} AS local_date, {month_label("created_at")} AS data_month FROM wallet_transactions
"""

ISO_FORMAT = f"""
SELECT request_id, strftime({to_utc("as_of")}, '%Y-%m-%dT%H:%M:%S.%gZ') AS as_of_iso,
    strftime({to_utc("as_of")}, '%Y-%m') AS utc_month
FROM run_requests
"""
