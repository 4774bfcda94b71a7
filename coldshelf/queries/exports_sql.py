"""DuckDB reference queries for :mod:`coldshelf.queries.exports`."""

from coldshelf.queries.dataset_sql import (
    CUTOFF,
    staging_with_source_id,
    largest_run,
    local_month,
    decimal_sum,
    payload_fields,
    integer_sum,
)

CSV_EXPORT = f"""
WITH run AS (
    SELECT *, row_number() OVER (ORDER BY id) AS record_no
    FROM transactions_staging WHERE run_id = {largest_run("transactions_staging")}
),
fields AS {payload_fields("run")},
header AS (
    SELECT column_name, CAST(row_number() OVER (ORDER BY column_name) AS INT) AS column_no
    FROM fields GROUP BY column_name
)
SELECT record_no, column_no, column_name, coalesce(cell, '') AS cell
FROM (SELECT * FROM run, header) LEFT JOIN fields USING (id, column_name)
"""

EXPORT_ORDER = f"""
SELECT row_number() OVER (ORDER BY id) AS record_no, source_id
FROM {staging_with_source_id("charge_requests_staging")} WHERE run_id = {largest_run("charge_requests_staging")}
"""

CSV_EXPORT_SPLIT = f"""
SELECT data_month, file_no, count(*) AS records, min(id) AS first_id, max(id) AS last_id,
    {decimal_sum("amount")} AS total_amount, {integer_sum("strlen(memo)")} AS memo_bytes
FROM (
    SELECT *, {local_month("created_at")} AS data_month,
        CAST((row_number() OVER (PARTITION BY data_month ORDER BY id) - 1) // 10000 + 1 AS INT) AS file_no
    FROM wallet_transactions WHERE created_at < {CUTOFF}
) GROUP BY data_month, file_no
"""
