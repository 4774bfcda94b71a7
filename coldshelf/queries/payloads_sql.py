"""DuckDB reference queries for :mod:`coldshelf.queries.payloads`. A payload's exact JSON formatting is not checked."""

from coldshelf.queries.dataset_sql import ALL_STAGING, CUTOFF, payload_fields, to_utc


def _escape_csv_cell(text: str) -> str:
    return rf"""CASE WHEN regexp_matches({text}, '[",\n]') THEN '"' || replace({text}, '"', '""') || '"'
        ELSE coalesce({text}, '') END"""


ROW_TO_JSON_FIELDS = f"""
SELECT id, 'account_id,amount,approved_at,fee_rate,fx_rate,id,note,requested_at,status,value_date' AS key_names,
    strftime({to_utc("requested_at")}, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS requested_at_text,
    strftime(value_date, '%Y-%m-%d') AS value_date_text, amount, fx_rate, note
FROM charge_requests
"""

STAGING_ENVELOPE_FIELDS = f"""
SELECT row_number() OVER (ORDER BY r.id) AS id, r.id AS source_id, '00000000-0000-4000-8000-000000000001' AS run_id,
    TIMESTAMPTZ '2025-09-30 17:35:00+00' AS staged_at
FROM charge_requests r WHERE requested_at < {CUTOFF}
"""

PAYLOAD_KEY = f"""
SELECT staging_table, id AS staging_id, run_id,
    CASE WHEN source_id IS NOT NULL THEN 'ok' WHEN coalesce(json_type(payload, '$.id'), 'NULL') = 'NULL' THEN 'missing'
        ELSE 'invalid' END AS key_state,
    source_id
FROM {ALL_STAGING}
"""

PAYLOAD_KEYS = f"""
SELECT staging_table, coalesce(array_to_string(names, chr(10)), '') AS key_names, CAST(len(names) AS INT) AS key_count,
    count(*) AS payloads, count(DISTINCT run_id) AS runs,
    min(created_at) AS first_staged_at, max(created_at) AS last_staged_at
FROM (SELECT *, list_sort(json_keys(payload)) AS names FROM {ALL_STAGING}) GROUP BY staging_table, names
"""

HEADER_KEY_UNION = f"""
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY column_name) AS INT) AS column_no, column_name,
    count(*) AS present, count(*) FILTER (WHERE json_type <> 'null') AS filled
FROM {payload_fields("charge_requests_staging")} GROUP BY run_id, column_name
"""

CELL_TEXT = f"""
SELECT id AS staging_id, column_name, json_type, coalesce(cell, '') AS cell
FROM {payload_fields("transactions_staging")}
"""

CSV_ESCAPE = f"""
SELECT table_name, row_id, {_escape_csv_cell("text")} AS escaped, escaped <> coalesce(text, '') AS quoted
FROM (
    SELECT 'wallet_transactions' AS table_name, id AS row_id, memo AS text FROM wallet_transactions
    UNION ALL SELECT 'documents', doc_id, text FROM documents
)
"""

CSV_LINES = f"""
WITH fields AS {payload_fields("charge_requests_staging")},
names AS (SELECT DISTINCT run_id, column_name FROM fields)
SELECT run_id, CAST(0 AS BIGINT) AS line_no, string_agg({_escape_csv_cell("column_name")}, ',' ORDER BY column_name) AS csv_line
FROM (SELECT DISTINCT run_id FROM charge_requests_staging) LEFT JOIN names USING (run_id) GROUP BY run_id
UNION ALL
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY id),
    string_agg({_escape_csv_cell("cell")}, ',' ORDER BY column_name)
FROM charge_requests_staging LEFT JOIN names USING (run_id) LEFT JOIN fields USING (id, run_id, column_name)
GROUP BY run_id, id
"""
