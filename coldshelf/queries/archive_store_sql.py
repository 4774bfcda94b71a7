"""DuckDB reference SQL for the queries in :mod:`coldshelf.queries.archive_store`."""

from coldshelf.queries.dataset_sql import (
    ARCHIVE_CTES,
    ACTIVE_HOLDS,
    LEDGER_CTES,
    as_key,
    as_number,
    as_time,
    local_month,
    decimal_sum,
    month_label,
    cast_if_matches,
)

_NAME = (
    r"(?s)^(.+)_archive_until_(\d{4}-(?:0[1-9]|1[012]))_(\d{13})"
    r"_([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\.csv$"
)
_CREATED_AT = as_time("cells['created_at']")

ARCHIVE_CATALOG = f"""
SELECT file_id, piece.name <> '' AS named_ok, nullif(piece.name, '') AS table_name,
    nullif(piece.month, '') AS cutoff_month, make_timestamptz(TRY_CAST(piece.ms AS BIGINT) * 1000) AS named_at,
    nullif(piece.run, '') AS run_id, strlen(csv_text) AS size_bytes,
    count(*) OVER (PARTITION BY folder, file_name) AS same_name_files
FROM (SELECT *, regexp_extract(file_name, '{_NAME}', ['name', 'month', 'ms', 'run']) AS piece FROM archive_files)
"""

ARCHIVE_VALIDATE = f"""
WITH {ARCHIVE_CTES}
SELECT file_id, verdict, CAST(column_count AS INT) AS column_count, v.records,
    v.records - (SELECT count(id) FROM records r WHERE r.file_id = v.file_id) AS keyless_records
FROM verdicts v
"""

ARCHIVE_COMPACTION = f"""
WITH {ARCHIVE_CTES}
SELECT id, {month_label(_CREATED_AT)} AS data_month, {_CREATED_AT} AS created_at,
    {as_key("cells['account_id']")} AS account_id, nullif(cells['kind'], '') AS kind,
    {as_number("cells['amount']")} AS amount, {cast_if_matches("cells['settled']", "true|false", "BOOLEAN")} AS settled,
    nullif(cells['memo'], '') AS memo, file_id
FROM newest WHERE folder = 'cold/wallet_transactions'
"""

ARCHIVE_DUPLICATES = f"""
WITH {ARCHIVE_CTES}
SELECT * FROM (
    SELECT id, count(*) AS copies, count(DISTINCT file_id) AS files,
        count(DISTINCT list_transform(['created_at', 'kind', 'amount', 'memo'], lambda name: coalesce(cells[name], '')))
            AS versions,
        min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
        id IN (SELECT id FROM wallet_transactions) AS still_live
    FROM records WHERE folder = 'cold/wallet_transactions' AND id IS NOT NULL GROUP BY id
) WHERE copies > 1 OR still_live
"""

ARCHIVE_SCHEMA_DRIFT = f"""
WITH {ARCHIVE_CTES},
dated AS (SELECT *, {local_month("uploaded_at")} AS upload_month FROM headers),
months AS (
    SELECT folder, upload_month, count(DISTINCT file_id) AS files_total,
        lag(upload_month) OVER (PARTITION BY folder ORDER BY upload_month) AS earlier
    FROM dated GROUP BY folder, upload_month
),
compared AS (
    SELECT m.folder, m.upload_month, column_name, files_total,
        count(*) FILTER (WHERE d.upload_month = m.upload_month) AS files_with,
        count(*) FILTER (WHERE d.upload_month = earlier) AS files_before
    FROM months m JOIN dated d ON d.folder = m.folder AND d.upload_month IN (m.upload_month, earlier) GROUP BY ALL
)
SELECT folder, upload_month, column_name,
    CASE WHEN files_before = 0 THEN 'added' WHEN files_with = 0 THEN 'removed' ELSE 'kept' END AS drift,
    files_with, files_total
FROM compared
"""

ARCHIVE_LOSS_AUDIT = rf"""
WITH {ARCHIVE_CTES},
judged AS (
    SELECT h.folder, h.column_name, file_id, cell, contains(cell, '[object Object]') AS flattened,
        regexp_full_match(cell, '-?\d+(\.\d+)?')
            AND abs(TRY_CAST(split_part(cell, '.', 1) AS DOUBLE)) >= 9007199254740992 AS inexact
    FROM headers h LEFT JOIN cells USING (file_id, column_no)
)
SELECT folder, column_name, count(cell) AS cells, count(*) FILTER (WHERE cell = '') AS empty_cells,
    count(*) FILTER (WHERE flattened) AS flattened_cells, count(*) FILTER (WHERE inexact) AS rounded_cells,
    count(DISTINCT file_id) FILTER (WHERE flattened OR inexact) AS affected_files
FROM judged GROUP BY folder, column_name
"""

ACCOUNT_HISTORY_LOOKUP = f"""
WITH {ARCHIVE_CTES},
owned AS (
    SELECT {as_key("cells['account_id']")} AS account_id, file_id, folder,
        {as_time("cells[if(map_contains(cells, 'created_at'), 'created_at', 'requested_at')]")} AS row_time
    FROM records
)
SELECT account_id, file_id, folder, count(*) AS records, min(row_time) AS first_time, max(row_time) AS last_time,
    CAST(sum(count(*)) OVER (PARTITION BY account_id) AS BIGINT) AS account_records
FROM owned WHERE account_id IS NOT NULL GROUP BY account_id, file_id, folder
"""

FULL_HISTORY_TOTALS = f"""
WITH {ARCHIVE_CTES},
history AS (
    SELECT true AS live, created_at, amount FROM wallet_transactions
    UNION ALL
    SELECT false, {_CREATED_AT}, {as_number("cells['amount']")} FROM newest
    WHERE folder = 'cold/wallet_transactions' AND id NOT IN (SELECT id FROM wallet_transactions)
)
SELECT {month_label("created_at")} AS data_month, count(*) FILTER (WHERE live) AS live_rows,
    count(*) FILTER (WHERE NOT live) AS archived_rows, {decimal_sum("amount")} AS total_amount
FROM history GROUP BY data_month
"""

ARCHIVE_RECHECK = f"""
WITH {LEDGER_CTES},
claims AS (
    SELECT DISTINCT string_split(file_url, '/')[-1] AS file_id, true AS is_claimed
    FROM outcomes WHERE executed AND ok AND file_url IS NOT NULL
),
noted AS (
    SELECT file_id, lower(sha256) AS stored_sha256 FROM archive_checksums
    WHERE regexp_full_match(sha256, '[0-9a-fA-F]{{64}}')
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY recorded_at DESC, checksum_id DESC) = 1
)
SELECT file_id,
    CASE WHEN folder IS NULL THEN 'missing' WHEN stored_sha256 IS NULL THEN 'unverified'
        WHEN stored_sha256 = sha256(csv_text) THEN 'intact' ELSE 'damaged' END AS verdict,
    coalesce(is_claimed, false) AS claimed, stored_sha256, sha256(csv_text) AS actual_sha256
FROM (SELECT file_id FROM archive_files UNION SELECT file_id FROM archive_checksums UNION SELECT file_id FROM claims)
LEFT JOIN archive_files USING (file_id) LEFT JOIN noted USING (file_id) LEFT JOIN claims USING (file_id)
"""

ARCHIVE_DISPOSAL = f"""
WITH {ARCHIVE_CTES},
judged AS (
    SELECT file_id, {as_time("cells[if(map_contains(cells, 'created_at'), 'created_at', 'requested_at')]")} AS dated,
        {as_key("cells['account_id']")} IN (SELECT account_id FROM {ACTIVE_HOLDS}) AS held
    FROM records
),
summed AS (
    SELECT file_id, count(*) FILTER (WHERE held) AS held, bool_and(dated IS NOT NULL) AS known, max(dated) AS latest
    FROM judged GROUP BY file_id
)
SELECT file_id,
    CASE WHEN known IS NOT TRUE THEN 'unknown_age' WHEN latest >= TIMESTAMPTZ '2024-04-01 17:30:00+00' THEN 'not_due'
        WHEN held > 0 THEN 'held' ELSE 'disposed' END AS action,
    v.records, if(verdict = 'sound', coalesce(held, 0), NULL) AS held_records, latest AS newest
FROM verdicts v LEFT JOIN summed USING (file_id)
"""
