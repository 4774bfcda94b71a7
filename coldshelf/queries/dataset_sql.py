"""DuckDB SQL fragments shared by the ``_sql`` modules, written independently of the library's own expressions."""

CUTOFF = "TIMESTAMPTZ '2025-04-01 17:30:00+00'"
STAGING_TABLES = ("transactions_staging", "charge_requests_staging")

_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_CSV_CELL = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
_JSON_TOKEN = r'"(?:[^"\\]|\\.)*"|-?[0-9.]+|[a-z]+|[{}\[\]:,]'


def to_utc(timestamp: str) -> str:
    """Convert a time zone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def local_day(timestamp: str) -> str:
    """Return the local date (UTC+06:30) of a timestamp."""
    return f"CAST({to_utc(timestamp)} + INTERVAL 390 MINUTE AS DATE)"


def local_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its local month."""
    return f"CAST(date_trunc('month', {local_day(timestamp)}) AS DATE)"


def month_label(timestamp: str) -> str:
    """Format a timestamp's local month as ``YYYY-MM``, or ``undated`` if it is null."""
    return f"coalesce(strftime({local_day(timestamp)}, '%Y-%m'), 'undated')"


def cutoff_on_date(day: str) -> str:
    """Return the cutoff timestamp, 17:30 UTC, on the given date."""
    return (
        f"make_timestamptz(epoch_us(CAST({day} AS TIMESTAMP) + INTERVAL 1050 MINUTE))"
    )


def cutoff_for_run(run_time: str, in_days: str, period: str) -> str:
    """Compute the cutoff for a run at ``run_time``, or null if it would fall before year 1."""
    capped_period = f"CAST(least({period}, 2000000) AS INTEGER)"
    day = f"if({in_days}, {local_day(run_time)} - {capped_period}, CAST({local_month(run_time)} - to_months({capped_period}) AS DATE))"
    return f"CASE WHEN {period} IS NOT NULL AND {day} >= DATE '0001-01-01' THEN {cutoff_on_date(day)} END"


def parse_period(text: str) -> str:
    """Parse a user-entered retention period as a double, or null unless it is finite and at least 1."""
    number = cast_if_matches(
        f"regexp_replace({text}, '^ +| +$', '', 'g')", _NUMBER, "DOUBLE"
    )
    return f"CASE WHEN isfinite({number}) AND {number} >= 1 THEN {number} END"


def normalize_period(number: str, in_days: str) -> str:
    """Floor a retention period, defaulting to 3 days or 6 months if it is null or below 1."""
    return f"CASE WHEN {number} >= 1 THEN TRY_CAST(floor({number}) AS BIGINT) WHEN {in_days} THEN 3 ELSE 6 END"


def decimal_sum(amount: str, where: str = "true") -> str:
    """Sum amounts as an exact decimal, returning 0 for empty input."""
    return f"CAST(coalesce(sum({amount}) FILTER (WHERE {where}), 0) AS DECIMAL(38,2))"


def integer_sum(value: str, where: str = "true") -> str:
    """Sum values as a BIGINT, returning 0 for empty input."""
    return f"CAST(coalesce(sum({value}) FILTER (WHERE {where}), 0) AS BIGINT)"


def cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    """Cast a string to ``sql_type`` if it fully matches ``pattern``; otherwise return null."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END"


def as_key(text: str) -> str:
    """Parse a string as an integer key."""
    return cast_if_matches(text, r"[+-]?\d+", "BIGINT")


def as_time(text: str) -> str:
    """Parse an ISO 8601 string with a UTC offset as a timestamp."""
    with_seconds = f"if(substr({text}, 17, 1) = ':', {text}, left({text}, 16) || ':00' || substr({text}, 17))"
    return cast_if_matches(with_seconds, _ISO_TIME, "TIMESTAMPTZ")


def as_date(text: str) -> str:
    """Parse an ISO 8601 string as a date."""
    return cast_if_matches(text, r"\d{4}-\d\d-\d\d", "DATE")


def as_number(text: str, sql_type: str = "DECIMAL(22,2)") -> str:
    """Parse a string as the given numeric type."""
    return cast_if_matches(text, _NUMBER, sql_type)


def strip_trailing_zeros(number: str) -> str:
    """Strip trailing fractional zeros from a numeric string."""
    return rf"regexp_replace(regexp_replace({number}, '(\.\d*?)0+$', '\1'), '\.$', '')"


def staging_with_source_id(table: str) -> str:
    """Select a staging table with a ``source_id`` column extracted from each payload."""
    id_text = "json_extract_string(payload, '$.id')"
    return f"(SELECT *, {as_key(id_text)} AS source_id FROM {table})"


def largest_run(table: str) -> str:
    """Select the ID of the run with the most rows in a staging table."""
    return f"(SELECT run_id FROM {table} GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)"


def payload_fields(table: str) -> str:
    """Explode each payload into one row per top-level key. Numbers are parsed as tagged strings to preserve precision."""
    return rf"""(
        WITH marked AS (
            SELECT id, run_id, array_to_string(list_transform(
                regexp_extract_all(payload, '{_JSON_TOKEN}'),
                lambda t: CASE WHEN regexp_matches(t, '^-?\d') THEN '"№' || {strip_trailing_zeros("t")} || '"' ELSE t END), '') AS doc
            FROM {table} WHERE json_type(payload) = 'OBJECT'
        )
        SELECT marked.id, run_id, f.key AS column_name,
            CASE WHEN starts_with(f.value, '"№') THEN 'number' WHEN f.type = 'VARCHAR' THEN 'string'
                ELSE lower(f.type) END AS json_type,
            CASE WHEN f.type IN ('ARRAY', 'OBJECT')
                THEN regexp_replace(json_normalize(f.value), '"№([-0-9.]+)"', '\1', 'g')
                ELSE regexp_replace(json_extract_string(f.value, '$'), '^№', '') END AS cell
        FROM marked, json_each(marked.doc) AS f
    )"""


def payload_maps(table: str) -> str:
    """Select each staging row's ID with a map from payload key to cell text."""
    return f"(SELECT id, map(list(column_name), list(cell)) AS cells FROM {payload_fields(table)} GROUP BY id)"


ALL_STAGING = "({})".format(
    " UNION ALL ".join(
        f"SELECT '{table}' AS staging_table, * FROM {staging_with_source_id(table)}"
        for table in STAGING_TABLES
    )
)

DATED_AMOUNTS = """(
    SELECT 'wallet_transactions' AS table_name, id, created_at AS row_time, account_id, amount FROM wallet_transactions
    UNION ALL SELECT 'charge_requests', id, requested_at, account_id, amount FROM charge_requests
)"""

ACTIVE_HOLDS = """(
    SELECT * FROM legal_holds WHERE held_from <= TIMESTAMPTZ '2025-09-30 17:35:00+00'
        AND coalesce(held_until > TIMESTAMPTZ '2025-09-30 17:35:00+00', true)
)"""

LATEST_CHANGES = """(
    SELECT * FROM transaction_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)"""

REQUESTS_WITH_SCHEDULE_DECISION = f"""(
    SELECT *, day({local_day("as_of")}) = 1 AS on_schedule,
        on_schedule OR coalesce(lower(force_run) IN ('1', 'true'), false) AS executed
    FROM run_requests
)"""

# CTEs that parse the archived CSV files into validation results (`verdicts`), headers, cells and records.
ARCHIVE_CTES = rf"""
    tokens AS (
        SELECT file_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS token_no
        FROM (
            SELECT file_id, regexp_extract_all(csv_text, '{_CSV_CELL}[,\n]') AS parts FROM archive_files
            WHERE regexp_full_match(csv_text, '(?:(?:{_CSV_CELL},)*{_CSV_CELL}\n)+')
        )
    ),
    lined AS (
        SELECT file_id, token_no, regexp_replace(token, '[,\n]$', '') AS raw,
            count(*) FILTER (WHERE suffix(token, chr(10))) OVER (
                PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
        FROM tokens
    ),
    grid AS (
        SELECT file_id, record_no, row_number() OVER (PARTITION BY file_id, record_no ORDER BY token_no) AS column_no,
            replace(regexp_replace(raw, '(?s)^"(.*)"$', '\1'), '""', '"') AS cell
        FROM lined
    ),
    shapes AS (
        SELECT file_id, max(width) AS column_count, max(record_no) AS records,
            min(width) = max(width) AND bool_and(record_no > 0 OR width = names) AS even
        FROM (SELECT file_id, record_no, count(*) AS width, count(DISTINCT cell) AS names FROM grid GROUP BY ALL)
        GROUP BY file_id
    ),
    verdicts AS (
        SELECT file_id, folder, file_name, uploaded_at,
            CASE WHEN coalesce(csv_text, '') = '' THEN 'empty' WHEN even IS NULL THEN 'malformed'
                WHEN even THEN 'sound' ELSE 'uneven' END AS verdict,
            CASE WHEN even THEN column_count END AS column_count, CASE WHEN even THEN records END AS records
        FROM archive_files LEFT JOIN shapes USING (file_id)
    ),
    headers AS (
        SELECT file_id, folder, file_name, uploaded_at, column_no, cell AS column_name
        FROM grid JOIN verdicts USING (file_id) WHERE record_no = 0 AND verdict = 'sound'
    ),
    cells AS (SELECT * FROM headers JOIN grid USING (file_id, column_no) WHERE record_no > 0),
    records AS (
        SELECT *, {as_key("cells['id']")} AS id FROM (
            SELECT file_id, folder, file_name, uploaded_at, record_no, map(list(column_name), list(cell)) AS cells
            FROM cells GROUP BY ALL
        )
    ),
    newest AS (
        SELECT * FROM records WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY folder, id ORDER BY uploaded_at DESC, file_id DESC, record_no DESC) = 1
    )"""

# CTEs that parse the run results into JSON documents and their per-table outcomes.
LEDGER_CTES = """
    documents AS (
        SELECT *, CAST(doc ->> 'executed' AS BOOLEAN) AS executed, CAST(doc ->> 'forcedRun' AS BOOLEAN) AS forced_run,
            CAST(doc ->> 'cutoffMonths' AS DOUBLE) AS cutoff_months, CAST(doc ->> 'cutoffDays' AS DOUBLE) AS cutoff_days
        FROM (
            SELECT DISTINCT invocation, site_id, recorded_at,
                CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
            FROM run_results
        )
    ),
    outcomes AS (
        SELECT *, item ->> 'table' AS table_name, item ->> 'error' AS error, item ->> 'fileUrl' AS file_url,
            CAST(item ->> 'ok' AS BOOLEAN) AS ok, CAST(item ->> 'skipped' AS BOOLEAN) AS skipped,
            CAST(item ->> 'moved' AS BIGINT) AS moved,
            CASE WHEN ok IS NOT TRUE THEN 'failed' WHEN skipped THEN 'skipped' ELSE 'archived' END AS kind
        FROM (
            SELECT * EXCLUDE (items), unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INT) AS outcome_no
            FROM (SELECT * EXCLUDE (doc), json_extract(doc, '$.results[*]') AS items FROM documents)
        )
    )"""
