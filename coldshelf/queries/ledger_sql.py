"""DuckDB reference queries for :mod:`coldshelf.queries.ledger`. Report wording and predictions are not checked."""

from coldshelf.queries.dataset_sql import (
    ARCHIVE_CTES,
    LEDGER_CTES,
    as_time,
    cutoff_for_run,
    local_month,
    strip_trailing_zeros,
    normalize_period,
    integer_sum,
)

_PERIOD = f"""{strip_trailing_zeros("coalesce(doc ->> 'cutoffDays', doc ->> 'cutoffMonths', '6')")}
    || if(cutoff_days IS NULL, ' months', ' days')"""

RUN_RESULT_READ = f"""
WITH {LEDGER_CTES}
SELECT invocation, coalesce(outcome_no, 0) AS outcome_no, d.site_id, d.executed, doc ->> 'reason' AS reason,
    doc ->> 'cutoff' AS cutoff, d.cutoff_months, d.cutoff_days, d.forced_run, table_name, ok, moved, skipped, file_url,
    item ->> 'folderUrl' AS folder_url, error
FROM documents d LEFT JOIN outcomes USING (invocation) WHERE doc IS NOT NULL
"""

RUN_STATUS = f"""
WITH {LEDGER_CTES}
SELECT d.invocation, d.site_id,
    CASE WHEN doc IS NULL THEN 'UNREADABLE' WHEN d.executed IS NOT TRUE THEN 'NOT_RUN'
        WHEN bool_or(kind = 'failed') THEN 'FAILED' ELSE 'SUCCESS' END AS status,
    CAST(count(*) FILTER (WHERE kind = 'archived') AS INT) AS archived,
    CAST(count(*) FILTER (WHERE kind = 'skipped') AS INT) AS skipped,
    CAST(count(*) FILTER (WHERE kind = 'failed') AS INT) AS failed, {integer_sum("moved", "kind = 'archived'")} AS moved
FROM documents d LEFT JOIN outcomes o ON o.invocation = d.invocation AND o.executed
GROUP BY d.invocation, d.site_id, doc, d.executed
"""

OUTCOME_CLASSIFY = f"""
WITH {LEDGER_CTES}
SELECT invocation, outcome_no, table_name, kind AS outcome, if(kind = 'archived', coalesce(moved, 0), 0) AS moved
FROM outcomes WHERE executed
"""

PERIOD_LABEL = f"WITH {LEDGER_CTES} SELECT invocation, {_PERIOD} AS period FROM documents WHERE executed"

RUN_REPORT_FIELDS = f"""
WITH {LEDGER_CTES},
entries AS (
    SELECT invocation, bool_or(kind = 'failed') AS failed, string_agg(
        concat('[', table_name, '] ', CASE kind WHEN 'failed' THEN concat('FAILED: ', error)
            WHEN 'skipped' THEN 'moved=0' ELSE concat('moved=', moved) END),
        chr(10) ORDER BY outcome_no) AS table_lines
    FROM outcomes GROUP BY invocation
)
SELECT invocation, if(failed, 'FAILED', 'SUCCESS') AS status, {_PERIOD} AS period,
    coalesce(table_lines, '') AS table_lines
FROM documents LEFT JOIN entries USING (invocation) WHERE executed
"""

LEDGER_MONTHLY_SUMMARY = f"""
WITH {LEDGER_CTES}
SELECT *, CAST(sum(moved) OVER (PARTITION BY table_name ORDER BY run_month) AS BIGINT) AS moved_to_date FROM (
    SELECT {local_month("recorded_at")} AS run_month, table_name, count(*) FILTER (WHERE kind = 'archived') AS archived,
        count(*) FILTER (WHERE kind = 'skipped') AS skipped, count(*) FILTER (WHERE kind = 'failed') AS failed,
        count(*) FILTER (WHERE forced_run) AS forced, count(DISTINCT site_id) AS sites,
        {integer_sum("moved", "kind = 'archived'")} AS moved
    FROM outcomes WHERE executed AND table_name IS NOT NULL GROUP BY run_month, table_name
)
"""

MISSED_MONTHLY_RUNS = f"""
WITH {LEDGER_CTES},
dated AS (
    SELECT *, {local_month("recorded_at")} AS run_month,
        executed AND invocation NOT IN (SELECT invocation FROM outcomes WHERE kind = 'failed') AS succeeded
    FROM documents
),
due AS (
    SELECT site_id, CAST(unnest(generate_series(
        min(run_month), (SELECT max(run_month) FROM dated), INTERVAL 1 MONTH)) AS DATE) AS run_month
    FROM dated GROUP BY site_id
),
missed AS (
    SELECT site_id, run_month, count(*) FILTER (WHERE executed) AS attempts
    FROM due LEFT JOIN dated USING (site_id, run_month) GROUP BY ALL HAVING bool_or(succeeded) IS NOT TRUE
)
SELECT site_id, run_month, if(attempts = 0, 'not_run', 'all_failed') AS problem, attempts,
    (SELECT max(recorded_at) FROM dated d WHERE succeeded AND d.site_id = m.site_id AND d.run_month < m.run_month)
        AS last_success_at
FROM missed m
"""

RECORDED_CUTOFF_AUDIT = f"""
WITH {LEDGER_CTES},
runs AS (
    SELECT *, cutoff_days IS NOT NULL AS in_days, if(in_days, cutoff_days, cutoff_months) AS recorded,
        {normalize_period("recorded", "in_days")} AS applied, doc ->> 'cutoff' AS cutoff
    FROM documents WHERE executed
),
cutoffs AS (
    SELECT *, {as_time("cutoff")} AS recorded_cutoff,
        {cutoff_for_run("recorded_at", "in_days", "applied")} AS expected_cutoff
    FROM runs WHERE cutoff IS NOT NULL
)
SELECT invocation, if(in_days, 'days', 'months') AS unit, applied,
    (recorded = applied) IS NOT TRUE AS period_misreported, recorded_cutoff, expected_cutoff,
    (recorded_cutoff = expected_cutoff) IS TRUE AS cutoff_ok
FROM cutoffs
"""

LEDGER_FILE_RECONCILE = f"""
WITH {LEDGER_CTES}, {ARCHIVE_CTES},
claimed AS (
    SELECT string_split(file_url, '/')[-1] AS file_id, count(*) AS claims, {integer_sum("moved")} AS moved
    FROM outcomes WHERE executed AND ok AND file_url IS NOT NULL GROUP BY ALL
)
SELECT file_id,
    CASE WHEN verdict IS NULL THEN 'file_missing' WHEN claims IS NULL THEN 'unrecorded'
        WHEN verdict <> 'sound' THEN 'unreadable' WHEN v.records < moved THEN 'rows_lost'
        WHEN v.records > moved THEN 'extra_records' ELSE 'match' END AS finding,
    coalesce(claims, 0) AS claims, moved, v.records
FROM claimed FULL JOIN verdicts v USING (file_id)
"""

FAILURE_STREAKS = f"""
WITH {LEDGER_CTES},
ordered AS (
    SELECT *, row_number() OVER series AS position, lead(recorded_at) OVER series AS next_at,
        kind = 'failed' AND lag(kind, 1, '') OVER series <> 'failed' AS opens
    FROM outcomes WHERE executed AND table_name IS NOT NULL
    WINDOW series AS (PARTITION BY site_id, table_name ORDER BY recorded_at, invocation, outcome_no)
)
SELECT site_id, table_name, streak_no, count(*) AS failures, min(recorded_at) AS first_failed_at,
    max(recorded_at) AS last_failed_at, last(error ORDER BY position) AS last_error,
    last(next_at ORDER BY position) AS recovered_at
FROM (
    SELECT *,
        CAST(sum(CAST(opens AS INT)) OVER (PARTITION BY site_id, table_name ORDER BY position) AS INT) AS streak_no
    FROM ordered
) WHERE kind = 'failed' GROUP BY site_id, table_name, streak_no
"""

RUN_FAILURE_RISK_FIELDS = f"""
WITH {LEDGER_CTES}
SELECT invocation, outcome_no, site_id, table_name, kind = 'failed' AS failed
FROM outcomes WHERE executed AND recorded_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
"""
