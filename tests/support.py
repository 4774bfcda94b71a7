"""Helpers for building small inputs and comparing results."""

import csv
import inspect
import uuid
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_tuples(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first, with timestamps in UTC regardless of the local time zone."""
    return sorted(
        _normalize_arrow_rows(df.toArrow()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(df, column: str = "id") -> list:
    """Collect one column of a DataFrame as a sorted list."""
    return [value for (value,) in collect_tuples(df.select(column))]


def list_csv_parts(path: str) -> list[Path]:
    """Recursively list the CSV part files under a directory, sorted by path."""
    return sorted(
        part_file for part_file in Path(path).rglob("part-*.csv") if part_file.is_file()
    )


def read_csv_rows(part_file: Path) -> list[list[str]]:
    """Read a CSV file with Python's built-in parser."""
    with part_file.open(newline="", encoding="utf-8") as text:
        return list(csv.reader(text))


def get_physical_plan(df) -> str:
    """Return the initial physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def generate_incompressible_text(seed):
    """Build a column with about 1 kB of pseudorandom text per ``seed`` value, to defeat shuffle compression."""
    return F.concat(
        *(F.sha2(F.concat_ws("-", seed, F.lit(part)), 512) for part in range(8))
    )


@contextmanager
def measured(spark):
    """Yield shuffle write metrics for the block's jobs. ``shuffled`` (bytes) and ``shuffled_rows`` are set on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages = {
        stage.stageId(): stage
        for job in jobs
        for stage in _get_executed_stages(jvm_sc.statusStore(), job)
    }
    for stage in stages.values():
        metrics.update(
            shuffled=stage.shuffleWriteBytes(),
            shuffled_rows=stage.shuffleWriteRecords(),
        )


def build_query_test_cases(query_module, sql_module) -> list:
    """Build pytest params pairing each query with its SQL. A ``_FIELDS`` statement checks only a subset of columns."""
    cases = []
    for name, query in inspect.getmembers(query_module, inspect.isfunction):
        for suffix in ("", "_FIELDS"):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper() + suffix
            ):
                cases.append(
                    pytest.param(
                        query,
                        getattr(sql_module, name.upper() + suffix),
                        not suffix,
                        id=name,
                    )
                )
    return cases


def run_sql(sql: str, data_dir: str):
    """Run SQL in DuckDB over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result, sql: str, data_dir: str, all_columns: bool = True
) -> int:
    """Assert that an Arrow table matches the SQL result's columns and rows (in any order), and return the row count."""
    expected = run_sql(sql, data_dir)
    if all_columns:
        assert result.column_names == expected.column_names
    actual_rows = Counter(_normalize_arrow_rows(result.select(expected.column_names)))
    expected_rows = Counter(_normalize_arrow_rows(expected))
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}\nmissing: {list(expected_rows - actual_rows)[:5]}"
    return expected.num_rows


def _get_executed_stages(status_store, job) -> list:
    """Return the stages that a job executed.

    In a long session the status store evicts skipped stages first, even recent ones. They write no shuffle data and
    are safe to ignore, but every executed stage must still be present.
    """
    retained_stages = []
    for stage_id in job.stageIds:
        with suppress(Py4JJavaError):
            retained_stages.append(status_store.lastStageAttempt(stage_id))
    executed_stages = [
        stage for stage in retained_stages if stage.status().name() != "SKIPPED"
    ]
    assert (
        len(executed_stages) >= status_store.job(job.jobId).numCompletedStages()
    ), f"a stage that job {job.jobId} ran is forgotten"
    return executed_stages


def _normalize_arrow_rows(table):
    def normalize_value(value):
        return (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return zip(
        *(
            [normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        ),
        strict=True,
    )
