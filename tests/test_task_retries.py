"""Tests that retries after mid-task failures, such as executor loss, do not drop or duplicate rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from coldshelf.operators.windows import numbered
from coldshelf.plans.exports import export_by_month
from coldshelf.plans.staging_jobs import stage_expired
from coldshelf.sources.folders import RunFolder
from coldshelf.sources.staging import StagingTable
from coldshelf.sources.table import StoredTable
from tests.small_table import EXPIRY, OLD, RUN_TIME
from tests.support import collect_tuples, values

KEYS = list(range(200))


@pytest.fixture
def flaky_rows(spark):
    """Return a DataFrame whose tasks each fail on the first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a task failure made up for the test")

    df = spark.range(len(KEYS), numPartitions=2).withColumn("created_at", F.lit(OLD))
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_staging_tolerates_task_retries(folder, flaky_rows):
    staged_df = stage_expired(flaky_rows, StagingTable(folder), EXPIRY, "run", RUN_TIME)
    assert values(staged_df, "source_id") == KEYS
    assert len(set(values(staged_df))) == len(KEYS)


def test_table_replace_tolerates_task_retries(folder, flaky_rows):
    table = StoredTable(folder)
    table.replace(flaky_rows)
    assert values(table.read()) == KEYS


def test_row_numbering_tolerates_task_retries(flaky_rows):
    assert collect_tuples(numbered(flaky_rows, "n", "id").select("id", "n")) == [
        (key, key + 1) for key in KEYS
    ]


def test_export_tolerates_task_retries(folder, flaky_rows):
    manifest_df = export_by_month(
        flaky_rows, EXPIRY, RunFolder(folder, "out", "run"), records_per_file=80
    )
    assert collect_tuples(manifest_df.select("first_id", "last_id", "records")) == [
        (0, 79, 80),
        (80, 159, 80),
        (160, 199, 40),
    ]
