"""Tests that deletes and merges rewrite only the affected partitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from coldshelf.operators.staged import STAGING_SCHEMA
from coldshelf.plans.merges import merge_into
from coldshelf.plans.retention_job import RetentionJob, Trigger
from coldshelf.plans.staging_jobs import (
    delete_staged_from_source,
    move_batch,
    stage_expired,
)
from coldshelf.session import scoped_setting
from coldshelf.sources.policies import Policy
from coldshelf.sources.scratch import create_local_dataframe
from coldshelf.sources.staging import StagingTable
from tests.bulky_table import ROW_COUNT, TABLE_BYTES, generate_large_rows
from tests.small_table import (
    EXPIRY,
    RETAINED_KEYS,
    LARGE_KEY,
    OLD,
    RUN_TIME,
    SCHEMA,
    create_df,
    create_archive_run,
)
from tests.support import at, measured, collect_tuples, values


@pytest.fixture
def table(spark, warehouse):
    warehouse.table("things").replace(create_df(spark), by_month_of="created_at")
    return warehouse.table("things")


def get_last_partition_changes(table):
    """Return the partition values (month or bucket) of the directories removed and added by the latest version."""
    current_paths, previous_paths = (
        set(version.folders) for version in list(table.history())[:2]
    )
    return [
        sorted(path.rsplit("=", 1)[1] for path in paths)
        for paths in (previous_paths - current_paths, current_paths - previous_paths)
    ]


def test_deleting_one_staged_row_rewrites_only_its_partition(warehouse, table):
    stage_expired(
        table.read(),
        warehouse.staging("staging"),
        EXPIRY,
        "run",
        RUN_TIME,
        batch_size=1,
    )
    assert values(
        delete_staged_from_source(table, warehouse.staging("staging"), EXPIRY, "run")
    ) == [1]
    assert get_last_partition_changes(table) == [["2025-04"], ["2025-04"]]


def test_moving_one_row_rewrites_only_its_partition(warehouse, table):
    move_batch(
        table, warehouse.staging("staging"), EXPIRY, "run", RUN_TIME, batch_size=1
    )
    assert get_last_partition_changes(table) == [["2025-04"], ["2025-04"]]
    assert values(table.read()) == [2, 3, 4, 5, LARGE_KEY]


def test_merge_moves_updated_row_across_month_partitions(spark, table):
    change = (1, "update", 4, at("2025-09-02T00:00:00"), "moved")
    merge_into(
        table,
        create_local_dataframe(
            spark, [change], f"change_id BIGINT, op STRING, {SCHEMA}"
        ),
        "id",
    )
    assert get_last_partition_changes(table) == [["2025-03"], ["2025-09"]]
    assert values(table.read_with_month().filter("data_month = '2025-09'")) == [4, 5]


def test_merge_does_not_shuffle_unchanged_rows_in_partition(spark, table):
    table.replace(generate_large_rows(spark))
    upserts_df = generate_large_rows(spark, ROW_COUNT - 10, 20).withColumn(
        "memo", F.lit("changed")
    )
    changes_df = upserts_df.withColumn("op", F.lit("update")).union(
        generate_large_rows(spark, 0, 5).withColumn("op", F.lit("delete"))
    )
    with scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), measured(
        spark
    ) as metrics:
        merge_into(table, changes_df.withColumn("change_id", F.col("id")), "id")
    assert collect_tuples(table.read()) == collect_tuples(
        generate_large_rows(spark, 5, ROW_COUNT - 15).union(upserts_df)
    )
    assert 0 < metrics["shuffled"] < TABLE_BYTES / 4
    assert len(table.read().inputFiles()) <= 2


def test_empty_merge_rewrites_no_rows(spark, warehouse):
    table = warehouse.table("things")
    changes_df = create_local_dataframe(
        spark, [], f"change_id BIGINT, op STRING, {SCHEMA}"
    )
    merge_into(table, changes_df, "id", by_month_of="created_at", note={"seen": 1})
    assert collect_tuples(table.read()) == collect_tuples(create_df(spark))
    assert (table.stored_rows(), table.current().note) == (6, {"seen": 1})


def test_second_monthly_run_rewrites_only_cutoff_month_partition(warehouse):
    job = RetentionJob(warehouse, [Policy("things", "id", "created_at", "cold")])
    for month in (8, 10):
        job.run(Trigger.scheduled(date(2025, month, 1))).require_ok()
    assert get_last_partition_changes(warehouse.table("things")) == [
        ["2025-03", "2025-04"],
        ["2025-04"],
    ]


def test_archives_table_with_existing_data_month_column(spark, warehouse):
    warehouse.table("things").replace(
        create_df(spark).withColumnRenamed("memo", "data_month")
    )
    create_archive_run(warehouse).advance()
    assert values(warehouse.table("things").read()) == RETAINED_KEYS


def test_clearing_second_run_from_backlog_rewrites_one_bucket(spark, folder):
    rows = [(n, f"run-{n}", "{}", OLD) for n in range(20)]
    create_local_dataframe(spark, rows, STAGING_SCHEMA).write.parquet(
        (folder / "left").path
    )
    staging = StagingTable(folder / "staging", (folder / "left").path)
    for run_id in ("run-0", "run-1"):
        staging.clear(run_id)
    assert (
        len(get_last_partition_changes(staging.backlog)[0])
        == 1
        < len(staging.backlog.current().folders)
    )
    assert values(staging.read()) == list(range(2, 20))
