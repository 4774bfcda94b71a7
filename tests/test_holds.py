"""Tests that legal holds protect rows and archives only while active, regardless of when they are placed."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from coldshelf.errors import ConflictError
from coldshelf.operators.holds import with_holds
from coldshelf.plans.archive_run import Phase
from coldshelf.plans.disposal import dispose_expired_files
from coldshelf.plans.retention_job import RetentionJob, Trigger
from coldshelf.queries.dataset import ARCHIVE_FILES, LEGAL_HOLDS, SCHEMAS
from coldshelf.session import scoped_setting
from coldshelf.sources.policies import Policy
from coldshelf.sources.scratch import create_local_dataframe
from tests.bulky_table import ROW_COUNT, TABLE_BYTES, generate_large_rows
from tests.small_table import (
    ALL_KEYS,
    EXPIRY,
    LARGE_KEY,
    OLD,
    RUN_TIME,
    create_df,
    create_archive_run,
)
from tests.support import at, measured, collect_tuples, values


@pytest.fixture
def holds(spark):
    return create_local_dataframe(
        spark, [(1, 4, OLD, at("2025-10-15T00:00:00"), "audit")], SCHEMAS[LEGAL_HOLDS]
    )


@pytest.mark.parametrize("phase", [Phase.STAGE, Phase.EXPORT])
def test_restart_retains_row_placed_on_hold_after_staging(spark, warehouse, phase):
    create_archive_run(warehouse).advance(until=phase)
    restarted_run = create_archive_run(warehouse, held_keys=spark.range(4, 5))
    assert restarted_run.execute().moved == 2
    assert values(restarted_run.source.read()) == [2, 3, 4, 5]
    assert values(restarted_run.archive.read("id BIGINT")) == [1, LARGE_KEY]


def test_delete_rejects_key_on_hold(spark, warehouse):
    create_archive_run(warehouse).advance(until=Phase.EXPORT)
    with pytest.raises(ConflictError, match="hold"):
        create_archive_run(warehouse, held_keys=spark.range(4, 5)).delete()
    assert values(warehouse.table("things").read()) == ALL_KEYS


def test_job_retains_held_rows_until_hold_is_released(spark, warehouse, holds):
    warehouse.table("things").replace(
        create_df(spark).withColumn("account_id", F.col("id"))
    )
    policies = [Policy("things", "id", "created_at", "cold")]
    job = RetentionJob(
        warehouse, policies, holds=holds, held_keys={"things": spark.range(1, 2)}
    )
    for month, retained_keys in ((10, [1, 2, 3, 4, 5]), (11, [1, 3, 5])):
        job.run(Trigger.scheduled(date(2025, month, 1))).require_ok()
        assert values(warehouse.table("things").read()) == retained_keys


def test_staging_with_holds_avoids_extra_shuffle_of_rows_not_on_hold(spark, warehouse):
    warehouse.table("things").replace(generate_large_rows(spark))
    run = create_archive_run(warehouse, held_keys=spark.range(40))
    with scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), measured(
        spark
    ) as metrics:
        run.stage()
    assert values(run.staged(), "source_id") == list(range(40, ROW_COUNT))
    assert 0 < metrics["shuffled"] < 1.5 * TABLE_BYTES


def test_hold_lookup_avoids_shuffling_rows_not_on_hold(spark, holds):
    with scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), measured(
        spark
    ) as metrics:
        actual = collect_tuples(
            with_holds(generate_large_rows(spark), holds, RUN_TIME, F.col("id")).select(
                "id", "holds", "hold_id"
            )
        )
    assert actual == [
        (key, 1, 1) if key % 100 == 4 else (key, 0, None) for key in range(ROW_COUNT)
    ]
    assert 0 < metrics["shuffled_rows"] < ROW_COUNT / 4


def test_disposal_logs_deleted_files_once_and_retains_ineligible_files(
    spark, warehouse, holds
):
    records = {
        "due": "5,2020-01-01T00:00Z",
        "held": "4,2020-01-01T00:00Z",
        "new": "5,2025-04-01T17:30Z",
        "odd": "5,",
    }
    files = [
        (name, "cold", name, OLD, f"account_id,at\n{record}\n")
        for name, record in records.items()
    ]
    archive_store = warehouse.table("store")
    disposal_log = warehouse.table("disposed")
    for _ in range(2):
        archive_store.replace(
            create_local_dataframe(spark, files, SCHEMAS[ARCHIVE_FILES])
        )
        actions_df = dispose_expired_files(
            archive_store, disposal_log, ["at"], EXPIRY.cutoff, holds, RUN_TIME
        )
    assert [row[1] for row in collect_tuples(actions_df)] == [
        "disposed",
        "held",
        "not_due",
        "unknown_age",
    ]
    assert collect_tuples(archive_store.read()) == files[1:]
    assert values(disposal_log.read(), "file_id") == ["due"]
