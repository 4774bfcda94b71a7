"""Tests for staging, finalizing, moving, clearing and recovering both new and seeded runs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coldshelf.errors import ConflictError, UnsafeKeyError, VerificationError
from coldshelf.operators.staged import STAGING_SCHEMA
from coldshelf.plans.recovery import (
    archive_orphaned_rows,
    restore_from_archives,
    restore_from_staging,
)
from coldshelf.plans.staging_jobs import (
    deduplicate_staging,
    delete_staged_from_source,
    move_all,
    move_batch,
    stage_expired,
)
from coldshelf.sources.folders import RunFolder
from coldshelf.sources.scratch import create_local_dataframe
from coldshelf.sources.staging import StagingTable
from coldshelf.sources.store_files import read_archive_store
from tests.small_table import (
    ALL_KEYS,
    EXPIRED_KEYS,
    EXPIRY,
    RETAINED_KEYS,
    LARGE_KEY,
    OLD,
    ROWS,
    RUN_TIME,
    create_df,
    create_archive_run,
)
from tests.support import list_csv_parts, read_csv_rows, collect_tuples, values


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


@pytest.fixture
def staging(warehouse):
    return warehouse.staging("things_staging")


def create_seeded_staging_table(folder, *run_payload_pairs):
    rows = [
        (100 + i, run_id, payload, OLD)
        for i, (run_id, payload) in enumerate(run_payload_pairs)
    ]
    create_local_dataframe(folder.spark, rows, STAGING_SCHEMA).write.parquet(
        (folder / "left").path
    )
    return StagingTable(folder / "adopted", (folder / "left").path)


def test_each_batch_stages_lowest_unstaged_keys(table, staging):
    batches = [
        values(
            stage_expired(table.read(), staging, EXPIRY, "a", RUN_TIME, 2), "source_id"
        )
        for _ in range(3)
    ]
    assert batches == [[1, 4], [LARGE_KEY], []]
    assert values(table.read()) == ALL_KEYS


@pytest.mark.parametrize(("size", "partitions"), [(2_000, 7), (200_000, 1)])
def test_staging_ids_follow_key_order_at_any_size(spark, staging, size, partitions):
    df = spark.range(size, 0, -1, partitions).select(
        (F.col("id") * 3).alias("id"), F.lit(OLD).alias("created_at")
    )
    staged_df = stage_expired(df, staging, EXPIRY, "a", RUN_TIME)
    assert (
        staged_df.filter(F.col("source_id") == F.col("id") * 3).count()
        == size
        == staging.last_id()
    )


def test_resumed_run_stages_only_missing_rows_with_new_ids(table, folder):
    staging = create_seeded_staging_table(
        folder, ("a", '{"id": "1"}'), ("a", '{"id": 1}'), ("b", '{"id": 4}')
    )
    assert values(
        stage_expired(table.read(), staging, EXPIRY, "a", RUN_TIME), "source_id"
    ) == [4, LARGE_KEY]
    assert stage_expired(table.read(), staging, EXPIRY, "a", RUN_TIME).isEmpty()
    ids = values(staging.read())
    assert ids[:3] == [100, 101, 102]
    assert len(set(ids)) == 5


@pytest.mark.parametrize("job", [move_batch, move_all])
@pytest.mark.parametrize("size", [0, -1])
def test_move_rejects_non_positive_batch_size(table, staging, job, size):
    with pytest.raises(ValueError, match="at least 1"):
        job(table, staging, EXPIRY, "a", RUN_TIME, size)
    assert staging.read().isEmpty()


def test_finalize_deletes_by_key_only_and_is_idempotent(table, folder):
    payloads = [
        '{"id": 1}',
        '{"id": 1}',
        '{"id": "5"}',
        '{"id": 99}',
        '{"id": null}',
        "[4]",
    ]
    staging = create_seeded_staging_table(
        folder, *(("a", payload) for payload in payloads), ("b", '{"id": 4}')
    )
    assert values(delete_staged_from_source(table, staging, EXPIRY, "a")) == [1, 5]
    assert delete_staged_from_source(table, staging, EXPIRY, "a").isEmpty()
    assert delete_staged_from_source(table, staging, EXPIRY, "unknown").isEmpty()
    assert values(table.read()) == [2, 3, 4, LARGE_KEY]
    assert staging.read().count() == 7


@pytest.mark.parametrize("key", ["4.0", '"t-4"', "9223372036854775808", "true"])
def test_finalize_rejects_run_with_invalid_key(table, folder, key):
    staging = create_seeded_staging_table(
        folder, ("a", '{"id": 1}'), ("a", f'{{"id": {key}}}')
    )
    with pytest.raises(UnsafeKeyError):
        delete_staged_from_source(table, staging, EXPIRY, "a")
    assert values(table.read()) == ALL_KEYS


@pytest.mark.parametrize("run_id", ["a", "../a b/*%2F"])
def test_clear_removes_only_the_given_run(table, folder, run_id):
    staging = create_seeded_staging_table(
        folder, (run_id, '{"id": 1}'), ("b", '{"id": 1}')
    )
    for staged_run_id in (run_id, "c"):
        stage_expired(table.read(), staging, EXPIRY, staged_run_id, RUN_TIME)
    assert values(staging.read_run(run_id), "source_id") == EXPIRED_KEYS
    other_run_rows = collect_tuples(staging.read().filter(F.col("run_id") != run_id))

    for cleared_run_id in (run_id, run_id, "unknown"):
        staging.clear(cleared_run_id)
        assert collect_tuples(staging.read()) == other_run_rows
    assert [path.name for path in Path(folder.path, "adopted", "runs").iterdir()] == [
        "run_id=c"
    ]
    assert folder.spark.read.parquet((folder / "left").path).count() == 2


@pytest.mark.parametrize("size", [1, 2, 3])
def test_move_all_matches_repeated_move_batch(spark, warehouse, table, staging, size):
    batch_stats = []
    while not batch_stats or batch_stats[-1][1] == size:
        keys_before = set(values(table.read()))
        moved_count = move_batch(table, staging, EXPIRY, "a", RUN_TIME, size)
        deleted_keys = keys_before - set(values(table.read()))
        batch_stats.append(
            (
                len(batch_stats) + 1,
                moved_count,
                min(deleted_keys, default=None),
                max(deleted_keys, default=None),
                len(keys_before) - moved_count,
            )
        )

    bulk_table = warehouse.table("twin")
    bulk_staging = warehouse.staging("twin_staging")
    bulk_table.replace(create_df(spark))
    for _ in range(2):
        assert (
            collect_tuples(
                move_all(bulk_table, bulk_staging, EXPIRY, "a", RUN_TIME, size)
            )
            == batch_stats
        )
    assert collect_tuples(bulk_table.read()) == collect_tuples(table.read())
    assert values(bulk_staging.read(), "payload") == values(staging.read(), "payload")


def test_move_interrupted_after_staging_resumes_without_duplicates(table, staging):
    stage_expired(table.read(), staging, EXPIRY, "a", RUN_TIME, batch_size=2)
    assert move_batch(table, staging, EXPIRY, "a", RUN_TIME, batch_size=2) == 2
    assert values(staging.read(), "source_id") == [1, 4]
    assert values(table.read()) == [*RETAINED_KEYS, LARGE_KEY]


def test_move_does_not_delete_rows_modified_after_staging(spark, table, staging):
    stage_expired(table.read(), staging, EXPIRY, "a", RUN_TIME)
    table.replace(create_df(spark).withColumn("memo", F.lit("edited")))
    with pytest.raises(ConflictError):
        move_batch(table, staging, EXPIRY, "a", RUN_TIME)
    assert values(table.read()) == ALL_KEYS


@pytest.mark.parametrize(
    "extra",
    [(None, OLD, "null key"), (4, OLD, "repeated key"), (4, None, "shared key")],
)
def test_move_rejects_batch_with_null_or_duplicate_key(spark, table, staging, extra):
    table.append(create_df(spark, [extra]))
    with pytest.raises(UnsafeKeyError):
        move_batch(table, staging, EXPIRY, "a", RUN_TIME, batch_size=2)
    assert staging.read().isEmpty()


def test_rollback_restores_moved_rows_and_is_idempotent(spark, table, staging):
    move_batch(table, staging, EXPIRY, "a", RUN_TIME)
    assert values(restore_from_staging(table, staging.read(), "id")) == EXPIRED_KEYS
    assert restore_from_staging(table, staging.read(), "id").isEmpty()
    assert collect_tuples(table.read()) == collect_tuples(create_df(spark))
    assert staging.read().count() == 3


def test_restore_from_archives_is_idempotent(warehouse, table):
    create_archive_run(warehouse).advance()
    files_df = read_archive_store(warehouse.root / "archives")
    rejects_table = warehouse.table("rejects")
    assert values(
        restore_from_archives(table, files_df, "id", "created_at", OLD, rejects_table)
    ) == [1, 4]
    assert restore_from_archives(
        table, files_df, "id", "created_at", OLD, rejects_table
    ).isEmpty()
    assert collect_tuples(table.read()) == ROWS[1:]
    assert rejects_table.read().isEmpty()


def test_archive_orphaned_rows_preserves_all_fields_and_quarantines_keyless_rows(
    warehouse, table, folder
):
    create_archive_run(warehouse).advance()
    payloads = [
        '{"id": 1}',
        '{"id": 2}',
        '{"id": 7, "x": "old"}',
        '{"id": 7, "x": "new", "X": [1]}',
        '{"no": "key"}',
    ]
    staging = create_seeded_staging_table(
        folder, *(("a", payload) for payload in payloads)
    )
    keyless_table = warehouse.table("keyless")
    files_df = read_archive_store(warehouse.root / "archives")

    result = archive_orphaned_rows(
        staging.read(),
        EXPIRY.keys(table.read()),
        files_df,
        RunFolder(folder, "r.csv", "r"),
        keyless_table,
    )
    assert [read_csv_rows(part) for part in list_csv_parts(result.archive.path)] == [
        [["X", "id", "x"], ["[1]", "7", "new"]]
    ]

    later_staged_df = create_seeded_staging_table(
        folder / "later", ("b", '{"id": 8}')
    ).read()
    with pytest.raises(VerificationError):
        archive_orphaned_rows(
            later_staged_df,
            EXPIRY.keys(table.read()),
            files_df,
            result.archive.folder,
            keyless_table,
        )
    assert values(result.archive.read("id BIGINT")) == [7]
    assert values(keyless_table.read(), "payload") == ['{"no": "key"}']


def test_deduplicate_staging_removes_nothing_on_rerun(folder):
    rows = [
        ("a", '{"id": 1}'),
        ("a", '{"id": "1"}'),
        ("b", '{"id": 1}'),
        ("a", "{}"),
        ("a", "{}"),
    ]
    staging = create_seeded_staging_table(folder, *rows)
    for expected_dropped in (1, 0):
        deduplicate_staging(staging.backlog)
        assert collect_tuples(staging.backlog.read().select("id", "dropped")) == [
            (101, expected_dropped),
            (102, 0),
            (103, 0),
            (104, 0),
        ]
    assert values(staging.read_run("a")) == [101, 103, 104]
