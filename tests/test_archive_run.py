"""Tests for a single-table archive run: its output, and no data loss on failures, interrupts or concurrent writes."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coldshelf.errors import ConflictError, VerificationError
from coldshelf.operators.expiry import Expiry
from coldshelf.plans.archive_run import ArchiveRun, Phase
from coldshelf.plans.staging_jobs import move_batch, stage_expired
from coldshelf.sources.folders import Folder
from tests.small_table import (
    ALL_KEYS,
    EXPIRED_KEYS,
    EXPIRY,
    RETAINED_KEYS,
    OLD,
    ROWS,
    create_df,
    create_archive_run,
)
from tests.support import at, list_csv_parts, read_csv_rows, collect_tuples, values


def test_archives_expired_rows_as_sorted_csv(warehouse):
    run = create_archive_run(warehouse, single_file=True)
    outcome = run.execute()

    assert (outcome.kind, outcome.moved, outcome.cutoff) == (
        "archived",
        3,
        EXPIRY.cutoff,
    )
    assert (
        outcome.archive
        == f"{outcome.folder}/things_archive_until_2025-04_1759253700000_run-1.csv"
    )
    (part,) = list_csv_parts(outcome.archive)
    assert part.read_bytes() == (
        b"created_at,id,memo\n"
        b'2025-04-01T17:29:59.999999+00:00,1,"one microsecond ""inside"""\n'
        b"2025-03-01T00:00:00.000000+00:00,4,\n"
        b'2020-01-01T00:00:00.000000+00:00,9007199254740993,"oldest, last by key"\n'
    )
    assert values(run.source.read()) == RETAINED_KEYS
    assert not list(Path(warehouse.root.path, "staging").rglob("*.parquet"))


def test_second_run_moves_no_rows_and_writes_no_files(warehouse):
    first_outcome = create_archive_run(warehouse).execute()
    files = list_csv_parts(first_outcome.folder)
    second_outcome = create_archive_run(warehouse, "run-2").execute()
    assert (second_outcome.kind, second_outcome.moved, second_outcome.archive) == (
        "skipped",
        0,
        None,
    )
    assert list_csv_parts(first_outcome.folder) == files


@pytest.mark.parametrize("phase", list(Phase))
def test_restart_after_any_phase_matches_uninterrupted_run(warehouse, phase):
    create_archive_run(warehouse).advance(until=phase)
    assert values(warehouse.table("things").read()) == (
        RETAINED_KEYS if phase >= Phase.DELETE else ALL_KEYS
    )

    run = create_archive_run(warehouse)
    assert run.execute().moved == 3
    archived_keys = [
        int(record[1])
        for part in list_csv_parts(run.destination.path)
        for record in read_csv_rows(part)[1:]
    ]
    assert archived_keys == EXPIRED_KEYS
    assert values(run.source.read()) == RETAINED_KEYS
    assert run.staging.read().isEmpty()


@pytest.mark.parametrize("note", ["_SEALED", "_VERIFIED", "00000002.json"])
def test_restart_recovers_from_mid_phase_interrupt(warehouse, monkeypatch, note):
    original_write_note = Folder.write_note

    def interrupt_before_metadata_write(folder, name, value):
        if name == note:
            raise KeyboardInterrupt
        original_write_note(folder, name, value)

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(Folder, "write_note", interrupt_before_metadata_write)
        create_archive_run(warehouse).execute()
    assert values(warehouse.table("things").read()) == ALL_KEYS

    run = create_archive_run(warehouse)
    assert run.execute().moved == 3
    assert values(run.archive.read("id BIGINT")) == EXPIRED_KEYS


def test_restart_ignores_task_output_from_uncommitted_staging_write(warehouse):
    run = create_archive_run(warehouse)
    stage_expired(run.source.read(), run.staging, EXPIRY, run.run_id, run.as_of)
    # Spark keeps completed task output under _temporary until the whole job commits.
    (part,) = Path(warehouse.root.path, "staging").rglob("part-*.parquet")
    task_dir = part.parent / "_temporary" / "0" / "task_202501010000_0001_m_000007"
    task_dir.mkdir(parents=True)
    part.rename(task_dir / part.name)

    assert create_archive_run(warehouse).execute().moved == 3


def test_missing_destination_fails_before_staging(warehouse):
    run = replace(create_archive_run(warehouse), destination=None)
    assert "destination" in run.execute().error
    assert run.staging.read().isEmpty()


# Each case injects synthetic corruption into the export.
@pytest.mark.parametrize(
    "damage",
    [
        lambda lines: lines[:-1],
        lambda lines: lines + lines[-1:],
        lambda lines: [line.replace("oldest", "oldest ") for line in lines],
        lambda lines: [lines[0].replace("memo", "Memo"), *lines[1:]],
    ],
    ids=["record lost", "record repeated", "cell altered", "header altered"],
)
def test_corrupt_export_blocks_delete_and_is_rewritten_on_retry(warehouse, damage):
    run = create_archive_run(warehouse, single_file=True)
    run.stage()
    run.export()
    (part,) = list_csv_parts(run.archive.path)
    part.with_name("part-damaged.csv").write_text(
        "".join(damage(part.read_text().splitlines(keepends=True)))
    )
    part.unlink()

    assert run.execute().error.startswith("VerificationError")
    assert values(run.source.read()) == ALL_KEYS
    assert values(run.staged(), "source_id") == EXPIRED_KEYS
    assert not list_csv_parts(run.destination.path)
    assert create_archive_run(warehouse).execute().moved == 3


def test_delete_requires_verification(warehouse):
    run = create_archive_run(warehouse)
    run.stage()
    run.export()
    with pytest.raises(VerificationError):
        run.delete()


def test_late_arriving_expired_row_is_deferred_to_next_run(spark, warehouse):
    create_archive_run(warehouse).advance(until=Phase.STAGE)
    warehouse.table("things").append(create_df(spark, [(6, OLD, "late")]))

    assert create_archive_run(warehouse).execute().moved == 3
    assert values(warehouse.table("things").read()) == [*RETAINED_KEYS, 6]
    second_run = create_archive_run(warehouse, "run-2")
    second_run.advance()
    assert values(second_run.archive.read("id BIGINT")) == [6]


@pytest.mark.parametrize(
    ("row", "conflict"),
    [
        ((4, at("2025-03-01T00:00:00"), ""), (4, "changed", "memo")),
        ((4, at("2025-09-01T00:00:00"), "x"), (4, "changed", "created_at,memo")),
        ((40, at("2025-03-01T00:00:00"), None), (4, "deleted", None)),
    ],
)
def test_row_changed_after_staging_blocks_delete(spark, warehouse, row, conflict):
    create_archive_run(warehouse).advance(until=Phase.STAGE)
    warehouse.table("things").replace(
        create_df(spark, [row if original[0] == 4 else original for original in ROWS])
    )

    run = create_archive_run(warehouse)
    assert run.execute().error.startswith("ConflictError")
    assert collect_tuples(run.conflicts()) == [conflict]
    assert run.source.read().count() == len(ROWS)

    run.abandon()
    assert run.staging.read().isEmpty()
    assert not list_csv_parts(run.destination.path)


def test_archive_corrupted_after_verification_is_rewritten_on_retry(warehouse):
    run = create_archive_run(warehouse)
    run.advance(until=Phase.EXPORT)
    list_csv_parts(run.archive.path)[0].unlink()
    assert [create_archive_run(warehouse).execute().kind for _ in range(2)] == [
        "failed",
        "archived",
    ]
    assert values(run.archive.read("id BIGINT")) == EXPIRED_KEYS


@pytest.mark.parametrize(
    "step",
    [ArchiveRun.export, ArchiveRun.verify, ArchiveRun.delete, ArchiveRun.abandon],
)
def test_completed_run_rejects_further_steps_and_keeps_archive_intact(warehouse, step):
    create_archive_run(warehouse).advance()
    with pytest.raises(ConflictError):
        step(create_archive_run(warehouse))
    assert create_archive_run(warehouse).archive.is_intact()


def test_run_cannot_be_abandoned_after_moving_rows_to_staging(warehouse):
    run = create_archive_run(warehouse)
    move_batch(run.source, run.staging, EXPIRY, run.run_id, run.as_of)
    with pytest.raises(ConflictError):
        run.abandon()
    assert values(run.staged(), "source_id") == EXPIRED_KEYS


@pytest.mark.parametrize(
    "extra",
    [(None, OLD, "null key"), (4, OLD, "repeated key"), (4, None, "shared key")],
)
def test_null_or_duplicate_key_is_rejected_before_staging(spark, warehouse, extra):
    warehouse.table("things").append(create_df(spark, [extra]))
    run = create_archive_run(warehouse)
    assert run.execute().error.startswith("UnsafeKeyError")
    assert run.source.read().count() == len(ROWS) + 1
    assert run.staging.read().isEmpty()


def test_supports_composite_key_with_string_column(spark, warehouse):
    rows = [(1, OLD, "a"), (1, OLD, "b"), (1, None, "c"), (2, None, None)]
    warehouse.table("things").replace(create_df(spark, rows))
    run = create_archive_run(warehouse, expiry=replace(EXPIRY, key=("id", "memo")))
    assert run.execute().moved == 2
    assert collect_tuples(run.source.read()) == rows[2:]


def test_all_column_types_round_trip_through_archive(spark, warehouse):
    column_exprs = {
        "tiny": "CAST(-128 AS TINYINT)",
        "single": "CAST(1.1E-10 AS FLOAT)",
        "not a number": "double('NaN')",
        "infinite": "double('-inf')",
        "wide": "CAST('0.000000012345678901234567890123' AS DECIMAL(38,30))",
        "bytes": "X'00FFFE'",
        "day": "DATE '1500-02-28'",
        "wall": "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001'",
        "span": "INTERVAL '1 02:03:04.5' DAY TO SECOND",
        "named": "map('k', 1.5D, 'none', NULL)",
        "deep": "array(named_struct('at', TIMESTAMP '2024-01-01 00:00:00.5Z', 'sum', 12345678901234567890.10BD))",
        "free": """parse_json('{"a":[1,"x"]}')""",
        "a.b`c": "' text '",
    }
    typed_columns = (
        F.when(F.col("id") == 1, F.expr(sql)).alias(name)
        for name, sql in column_exprs.items()
    )
    source_df = spark.range(2).select(
        F.col("id").alias("the key"), F.lit(OLD).alias("row.time"), *typed_columns
    )
    warehouse.table("things").replace(source_df)

    run = create_archive_run(
        warehouse, expiry=Expiry("the key", "row.time", EXPIRY.cutoff)
    )
    run.advance()
    row_bytes = F.struct("*").cast("string").cast("binary")
    assert collect_tuples(
        run.archive.read(source_df.schema).select(row_bytes)
    ) == collect_tuples(source_df.select(row_bytes))


def test_maps_with_numeric_keys_are_archived_as_json(spark, warehouse):
    warehouse.table("things").replace(
        create_df(spark).withColumn("memo", F.expr("map(7, 'x')"))
    )
    run = create_archive_run(warehouse)
    run.advance()
    assert values(run.archive.read("memo STRING"), "memo") == ['{"7":"x"}'] * 3


def test_unaffected_month_partitions_are_not_rewritten(spark, warehouse):
    table = warehouse.table("things")
    table.replace(create_df(spark), by_month_of="created_at")
    paths_before = {path.rsplit("=", 1)[1]: path for path in table.current().folders}
    create_archive_run(warehouse).advance()
    paths_after = {path.rsplit("=", 1)[1]: path for path in table.current().folders}

    assert sorted(paths_before) == [
        "2020-01",
        "2025-03",
        "2025-04",
        "2025-09",
        "undated",
    ]
    assert {
        month: paths_after[month] == paths_before[month] for month in paths_after
    } == {
        "2025-04": False,
        "2025-09": True,
        "undated": True,
    }
    assert values(table.read()) == RETAINED_KEYS


def test_run_can_partition_table_by_month_of_timestamp_ntz_column(spark, warehouse):
    timestamps = ["2025-04-01 17:29:59", "2025-04-30 17:29:59", "2025-04-30 17:30:00"]
    source_df = spark.range(3).withColumn(
        "created_at", F.lit(timestamps)[F.col("id").cast("int")].cast("timestamp_ntz")
    )
    warehouse.table("things").replace(source_df)
    create_archive_run(warehouse, by_month=True).advance()
    assert collect_tuples(
        warehouse.table("things").read_with_month().drop("created_at")
    ) == [(1, "2025-04"), (2, "2025-05")]
