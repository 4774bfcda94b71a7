"""Tests for auditing and restoring archives written by the retention job. All corruption is synthetic."""

import os
import shutil
from datetime import date
from pathlib import Path

import pytest
from coldshelf.plans.recheck import audit_ledger
from coldshelf.plans.recovery import restore_table
from coldshelf.plans.retention_job import RetentionJob, Trigger
from coldshelf.sources.policies import Policy
from tests.small_table import ALL_KEYS, LARGE_KEY, OLD, create_df
from tests.support import at, list_csv_parts, collect_tuples, values

THINGS_POLICY = Policy("things", "id", "created_at", "cold é+%")


def archive_month(warehouse, month: int, policy: Policy = THINGS_POLICY) -> Path:
    result = RetentionJob(warehouse, [policy]).run(
        Trigger.scheduled(date(2025, month, 1))
    )
    return Path(result.outcomes[0].archive)


def edit_a_cell(archive):
    (part,) = list_csv_parts(archive)
    part.write_bytes(part.read_bytes().replace(b"+00:00", b"+01:00", 1))


CORRUPTION_CASES = {
    "edited": (edit_a_cell, "damaged"),
    "added": (
        lambda archive: (archive / "more.csv").write_text("created_at,id,memo\n,77,\n"),
        "damaged",
    ),
    "part lost": (lambda archive: list_csv_parts(archive)[0].unlink(), "damaged"),
    "note lost": (lambda archive: (archive / "_VERIFIED").unlink(), "unverified"),
    "all lost": (shutil.rmtree, "missing"),
}


def test_ledger_audit_detects_each_stage_of_archive_corruption(warehouse):
    archive = archive_month(warehouse, 10)

    def get_audit_findings():
        return collect_tuples(
            audit_ledger(warehouse).select("finding", "moved", "records")
        )

    assert get_audit_findings() == [("match", 3, 3)]
    for case_name, finding, record_count in (
        ("added", "extra_records", 4),
        ("part lost", "rows_lost", 1),
        ("note lost", "unreadable", None),
        ("all lost", "file_missing", None),
    ):
        corrupt_archive, _ = CORRUPTION_CASES[case_name]
        corrupt_archive(archive)
        assert get_audit_findings() == [(finding, 3, record_count)]


def test_missing_older_archive_does_not_block_restoring_newer_rows(spark, warehouse):
    policy = Policy("our things+", "id", "created_at", "cold")
    warehouse.table(policy.table_name).replace(create_df(spark))
    shutil.rmtree(archive_month(warehouse, 8, policy))
    archive_month(warehouse, 10, policy)
    assert values(
        restore_table(warehouse, policy, since=at("2025-03-01T00:00:00"))
    ) == [1, 4]


def test_restore_prefers_latest_run_regardless_of_file_mtime(spark, warehouse):
    archive_month(warehouse, 8)
    warehouse.table("things").append(create_df(spark, [(LARGE_KEY, OLD, "revived")]))
    os.utime(list_csv_parts(archive_month(warehouse, 10))[0], (0, 0))
    restored_df = restore_table(warehouse, THINGS_POLICY)
    assert collect_tuples(restored_df)[-1] == (LARGE_KEY, OLD, "revived")
    assert values(warehouse.table("things").read()) == ALL_KEYS


def test_restore_includes_uploaded_files_and_job_archives(warehouse):
    destination = archive_month(warehouse, 10).parent
    for table_name, key in (("things", 6), ("others", 7)):
        file_name = f"{table_name}_archive_until_2020-01_1600000000000_00000000-0000-4000-8000-000000000000.csv"
        (destination / file_name).write_text(f"id,memo\n{key},uploaded\n4,outdated\n")
    assert collect_tuples(restore_table(warehouse, THINGS_POLICY).select("id", "memo"))[
        1:3
    ] == [(4, None), (6, "uploaded")]
    assert warehouse.table("things").read().count() == len(ALL_KEYS) + 1
