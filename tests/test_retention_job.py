"""Tests for the multi-table retention job: schedule check, policies, ledger, restarts and reports."""

import json
from dataclasses import replace
from datetime import date

import pytest

from coldshelf.errors import RetentionError
from coldshelf.functions.periods import CutoffBoundary, Calendar
from coldshelf.operators.ledger_audits import audit_cutoffs, reconcile_files
from coldshelf.operators.outcomes import get_run_statuses
from coldshelf.plans.merges import merge_pending_changes
from coldshelf.plans.notifications import publish_reports
from coldshelf.plans.retention_job import RetentionJob, Trigger, list_month_starts
from coldshelf.sources.policies import Policy
from coldshelf.sources.scratch import create_local_dataframe
from coldshelf.sources.store_files import read_archive_store
from tests.small_table import (
    ALL_KEYS,
    EXPIRED_KEYS,
    RETAINED_KEYS,
    OLD,
    RUN_TIME,
    SCHEMA,
    create_df,
)
from tests.support import at, list_csv_parts, collect_tuples, values

THINGS_POLICY = Policy("things", "id", "created_at", "cold/things")


def read_ledger_documents(warehouse):
    return [json.loads(body) for body in values(warehouse.ledger.read(), "body")]


def test_off_schedule_trigger_is_recorded_but_not_executed(warehouse):
    result = RetentionJob(warehouse, [THINGS_POLICY]).run(
        Trigger(at("2025-09-30T17:29:59"), force_run="yes")
    )
    (document,) = read_ledger_documents(warehouse)
    assert not result.executed
    assert document.keys() == {
        "invocation",
        "siteId",
        "recordedAt",
        "executed",
        "reason",
    }
    assert values(warehouse.table("things").read()) == ALL_KEYS
    assert publish_reports(warehouse.ledger.read(), warehouse.outbox).isEmpty()


def test_forced_run_with_test_days_records_cutoff_days_and_omits_months(warehouse):
    trigger = Trigger(
        at("2025-09-18T17:35:00"), default_months="6", test_days="3", force_run="TRUE"
    )
    RetentionJob(warehouse, [replace(THINGS_POLICY, table_months="100")]).run(trigger)
    (document,) = read_ledger_documents(warehouse)
    assert (document["cutoff"], document["cutoffDays"], document["forcedRun"]) == (
        "2025-09-16T17:30:00.000Z",
        3,
        True,
    )
    assert "cutoffMonths" not in document
    assert document["results"][0].keys() == {
        "ok",
        "table",
        "moved",
        "cutoff",
        "fileUrl",
        "folderUrl",
    }
    assert values(warehouse.table("things").read()) == [3]


def test_table_failures_are_isolated(spark, warehouse):
    for name in ("nowhere", "wrong_case", "untimed"):
        warehouse.table(name).replace(create_df(spark))
    policies = [
        Policy("nowhere", "id", "created_at", ""),
        Policy("absent", "id", "created_at", "cold"),
        THINGS_POLICY,
        Policy("wrong_case", "ID", "created_at", "cold"),
        Policy("untimed", "id", "memo", "cold"),
    ]
    result = RetentionJob(warehouse, policies).run(Trigger(RUN_TIME))

    assert [outcome.kind for outcome in result.outcomes] == [
        "failed",
        "failed",
        "archived",
        "failed",
        "failed",
    ]
    assert collect_tuples(
        get_run_statuses(warehouse.ledger.read()).drop("invocation")
    ) == [(0, "FAILED", 1, 0, 4, 3)]
    with pytest.raises(RetentionError, match="absent"):
        result.require_ok()


def test_restart_completes_failed_table_without_double_counting(spark, warehouse):
    policies = [THINGS_POLICY, Policy("others", "id", "created_at", "cold/others")]
    assert not RetentionJob(warehouse, policies).run(Trigger(RUN_TIME)).ok
    warehouse.table("others").replace(create_df(spark))
    assert RetentionJob(warehouse.reopened(), policies).run(Trigger(RUN_TIME)).ok

    assert collect_tuples(
        get_run_statuses(warehouse.ledger.read()).select("status", "moved")
    ) == [("FAILED", 3), ("SUCCESS", 3)]
    archives_df = read_archive_store(warehouse.root / "archives")
    assert values(reconcile_files(warehouse.ledger.read(), archives_df), "finding") == [
        "match",
        "match",
    ]
    assert values(audit_cutoffs(warehouse.ledger.read()), "cutoff_ok") == [True, True]


def test_catalog_table_shares_schedule_ledger_and_report_but_is_not_modified(
    spark, warehouse
):
    create_df(spark).createOrReplaceTempView("their_things")
    job = RetentionJob(
        warehouse,
        [
            replace(THINGS_POLICY, table_name="theirs", catalog_table="their_things"),
            THINGS_POLICY,
        ],
    )
    assert not job.run(Trigger(at("2025-10-02T00:00:00"))).runs
    catalog_run, warehouse_run = job.run(Trigger(RUN_TIME)).require_ok().runs

    assert (values(catalog_run.source.read()), values(warehouse_run.source.read())) == (
        ALL_KEYS,
        RETAINED_KEYS,
    )
    assert values(spark.read.parquet(warehouse.handover("theirs").path)) == EXPIRED_KEYS
    (report,) = values(
        publish_reports(warehouse.ledger.read(), warehouse.outbox), "report"
    )
    assert "[theirs] moved=3" in report and "[things] moved=3" in report


def test_backfill_skips_completed_months(warehouse):
    triggers = [
        Trigger.scheduled(month)
        for month in list_month_starts(date(2025, 8, 1), date(2025, 10, 1))
    ]
    next(RetentionJob(warehouse, [THINGS_POLICY]).run_each(triggers))
    initial_parts = list_csv_parts(warehouse.root.path)

    results = list(
        RetentionJob(warehouse.reopened(), [THINGS_POLICY]).run_each(triggers)
    )
    assert [result.outcomes[0].moved for result in results] == [0, 1, 1]
    assert len(read_ledger_documents(warehouse)) == 3
    assert set(initial_parts) < set(list_csv_parts(warehouse.root.path))
    assert values(warehouse.table("things").read()) == RETAINED_KEYS


def test_start_of_day_boundary_retains_rows_from_first_day_of_month(warehouse):
    job = RetentionJob(
        warehouse, [THINGS_POLICY], Calendar(boundary=CutoffBoundary.START_OF_DAY)
    )
    assert job.run(Trigger(RUN_TIME)).outcomes[0].cutoff == at("2025-03-31T17:30:00")
    assert values(warehouse.table("things").read()) == [1, *RETAINED_KEYS]


def test_table_is_skipped_when_cutoff_precedes_year_one(warehouse):
    (outcome,) = (
        RetentionJob(warehouse, [THINGS_POLICY])
        .run(Trigger(RUN_TIME, default_months="1e9"))
        .outcomes
    )
    assert (outcome.kind, outcome.cutoff) == ("skipped", None)


def test_each_executed_run_is_reported_once(warehouse):
    result = RetentionJob(
        warehouse, [THINGS_POLICY, Policy("absent", "id", "at", None)]
    ).run(Trigger(RUN_TIME))
    (report,) = publish_reports(warehouse.ledger.read(), warehouse.outbox).collect()

    assert report.subject == "Retention run FAILED"
    assert report.report.splitlines() == [
        "Retention run FAILED",
        "Keeping: 6 months",
        "Cutoff (UTC): 2025-04-01T17:30:00.000Z",
        "",
        "[things] moved=3",
        "  Cutoff (UTC): 2025-04-01T17:30:00.000Z",
        f"  Archive: {result.outcomes[0].archive}",
        f"  Folder: {result.outcomes[0].folder}",
        "[absent] FAILED: PolicyError: no destination is set",
    ]
    assert publish_reports(warehouse.ledger.read(), warehouse.outbox).isEmpty()


def test_change_is_not_reapplied_after_row_is_archived(spark, warehouse):
    change_log = [(1, at("2025-09-01T00:00:00"), "insert", 6, OLD, "back-dated")]
    changes_df = create_local_dataframe(
        spark,
        change_log,
        f"change_id BIGINT, changed_at TIMESTAMP, op STRING, {SCHEMA}",
    )
    merge_pending_changes(warehouse.table("things"), changes_df, "id", until=RUN_TIME)
    assert (
        RetentionJob(warehouse, [THINGS_POLICY])
        .run(Trigger(RUN_TIME))
        .outcomes[0]
        .moved
        == 4
    )

    table = warehouse.reopened().table("things")
    for until in (RUN_TIME, at("2025-10-31T17:35:00")):
        merge_pending_changes(table, changes_df, "id", until)
        assert values(table.read()) == RETAINED_KEYS
