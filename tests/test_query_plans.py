"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from coldshelf.operators.archive_store import keyed_records
from coldshelf.operators.expiry import check_key_safety
from coldshelf.operators.leftovers import match_files_to_runs
from coldshelf.operators.outcomes import get_table_outcomes
from coldshelf.operators.reconcile import compute_delete_counts
from coldshelf.operators.windows import build_range_filter
from coldshelf.plans.archive_run import Phase
from coldshelf.queries import (
    archive_store,
    payloads,
    previews,
    selection,
    staging,
    triggers,
)
from coldshelf.queries.dataset import (
    ARCHIVE_FILES,
    EXPIRY,
    RUN_RESULTS,
    TRANSACTIONS,
    TRANSACTIONS_STAGING,
    load,
)
from coldshelf.session import scoped_setting
from coldshelf.sources import table as table_module
from tests.small_table import create_archive_run
from tests.support import get_physical_plan


def test_cutoff_filter_and_projection_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(selection.first_batch(spark, sample_dir))
    assert "LessThan(created_at" in plan
    assert "ReadSchema: struct<id:bigint,created_at:timestamp>" in plan
    assert "SinglePartition" not in plan and "Coalesce" not in plan


def test_key_check_reads_only_key_and_timestamp_columns(spark, sample_dir):
    plan = get_physical_plan(
        check_key_safety(load(spark, sample_dir, TRANSACTIONS), EXPIRY[TRANSACTIONS])
    )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<id:bigint,created_at:timestamp>"
    ]


def test_checks_prune_other_run_partitions_and_payload_column(warehouse):
    create_archive_run(warehouse, "other").advance(until=Phase.STAGE)
    run = create_archive_run(warehouse)
    run.advance(until=Phase.STAGE)
    assert all("run_id=run-1" in path for path in run.staged().inputFiles())
    assert "payload:string" not in get_physical_plan(
        compute_delete_counts(run.staged(), run.source.read(), run.expiry)
    )


def test_delete_does_not_shuffle_the_table(warehouse, monkeypatch):
    plans, original_write = [], table_module._write

    def record_plan(df, *args):
        plans.append(get_physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(table_module, "_write", record_plan)
    create_archive_run(warehouse).advance()
    assert len(plans) == 1
    assert "Exchange" not in plans[0]


def test_staged_key_lookup_pushes_down_range_filter(warehouse):
    run = create_archive_run(warehouse)
    run.advance(until=Phase.STAGE)
    range_filter = build_range_filter(
        warehouse.spark.range(3, 8).toDF("source_id"), "source_id"
    )
    with scoped_setting(warehouse.spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_physical_plan(run.staged().where(range_filter))
    assert "GreaterThanOrEqual(source_id,3), LessThanOrEqual(source_id,7)" in plan


def test_file_to_run_matching_uses_salted_join(spark, sample_dir):
    staged_df, files_df = (
        load(spark, sample_dir, name) for name in (TRANSACTIONS_STAGING, ARCHIVE_FILES)
    )
    assert re.search(
        r"Join \[run_id#\d+, _salt#",
        get_physical_plan(match_files_to_runs(staged_df, files_df)),
    )


def test_documents_payloads_and_files_are_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(
            get_table_outcomes(load(spark, sample_dir, RUN_RESULTS))
        ).count("from_json(")
        == 1
    )
    assert (
        get_physical_plan(selection.anti_join_survivors(spark, sample_dir)).count(
            "get_json_object("
        )
        == 1
    )
    records_plan = get_physical_plan(
        keyed_records(load(spark, sample_dir, ARCHIVE_FILES))
    )
    assert records_plan.count("regexp_extract_all(csv_text") == 1


@pytest.mark.parametrize("query", [payloads.row_to_json, payloads.cell_text])
def test_row_level_transformations_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(
        query(spark, sample_dir.replace("sf0.01", "sf0.1"))
    )


@pytest.mark.parametrize(
    "query",
    [
        archive_store.archive_duplicates,
        archive_store.archive_schema_drift,
        payloads.csv_lines,
        previews.expiry_volume_forecast,
        previews.request_impact_preview,
        previews.retention_dry_run,
        staging.staging_drift,
        triggers.archive_name,
        triggers.policy_resolve,
    ],
)
def test_plan_has_no_cartesian_joins_or_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        get_physical_plan(query(spark, sample_dir)),
    )
