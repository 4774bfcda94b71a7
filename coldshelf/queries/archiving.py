"""End-to-end archive runs, single and recurring, on working copies of the source tables."""

import uuid
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldshelf.functions.columns import sum_money, total
from coldshelf.functions.dates import month_label
from coldshelf.operators.expiry import union_with_label
from coldshelf.operators.holds import with_holds
from coldshelf.operators.records import serialize_nested_columns
from coldshelf.plans.archive_run import ArchiveRun, Phase
from coldshelf.plans.database_run import DatabaseRun
from coldshelf.plans.merges import merge_pending_changes, merge_into
from coldshelf.plans.notifications import publish_reports
from coldshelf.plans.retention_job import RetentionJob, Trigger, list_month_starts
from coldshelf.queries.dataset import (
    CHANGES,
    EXPIRY,
    LEGAL_HOLDS,
    REQUESTS,
    RUN_ID,
    RUN_TIME,
    SOURCE_TABLES,
    TRANSACTIONS,
    default_policy,
    get_destination,
    get_subschema,
    load,
    build_monthly_run,
    policies,
    create_scratch_warehouse,
)
from coldshelf.sources.csv_archive import CsvArchive, read_destination
from coldshelf.sources.policies import Policy
from coldshelf.sources.scratch import materialize, create_local_dataframe
from coldshelf.sources.table import MONTH, StoredTable


def archive_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job for every policy, and return one outcome row per table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *SOURCE_TABLES)
    result = RetentionJob(warehouse, policies(spark, data_dir)).run(Trigger(RUN_TIME))
    rows = []
    for outcome in result.outcomes:
        remaining_count = (
            warehouse.table(outcome.table).read().count() if outcome.ok else None
        )
        rows.append(
            (
                outcome.table,
                outcome.kind,
                outcome.cutoff,
                outcome.moved,
                remaining_count,
                outcome.error,
            )
        )
    schema = "table_name STRING, outcome STRING, cutoff TIMESTAMP, moved BIGINT, remaining BIGINT, error STRING"
    return create_local_dataframe(spark, rows, schema)


def archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the transactions end to end, and return the exported CSV rows with nested values as JSON strings."""
    table, archive = _archive_single_table(
        spark, data_dir, default_policy(TRANSACTIONS), Trigger(RUN_TIME)
    )
    return archive.read(serialize_nested_columns(table.read()).schema)


def archive_forced_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a mid-month run that retains three days of charge requests, and label each row as archived or live."""
    trigger = Trigger(
        datetime(2025, 9, 18, 17, 35, tzinfo=UTC),
        default_months="6",
        test_days="3",
        force_run="true",
    )
    table, archive = _archive_single_table(
        spark, data_dir, default_policy(REQUESTS), trigger
    )
    live_df = table.read()
    labeled_df = union_with_label(
        {"archive": archive.read(live_df.schema), "live": live_df}, "place"
    )
    return labeled_df.select("id", "place", *live_df.drop("id").columns)


def archive_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive an unrelated table given only its key and time columns, and return the exported CSV rows."""
    policy = Policy("orders", "o_orderkey", "o_orderdate", get_destination("orders"))
    table, archive = _archive_single_table(
        spark, data_dir, policy, Trigger.scheduled(date(1998, 7, 1))
    )
    return archive.read(table.read().schema)


def archive_unreferenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive charge requests not referenced by a retained transaction; label each row as archived, held or live."""
    retained_df = EXPIRY[TRANSACTIONS].kept(load(spark, data_dir, TRANSACTIONS))
    warehouse = create_scratch_warehouse(spark, data_dir, REQUESTS)
    run = build_monthly_run(
        warehouse, REQUESTS, held_keys=retained_df.select("charge_request_id")
    )
    run.advance()
    schema = get_subschema(REQUESTS, "id", "requested_at", "amount")
    remaining_df = run.source.read().select(*schema.names)
    dfs_by_location = {
        "archive": run.archive.read(schema),
        "held": run.expiry.expired(remaining_df),
        "live": run.expiry.kept(remaining_df),
    }
    return union_with_label(dfs_by_location, "place")


def legal_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both source tables, excluding accounts under legal hold; label each expired row as archived or held."""
    warehouse = create_scratch_warehouse(spark, data_dir, *EXPIRY)
    holds_df = load(spark, data_dir, LEGAL_HOLDS)
    job = RetentionJob(
        warehouse, [default_policy(table) for table in EXPIRY], holds=holds_df
    )
    dfs_by_table = {}
    output_cols = ["id", "row_time", "account_id", "amount"]
    for run in job.run(Trigger(RUN_TIME)).require_ok().runs:
        schema = get_subschema(
            run.table_name, "id", run.expiry.time_col, "account_id", "amount"
        )
        held_df = run.expiry.expired(run.source.read()).select(*schema.names)
        dfs_by_location = {
            "archive": run.archive.read(schema).toDF(*output_cols),
            "held": held_df.toDF(*output_cols),
        }
        dfs_by_table[run.table_name] = union_with_label(dfs_by_location, "place")
    expired_df = materialize(union_with_label(dfs_by_table, "table_name"), "read-back")
    result_df = with_holds(expired_df, holds_df, RUN_TIME, F.col("id"))
    return result_df.select(
        "table_name", "id", "place", *output_cols[1:], "holds", "hold_id"
    )


def archive_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one monthly job over a catalog table, a missing catalog table and a warehouse-managed table."""
    warehouse = create_scratch_warehouse(spark, data_dir, REQUESTS)
    view_name = f"{TRANSACTIONS}_{uuid.uuid4().hex}"
    mixed_policies = [
        replace(default_policy(TRANSACTIONS), catalog_table=view_name),
        Policy(
            "bonus_grants",
            "id",
            "created_at",
            get_destination("bonus_grants"),
            catalog_table="bonus_grants",
        ),
        replace(default_policy(REQUESTS), table_months="3"),
    ]
    load(spark, data_dir, TRANSACTIONS).createTempView(view_name)
    try:
        result = RetentionJob(warehouse, mixed_policies).run(Trigger(RUN_TIME))
        metrics_by_table = {
            run.table_name: _measure_run_effects(run) for run in result.runs
        }
    finally:
        spark.catalog.dropTempView(view_name)
    publish_reports(warehouse.ledger.read(), warehouse.outbox)

    rows = []
    for item in warehouse.ledger.attempts(str(result.trigger.id))[-1]["results"]:
        if item["ok"]:
            status = "skipped" if item.get("skipped") else "archived"
            cutoff = datetime.fromisoformat(item["cutoff"])
            rows.append(
                (
                    item["table"],
                    status,
                    cutoff,
                    item["moved"],
                    *metrics_by_table[item["table"]],
                )
            )
        else:
            rows.append((item["table"], "failed", None, None, None, None, None))
    schema = (
        "table_name STRING, outcome STRING, cutoff TIMESTAMP, archived_rows BIGINT, archived_amount DECIMAL(38,2), "
        "handed_keys BIGINT, source_rows BIGINT"
    )
    return create_local_dataframe(spark, rows, schema)


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two monthly jobs on copies of both source tables, vacuum superseded files, and report storage usage."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for name, expiry in EXPIRY.items():
        warehouse.table(name).replace(
            load(spark, data_dir, name), by_month_of=expiry.time_col
        )
    triggers = [
        Trigger.scheduled(month)
        for month in list_month_starts(date(2025, 9, 1), date(2025, 10, 1))
    ]
    results = RetentionJob(
        warehouse, [default_policy(table) for table in EXPIRY]
    ).run_each(triggers)
    runs = [run for result in results for run in result.require_ok().runs]
    rows = []
    for name in EXPIRY:
        table = warehouse.table(name)
        (bytes_before,) = table.data_files().agg(total("length")).first()
        table.reclaim()
        (bytes_after,) = table.data_files().agg(total("length")).first()
        live_totals = table.read().agg(F.count("*"), sum_money(F.col("amount"))).first()
        archived_count = sum(
            run.archive.read_records().rows.count()
            for run in runs
            if run.table_name == name
        )
        rows.append(
            (
                name,
                bytes_before,
                bytes_after,
                *live_totals,
                table.stored_rows(),
                archived_count,
            )
        )
    schema = (
        "table_name STRING, bytes_before BIGINT, bytes_after BIGINT, live_rows BIGINT, live_amount DECIMAL(38,2), "
        "stored_rows BIGINT, archived_rows BIGINT"
    )
    return create_local_dataframe(spark, rows, schema)


def archive_daily_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger the job on 33 consecutive days. It archives charge requests on the two month starts, skipping the rest."""
    warehouse = create_scratch_warehouse(spark, data_dir, REQUESTS)
    triggers = [
        Trigger.scheduled(date(2025, 8, 31) + timedelta(days=offset))
        for offset in range(33)
    ]
    rows = []
    for result in RetentionJob(warehouse, [default_policy(REQUESTS)]).run_each(
        triggers
    ):
        metrics = (None, None, None)
        if result.executed:
            (outcome,) = result.require_ok().outcomes
            metrics = (
                outcome.cutoff,
                outcome.moved,
                warehouse.table(REQUESTS).read().count(),
            )
        rows.append(
            (
                result.trigger.as_of,
                result.executed,
                result.document.get("reason"),
                *metrics,
            )
        )
    publish_reports(warehouse.ledger.read(), warehouse.outbox)
    schema = "as_of TIMESTAMP, executed BOOLEAN, reason STRING, cutoff TIMESTAMP, moved BIGINT, remaining BIGINT"
    return create_local_dataframe(spark, rows, schema)


def monthly_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill six missed monthly runs in order, and summarize each run's archive."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRANSACTIONS)
    months = list_month_starts(date(2025, 5, 1), date(2025, 10, 1))
    job = RetentionJob(warehouse, [default_policy(TRANSACTIONS)])
    results = job.run_each([Trigger.scheduled(month) for month in months])
    summary_dfs = []
    for month, result in zip(months, results, strict=True):
        (outcome,), (run,) = result.require_ok().outcomes, result.runs
        summary_dfs.append(
            run.archive.read(get_subschema(TRANSACTIONS, "amount")).agg(
                F.lit(month).alias("run_month"),
                F.lit(outcome.cutoff).alias("cutoff"),
                F.count("*").alias("moved"),
                sum_money(F.col("amount")).alias("moved_amount"),
                F.lit(run.source.read().count()).cast("long").alias("remaining"),
            )
        )
    return reduce(DataFrame.union, summary_dfs)


def monthly_runs_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five monthly jobs, merging pending transaction changes before each, and return the rows each archived."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRANSACTIONS)
    job = RetentionJob(warehouse, [default_policy(TRANSACTIONS)])
    changes_df = load(spark, data_dir, CHANGES)
    archived_dfs = []
    for month in list_month_starts(date(2025, 10, 1), date(2026, 2, 1)):
        trigger = Trigger.scheduled(month)
        merge_pending_changes(
            warehouse.table(TRANSACTIONS),
            changes_df,
            "id",
            until=trigger.as_of,
            by_month_of="created_at",
        )
        (run,) = job.run(trigger).require_ok().runs
        archived_df = run.archive.read(
            get_subschema(TRANSACTIONS, "id", "created_at", "amount")
        )
        archived_dfs.append(archived_df.select(F.lit(month).alias("run_month"), "*"))
    return reduce(DataFrame.union, archived_dfs)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the transactions, and return each row with the ID of its last applied change."""
    table = create_scratch_warehouse(spark, data_dir, TRANSACTIONS).table(TRANSACTIONS)
    merge_into(
        table,
        load(spark, data_dir, CHANGES),
        "id",
        track=True,
        by_month_of="created_at",
    )
    output_cols = [
        "id",
        "created_at",
        "account_id",
        "kind",
        "amount",
        "settled",
        "memo",
        "last_change_id",
    ]
    return table.read().select(*output_cols)


def partitioned_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the transactions by month, archive them, and report the action and row counts per partition."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    table = warehouse.table(TRANSACTIONS)
    table.replace(load(spark, data_dir, TRANSACTIONS), by_month_of="created_at")
    before_df = table.read_with_month()
    run = build_monthly_run(warehouse, TRANSACTIONS)
    run.advance()
    archived_df = run.archive.read(get_subschema(TRANSACTIONS, "created_at"))
    dfs_by_label = {
        "rows_before": before_df.select(MONTH),
        "archived_rows": archived_df.select(
            month_label(F.col("created_at")).alias(MONTH)
        ),
        "rows_after": table.read_with_month().select(MONTH),
    }
    count_exprs = (
        F.count_if(F.col("place") == label).alias(label) for label in dfs_by_label
    )
    partition_counts_df = (
        union_with_label(dfs_by_label, "place").groupBy(MONTH).agg(*count_exprs)
    )
    action = (
        F.when(F.col("archived_rows") == 0, "untouched")
        .when(F.col("rows_after") == 0, "dropped")
        .otherwise("trimmed")
    )
    return partition_counts_df.select(MONTH, action.alias("action"), *dfs_by_label)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: stop a charge request run after each phase, restart it, and report row counts."""
    rows = []
    for phase in (Phase.STAGE, Phase.EXPORT, Phase.DELETE):
        warehouse = create_scratch_warehouse(spark, data_dir, REQUESTS)
        stopped_run = build_monthly_run(warehouse, REQUESTS, run_id=RUN_ID)
        stopped_run.advance(until=phase)
        counts_at_stop = (
            stopped_run.source.read().count(),
            stopped_run.staging.read().count(),
        )

        restarted_run = build_monthly_run(warehouse.reopened(), REQUESTS, run_id=RUN_ID)
        restarted_run.advance()
        archived_df = read_destination(
            restarted_run.destination, get_subschema(REQUESTS, "id", "amount")
        )
        totals = archived_df.agg(
            F.count("*"), F.count_distinct("id"), sum_money(F.col("amount"))
        ).first()
        final_counts = (
            restarted_run.source.read().count(),
            restarted_run.staging.read().count(),
        )
        rows.append((phase.name.lower(), *counts_at_stop, *totals, *final_counts))
    schema = (
        "stopped_after STRING, live_at_stop BIGINT, staged_at_stop BIGINT, archived_rows BIGINT, "
        "archived_ids BIGINT, archived_amount DECIMAL(38,2), live_rows BIGINT, staged_rows BIGINT"
    )
    return create_local_dataframe(spark, rows, schema)


def _archive_single_table(
    spark: SparkSession, data_dir: str, policy: Policy, trigger: Trigger
) -> tuple[StoredTable, CsvArchive]:
    """Run the job on a working copy of one table, and return the updated table and its archive."""
    warehouse = create_scratch_warehouse(spark, data_dir, policy.table_name)
    (run,) = RetentionJob(warehouse, [policy]).run(trigger).require_ok().runs
    return run.source, run.archive


def _measure_run_effects(run: ArchiveRun) -> tuple:
    """Return a run's total archived amount, count of keys handed off for deletion, and remaining source row count."""
    (amount,) = (
        run.archive.read(get_subschema(run.table_name, "amount"))
        .agg(sum_money(F.col("amount")))
        .first()
    )
    return (
        amount,
        run.keys_to_delete().count() if isinstance(run, DatabaseRun) else 0,
        run.source.read().count(),
    )
