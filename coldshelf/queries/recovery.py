"""Queries that recover from incomplete runs and restore rows to their source tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldshelf.functions.names import format_archive_name
from coldshelf.operators.leftovers import group_overlapping_runs, triage_runs
from coldshelf.operators.reconcile import count_column_differences
from coldshelf.operators.staged import SOURCE_KEY, with_source_key
from coldshelf.plans.recovery import (
    archive_orphaned_rows,
    restore_from_archives,
    restore_table,
    restore_from_staging,
)
from coldshelf.queries.dataset import (
    CUTOFF,
    REQUESTS,
    REQUESTS_STAGING,
    RUN_ID,
    RUN_TIME,
    TRANSACTIONS,
    TRANSACTIONS_STAGING,
    default_policy,
    get_destination,
    get_subschema,
    load,
    load_all_staging,
    load_archive_files,
    load_keys,
    build_monthly_run,
    create_scratch_warehouse,
)
from coldshelf.sources.folders import RunFolder

# The run's cutoff with the retention period extended to 18 months.
_EXTENDED_RETENTION_CUTOFF = datetime(2024, 4, 1, 17, 30, tzinfo=UTC)


def leftover_run_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of each incomplete transactions run and its next safe recovery step."""
    staged_df = with_source_key(load(spark, data_dir, TRANSACTIONS_STAGING))
    return triage_runs(
        staged_df,
        load_keys(spark, data_dir),
        load_archive_files(spark, data_dir, TRANSACTIONS),
    )


def leftover_run_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive transactions that exist only in staging and return them as read back from the new archive."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    archive_name = format_archive_name(TRANSACTIONS, CUTOFF, RUN_TIME, RUN_ID)
    result = archive_orphaned_rows(
        with_source_key(load(spark, data_dir, TRANSACTIONS_STAGING)),
        load_keys(spark, data_dir),
        load_archive_files(spark, data_dir, TRANSACTIONS),
        RunFolder(
            warehouse.destination(get_destination(TRANSACTIONS)), archive_name, RUN_ID
        ),
        set_aside=warehouse.table("keyless_payloads"),
    )
    archived_df = result.archive.read(
        get_subschema(TRANSACTIONS, "id", "created_at", "amount", "memo")
    )
    orphaned_df = result.chosen.select(
        SOURCE_KEY, F.col("id").alias("staging_id"), "run_id"
    )
    return orphaned_df.join(archived_df.withColumnRenamed("id", SOURCE_KEY), SOURCE_KEY)


def overlapping_run_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incomplete runs that share source rows and must therefore be recovered together."""
    return group_overlapping_runs(
        with_source_key(load_all_staging(spark, data_dir)), scope="staging_table"
    )


def rollback_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinsert staged charge requests that are missing from the source table and return the full table."""
    table = create_scratch_warehouse(spark, data_dir, REQUESTS).table(REQUESTS)
    original_df = table.read()
    return _union_restored_rows(
        original_df,
        restore_from_staging(
            table, with_source_key(load(spark, data_dir, REQUESTS_STAGING)), "id"
        ),
    )


def archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived charge requests from the last 18 months and return the full table."""
    warehouse = create_scratch_warehouse(spark, data_dir, REQUESTS)
    table = warehouse.table(REQUESTS)
    archive_files = load_archive_files(spark, data_dir, REQUESTS)
    original_df = table.read()
    inserted_df = restore_from_archives(
        table,
        archive_files,
        "id",
        "requested_at",
        _EXTENDED_RETENTION_CUTOFF,
        warehouse.table("rejects"),
    )
    return _union_restored_rows(original_df, inserted_df).drop("fee_rate", "fx_rate")


def restore_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the transactions, restore them using only the archive files, and count mismatches per column.

    Only empty strings should differ, because the CSV files do not distinguish them from nulls.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, TRANSACTIONS)
    run = build_monthly_run(warehouse, TRANSACTIONS)
    original_df = run.source.read()
    run.advance()
    restore_table(warehouse, default_policy(TRANSACTIONS))
    return count_column_differences(original_df, run.source.read(), "id")


def _union_restored_rows(original_df: DataFrame, inserted_df: DataFrame) -> DataFrame:
    combined_df = original_df.withColumn("restored", F.lit(False)).union(
        inserted_df.withColumn("restored", F.lit(True))
    )
    return combined_df.select("id", "restored", *original_df.drop("id").columns)
