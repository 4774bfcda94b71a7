"""Cataloguing, validation, audits, compaction and disposal of the CSV files uploaded by past runs."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from coldshelf.operators import archive_audits
from coldshelf.operators.integrity import is_lost, verify_uploads
from coldshelf.operators.ledger_audits import get_reported_files
from coldshelf.operators.staged import SOURCE_KEY
from coldshelf.plans.disposal import dispose_expired_files
from coldshelf.plans.store_upkeep import compact_archives, validate_archive_files
from coldshelf.queries.dataset import (
    ARCHIVE_CHECKSUMS,
    ARCHIVE_FILES,
    EXPIRY,
    LEGAL_HOLDS,
    RUN_RESULTS,
    RUN_TIME,
    TRANSACTIONS,
    get_subschema,
    save_result_table,
    load,
    load_archive_files,
    load_keys,
    create_scratch_warehouse,
)
from coldshelf.sources.table import MONTH

log = logging.getLogger(__name__)

# The run's retention cutoff for archive files, which are kept for 18 months.
_DISPOSAL_CUTOFF = datetime(2024, 4, 1, 17, 30, tzinfo=UTC)
_TIME_COLUMNS = [expiry.time_col for expiry in EXPIRY.values()]


def archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a catalogue of the archive files, built by parsing their names."""
    return save_result_table(
        archive_audits.build_file_catalogue(load(spark, data_dir, ARCHIVE_FILES)),
        "archive_catalogue",
    )


def archive_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file is complete, parseable CSV, count its records, and quarantine invalid files."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    results_table = warehouse.table("file_checks")
    validate_archive_files(
        load(spark, data_dir, ARCHIVE_FILES),
        results_table,
        warehouse.table("quarantine"),
    )
    return results_table.read()


def archive_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each file's checksum, then save and return its status: intact, damaged, unverified or missing."""
    results_df, checksums_df, files_df = (
        load(spark, data_dir, name)
        for name in (RUN_RESULTS, ARCHIVE_CHECKSUMS, ARCHIVE_FILES)
    )
    status_df = save_result_table(
        verify_uploads(get_reported_files(results_df), checksums_df, files_df),
        "archive_verdicts",
    )
    if lost_count := status_df.filter(is_lost()).count():
        log.error("the recheck FAILED: %d archives are missing or damaged", lost_count)
    return status_df.withColumnsRenamed(
        {"stored": "stored_sha256", "actual": "actual_sha256"}
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the transaction archives into one typed, deduplicated table partitioned by month, and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    history_table = warehouse.table("transaction_history")
    schema = get_subschema(
        TRANSACTIONS, "created_at", "account_id", "kind", "amount", "settled", "memo"
    )
    compact_archives(
        load_archive_files(spark, data_dir, TRANSACTIONS),
        schema,
        "created_at",
        history_table,
        warehouse.table("rejects"),
    )
    return history_table.read_with_month().select("id", MONTH, *schema.names, "file_id")


def archive_disposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispose of files whose records are all over 18 months old and not on legal hold; return the action per file."""
    warehouse = create_scratch_warehouse(spark, data_dir, ARCHIVE_FILES)
    holds_df = load(spark, data_dir, LEGAL_HOLDS)
    files_table = warehouse.table(ARCHIVE_FILES)
    disposed_table = warehouse.table("disposed_files")
    return dispose_expired_files(
        files_table, disposed_table, _TIME_COLUMNS, _DISPOSAL_CUTOFF, holds_df, RUN_TIME
    )


def archive_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions archived more than once or archived but not deleted, and report whether the copies match."""
    files_df = load_archive_files(spark, data_dir, TRANSACTIONS)
    compare_cols = ["created_at", "kind", "amount", "memo"]
    duplicates_df = archive_audits.find_duplicate_rows(
        files_df, load_keys(spark, data_dir), compare_cols
    )
    return duplicates_df.withColumnRenamed(SOURCE_KEY, "id")


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added to or removed from each table's archives, by month."""
    return archive_audits.detect_schema_drift(load(spark, data_dir, ARCHIVE_FILES))


def archive_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column data loss caused by the legacy exporter flattening objects and casting numbers to double."""
    return archive_audits.detect_content_loss(load(spark, data_dir, ARCHIVE_FILES))


def account_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return an index of the files containing each account's archived records, with their time ranges."""
    index_df = archive_audits.build_owner_index(
        load(spark, data_dir, ARCHIVE_FILES), "account_id", _TIME_COLUMNS
    )
    return save_result_table(
        index_df.withColumnRenamed("owner_records", "account_records"),
        "account_history",
    )


def full_history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals over live and archived transactions, counting each transaction once."""
    files_df = load_archive_files(spark, data_dir, TRANSACTIONS)
    live_df = load(spark, data_dir, TRANSACTIONS)
    return archive_audits.monthly_history_totals(
        files_df, live_df, "id", "created_at", "amount"
    )
