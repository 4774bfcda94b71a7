"""Queries that populate, inspect, finalize and clear the staging tables."""

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldshelf.errors import UnsafeKeyError
from coldshelf.functions.payloads import payload_field_names, parse_payload
from coldshelf.operators.expiry import union_with_label
from coldshelf.operators.listings import PAGE_SIZE, concat_tables, get_page
from coldshelf.operators.reconcile import detect_field_drift, compute_run_counts
from coldshelf.operators.staged import (
    SOURCE_KEY,
    find_largest_run,
    summarize_payload_sizes,
    count_rows_per_run,
    with_source_key,
)
from coldshelf.plans.staging_jobs import (
    deduplicate_staging,
    delete_staged_from_source,
    move_all,
    move_batch,
    stage_expired,
)
from coldshelf.queries.dataset import (
    EXPIRY,
    REQUESTS,
    REQUESTS_STAGING,
    RUN_ID,
    RUN_TIME,
    STAGING_TABLE_BY_SOURCE,
    TRANSACTIONS,
    TRANSACTIONS_STAGING,
    get_subschema,
    load,
    load_expired,
    load_keys,
    parse_staged_transactions,
    create_scratch_warehouse,
)

log = logging.getLogger(__name__)

# The cutoff of the previous month's run, which was interrupted before it completed.
_UNFINISHED_RUN_CUTOFF = datetime(2025, 3, 1, 17, 30, tzinfo=UTC)


def stage_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the expired transactions under a new run and return them as read back from staging."""
    staging = create_scratch_warehouse(spark, data_dir, TRANSACTIONS_STAGING).staging(
        TRANSACTIONS_STAGING
    )
    stage_expired(
        load(spark, data_dir, TRANSACTIONS),
        staging,
        EXPIRY[TRANSACTIONS],
        RUN_ID,
        RUN_TIME,
    )
    payload = F.col("payload")
    parsed_payload = parse_payload(
        payload, get_subschema(TRANSACTIONS, "id", "created_at", "amount", "memo")
    )
    return (
        staging.read_run(RUN_ID)
        .withColumn("row", parsed_payload)
        .select(
            F.col("row.id").alias(SOURCE_KEY),
            "run_id",
            F.col("created_at").alias("staged_at"),
            payload,
            F.size(payload_field_names(payload)).alias("field_count"),
            F.col("row.created_at").alias("source_created_at"),
            "row.amount",
            "row.memo",
        )
    )


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the expired charge requests to staging as a new run and return the row count of each staged run."""
    staging = create_scratch_warehouse(spark, data_dir, REQUESTS_STAGING).staging(
        REQUESTS_STAGING
    )
    staging.append(
        load_expired(spark, data_dir, REQUESTS), EXPIRY[REQUESTS], RUN_ID, RUN_TIME
    )
    return count_rows_per_run(staging.read())


def resume_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume staging the largest incomplete run and return each key's row count and whether it was newly added."""
    staging = create_scratch_warehouse(spark, data_dir, TRANSACTIONS_STAGING).staging(
        TRANSACTIONS_STAGING
    )
    run_id = find_largest_run(staging.read()) or RUN_ID
    last_id = staging.last_id()
    expiry = replace(EXPIRY[TRANSACTIONS], cutoff=_UNFINISHED_RUN_CUTOFF)
    stage_expired(
        load(spark, data_dir, TRANSACTIONS), staging, expiry, run_id, RUN_TIME
    )
    keyed_df = staging.read_run(run_id).filter(F.col(SOURCE_KEY).isNotNull())
    return keyed_df.groupBy(SOURCE_KEY).agg(
        F.count("*").alias("copies"), (F.max("id") > last_id).alias("added")
    )


def finalize_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the transactions staged by the largest incomplete run, or no rows if its keys are unsafe."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, TRANSACTIONS, TRANSACTIONS_STAGING
    )
    source = warehouse.table(TRANSACTIONS)
    staging = warehouse.staging(TRANSACTIONS_STAGING)
    try:
        deleted_df = delete_staged_from_source(
            source,
            staging,
            EXPIRY[TRANSACTIONS],
            find_largest_run(staging.read()) or RUN_ID,
        )
    except UnsafeKeyError as exc:
        log.warning("nothing was deleted: %s", exc)
        deleted_df = source.read().limit(0)
    return deleted_df.select("id", "created_at", "amount")


def staging_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the largest run from each staging table and summarize the remaining runs."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, *STAGING_TABLE_BY_SOURCE.values()
    )
    remaining_by_table = {}
    for name in STAGING_TABLE_BY_SOURCE.values():
        staging = warehouse.staging(name)
        staging.clear(find_largest_run(staging.read()) or RUN_ID)
        remaining_by_table[name] = staging.read()
    return (
        union_with_label(remaining_by_table, "staging_table")
        .groupBy("staging_table", "run_id")
        .agg(
            F.count("*").alias("staged_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
        )
    )


def staging_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transactions staging table by run and source key, and return the result."""
    backlog = (
        create_scratch_warehouse(spark, data_dir, TRANSACTIONS_STAGING)
        .staging(TRANSACTIONS_STAGING)
        .backlog
    )
    deduplicate_staging(backlog)
    return backlog.read().select(
        "id", "run_id", SOURCE_KEY, "dropped", "created_at", "payload"
    )


def move_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move one batch of expired transactions into staging and return it with the remaining source row count."""
    warehouse = create_scratch_warehouse(spark, data_dir, TRANSACTIONS)
    source = warehouse.table(TRANSACTIONS)
    staging = warehouse.staging(TRANSACTIONS_STAGING)
    move_batch(source, staging, EXPIRY[TRANSACTIONS], RUN_ID, RUN_TIME)
    remaining_count = F.lit(source.read().count()).cast("long")
    return parse_staged_transactions(staging.read_run(RUN_ID)).withColumn(
        "remaining", remaining_count
    )


def move_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move all expired charge requests into staging and summarize each batch through the first partial or empty one."""
    warehouse = create_scratch_warehouse(spark, data_dir, REQUESTS)
    source = warehouse.table(REQUESTS)
    staging = warehouse.staging(REQUESTS_STAGING)
    return move_all(source, staging, EXPIRY[REQUESTS], RUN_ID, RUN_TIME)


def staging_scan_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads of the largest incomplete run of charge requests."""
    staging = create_scratch_warehouse(spark, data_dir, REQUESTS_STAGING).staging(
        REQUESTS_STAGING
    )
    return staging.read_run(find_largest_run(staging.read()) or RUN_ID).select(
        "id", "run_id", "payload"
    )


def staging_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two pages of the largest incomplete run: the first at the default page size and the third at size 20."""
    staged_df = load(spark, data_dir, TRANSACTIONS_STAGING)
    run_df = staged_df.filter(F.col("run_id") == find_largest_run(staged_df)).select(
        "id", "payload"
    )
    return get_page(run_df, "id", page_no=0, page_size=PAGE_SIZE).union(
        get_page(run_df, "id", page_no=2, page_size=20)
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both staging tables and add row numbers, preserving duplicates."""
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    staged_by_table = {
        name: load(spark, data_dir, name).select(
            "id", "run_id", "created_at", payload_bytes
        )
        for name in STAGING_TABLE_BY_SOURCE.values()
    }
    return concat_tables(staged_by_table, "staging_table", "id")


def count_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows per run."""
    counts_by_table = {
        name: count_rows_per_run(load(spark, data_dir, name))
        for name in STAGING_TABLE_BY_SOURCE.values()
    }
    return union_with_label(counts_by_table, "staging_table")


def staging_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the staged, distinct and deletable counts match for each staged run."""
    counts_by_table = {
        staging_name: compute_run_counts(
            with_source_key(load(spark, data_dir, staging_name)),
            load_keys(spark, data_dir, source_name),
        )
        for source_name, staging_name in STAGING_TABLE_BY_SOURCE.items()
    }
    return union_with_label(counts_by_table, "staging_table")


def staging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that differ between staged transactions and the source rows that finalizing would delete."""
    staged_df = with_source_key(load(spark, data_dir, TRANSACTIONS_STAGING))
    compare_cols = ["account_id", "kind", "amount", "settled", "memo"]
    return detect_field_drift(
        staged_df, load(spark, data_dir, TRANSACTIONS), "id", compare_cols
    )


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the payload size distribution per table and month, for tuning batch and file sizes."""
    sizes_by_table = {
        name: summarize_payload_sizes(load(spark, data_dir, name))
        for name in STAGING_TABLE_BY_SOURCE.values()
    }
    return union_with_label(sizes_by_table, "staging_table")
