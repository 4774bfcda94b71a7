"""Queries that select and batch expired rows, and preview the effect of deleting by staged key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldshelf.operators.expiry import (
    first_batch_keys,
    first_batch_rows,
    union_with_label,
    with_batches,
)
from coldshelf.operators.reconcile import compute_run_counts
from coldshelf.operators.records import serialize_nested_columns
from coldshelf.operators.staged import with_source_key
from coldshelf.queries.dataset import (
    EXPIRY,
    REQUESTS,
    TRANSACTIONS,
    TRANSACTIONS_STAGING,
    load,
    load_expired,
    load_keys,
)


def filter_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expired charge requests."""
    return load_expired(spark, data_dir, REQUESTS)


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the expired rows in both source tables."""
    keys_by_table = {
        name: expiry.keys(load_expired(spark, data_dir, name))
        for name, expiry in EXPIRY.items()
    }
    return union_with_label(keys_by_table, "table_name")


def first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the first batch of expired transactions, selected by lowest key rather than by age."""
    return first_batch_keys(load(spark, data_dir, TRANSACTIONS), EXPIRY[TRANSACTIONS])


def join_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of the first batch of expired transactions."""
    return serialize_nested_columns(
        first_batch_rows(load(spark, data_dir, TRANSACTIONS), EXPIRY[TRANSACTIONS])
    )


def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an export row number and batch number to each expired transaction."""
    return with_batches(load_expired(spark, data_dir).select("id"), "id")


def semi_join_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that finalizing all staged runs would delete, without duplicates."""
    staged_df = with_source_key(load(spark, data_dir, TRANSACTIONS_STAGING))
    deletable_df = EXPIRY[TRANSACTIONS].with_keys_in(
        load(spark, data_dir, TRANSACTIONS), staged_df
    )
    return deletable_df.select("id", "created_at", "account_id", "amount")


def anti_join_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that would remain after finalizing all staged runs, flagging overdue ones."""
    source_df = load(spark, data_dir, TRANSACTIONS)
    expiry = EXPIRY[TRANSACTIONS]
    remaining_df = expiry.with_keys_not_in(
        source_df, with_source_key(load(spark, data_dir, TRANSACTIONS_STAGING))
    )
    return remaining_df.select(
        "id",
        "created_at",
        "account_id",
        "amount",
        expiry.is_expired(source_df).alias("overdue"),
    )


def count_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that each staged run would report as moved if it were finalized now."""
    counts_df = compute_run_counts(
        with_source_key(load(spark, data_dir, TRANSACTIONS_STAGING)),
        load_keys(spark, data_dir),
    )
    return counts_df.select("run_id", F.col("deletable").alias("moved"))


def union_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the expired rows of both source tables under a merged schema for a combined archive."""
    expired_by_table = {
        name: serialize_nested_columns(load_expired(spark, data_dir, name))
        for name in EXPIRY
    }
    combined_df = union_with_label(expired_by_table, "table_name")
    leading_cols = ["table_name", "id"]
    return combined_df.select(
        *leading_cols, *sorted(set(combined_df.columns) - set(leading_cols))
    )
