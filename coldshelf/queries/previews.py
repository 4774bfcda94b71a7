"""Pre-run checks, previews and estimates. None of them modifies an existing table."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldshelf.operators import estimates, forecast, previews
from coldshelf.operators.expiry import Expiry, check_key_safety, union_with_label
from coldshelf.operators.triggers import with_schedule_decision, with_retention_period
from coldshelf.plans.retention_job import find_policy_error
from coldshelf.queries.dataset import (
    CHANGES,
    CUTOFF,
    EXPIRY,
    RETENTION_MONTHS,
    REQUESTS,
    RUN_REQUESTS,
    RUN_TIME,
    SOURCE_TABLES,
    TRANSACTIONS,
    save_result_table,
    load,
    load_expired,
    policies,
    create_scratch_warehouse,
)
from coldshelf.sources.scratch import create_local_dataframe

_CANDIDATE_KEYS = {
    "orders": Expiry(
        "o_orderkey", "o_orderdate", datetime(1998, 1, 1, 17, 30, tzinfo=UTC)
    ),
    "lineitem": Expiry(
        ("l_orderkey", "l_linenumber"),
        "l_shipdate",
        datetime(1998, 1, 1, 17, 30, tzinfo=UTC),
    ),
    "events": Expiry("event_id", "ts", datetime(2024, 1, 16, 17, 30, tzinfo=UTC)),
    CHANGES: Expiry("id", "created_at", CUTOFF),
}
_PROFILE_SCHEMA = (
    "table_name STRING, status STRING, column_names STRING, row_count BIGINT, distinct_keys BIGINT, "
    "null_times BIGINT, oldest TIMESTAMP, newest TIMESTAMP"
)
_CANDIDATE_RETENTION_MONTHS = (1, 3, 6, 12, 24)
_SPOT_CHECK_FRACTION = 0.05

# The forecast is trained on data through June 2025; the next three complete months are held out for evaluation.
_LAST_TRAINING_MONTH = date(2025, 6, 1)
_LAST_COMPLETE_MONTH = date(2025, 9, 1)
_FORECAST_MONTHS = 6


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each policy against its table, and profile the table if the policy is valid."""
    warehouse = create_scratch_warehouse(spark, data_dir, *SOURCE_TABLES)
    error_rows = []
    profile_dfs = []
    for policy in policies(spark, data_dir):
        if error := find_policy_error(warehouse, policy):
            error_rows.append((policy.table_name, error, *[None] * 6))
        else:
            source_df = warehouse.table(policy.table_name).read()
            profile_df = previews.profile_table(
                source_df, Expiry(policy.key_col, policy.time_col, cutoff=None)
            )
            profile_dfs.append(
                profile_df.select(F.lit(policy.table_name), F.lit("ok"), "*")
            )
    return reduce(
        DataFrame.union,
        profile_dfs,
        create_local_dataframe(spark, error_rows, _PROFILE_SCHEMA),
    )


def source_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether four more tables can be safely archived by their candidate keys. Every run starts with this check."""
    check_dfs = {
        name: check_key_safety(load(spark, data_dir, name), expiry)
        for name, expiry in _CANDIDATE_KEYS.items()
    }
    return union_with_label(check_dfs, "table_name")


def retention_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows, amounts and accounts that each of five retention periods would remove from each table."""
    impact_dfs = {
        name: previews.compare_retention_periods(
            load(spark, data_dir, name),
            expiry.time_col,
            RUN_TIME,
            _CANDIDATE_RETENTION_MONTHS,
        )
        for name, expiry in EXPIRY.items()
    }
    return union_with_label(impact_dfs, "table_name")


def request_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that each run request due to execute would delete, to catch dangerous test runs."""
    runnable_df = with_schedule_decision(load(spark, data_dir, RUN_REQUESTS)).filter(
        "executed"
    )
    cutoffs_df = with_retention_period(
        runnable_df.withColumn("table_months", F.lit(None))
    ).select("request_id", "cutoff")
    impact_df = previews.with_rows_before_cutoff(
        cutoffs_df, load(spark, data_dir, TRANSACTIONS), "created_at"
    )
    return impact_df.select("request_id", "cutoff", "would_move")


def boundary_day_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows dated the 1st of a month (local time), which the applied cutoff archives a month earlier than documented."""
    return previews.find_boundary_rows(
        _load_dated_amounts(spark, data_dir), "row_time", RETENTION_MONTHS
    )


def expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live rows that expire at each monthly run, including those already overdue."""
    return previews.build_expiry_schedule(
        _load_dated_amounts(spark, data_dir),
        "row_time",
        RUN_TIME,
        RETENTION_MONTHS,
        per="table_name",
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retained transactions whose charge request is already missing or will be archived by this run."""
    transactions_df = load(spark, data_dir, TRANSACTIONS)
    requests_df = load(spark, data_dir, REQUESTS)
    orphans_df = previews.find_orphans(
        transactions_df,
        EXPIRY[TRANSACTIONS],
        "charge_request_id",
        requests_df,
        EXPIRY[REQUESTS],
    )
    requested_at = F.col("parent_time").alias("requested_at")
    return orphans_df.select(
        "id", "charge_request_id", "problem", "created_at", requested_at, "amount"
    )


def carry_forward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return per-account control totals for the transactions that the run archives and retains."""
    totals_df = previews.control_totals(
        load(spark, data_dir, TRANSACTIONS), EXPIRY[TRANSACTIONS]
    )
    return save_result_table(totals_df, "carry_forward_totals")


def approx_expiring_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that the run affects, per data month and overall."""
    estimates_df = estimates.approx_distinct_per_month(
        load_expired(spark, data_dir), "created_at", "account_id"
    )
    return estimates_df.toDF("data_month", "expired_rows", "approx_accounts")


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts with approximately 1% or more of the expired transactions."""
    return estimates.find_frequent_values(
        load_expired(spark, data_dir), "account_id", share=0.01
    )


def archive_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the expired transactions, to verify against the archive later."""
    sample_df = estimates.sample_by_key(
        load_expired(spark, data_dir), "id", _SPOT_CHECK_FRACTION
    )
    return sample_df.select("id", "created_at", "amount", "memo")


def expiry_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each table's new rows per month, alongside the actual counts for complete months."""
    forecast_dfs = {}
    for name, expiry in EXPIRY.items():
        counts_df = forecast.monthly_counts(
            load(spark, data_dir, name), expiry.time_col
        )
        forecast_dfs[name] = forecast.forecast_volume(
            counts_df, _LAST_TRAINING_MONTH, _FORECAST_MONTHS
        )
    actual_rows_if_complete = F.when(
        F.col("data_month") <= F.lit(_LAST_COMPLETE_MONTH), F.col("actual_rows")
    )
    return union_with_label(forecast_dfs, "table_name").withColumn(
        "actual_rows", actual_rows_if_complete
    )


def _load_dated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    table_dfs = {
        name: load(spark, data_dir, name).select(
            "id", F.col(expiry.time_col).alias("row_time"), "amount"
        )
        for name, expiry in EXPIRY.items()
    }
    return union_with_label(table_dfs, "table_name")
