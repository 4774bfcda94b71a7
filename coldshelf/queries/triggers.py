"""Queries that resolve each recorded trigger's schedule decision, retention period, cutoff and archive name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldshelf.functions import dates, names
from coldshelf.functions.columns import is_non_empty
from coldshelf.functions.periods import (
    DEFAULT_CALENDAR,
    CutoffBoundary,
    Calendar,
    effective_period,
    parse_period,
)
from coldshelf.operators.triggers import (
    explode_policies,
    summarize_period_settings,
    with_schedule_decision,
    with_retention_period,
)
from coldshelf.queries.dataset import (
    RETENTION_MONTHS,
    RUN_REQUESTS,
    TRANSACTIONS,
    load,
    policies,
)


def month_start_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each trigger runs the job, which it does on the 1st of the month in local time or when forced."""
    decisions_df = with_schedule_decision(load(spark, data_dir, RUN_REQUESTS))
    return decisions_df.select(
        "request_id", "local_date", "executed", "reason", "forced_run"
    )


def period_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw retention periods entered by operators and the effective value of each."""
    return summarize_period_settings(load(spark, data_dir, RUN_REQUESTS))


def cutoff_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trigger's applied (end-of-day) and documented (start-of-day) cutoffs from ``default_months``."""
    return _compute_cutoffs(
        load(spark, data_dir, RUN_REQUESTS),
        "default_months",
        "applied_months",
        in_days=False,
    )


def cutoff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applied and documented cutoffs for triggers that specify a retention period in days."""
    day_triggers_df = load(spark, data_dir, RUN_REQUESTS).filter(
        is_non_empty(F.col("test_days"))
    )
    return _compute_cutoffs(day_triggers_df, "test_days", "applied_days", in_days=True)


def policy_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the retention period, cutoff and originating setting for each trigger and table."""
    resolved_df = with_retention_period(
        explode_policies(load(spark, data_dir, RUN_REQUESTS), policies(spark, data_dir))
    )
    return resolved_df.select(
        "request_id", "table_name", "origin", "unit", "applied", "cutoff"
    )


def archive_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and path of the archive that each trigger would write for each table with a destination."""
    exportable_policies = [
        policy for policy in policies(spark, data_dir) if policy.destination
    ]
    cutoff = DEFAULT_CALENDAR.months_cutoff(F.col("as_of"), F.lit(RETENTION_MONTHS))
    trigger_policies_df = explode_policies(
        load(spark, data_dir, RUN_REQUESTS), exportable_policies
    )
    file_name = names.archive_name_column(
        F.col("table_name"),
        cutoff,
        F.col("as_of"),
        F.format_string("r%d", "request_id"),
    )
    return trigger_policies_df.select(
        "request_id",
        "table_name",
        dates.iso_text(cutoff).alias("cutoff_iso"),
        file_name.alias("file_name"),
        F.concat_ws("/", "destination", file_name).alias("file_path"),
    )


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's local date and month, as used for retention."""
    created_at = F.col("created_at")
    return load(spark, data_dir, TRANSACTIONS).select(
        "id",
        dates.local_date(created_at).alias("local_date"),
        dates.month_label(created_at).alias("data_month"),
    )


def iso_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each trigger's timestamp as ISO 8601 (for result documents) and as a UTC month (for archive names)."""
    as_of_iso = dates.iso_text(F.col("as_of"))
    return load(spark, data_dir, RUN_REQUESTS).select(
        "request_id",
        as_of_iso.alias("as_of_iso"),
        F.substring(as_of_iso, 1, 7).alias("utc_month"),
    )


def _compute_cutoffs(
    triggers_df: DataFrame, setting_col: str, applied_col: str, in_days: bool
) -> DataFrame:
    periods_df = triggers_df.withColumn(
        applied_col, effective_period(parse_period(F.col(setting_col)), F.lit(in_days))
    )
    calendars = {
        "cutoff": DEFAULT_CALENDAR,
        "documented_cutoff": Calendar(boundary=CutoffBoundary.START_OF_DAY),
    }
    cutoff_cols = (
        calendar.cutoff(F.col("as_of"), F.lit(in_days), F.col(applied_col)).alias(name)
        for name, calendar in calendars.items()
    )
    return periods_df.select("request_id", applied_col, *cutoff_cols)
