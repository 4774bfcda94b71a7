"""Audit reports across sites and months, built from recorded run results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from coldshelf.functions.cells import parse_value
from coldshelf.functions.columns import is_true, total
from coldshelf.functions.dates import local_month
from coldshelf.functions.periods import (
    DEFAULT_CALENDAR,
    Calendar,
    effective_period,
    period_unit,
)
from coldshelf.operators.archive_store import count_records
from coldshelf.operators.outcomes import (
    OUTCOME_KINDS,
    document_status,
    parse_documents,
    get_executed_documents,
    get_table_outcomes,
    was_executed,
    explode_outcomes,
)


def monthly_summary(results_df: DataFrame) -> DataFrame:
    """Aggregate outcome counts and rows moved by month and table, with a running total of rows moved."""
    monthly_df = (
        get_table_outcomes(results_df)
        .filter(F.col("table_name").isNotNull())
        .groupBy(local_month(F.col("recorded_at")).alias("run_month"), "table_name")
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in OUTCOME_KINDS),
            F.count_if("forced").alias("forced"),
            F.count_distinct("site_id").alias("sites"),
            F.sum("moved").alias("moved"),
        )
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("run_month")
    return monthly_df.withColumn(
        "moved_to_date", F.sum("moved").over(cumulative_window)
    )


def find_missed_months(results_df: DataFrame) -> DataFrame:
    """Return the months with no successful run, from each site's first result to the latest result in the ledger."""
    month = local_month(F.col("recorded_at"))
    success_time = F.when(
        document_status(F.col("document")) == "SUCCESS", F.col("recorded_at")
    )
    site_months_df = (
        parse_documents(results_df)
        .groupBy("site_id", month.alias("heard_month"))
        .agg(
            F.count_if(was_executed()).alias("attempts"),
            F.max(success_time).alias("success_at"),
        )
    )
    site_window = Window.partitionBy("site_id").orderBy("heard_month")
    last_month = results_df.agg(local_month(F.max("recorded_at"))).scalar()
    # Fill gaps by expanding each month with results into a range that includes the empty months after it.
    ranges_df = site_months_df.withColumns(
        {
            "last_success_at": F.max("success_at").over(site_window),
            "silent_until": F.add_months(F.lead("heard_month").over(site_window), -1),
        }
    ).withColumn("silent_until", F.coalesce("silent_until", last_month))
    gap_months = (
        (F.year("silent_until") - F.year("heard_month")) * 12
        + F.month("silent_until")
        - F.month("heard_month")
    )
    all_months_df = ranges_df.withColumn(
        "months_on", F.explode(F.sequence(F.lit(0), gap_months))
    )
    is_gap = F.col("months_on") > 0
    attempts = F.when(is_gap, 0).otherwise(F.col("attempts"))
    return all_months_df.filter(is_gap | F.col("success_at").isNull()).select(
        "site_id",
        F.add_months("heard_month", "months_on").alias("run_month"),
        F.when(attempts == 0, "not_run").otherwise("all_failed").alias("problem"),
        attempts.alias("attempts"),
        "last_success_at",
    )


def audit_cutoffs(
    results_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Check that each run used the expected cutoff for its date and retention period, and reported that period."""
    in_days = F.col("document.cutoffDays").isNotNull()
    recorded_period = F.coalesce("document.cutoffDays", "document.cutoffMonths")
    runs_df = get_executed_documents(results_df).filter(
        F.col("document.cutoff").isNotNull()
    )
    comparison_df = runs_df.withColumn(
        "applied", effective_period(recorded_period, in_days)
    ).select(
        "invocation",
        period_unit(in_days).alias("unit"),
        "applied",
        (~is_true(recorded_period == F.col("applied"))).alias("period_misreported"),
        parse_value(F.col("document.cutoff"), TimestampType()).alias("recorded_cutoff"),
        calendar.cutoff(F.col("recorded_at"), in_days, F.col("applied")).alias(
            "expected_cutoff"
        ),
    )
    return comparison_df.withColumn(
        "cutoff_ok", is_true(F.col("recorded_cutoff") == F.col("expected_cutoff"))
    )


def get_reported_files(results_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``folder`` and ``moved`` for each archive write reported by a run."""
    return (
        explode_outcomes(get_executed_documents(results_df))
        .filter(F.col("outcome.ok") & F.col("outcome.fileUrl").isNotNull())
        .select(
            F.substring_index("outcome.fileUrl", "/", -1).alias("file_id"),
            F.col("outcome.folderUrl").alias("folder"),
            "outcome.moved",
        )
    )


def reconcile_files(results_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Reconcile the files reported by runs against the archive store, returning one finding per file."""
    return reconcile_record_counts(
        get_reported_files(results_df), count_records(files_df)
    )


def reconcile_record_counts(reported_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Compare :func:`get_reported_files` with the ``records`` count of each stored ``file_id`` (null if unreadable)."""
    reported_totals_df = reported_df.groupBy("file_id").agg(
        F.count("*").alias("claims"), total("moved").alias("moved")
    )
    stored_df = counts_df.select("file_id", "records", F.lit(True).alias("stored"))
    records, moved = F.col("records"), F.col("moved")
    finding = (
        F.when(F.col("stored").isNull(), "file_missing")
        .when(F.col("claims").isNull(), "unrecorded")
        .when(records.isNull(), "unreadable")
        .when(records < moved, "rows_lost")
        .when(records > moved, "extra_records")
        .otherwise("match")
    )
    return reported_totals_df.join(stored_df, "file_id", "full").select(
        "file_id",
        finding.alias("finding"),
        F.coalesce("claims", F.lit(0)).alias("claims"),
        moved,
        records,
    )
