"""Dry-run reports that compute a run's exact impact on a table without modifying it."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldshelf.functions.columns import (
    chunk_number,
    column,
    sum_money,
    evaluate_once,
    total,
)
from coldshelf.functions.dates import (
    day_start,
    timestamp_literal,
    local_date,
    local_month,
)
from coldshelf.functions.periods import DEFAULT_CALENDAR, CutoffBoundary, Calendar
from coldshelf.operators.expiry import BATCH_SIZE, Expiry, validate_batch_size
from coldshelf.operators.windows import SALT, with_salt


def profile_table(df: DataFrame, expiry: Expiry) -> DataFrame:
    """Return one row with a table's column names, row count, distinct key count and retention timestamp range."""
    timestamp = expiry.time(df)
    return df.agg(
        F.lit(",".join(sorted(df.columns))).alias("column_names"),
        F.count("*").alias("row_count"),
        F.count_distinct(expiry.key_value()).alias("distinct_keys"),
        F.count_if(timestamp.isNull()).alias("null_times"),
        F.min(timestamp).alias("oldest"),
        F.max(timestamp).alias("newest"),
    )


def compare_retention_periods(
    df: DataFrame,
    time_col: str,
    as_of: datetime,
    retention_months: Sequence[int],
    *,
    account_col: str = "account_id",
    amount_col: str = "amount",
    batch_size: int = BATCH_SIZE,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Report what each candidate retention period would remove, for the cost of evaluating a single period.

    Rows are pre-aggregated by one expiry flag per cutoff. Accounts are grouped by the flags of their oldest row.
    """
    validate_batch_size(batch_size)
    cutoffs = {
        months: calendar.months_cutoff(timestamp_literal(as_of), F.lit(months))
        for months in retention_months
    }
    expiry_flags = [
        (column(time_col) < cutoff).alias(f"expired_{months}")
        for months, cutoff in cutoffs.items()
    ]
    row_counts_df = df.groupBy(*expiry_flags).agg(
        F.count("*").alias("rows"), F.sum(column(amount_col)).alias("amount")
    )
    account_rows_df = df.filter(column(account_col).isNotNull())
    oldest_df = account_rows_df.groupBy(column(account_col)).agg(
        F.min(column(time_col)).alias(time_col)
    )
    account_counts_df = oldest_df.groupBy(*expiry_flags).agg(
        F.count("*").alias("accounts")
    )

    def summarize_period(months: int) -> Column:
        is_expired = F.col(f"expired_{months}")
        expired_rows = total(F.when(is_expired, F.col("rows")))
        return F.struct(
            F.lit(months).alias("keep_months"),
            cutoffs[months].alias("cutoff"),
            expired_rows.alias("expired_rows"),
            total(F.when(~is_expired, F.col("rows"))).alias("kept_rows"),
            total(F.when(is_expired.isNull(), F.col("rows"))).alias("undated_rows"),
            sum_money(F.when(is_expired, F.col("amount"))).alias("expired_amount"),
            total(F.when(is_expired, F.col("accounts"))).alias("expired_accounts"),
            chunk_number(expired_rows, batch_size).alias("batches"),
        )

    counts_df = row_counts_df.unionByName(account_counts_df, allowMissingColumns=True)
    return counts_df.agg(
        F.array(*map(summarize_period, cutoffs)).alias("outlooks")
    ).select(F.inline("outlooks"))


def with_rows_before_cutoff(
    triggers_df: DataFrame,
    source_df: DataFrame,
    time_col: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Add ``would_move``: the number of rows in ``source_df`` strictly before each trigger's ``cutoff``.

    Every cutoff is a local midnight, so a running total of daily counts avoids comparing each row with each
    trigger. The size of the unpartitioned window is bounded by the number of calendar days.
    """
    day_end = day_start(F.date_add("day", 1), calendar.zone).alias("cutoff")
    daily_df = (
        source_df.groupBy(local_date(column(time_col), calendar.zone).alias("day"))
        .count()
        .select(day_end, "count")
    )
    cutoffs_df = daily_df.union(
        triggers_df.select(evaluate_once(F.col("cutoff")), F.lit(0))
    ).filter(F.col("cutoff").isNotNull())
    running_total = (
        F.sum(F.sum("count")).over(Window.orderBy("cutoff")).alias("would_move")
    )
    return triggers_df.join(
        cutoffs_df.groupBy("cutoff").agg(running_total), "cutoff", "left"
    ).fillna({"would_move": 0})


def build_expiry_schedule(
    df: DataFrame,
    time_col: str,
    as_of: datetime,
    months: int,
    *,
    per: str,
    amount_col: str = "amount",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Aggregate the rows due at each monthly run by ``per``. Runs before the month of ``as_of`` are overdue."""
    due_df = (
        df.filter(column(time_col).isNotNull())
        .groupBy(per, calendar.due_run(column(time_col), months).alias("due_run"))
        .agg(
            F.count("*").alias("due_rows"),
            sum_money(column(amount_col)).alias("due_amount"),
        )
    )
    return due_df.withColumns(
        {
            "cumulative_rows": F.sum("due_rows").over(
                Window.partitionBy(per).orderBy("due_run")
            ),
            "overdue": F.col("due_run")
            < local_month(timestamp_literal(as_of), calendar.zone),
        }
    )


def find_boundary_rows(
    df: DataFrame, time_col: str, months: int, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the rows that expire one run earlier with an end-of-day cutoff than with a start-of-day cutoff."""
    timestamp = column(time_col)
    due_run_cols = {
        "applied_run": replace(calendar, boundary=CutoffBoundary.END_OF_DAY).due_run(
            timestamp, months
        ),
        "documented_run": replace(
            calendar, boundary=CutoffBoundary.START_OF_DAY
        ).due_run(timestamp, months),
    }
    return df.filter(calendar.is_month_start(timestamp)).withColumns(due_run_cols)


def find_orphans(
    child_df: DataFrame,
    child_expiry: Expiry,
    foreign_key: str,
    parent_df: DataFrame,
    parent_expiry: Expiry,
) -> DataFrame:
    """Return retained child rows whose parent is ``already_missing`` or ``expires_now``, with the ``parent_time``.

    The join is salted to avoid skew when most child rows reference the same parent.
    """
    parent_status_df = parent_df.select(
        parent_expiry.key_value().alias(foreign_key),
        column(parent_expiry.time_col).alias("parent_time"),
        parent_expiry.is_expired(parent_df).alias("parent_expires"),
    )
    retained_df = child_expiry.kept(child_df).filter(column(foreign_key).isNotNull())
    salted_df = with_salt(retained_df, child_expiry.key_value())
    parent_expires = F.col("parent_expires")
    orphan_keys_df = (
        salted_df.select(column(foreign_key), SALT)
        .distinct()
        .join(parent_status_df, foreign_key, "left")
        .filter(parent_expires.isNull() | parent_expires)
        .withColumn(
            "problem",
            F.when(parent_expires, "expires_now").otherwise("already_missing"),
        )
    )
    return salted_df.join(orphan_keys_df, [foreign_key, SALT]).drop(
        SALT, "parent_expires"
    )


def control_totals(
    df: DataFrame,
    expiry: Expiry,
    account_col: str = "account_id",
    amount_col: str = "amount",
) -> DataFrame:
    """Return archived and retained totals for each account with expired rows, so its balance can be reconciled."""
    is_expired = expiry.is_expired(df)
    totals_df = df.groupBy(column(account_col)).agg(
        F.count_if(is_expired).alias("archived_rows"),
        sum_money(F.when(is_expired, column(amount_col))).alias("archived_amount"),
        F.max(F.when(is_expired, column(expiry.time_col))).alias("archived_until"),
        F.count_if(~is_expired).alias("kept_rows"),
        sum_money(F.when(~is_expired, column(amount_col))).alias("kept_amount"),
    )
    return totals_df.filter(F.col("archived_rows") > 0).withColumn(
        "emptied", F.col("kept_rows") == 0
    )
