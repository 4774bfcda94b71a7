"""Forecast monthly row volume to estimate how many rows future runs will have to archive."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.columns import column
from coldshelf.functions.dates import local_month

TRAINING_MONTHS = 18


def monthly_counts(df: DataFrame, time_col: str) -> DataFrame:
    """Count ``rows`` per ``data_month``. Months without rows are omitted."""
    timestamped = df.filter(column(time_col).isNotNull())
    return timestamped.groupBy(local_month(column(time_col)).alias("data_month")).agg(
        F.count("*").alias("rows")
    )


def forecast_volume(
    counts: DataFrame,
    trained_through: date,
    horizon: int,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Forecast ``predicted_rows`` for the months after ``trained_through`` from :func:`monthly_counts` up to it.

    The model is a least-squares linear regression on rows per day over the last ``training_months``. Daily rates
    normalize for month length, and the short training window lets the trend follow accelerating growth.
    ``actual_rows`` is the count observed so far in each forecast month and is held out from training.
    """
    last_training_month = F.lit(trained_through.replace(day=1).isoformat()).cast("date")
    month = F.col("data_month")
    month_offset = (
        (F.year(month) - trained_through.year) * 12
        + F.month(month)
        - trained_through.month
    )
    daily_rate = F.when(
        month_offset.between(1 - training_months, 0),
        F.col("rows") / _days_in_month(month),
    )
    held_out = F.when(month_offset.between(1, horizon), F.struct(month, "rows"))

    # The month offsets are known in advance, so months without rows count as 0 without gap filling.
    mean_offset = (1 - training_months) / 2
    sum_of_squares = training_months * (training_months**2 - 1) / 12
    model = counts.agg(
        (_deterministic_sum(daily_rate) / training_months).alias("level"),
        (
            _deterministic_sum(daily_rate * (month_offset - mean_offset))
            / sum_of_squares
        ).alias("slope"),
        F.map_from_entries(F.collect_list(held_out)).alias("observed"),
    )
    forecast_steps = model.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    predicted_rate = F.greatest(
        F.col("level") + F.col("slope") * (F.col("step") - mean_offset), F.lit(0.0)
    )
    return forecast_steps.withColumn(
        "data_month", F.add_months(last_training_month, "step")
    ).select(
        month,
        (predicted_rate * _days_in_month(month)).alias("predicted_rows"),
        F.coalesce(F.try_element_at("observed", month), F.lit(0)).alias("actual_rows"),
    )


def _days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result, unlike a floating-point sum, does not depend on row order."""
    return F.coalesce(F.sum(value.cast("decimal(28,9)")).cast("double"), F.lit(0.0))
