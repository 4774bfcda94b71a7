"""Resolve each trigger's schedule decision and the retention period and cutoff for each table.

A trigger is a row with a timestamp, ``as_of``, and the raw settings ``default_months``, ``test_days`` and
``force_run``. The job itself uses these same functions to make its decisions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.columns import is_non_empty
from coldshelf.functions.dates import local_date
from coldshelf.functions.periods import (
    DEFAULT_CALENDAR,
    Calendar,
    effective_period,
    is_forced,
    period_unit,
    parse_period,
)
from coldshelf.sources.policies import Policy

# The reason recorded for a skipped trigger.
SKIP_REASON = "not-first-day-yangon"

_POLICY_COLUMNS = ("table_name", "destination", "table_months")


def with_schedule_decision(
    triggers_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add ``local_date``, ``executed``, ``reason`` and ``forced_run``. A run on the 1st never counts as forced."""
    on_schedule = calendar.is_month_start(F.col("as_of"))
    executed = on_schedule | is_forced(F.col("force_run"))
    return triggers_df.withColumns(
        {
            "local_date": local_date(F.col("as_of"), calendar.zone),
            "executed": executed,
            "reason": F.when(~executed, SKIP_REASON),
            "forced_run": F.when(executed, ~on_schedule),
        }
    )


def explode_policies(triggers_df: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Return one row per trigger and policy. Policies are inlined as literals to avoid a join."""
    structs = (
        F.struct(*(F.lit(getattr(policy, name)) for name in _POLICY_COLUMNS))
        for policy in policies
    )
    struct_type = f"struct<{', '.join(f'{name}: string' for name in _POLICY_COLUMNS)}>"
    return triggers_df.select(
        "*", F.inline(F.array(*structs).cast(f"array<{struct_type}>"))
    )


def with_retention_period(
    triggers_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add ``origin``, ``unit``, ``applied`` and ``cutoff`` to triggers that also have ``table_months``.

    The order of precedence is ``test_days``, ``table_months``, then ``default_months``. If the selected setting
    is invalid, the built-in period applies; it does not fall through to the next setting.
    """
    in_days = is_non_empty(F.col("test_days"))
    origin = (
        F.when(in_days, "test_days")
        .when(F.col("table_months").isNotNull(), "table_months")
        .when(F.col("default_months").isNotNull(), "default_months")
        .otherwise("built_in")
    )
    raw_period = F.when(in_days, F.col("test_days")).otherwise(
        F.coalesce("table_months", "default_months")
    )
    return (
        triggers_df.withColumns(
            {
                "origin": origin,
                "unit": period_unit(in_days),
                "applied": parse_period(raw_period),
            }
        )
        .withColumn("applied", effective_period(F.col("applied"), in_days))
        .withColumn(
            "cutoff", calendar.cutoff(F.col("as_of"), in_days, F.col("applied"))
        )
    )


def summarize_period_settings(triggers_df: DataFrame) -> DataFrame:
    """Return the request count, validity and applied period for each distinct raw value of a period setting."""
    raw_value = F.col("raw_value")
    in_days = F.col("setting") == "test_days"
    counts_df = (
        triggers_df.unpivot([], ["default_months", "test_days"], "setting", "raw_value")
        .filter(raw_value.isNotNull())
        .groupBy("setting", "raw_value")
        .agg(F.count("*").alias("requests"))
    )
    parsed_period = parse_period(raw_value)
    applied = F.when(
        is_non_empty(raw_value) | ~in_days, effective_period(parsed_period, in_days)
    )
    return counts_df.withColumns(
        {"valid": parsed_period.isNotNull(), "applied": applied}
    )
