"""Analysis of failed runs: failure streaks, error causes and failure risk prediction."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldshelf.functions.columns import is_non_empty
from coldshelf.functions.dates import interval_start
from coldshelf.functions.names import UUID_PATTERN
from coldshelf.operators.outcomes import get_table_outcomes
from coldshelf.operators.windows import (
    RANGE_BUCKET,
    with_row_number,
    with_running_total,
    with_range_bucket,
)
from coldshelf.sources.scratch import materialize

# Patterns that mask the variable parts of error messages with the same cause, applied in this order.
_ERROR_MASKS = (
    (rf"(?i){UUID_PATTERN}", "<id>"),
    (r"\b[A-Za-z][\w+.-]*+:/\S++|(?<!\S)/\S++", "<path>"),
    (r"\"[^\"]*+\"|(?<!\w)'[^']*+'", "<name>"),
    (r"\b(?=[a-f]*+\d)[0-9a-f]{12,}+\b", "<id>"),
    (r"\d++(?:[-+.,:T]\d++)*+Z?", "<n>"),
    (r"\s++", " "),
    (r"\A ?(?:(?:Error|<table>): )++", ""),
)

_HISTORY_STEP_SECONDS = 3_600
_RATE_BANDS = 4
# Number of outcomes at which a group's own failure rate and its parent group's rate have equal weight.
_PRIOR_WEIGHT = 20


def find_failure_streaks(results: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per site and table, with the recovery time of each.

    This is a gaps-and-islands query: a streak and the success that ends it share the same count of earlier
    successes. That count comes from one running total, which stays distributed even if the data is skewed by site.
    """
    order_cols = ["recorded_at", "invocation", "outcome_no"]
    table_outcomes = get_table_outcomes(results).filter(F.col("table_name").isNotNull())
    series_key = F.struct("site_id", "table_name").alias("series")
    outcomes = materialize(
        table_outcomes.select(series_key, *order_cols, "failed", "error"), "outcomes"
    )
    failed = F.col("failed")
    success = (~F.col("failed")).cast("long")
    bucketed = with_range_bucket(outcomes, F.unix_micros("recorded_at"))
    failure_time = F.when(failed, F.col("recorded_at"))
    streaks = (
        with_running_total(
            bucketed, "successes", success, order_cols, within=["series"]
        )
        .groupBy("series", (F.col("successes") - success).alias("successes_before"))
        .agg(
            F.min(RANGE_BUCKET).alias(RANGE_BUCKET),
            F.count_if(failed).alias("failures"),
            F.min(failure_time).alias("first_failed_at"),
            F.max(failure_time).alias("last_failed_at"),
            F.max_by("error", F.when(failed, F.struct(*order_cols))).alias(
                "last_error"
            ),
            F.max(F.when(~failed, F.col("recorded_at"))).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
    )
    numbered_streaks = with_row_number(
        materialize(streaks, "streaks"),
        "streak_no",
        ["successes_before"],
        within=["series"],
    )
    summary_cols = [
        "failures",
        "first_failed_at",
        "last_failed_at",
        "last_error",
        "recovered_at",
    ]
    return numbered_streaks.select(
        "series.*", F.col("streak_no").cast("int"), *summary_cols
    )


def normalize_error(error: Column, table: Column) -> Column:
    """Normalize an error message by masking its table name, IDs, paths, quoted names and numbers."""
    table_pattern = F.format_string(
        r"(?<!\w)%s(?!\w)", F.regexp_replace(table, r"\W", r"\\$0")
    )
    message = F.when(
        is_non_empty(table), F.regexp_replace(error, table_pattern, F.lit("<table>"))
    ).otherwise(error)
    for pattern, replacement in _ERROR_MASKS:
        message = F.regexp_replace(message, pattern, replacement)
    return F.coalesce(
        F.nullif(F.lower(F.trim(message)), F.lit("")), F.lit("(no message)")
    )


def group_failures_by_cause(results: DataFrame) -> DataFrame:
    """Group failures by normalized error, most frequent first, with site and table counts and an example."""
    return (
        get_table_outcomes(results)
        .filter("failed")
        .groupBy(normalize_error(F.col("error"), F.col("table_name")).alias("cause"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("site_id").alias("sites"),
            F.count_distinct("table_name").alias("tables"),
            F.min("recorded_at").alias("first_seen_at"),
            F.max("recorded_at").alias("last_seen_at"),
            F.min("error").alias("example_error"),
        )
        .orderBy(F.desc("failures"), "cause")
    )


def with_failure_history(outcomes: DataFrame) -> DataFrame:
    """Add failure history features for each outcome's site and table, using only data from earlier hours.

    ``last_state`` is ``new``, ``ok`` or ``failing``, and ``rate_band`` is the binned failure rate so far.
    History is pre-aggregated by hour, so each window partition has at most one row per hour.
    """
    hour = interval_start(F.col("recorded_at"), _HISTORY_STEP_SECONDS).alias("hour")
    keyed_outcomes = outcomes.withColumn(
        "slot", F.struct("site_id", "table_name", hour)
    )
    hourly = keyed_outcomes.groupBy("slot").agg(
        F.count("*").alias("runs"), F.count_if("failed").alias("failures")
    )
    hourly_window = Window.partitionBy("slot.site_id", "slot.table_name").orderBy(
        "slot.hour"
    )
    history_window = hourly_window.rowsBetween(Window.unboundedPreceding, -1)
    was_failing = F.lag(2 * F.col("failures") > F.col("runs")).over(hourly_window)
    failure_rate = F.sum("failures").over(history_window) / (
        F.sum("runs").over(history_window) + 1
    )
    features = hourly.select(
        "slot",
        F.when(was_failing, "failing")
        .when(~was_failing, "ok")
        .otherwise("new")
        .alias("last_state"),
        F.coalesce(F.ceil(failure_rate * _RATE_BANDS), F.lit(0)).alias("rate_band"),
    )
    return keyed_outcomes.join(features, "slot").drop("slot")


@dataclass(frozen=True)
class RiskModel:
    """Failure probability by ``last_state`` and ``rate_band``, with small groups smoothed towards their parent.

    The model is fitted from integer counts only, so it is deterministic for a given ledger.
    """

    overall: float
    by_state: dict[str, float]
    by_state_and_band: dict[tuple[str, int], float]

    @classmethod
    def fit(cls, features: DataFrame) -> "RiskModel":
        """Fit on the output of :func:`with_failure_history`. Only one row per group is collected to the driver."""
        rollup_rows = (
            features.rollup("last_state", "rate_band")
            .agg(F.count_if("failed"), F.count("*"))
            .collect()
        )
        counts = {
            (state, band): (failures, runs)
            for state, band, failures, runs in rollup_rows
        }

        def smoothed_rate(group: tuple, prior: float) -> float:
            failures, runs = counts[group]
            return (failures + _PRIOR_WEIGHT * prior) / (runs + _PRIOR_WEIGHT)

        total_failures, total_runs = counts.get((None, None), (0, 0))
        overall = (total_failures + 1) / (total_runs + 2)
        by_state = {
            state: smoothed_rate((state, None), overall) for state, _ in counts if state
        }
        return cls(
            overall,
            by_state,
            {
                group: smoothed_rate(group, by_state[group[0]])
                for group in counts
                if None not in group
            },
        )

    def risk(self) -> Column:
        """Return the predicted failure probability for a row from :func:`with_failure_history`."""
        state = F.col("last_state")
        band = F.col("rate_band")
        band_risks = (
            F.when((state == s) & (band == b), risk)
            for (s, b), risk in self.by_state_and_band.items()
        )
        state_risks = (F.when(state == s, risk) for s, risk in self.by_state.items())
        return F.coalesce(*band_risks, *state_risks, F.lit(self.overall))
