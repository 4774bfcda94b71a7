"""Tests for approximate aggregates, sampling and models, checked against exact results and held-out data."""

import json
import math
import os
from bisect import bisect_left, bisect_right
from calendar import monthrange
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from coldshelf.operators.estimates import sample_by_key
from coldshelf.operators.failures import group_failures_by_cause, with_failure_history
from coldshelf.operators.forecast import monthly_counts, forecast_volume
from coldshelf.queries import previews, staging
from coldshelf.queries.dataset import (
    EXPIRY,
    RUN_RESULTS,
    SCHEMAS,
    load,
    load_all_staging,
    load_expired,
)
from coldshelf.sources.scratch import create_local_dataframe
from tests.support import at, collect_tuples, values


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def scale_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def get_local_month(timestamp):
    return (timestamp + timedelta(minutes=390)).date().replace(day=1)


def test_approx_distinct_account_counts_are_within_five_percent(spark, scale_dir):
    accounts_by_month = defaultdict(set)
    for created_at, account_id in collect_tuples(
        load_expired(spark, scale_dir).select("created_at", "account_id")
    ):
        for label in (f"{get_local_month(created_at):%Y-%m}", "all"):
            accounts_by_month[label] |= {account_id} - {None}
    estimates = {
        label: count
        for label, _, count in previews.approx_expiring_accounts(
            spark, scale_dir
        ).collect()
    }
    assert estimates == {
        label: pytest.approx(len(account_ids), rel=0.05, abs=2)
        for label, account_ids in accounts_by_month.items()
    }


def test_all_heavy_hitters_are_reported_with_counts_within_tolerance(spark, scale_dir):
    exact_counts = Counter(
        account_id
        for account_id in values(load_expired(spark, scale_dir), "account_id")
        if account_id is not None
    )
    heavy_hitters = previews.approx_heavy_accounts(spark, scale_dir).collect()
    assert {row.account_id for row in heavy_hitters} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * exact_counts.total()
    }
    for account_id, estimate, total in heavy_hitters:
        assert total == exact_counts.total()
        assert exact_counts[account_id] >= 0.005 * total
        assert abs(estimate - exact_counts[account_id]) <= 0.002 * total


def test_payload_size_quantiles_are_within_rank_tolerance(spark, scale_dir):
    sizes_by_group = defaultdict(list)
    for table, _, _, payload, timestamp in collect_tuples(
        load_all_staging(spark, scale_dir)
    ):
        sizes_by_group[table, get_local_month(timestamp)].append(len(payload.encode()))
    rows = staging.approx_payload_sizes(spark, scale_dir).collect()
    assert len(rows) == len(sizes_by_group)
    for table, month, count, total_bytes, max_bytes, *quantiles in rows:
        sizes = sorted(sizes_by_group[table, month])
        assert (count, total_bytes, max_bytes) == (len(sizes), sum(sizes), sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            tolerance = 0.005 * count + 1
            assert size in sizes
            assert (
                bisect_left(sizes, size) + 1 - tolerance
                <= probability * count
                <= bisect_right(sizes, size) + tolerance
            )


def test_spot_check_samples_uniformly_across_months_and_key_ranges(spark, scale_dir):
    rows = collect_tuples(load_expired(spark, scale_dir).select("id", "created_at"))
    sampled_keys = set(values(previews.archive_spot_check(spark, scale_dir)))
    strata = defaultdict(list)
    for position, (key, created_at) in enumerate(rows):
        for stratum in ("all", f"{created_at:%Y-%m}", position * 4 // len(rows)):
            strata[stratum].append(key in sampled_keys)
    for sample_mask in strata.values():
        assert (
            abs(sum(sample_mask) - 0.05 * len(sample_mask))
            <= 5 * math.sqrt(0.05 * len(sample_mask)) + 1
        )


def test_sampling_is_deterministic_by_key(spark):
    full_sample = values(sample_by_key(spark.range(4_000), "id", 0.05))
    subset_sample = values(
        sample_by_key(spark.range(3_999, 1_999, -1, numPartitions=3), "id", 0.05)
    )
    assert subset_sample == [key for key in full_sample if key >= 2_000]


def test_forecast_outperforms_mean_baseline_on_held_out_months(spark, scale_dir):
    forecast = previews.expiry_volume_forecast(spark, scale_dir).collect()
    for table, expiry in EXPIRY.items():
        counts = monthly_counts(
            load(spark, scale_dir, table), expiry.time_col
        ).collect()
        mean = (
            sum(
                row_count
                for month, row_count in counts
                if date(2024, 1, 1) <= month <= date(2025, 6, 1)
            )
            / 18
        )
        held_out = [
            row
            for row in forecast
            if row.table_name == table and row.actual_rows is not None
        ]
        assert len(held_out) == 3
        forecast_error = sum(
            abs(row.predicted_rows - row.actual_rows) for row in held_out
        )
        assert (
            forecast_error <= sum(abs(mean - row.actual_rows) for row in held_out) / 2
        )


def test_forecast_fits_linear_trend_ignores_later_months_and_clamps_at_zero(spark):
    def trend_row_count(month):
        return (100 - 10 * month) * monthrange(2025, month)[1]

    counts = [
        *((date(2025, month, 1), trend_row_count(month)) for month in range(1, 7)),
        (date(2025, 7, 1), 10**9),
    ]
    forecast_df = forecast_volume(
        create_local_dataframe(spark, counts, "data_month DATE, rows BIGINT"),
        date(2025, 6, 1),
        6,
        6,
    )
    assert collect_tuples(forecast_df) == [
        (
            date(2025, month, 1),
            pytest.approx(max(trend_row_count(month), 0)),
            10**9 if month == 7 else 0,
        )
        for month in range(7, 13)
    ]


def test_failure_history_does_not_leak_current_or_future_outcomes(spark):
    daily_outcomes = [(1, True), (1, True), (2, False), (3, True)]
    rows = [
        (1, None, at(f"2025-01-0{day}T00:00:00"), failed)
        for day, failed in daily_outcomes
    ]
    outcomes_df = create_local_dataframe(
        spark,
        rows,
        "site_id BIGINT, table_name STRING, recorded_at TIMESTAMP, failed BOOLEAN",
    )
    states = [
        state
        for _, state in collect_tuples(
            with_failure_history(outcomes_df).select("recorded_at", "last_state")
        )
    ]
    assert states == ["new", "new", "failing", "ok"]


def test_failures_are_grouped_by_normalized_error_message(spark):
    # These error messages are synthetic.
    errors = [
        ("a1", 'Error: a1: row 12 is held by "ref_1"'),
        ("b2", 'b2: row 7,001 is held by "other"'),
        ("a1", "Error: could not clear run 24b8970d-b712-4260-a942-c99aad0eeec1"),
        ("a1", "could not  clear\nrun 00000000-0000-4000-8000-00000000000a"),
        ("t", "Error: t: cannot write to s3a://bucket/a/1.csv"),
        (None, "Cannot write to /mnt/cold"),
        ("a1", None),
    ]
    bodies = (
        json.dumps({"executed": True, "results": [{"table": table, "error": error}]})
        for table, error in errors
    )
    rows = [
        (f"i{n}", n, at("2025-01-01T00:00:00"), body) for n, body in enumerate(bodies)
    ]
    groups = (
        group_failures_by_cause(
            create_local_dataframe(spark, rows, SCHEMAS[RUN_RESULTS])
        )
        .select("cause", "failures")
        .collect()
    )
    assert groups == [
        ("cannot write to <path>", 2),
        ("could not clear run <id>", 2),
        ("row <n> is held by <name>", 2),
        ("(no message)", 1),
    ]
