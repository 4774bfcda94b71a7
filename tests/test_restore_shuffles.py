"""Tests that restores and table diffs shuffle keys, and shuffle full rows only for duplicates or mismatches."""

from pyspark.sql import functions as F

from coldshelf.operators.reconcile import count_column_differences
from coldshelf.plans.recovery import restore_table
from coldshelf.sources.policies import Policy
from tests.bulky_table import ROW_COUNT, TABLE_BYTES, generate_large_rows
from tests.small_table import OLD, create_df, create_archive_run
from tests.support import measured, collect_tuples


def test_restore_does_not_shuffle_rows_archived_once(spark, warehouse):
    table = warehouse.table("things")
    table.replace(generate_large_rows(spark))
    create_archive_run(
        warehouse, "00000000-0000-4000-8000-000000000001", by_month=False
    ).advance()
    live_df = table.append(
        generate_large_rows(spark, 0, 5).withColumn("memo", F.lit("live"))
    )
    with measured(spark) as metrics:
        restore_table(warehouse, Policy("things", "id", "created_at", "cold"))
    assert collect_tuples(table.read()) == collect_tuples(
        live_df.union(generate_large_rows(spark, 5, ROW_COUNT - 5))
    )
    assert 0 < metrics["shuffled"] < TABLE_BYTES / 4


def test_column_diff_does_not_shuffle_identical_rows(spark):
    before_df = generate_large_rows(spark)
    after_df = before_df.withColumn("memo", F.when(F.col("id") >= 7, F.col("memo")))
    with measured(spark) as metrics:
        diff_counts = collect_tuples(
            count_column_differences(before_df, after_df, "id")
        )
    assert diff_counts == [
        (name, ROW_COUNT, 7 if name == "memo" else 0)
        for name in sorted(before_df.columns)
    ]
    assert 0 < metrics["shuffled"] < TABLE_BYTES / 4


def test_null_duplicate_and_unmatched_keys_follow_full_outer_join_semantics(spark):
    common_rows = [
        (None, OLD, "keyless"),
        (1, OLD, "twice"),
        (1, OLD, "twice"),
        (2, None, None),
    ]
    before_df = create_df(
        spark, [*common_rows, (3, OLD, "gone"), (3, OLD, "gone"), (4, OLD, "")]
    )
    after_df = create_df(spark, [*common_rows, (4, OLD, None), (5, OLD, "new")])
    assert collect_tuples(count_column_differences(before_df, after_df, "id")) == [
        ("created_at", 11, 5),
        ("id", 11, 5),
        ("memo", 11, 6),
    ]
