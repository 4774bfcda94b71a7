"""Tests that the Bloom filter split preserves all rows and excludes most of them from the delete join."""

import pytest
from pyspark.sql import functions as F

from coldshelf.operators import sieve
from coldshelf.operators.sieve import split_by_bloom_filter
from coldshelf.plans.archive_run import Phase
from coldshelf.session import scoped_setting
from coldshelf.sources.warehouse import Warehouse
from tests.bulky_table import ROW_COUNT, TABLE_BYTES, generate_large_rows
from tests.small_table import create_archive_run
from tests.support import measured, collect_tuples, values


@pytest.mark.parametrize(("max_words", "most_candidates"), [(2**20, 250), (1, 2_001)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_words, most_candidates
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
    df = spark.range(-1_000, 1_000).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    keys_df = df.filter("id % 10 = 0 OR id IS NULL")
    excluded_df, candidates_df = split_by_bloom_filter(
        df, F.col("id"), keys_df.union(keys_df)
    )
    assert values(excluded_df.union(candidates_df)) == values(df)
    assert set(values(keys_df)) <= set(values(candidates_df))
    assert candidates_df.count() <= most_candidates


def test_empty_key_set_excludes_all_rows_and_key_type_mismatch_excludes_none(spark):
    df = spark.range(50)
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, F.col("id"), df.limit(0))
    ] == [50, 0]
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(
            df, F.col("id"), spark.sql("SELECT CAST(7 AS INT)")
        )
    ] == [0, 50]


def test_delete_preserves_late_rows_without_shuffling_staged_rows(spark, folder):
    generate_large_rows(spark).write.parquet((folder / "seed").path)
    run = create_archive_run(
        Warehouse(folder / "warehouse", {"things": (folder / "seed").path})
    )
    run.advance(until=Phase.EXPORT)
    late_df = generate_large_rows(spark, ROW_COUNT, 3)
    late_df = run.source.append(
        late_df.union(late_df).union(late_df.withColumn("id", F.lit(None).cast("long")))
    )
    with scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), measured(
        spark
    ) as metrics:
        run.delete()
    assert collect_tuples(run.source.read()) == collect_tuples(late_df)
    assert 0 < metrics["shuffled"] < TABLE_BYTES / 4
