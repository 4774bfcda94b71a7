"""Tests for exact deduplication, using a dict-based reference implementation."""

import hashlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coldshelf.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.corpus import create_documents_df, fail_first_task_attempt
from tests.support import collect_tuples, values

LONG_TEXT = "word " * 200_000
EDGE_CASE_ROWS = [
    (1, "Same"),
    (2, "sAME"),
    (2, "sAME"),
    (None, "same"),
    (3, "same "),
    (4, "É"),
    (5, "é"),
    (6, None),
    (7, ""),
    (None, "no id"),
    (8, LONG_TEXT + "a"),
    (9, LONG_TEXT + "b"),
    (-1, LONG_TEXT.upper() + "A"),
]
# A third of the rows share one text, a few texts are frequent, and most are rare.
SKEWED_ROWS = [
    (n, "hot" if n % 3 == 0 else f"warm {n % 2}" if n % 5 == 0 else f"cold {n // 2}")
    for n in range(900)
]


def test_duplicate_groups_handle_edge_cases(spark):
    groups_df = find_duplicate_groups(create_documents_df(spark, EDGE_CASE_ROWS))
    assert collect_tuples(groups_df.drop("digest")) == [
        (None, None, 1, True),
        (None, 2, 4, False),
        (-1, 8, 2, False),
        (1, 2, 4, False),
        (2, 2, 4, False),
        (2, 2, 4, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
    ]
    assert values(groups_df.filter("doc_id = 1"), "digest") == [
        hashlib.sha256(b"same").digest()
    ]


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df, counters=3)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df.select("doc_id", "digest")) == [
        (doc_id, "mine") for doc_id in (None, 2, 3, 4, 5, 7, 8, 9)
    ]


def test_broadcast_and_shuffle_paths_match_reference_with_task_retries(spark):
    ids_by_text = defaultdict(list)
    for doc_id, text in SKEWED_ROWS:
        ids_by_text[text].append(doc_id)
    expected = [
        (
            doc_id,
            max(ids_by_text[text]),
            len(ids_by_text[text]),
            doc_id == max(ids_by_text[text]),
        )
        for doc_id, text in SKEWED_ROWS
    ]
    docs_df = fail_first_task_attempt(
        create_documents_df(spark, SKEWED_ROWS).select("doc_id", "text")
    )
    assert (
        collect_tuples(find_duplicate_groups(docs_df, counters=20).drop("digest"))
        == expected
    )


def test_duplicates_of_kept_row_are_not_shuffled_to_one_partition(spark):
    docs_df = spark.range(0, 600, 1, 6).select(
        F.lit(7).alias("doc_id"), F.lit("the same row").alias("text")
    )
    groups_df = find_duplicate_groups(docs_df)
    assert collect_tuples(
        groups_df.groupBy("keep_id", "group_size", "kept").count()
    ) == [(7, 600, False, 599), (7, 600, True, 1)]
    partition_ids_df = groups_df.select(F.spark_partition_id().alias("task"))
    assert max(Counter(values(partition_ids_df, "task")).values()) < 600


def test_only_frequent_digests_are_broadcast(spark):
    digests_df = create_documents_df(spark, SKEWED_ROWS).select(
        "doc_id", F.col("text").cast("binary").alias("digest")
    )
    assert collect_tuples(find_heavy_hitters(digests_df, 20)) == [
        (b"hot", 897, 300),
        (b"warm 0", 890, 60),
        (b"warm 1", 895, 60),
    ]


@given(st.lists(st.lists(st.integers(0, 12))), st.integers(1, 6))
def test_misra_gries_undercount_is_within_error_bound(chunks, num_counters):
    summary = misra_gries(chunks, num_counters)
    exact_counts = Counter(item for chunk in chunks for item in chunk)
    assert len(summary) <= num_counters
    assert all(
        0 <= count - summary[item] <= exact_counts.total() / (num_counters + 1)
        for item, count in exact_counts.items()
    )


def test_empty_input(spark):
    assert find_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
