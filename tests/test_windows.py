"""Tests for skew-resistant row numbering, aggregates and connected components against pure Python results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coldshelf.operators import expiry
from coldshelf.operators.components import connected_components
from coldshelf.operators.listings import get_page
from coldshelf.operators.windows import (
    RANGE_BUCKET,
    latest_per_key,
    numbered,
    with_group_aggregate,
    with_range_bucket,
)
from coldshelf.sources.scratch import create_local_dataframe
from tests.small_table import OLD, RUN_TIME
from tests.support import collect_tuples, values

# Half of the rows are in one group, and the keys mix dense ranges, sparse ranges and BIGINT extremes.
KEYS = [
    *range(3_000),
    *(n**5 for n in range(10, 1_000)),
    *range(2**53, 2**53 + 9),
    2**63 - 1,
    -(2**63),
]
SKEWED_ROWS = [
    (f"g{n % 50 if n % 2 else 0}", key)
    for n, key in enumerate(random.Random(3).sample(KEYS, len(KEYS)))
]


@pytest.fixture
def skewed(spark):
    return create_local_dataframe(spark, SKEWED_ROWS, "grp STRING, key BIGINT")


def test_global_row_numbering(skewed):
    assert collect_tuples(numbered(skewed, "n", "key").select("n", "key")) == list(
        enumerate(sorted(KEYS), start=1)
    )


def test_row_numbering_within_groups(skewed):
    group_counts, expected = Counter(), []
    for group, key in sorted(SKEWED_ROWS):
        group_counts[group] += 1
        expected.append((group, key, group_counts[group]))
    assert (
        collect_tuples(
            numbered(skewed, "n", "key", within=["grp"]).select("grp", "key", "n")
        )
        == expected
    )


def test_range_buckets_are_not_skewed(skewed):
    bucket_sizes = [
        size
        for _, size in with_range_bucket(skewed, "key")
        .groupBy(RANGE_BUCKET)
        .count()
        .collect()
    ]
    assert max(bucket_sizes) < len(KEYS) / 16


def test_with_group_aggregate(skewed):
    group_sizes = Counter(group for group, _ in SKEWED_ROWS)
    result_df = with_group_aggregate(skewed, "size", F.lit(1), F.sum, ["grp"], "key")
    assert collect_tuples(result_df) == sorted(
        (group, key, group_sizes[group]) for group, key in SKEWED_ROWS
    )


def test_latest_per_key(skewed):
    assert collect_tuples(latest_per_key(skewed, ["grp"], ["key"])) == list(
        dict(sorted(SKEWED_ROWS)).items()
    )


@pytest.mark.parametrize("page_no", [0, 13, 14])
def test_get_page(skewed, page_no):
    expected = list(enumerate(sorted(KEYS)))[page_no * 300 : (page_no + 1) * 300]
    assert (
        collect_tuples(get_page(skewed, "key", page_no, 300).select("row_no", "key"))
        == expected
    )


@pytest.mark.parametrize(
    ("key", "of_number"),
    [("id", int), ("digits", str), (("kind", "id"), lambda n: ("é'\\"[: n % 4], n))],
    ids=["integer", "text", "composite"],
)
def test_first_batch_selects_lowest_keys_for_any_size_and_key_type(
    spark, key, of_number
):
    kind_col = F.substring(F.lit("é'\\"), 1, (F.col("id") % 4).cast("int"))
    df = spark.range(150_000).withColumns(
        {"digits": F.col("id").cast("string"), "kind": kind_col, "at": F.lit(OLD)}
    )
    sorted_ids = sorted(range(150_000), key=of_number)
    for batch_size in (100_000, 100_001):
        batch_df = expiry.first_batch_rows(
            df, expiry.Expiry(key, "at", RUN_TIME), batch_size
        )
        assert values(batch_df) == sorted(sorted_ids[:batch_size])


def test_only_last_batch_is_partial(skewed):
    batch_sizes = collect_tuples(
        expiry.with_batches(skewed, "key", 1_500).groupBy("batch_no").count()
    )
    assert batch_sizes == [(1, 1_500), (2, 1_500), (3, len(KEYS) - 3_000)]
    with pytest.raises(ValueError, match="at least 1"):
        expiry.with_batches(skewed, "key", 0)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((1_500, node) for node in range(1_000, 2_000)),
    ]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(250)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))

    result_df = connected_components(
        create_local_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )
    assert collect_tuples(result_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
