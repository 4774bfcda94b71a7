"""Tests for the quantised nearest-neighbour block join, using brute-force scoring as the reference."""

import functools
import math
import operator

import numpy as np
import pytest

from coldshelf.llm.neighbours import (
    TASK_BYTES,
    nearest_neighbours,
    inner_product_bounds,
    quantise,
    search_tile,
)
from coldshelf.sources.scratch import create_local_dataframe
from tests.llm.corpus import add_conflicting_columns
from tests.support import get_physical_plan, collect_tuples


def create_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    )


def generate_edge_case_vectors(count):
    """Generate vectors with widely varying norms, outliers that increase quantisation error, and a third identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 24)) * 10.0 ** rng.integers(-1, 2, (count, 1))
    vectors[::7, 0] *= 300
    vectors[::3] = vectors[1]
    vectors[1::10] = vectors[1] * (1 + 1e-6 * rng.normal(size=vectors[1::10].shape))
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("task_bytes", [30_000, TASK_BYTES])
@pytest.mark.parametrize("block_rows", [16, 4_096])
def test_recall_is_complete_and_scores_are_exact(spark, block_rows, task_bytes):
    rows = list(enumerate(generate_edge_case_vectors(400).tolist()))
    expected = []
    for query_id, query in rows[::10]:
        scores = (
            (-functools.reduce(operator.add, map(operator.mul, query, vector)), n)
            for n, vector in rows
        )
        top_k = sorted(candidate for candidate in scores if candidate[1] != query_id)[
            :20
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    neighbours_df = nearest_neighbours(
        create_embeddings_df(spark, rows[::10]),
        create_embeddings_df(spark, rows),
        20,
        block_rows,
        task_bytes,
    )
    assert collect_tuples(neighbours_df) == expected
    assert "Cartesian" not in get_physical_plan(
        neighbours_df
    ) and "NestedLoop" not in get_physical_plan(neighbours_df)


def test_bounds_contain_exact_inner_products():
    block = quantise(np.arange(300), generate_edge_case_vectors(300))
    lower, upper = inner_product_bounds(block, block)
    exact = block.vectors @ block.vectors.T
    assert np.all((lower <= exact) & (exact <= upper))


def test_bounds_prune_most_pairs():
    block = quantise(
        np.arange(2_000), np.random.default_rng(1).normal(size=(2_000, 64))
    )
    lower, upper = inner_product_bounds(block, block)
    assert np.mean(upper >= np.sort(lower)[:, [-20]]) < 0.03


def test_results_from_earlier_tiles_prune_later_candidates():
    rng = np.random.default_rng(2)
    query_block, *candidate_blocks = (
        quantise(np.arange(500) + 500 * n, rng.normal(size=(500, 64)))
        for n in range(21)
    )
    heaps = [[] for _ in query_block.ids]
    rescored_counts = [
        search_tile(query_block, block, heaps, 20) for block in candidate_blocks
    ]
    assert rescored_counts[-1] < rescored_counts[0] / 10
    inner_products = (
        query_block.vectors @ np.vstack([block.vectors for block in candidate_blocks]).T
    )
    expected_ids = np.argsort(-inner_products)[:, :20] + 500
    assert [
        [-negated_id for _, negated_id in sorted(heap, reverse=True)] for heap in heaps
    ] == expected_ids.tolist()


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vectors_df = create_embeddings_df(
        spark, [(n, [3.0, 4.0]) for n in range(50, 0, -1)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id IN (1, 50)"), vectors_df, 2
    )
    assert collect_tuples(neighbours_df) == [
        (1, 1, 2, 25.0),
        (1, 2, 3, 25.0),
        (50, 1, 1, 25.0),
        (50, 2, 2, 25.0),
    ]


def test_nearest_neighbours_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 2.0]),
        (2, [-1.0, 2.0]),
        (3, [-1.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = create_embeddings_df(
        spark, [*rows, *enumerate(invalid_vectors, start=4)]
    )
    assert collect_tuples(
        nearest_neighbours(vectors_df, vectors_df, 5, block_rows=2)
    ) == [
        (1, 1, 2, -1.0),
        (1, 2, 3, -1.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, -1.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, -1.0),
    ]


def test_preserves_double_precision(spark):
    rows = [(1, [1.0]), (2, [1 + 2.0**-40]), (3, [1 + 2.0**-39])]
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    assert collect_tuples(
        nearest_neighbours(vectors_df.filter("vec_id = 1"), vectors_df, 1)
    ) == [(1, 1, 3, 1 + 2.0**-39)]


def test_returns_empty_when_no_neighbours_exist(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert all(
        nearest_neighbours(*inputs, 3).isEmpty()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )
