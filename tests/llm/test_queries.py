"""Tests that the corpus report queries match their reference SQL."""

import pytest

from coldshelf.llm import queries, queries_sql
from tests.support import assert_matches_sql, build_query_test_cases


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql", "all_columns"), build_query_test_cases(queries, queries_sql)
)
def test_query_matches_reference_sql(spark, request, dataset, query, sql, all_columns):
    data_dir = request.getfixturevalue(dataset)
    assert assert_matches_sql(
        query(spark, data_dir).toArrow(), sql, data_dir, all_columns
    )
