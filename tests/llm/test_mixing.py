"""Tests that raking and sampling meet their target marginal distributions."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldshelf.llm import frames
from coldshelf.llm.mixing import (
    Marginal,
    TemperedTargets,
    compute_mixture,
    rake,
    sample_mixture,
    default_marginals,
)
from coldshelf.sources.scratch import create_local_dataframe
from tests.llm.corpus import add_conflicting_columns
from tests.support import get_physical_plan, collect_tuples

SCHEMA = "doc_id BIGINT, text STRING, source STRING, lang STRING"
TARGETS = {
    "source": {"web": 2, "books": 1, "news": 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"general": 0.7, "legal": 0.3},
}


def cells(spark, token_counts):
    rows = [({"a": a, "b": b}, count) for (a, b), count in token_counts.items()]
    return create_local_dataframe(
        spark, rows, "cell STRUCT<a: STRING, b: STRING>, tokens BIGINT"
    )


def collect_probabilities(rates_df):
    return {
        (a, b): probability
        for a, b, probability in collect_tuples(
            rates_df.select("cell.*", "probability")
        )
    }


def test_raking_matches_iterative_proportional_fitting(spark):
    token_counts = np.array([[500.0, 100.0], [150.0, 200.0], [90.0, 160.0]])
    fitted = token_counts.copy()
    for _ in range(200):
        fitted *= (120 * np.array([0.5, 0.25, 0.25]) / fitted.sum(axis=1))[:, None]
        fitted *= 120 * np.array([0.5, 0.5]) / fitted.sum(axis=0)
    cell_keys = list(itertools.product("xyz", "pq"))
    targets = {"a": {"x": 2, "y": 1, "z": 1, "absent": 9}, "b": {"p": 1, "q": 1}}
    probabilities = collect_probabilities(
        rake(
            cells(
                spark, dict(zip(cell_keys, map(int, token_counts.flat), strict=True))
            ),
            targets,
            0.1,
        )
    )
    assert probabilities == pytest.approx(
        dict(zip(cell_keys, (fitted / token_counts).flat, strict=True)), abs=1e-3
    )


def test_scarce_level_is_fully_sampled_and_unlisted_level_is_excluded(spark):
    token_counts = {("big", ""): 900, ("scarce", ""): 50, ("unlisted", ""): 50}
    probabilities = collect_probabilities(
        rake(cells(spark, token_counts), {"a": {"big": 1, "scarce": 1}}, 0.36)
    )
    assert probabilities == pytest.approx(
        {("big", ""): 0.2, ("scarce", ""): 1, ("unlisted", ""): 0}
    )


def test_warns_only_for_infeasible_targets(spark, caplog):
    cells_df = cells(spark, {("big", ""): 900, ("scarce", ""): 100})
    rake(cells_df, {"a": {"big": 1, "scarce": 1}}, 0.2)
    assert caplog.messages == []
    rake(cells_df, {"a": {"big": 1, "scarce": 1}}, 0.4)
    assert caplog.messages == ["the targets of a are missed by 25.0% of the sample"]


def test_tempering_upweights_small_levels_up_to_max_boost(spark):
    token_counts = {("big", ""): 1_600, ("small", ""): 400, ("tiny", ""): 1}
    probabilities = collect_probabilities(
        rake(
            cells(spark, token_counts),
            {"a": TemperedTargets(exponent=0.5, max_boost=3)},
            0.2,
        )
    )
    assert [
        rate / probabilities["big", ""] for rate in probabilities.values()
    ] == pytest.approx([1, 2, 3])


def test_sample_meets_all_three_marginals(spark):
    sources = ["web"] * 4 + ["books", "news", "news"]
    rows = []
    for n in range(12_000):
        text = "word " * (1 + n % 9 + 5 * (n % 7 == 4)) + "Copyright" * (n % 5 == 0)
        rows.append(
            (n, text, sources[n % 7], "de" if n % 4 == 0 or n % 14 == 5 else "en")
        )
    marginals = {
        name: Marginal(marginal.level, TARGETS[name])
        for name, marginal in default_marginals().items()
    }
    mixture_df = compute_mixture(
        add_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA)),
        marginals,
        token_share=0.3,
    )
    assert "Python" not in get_physical_plan(mixture_df)

    expected_shares = Counter()
    sampled_shares = Counter()
    mixture_rows = mixture_df.collect()
    token_budget = 0.3 * sum(len(text.split()) for _, text, *_ in rows)
    for row in mixture_rows:
        for level in row.cell.asDict().items():
            expected_shares[level] += row.tokens * row.probability / token_budget
            sampled_shares[level] += row.tokens * row.selected / token_budget
    target_shares = {
        (name, level): weights[level] / sum(weights.values())
        for name, weights in TARGETS.items()
        for level in weights
    }
    assert len(mixture_rows) == len(rows)
    assert dict(expected_shares) == pytest.approx(target_shares, abs=1e-3)
    assert dict(sampled_shares) == pytest.approx(target_shares, abs=0.04)


def test_edge_cases_are_sampled_identically_with_and_without_broadcast(
    spark, monkeypatch
):
    rows = [
        (None, "a b", None, None),
        (1, None, "web", "en"),
        (2, "", None, "en"),
        (3, "a " * 300_000, "web", "en"),
    ]
    docs_df = add_conflicting_columns(
        create_local_dataframe(
            spark, rows + [(n // 2, "a", "web", "en") for n in range(10, 90)], SCHEMA
        )
    )
    marginals = {"source": Marginal(F.col("source"))}
    mixture_df = compute_mixture(docs_df, marginals)
    assert collect_tuples(mixture_df.select("doc_id", "cell.source", "tokens"))[:4] == [
        (None, "", 2),
        (1, "web", 0),
        (2, "", 0),
        (3, "web", 300_000),
    ]
    monkeypatch.setattr(frames, "MAX_LOOKUP_BYTES", 0)
    sample_df = sample_mixture(docs_df.repartition(5), marginals)
    assert sample_df.columns == docs_df.columns
    assert collect_tuples(sample_df.select("doc_id")) == collect_tuples(
        mixture_df.filter("selected").select("doc_id")
    )
    assert {
        count
        for _, count in sample_df.filter("doc_id >= 5")
        .groupBy("doc_id")
        .count()
        .collect()
    } == {2}


def test_empty_input(spark):
    assert sample_mixture(
        create_local_dataframe(spark, [], SCHEMA), default_marginals()
    ).isEmpty()
