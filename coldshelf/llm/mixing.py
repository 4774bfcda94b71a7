"""Sample a corpus to target token shares along several dimensions at once, using only DataFrame operations.

Token counts are aggregated per cell, where a cell is one level of each dimension, such as a source, a language and a
topic. Iterative proportional fitting (Deming and Stephan, 1940) rescales the cell weights to each dimension's targets
in turn until they converge. A cell's weight, capped at 1, is the sampling probability of its documents, so the sample
meets all the targets in expectation and no document is sampled twice.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.llm.frames import (
    MaterializeFn,
    wrap_rows,
    text_or_empty,
    unwrap_rows,
    join_lookup,
    working_tables,
)
from coldshelf.sources.scratch import materialize

log = logging.getLogger(__name__)

# Keywords used to infer a text's topic. The first topic with a matching keyword is assigned.
TOPIC_KEYWORDS = {
    "legal": ("Copyright", "License", "rights reserved"),
    "technical": ("://", "password", "token"),
    "correspondence": ("@", "Dear "),
}
OTHER_TOPIC = "general"

_MAX_WEIGHT = 1e9
_SHORTFALL_WARNING_THRESHOLD = 0.01


@dataclass(frozen=True)
class TemperedTargets:
    """Temperature sampling targets that flatten the corpus's observed shares by raising them to ``exponent``.

    No level is sampled at more than ``max_boost`` times the rate of the largest one.
    """

    exponent: float = 0.7
    max_boost: float = 1.5


@dataclass(frozen=True)
class Marginal:
    """A dimension, defined by each document's ``level`` and relative weights per level. Omitted levels get weight 0."""

    level: Column
    targets: Mapping[str, float] | TemperedTargets = TemperedTargets()


def default_marginals() -> dict[str, Marginal]:
    """Return source, language and topic marginals, each with tempered targets."""
    return {
        "source": Marginal(F.col("source")),
        "lang": Marginal(F.col("lang")),
        "topic": Marginal(infer_topic()),
    }


def infer_topic(topic_keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Infer an approximate topic by keyword matching, for documents without a topic label."""
    text = text_or_empty()
    matches = (
        F.when(text.contains(keyword), topic)
        for topic, keywords in topic_keywords.items()
        for keyword in keywords
    )
    return F.coalesce(*matches, F.lit(OTHER_TOPIC))


def word_count() -> Column:
    """Count the words in a document's text, as a proxy for its token count."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+"))


def compute_mixture(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    token_share: float = 0.5,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return every document with its ``cell``, ``tokens``, sampling ``probability`` and ``selected`` flag.

    The target sample size is ``token_share`` of all ``tokens``, which defaults to the word count. A level with fewer
    tokens than its target is included in full; if the targets then conflict, the last marginal is matched most
    closely. The random draw depends only on ``seed``, id and text, so it is deterministic across retries and
    duplicate rows are selected or dropped together.

    A null level is treated as ``""``. A null text has no tokens and is sampled at the same rate as the rest of its
    cell. Existing columns with the same names as the four new ones are replaced. Empty input produces empty output.
    """
    return unwrap_rows(
        _draw_sample(docs, marginals, token_share, tokens, seed),
        "cell",
        "tokens",
        "probability",
        "selected",
    )


def sample_mixture(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    token_share: float = 0.5,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by :func:`compute_mixture`, with only their original columns."""
    return unwrap_rows(
        _draw_sample(docs, marginals, token_share, tokens, seed).filter("selected")
    )


def rake(
    cells: DataFrame,
    targets: Mapping[str, Mapping[str, float] | TemperedTargets],
    token_share: float,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
) -> DataFrame:
    """Fit a sampling ``probability`` for each ``cell`` from its ``tokens``. ``cell`` has one field per ``targets`` key.

    Iteration stops when no probability changes by more than ``tolerance``. The cells stay distributed, so this scales
    to millions of sources. A warning is logged for each dimension whose targets the corpus cannot meet.
    """
    with working_tables(cells.sparkSession, "raking") as materialize_fn:
        cells = materialize_fn(cells)
        budget = token_share * _collect_scalar(cells, F.sum("tokens"))
        weighted = cells.withColumn("weight", F.lit(float(token_share)))
        for index, (dimension, target) in enumerate(targets.items()):
            target_tokens = _allocate_token_budget(
                cells, dimension, target, budget, materialize_fn
            ).toDF("level", f"wanted_{index}")
            weighted = _join_level_values(weighted, dimension, target_tokens)
        weighted = materialize_fn(weighted)
        for _ in range(max_iterations):
            weighted = weighted.withColumn("before", _probability())
            for index, dimension in enumerate(targets):
                weighted = _rescale_to_targets(
                    weighted, dimension, F.col(f"wanted_{index}")
                )
            weighted = materialize_fn(weighted)
            if (
                _collect_scalar(
                    weighted, F.max(F.abs(_probability() - F.col("before")))
                )
                <= tolerance
            ):
                break
        for dimension, shortfall in _compute_shortfalls(
            weighted, list(targets)
        ).collect():
            if shortfall > _SHORTFALL_WARNING_THRESHOLD * budget:
                log.warning(
                    "the targets of %s are missed by %.1f%% of the sample",
                    dimension,
                    100 * shortfall / budget,
                )
        return materialize(
            weighted.select("cell", _probability().alias("probability")), "mixture"
        )


def _draw_sample(
    docs: DataFrame,
    marginals: Mapping[str, Marginal],
    token_share: float,
    tokens: Column | None,
    seed: int,
) -> DataFrame:
    if not marginals or not 0 < token_share <= 1:
        raise ValueError(
            "a mixture needs a marginal and a token share above 0 and at most 1"
        )
    levels = (
        F.coalesce(marginal.level.cast("string"), F.lit("")).alias(name)
        for name, marginal in marginals.items()
    )
    rows = wrap_rows(
        docs,
        F.struct(*levels).alias("cell"),
        F.coalesce(word_count() if tokens is None else tokens, F.lit(0))
        .cast("long")
        .alias("tokens"),
        (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 11)
            / 2.0**53
        ).alias("draw"),
    )
    cells = rows.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    sampling_rates = rake(
        cells,
        {name: marginal.targets for name, marginal in marginals.items()},
        token_share,
    )
    with_rates = join_lookup(rows, sampling_rates, "cell", F.col("draw"))
    return with_rates.withColumn("selected", F.col("draw") < F.col("probability"))


def _allocate_token_budget(
    cells: DataFrame,
    dimension: str,
    targets: Mapping[str, float] | TemperedTargets,
    budget: float,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Allocate the token budget across the levels of one dimension, skipping levels with no tokens."""
    tokens = F.col("tokens")
    level_totals = materialize_fn(
        cells.groupBy(_level(dimension))
        .agg(F.sum(tokens).alias("tokens"))
        .filter(tokens > 0)
    )
    if isinstance(targets, TemperedTargets):
        boost = F.pow(
            _collect_scalar(level_totals, F.max(tokens)) / tokens, 1 - targets.exponent
        )
        weight = tokens * F.least(boost, F.lit(targets.max_boost))
    else:
        if not targets or min(targets.values()) < 0:
            raise ValueError(
                f"the targets of {dimension} must be weights of at least 0"
            )
        weights = F.map_from_arrays(
            F.lit(list(targets)), F.lit([float(weight) for weight in targets.values()])
        )
        weight = F.coalesce(F.try_element_at(weights, F.col("level")), F.lit(0.0))
    return level_totals.select(
        "level",
        (weight * (budget / (_collect_scalar(level_totals, F.sum(weight)) or 1))).alias(
            "wanted"
        ),
    )


def _rescale_to_targets(
    weighted: DataFrame, dimension: str, target_tokens: Column
) -> DataFrame:
    """Rescale the cell weights so that each level of one dimension yields ``target_tokens`` in expectation."""
    factor = F.try_divide(F.max(target_tokens), F.sum(F.col("tokens") * _probability()))
    factors = weighted.groupBy(_level(dimension)).agg(
        F.coalesce(factor, F.lit(1.0)).alias("factor")
    )
    weight = F.least(F.col("weight") * F.col("factor"), F.lit(_MAX_WEIGHT))
    return (
        _join_level_values(weighted, dimension, factors)
        .withColumn("weight", weight)
        .drop("factor")
    )


def _compute_shortfalls(weighted: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each dimension's expected token shortfall against its targets, summed over its levels."""
    levels = (
        F.struct(
            F.lit(dimension).alias("dimension"),
            _level(dimension),
            F.col(f"wanted_{index}").alias("wanted"),
        )
        for index, dimension in enumerate(dimensions)
    )
    shortfall = F.greatest(
        F.max("wanted") - F.sum(F.col("tokens") * _probability()), F.lit(0.0)
    ).alias("missing")
    by_level = weighted.select("tokens", "weight", F.inline(F.array(*levels))).groupBy(
        "dimension", "level"
    )
    return by_level.agg(shortfall).groupBy("dimension").sum("missing")


def _join_level_values(
    cells: DataFrame, dimension: str, level_values: DataFrame
) -> DataFrame:
    return (
        cells.select("*", _level(dimension))
        .join(level_values, "level", "left")
        .drop("level")
    )


def _level(dimension: str) -> Column:
    return F.col("cell")[dimension].alias("level")


def _probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _collect_scalar(df: DataFrame, aggregate: Column) -> float:
    return df.agg(aggregate).first()[0] or 0
