"""Weakly supervised quality classifier (data programming; Ratner et al., NeurIPS 2016).

Heuristic labelling functions vote on every document. Expectation-maximisation (EM) estimates their accuracies from
their agreement and converts a document's votes into the probability that it is good. Those probabilities are used as
soft labels to train a logistic regression on hashed features, which can also score texts where every labeller abstains.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.llm.frames import Batches, map_batches, text_bytes, values_of
from coldshelf.llm.quality_signals import (
    BAD,
    FEATURE_COUNT,
    GOOD,
    LABELLERS,
    Labeller,
    features,
    apply_labellers,
)

MAX_TRAINING_ROWS = 10_000

# Prior for both labeller accuracy and the fraction of good documents, and its weight as a pseudo-count of rows.
_PRIOR_SHARE, _PRIOR_ROWS = 0.8, 20
_EM_STEPS, _NEWTON_STEPS, _SETTLED = 500, 25, 1e-4
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        return _sigmoid(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over hashed features, with the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is good, or 0 if it is null or blank."""
        weights, bias = self.weights, self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = [
                features(text) @ weights + bias if text.strip() else -np.inf
                for text in values_of(texts)
            ]
            return pa.array(_sigmoid(np.array(logits)))

        return F.arrow_udf(score_batch, "double")(text_bytes())


def train_quality_model(
    docs_df: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the label model on all documents and the scorer on a sample of up to ``max_training_rows``.

    Only the vote pattern counts and the sample's features are collected to the driver. Sampling uses a hash of id and
    text. Null texts are treated as empty, duplicate rows are each counted, and empty input returns the prior model.
    """
    texts_df = docs_df.select(
        F.xxhash64("doc_id", "text").alias("draw"), text_bytes().alias("text")
    )
    vote_patterns, counts = _count_vote_patterns(texts_df.select("text"), labellers)
    label_model = fit_label_model(vote_patterns, counts)

    def build_examples(batches: Batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            posteriors = label_model.posterior(
                np.array([apply_labellers(text, labellers) for text in texts])
            )
            yield batch["draw"], posteriors, [
                features(text).astype(np.float16).tobytes() for text in texts
            ]

    sample_fraction = max_training_rows / max(1, counts.sum())
    sampled_df = texts_df.filter(F.col("draw") / 2.0**64 + 0.5 <= sample_fraction)
    examples_df = map_batches(
        sampled_df, build_examples, "draw BIGINT, label DOUBLE, features BINARY"
    )
    rows = examples_df.orderBy("draw").limit(max_training_rows).collect()
    inputs = np.frombuffer(b"".join(row.features for row in rows), np.float16).reshape(
        -1, FEATURE_COUNT
    )
    return QualityModel(
        label_model, *_fit_scorer(inputs, np.array([row.label for row in rows]))
    )


def classify_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` column and a ``kept`` flag that is true when the score is at least ``threshold``.

    Each row is scored independently on its full text with no shuffle, so ids and duplicates have no effect. Null and
    blank texts score 0. Existing columns with either name are overwritten. Empty input returns an empty DataFrame.
    """
    return docs_df.withColumn("quality_score", model.score()).withColumn(
        "kept", F.col("quality_score") >= threshold
    )


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the documents that :func:`classify_quality` marks as kept, preserving the input schema."""
    return docs_df.filter(model.score() >= threshold)


def fit_label_model(vote_patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by EM over distinct vote patterns, weighted by their document ``counts``.

    Accuracies are clipped to at least 0.5 to prevent label switching between the two classes.
    """

    def smoothed_rate(successes, trials):
        return (successes + _PRIOR_SHARE * _PRIOR_ROWS) / (trials + _PRIOR_ROWS)

    voted_good = vote_patterns == GOOD
    voted_bad = vote_patterns == BAD
    model = LabelModel(0.5, np.full(vote_patterns.shape[1], _PRIOR_SHARE))
    for _ in range(_EM_STEPS):
        n_good = counts * model.posterior(vote_patterns)
        accuracies = smoothed_rate(
            n_good @ voted_good + (counts - n_good) @ voted_bad,
            counts @ (voted_good | voted_bad),
        )
        previous = model
        model = LabelModel(
            smoothed_rate(n_good.sum(), counts.sum()), np.maximum(accuracies, 0.5)
        )
        if (
            np.abs(_log_odds(model.accuracies) - _log_odds(previous.accuracies)).max()
            < _SETTLED
        ):
            break
    return model


def _count_vote_patterns(
    texts_df: DataFrame, labellers: Mapping[str, Labeller]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns (at most ``3 ** len(labellers)``) and the document count of each."""

    def count_partition(batches: Batches):
        counts = Counter(
            apply_labellers(text, labellers)
            for batch in batches
            for text in values_of(batch["text"])
        )
        yield list(counts), list(counts.values())

    rows = sorted(
        map_batches(texts_df, count_partition, "ballot ARRAY<INT>, docs BIGINT")
        .groupBy("ballot")
        .sum()
        .collect()
    )
    vote_patterns = np.array([pattern for pattern, _ in rows]).reshape(
        -1, len(labellers)
    )
    return vote_patterns, np.array([count for _, count in rows], np.float64)


def _fit_scorer(inputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on soft labels by Newton's method and return its weights and bias."""
    inputs = np.hstack([inputs, np.ones((len(inputs), 1))], dtype=np.float32)
    weights = np.zeros(inputs.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        predictions = _sigmoid(inputs @ weights)
        gradient = (predictions - labels).astype(
            np.float32
        ) @ inputs + _L2_PENALTY * weights
        scaled_inputs = inputs * np.sqrt(predictions * (1 - predictions))[:, None]
        step = np.linalg.solve(
            scaled_inputs.T @ scaled_inputs + _L2_PENALTY * np.eye(len(weights)),
            gradient,
        )
        weights -= step
        if gradient @ step < _SETTLED:
            break
    return weights[:-1].astype(np.float64), float(weights[-1])


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_odds(probabilities):
    return np.log(probabilities / (1 - probabilities))
