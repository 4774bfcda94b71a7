"""Tests for the label model on simulated labelling functions and the quality classifier on held-out labels."""

import random

import numpy as np
import pytest

from coldshelf.llm.quality import (
    classify_quality,
    drop_low_quality,
    fit_label_model,
    train_quality_model,
)
from coldshelf.llm.queries import read_table
from tests.llm.corpus import create_documents_df, generate_prose, read_table_rows
from tests.support import collect_tuples, values


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    """Train a quality model on the unlabelled documents in the sample dataset."""
    labels_df = read_table(spark, sample_dir, "labels")
    return train_quality_model(
        read_table(spark, sample_dir).join(labels_df, "doc_id", "left_anti")
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((60_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((60_000, 5)) < 0.6)
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    is_good = true_labels[:, 0] > 0
    assert np.mean((label_model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good
    )


def test_held_out_accuracy(spark, sample_dir, model):
    predictions = dict(
        collect_tuples(
            classify_quality(read_table(spark, sample_dir), model).select(
                "doc_id", "kept"
            )
        )
    )
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert (
        np.mean([predictions[doc_id] for doc_id, quality in labels if quality]) >= 0.99
    )
    assert (
        np.mean([not predictions[doc_id] for doc_id, quality in labels if not quality])
        >= 0.9
    )


def test_quality_filter_handles_edge_cases(spark, sample_dir, model):
    texts_by_id = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    good_texts = [
        texts_by_id[doc_id]
        for doc_id, quality in read_table_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if quality
    ]
    # The synthetic spam follows a clean prefix, so the classifier must scan the full text to detect it.
    spam_text = good_texts[0] + " BUY!! NOW$$$" * 50_000
    rows = [
        (None, good_texts[0]),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, good_texts[1])] * 2,
        (5, "\n".join(good_texts)),
        (6, spam_text),
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [None, 4, 4, 5]
    assert values(
        classify_quality(docs_df.filter("doc_id < 4"), model), "quality_score"
    ) == [0, 0, 0]


def test_retains_all_documents_in_clean_corpus(spark):
    rng = random.Random(0)
    docs_df = create_documents_df(
        spark,
        [(None, None), *((n, generate_prose(rng, 1 + n % 30)) for n in range(300))],
    )
    assert (
        drop_low_quality(
            docs_df, train_quality_model(docs_df, max_training_rows=100)
        ).count()
        == 300
    )


def test_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert drop_low_quality(docs_df, train_quality_model(docs_df)).isEmpty()
