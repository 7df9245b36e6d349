"""Tests that the quality classifier minimizes its loss and is accurate on held-out documents."""

import numpy as np
import pytest

from milkshed.llm import quality
from milkshed.llm.quality import (
    drop_low_quality,
    fit_support_vectors,
    ngram_features,
    score_quality,
)
from milkshed.llm.queries import document_quality, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(seed):
    """Return synthetic spam: uppercase words with exclamation marks, or a single repeated word."""
    return (
        generate_text(seed, 40).upper().replace(" ", "!! ")
        if seed % 2
        else (generate_text(seed, 1) + " ") * 40
    )


@pytest.fixture(scope="module")
def labelled(spark):
    docs = make_documents_df(
        spark,
        [
            generate_spam(seed) if seed < 30 else generate_text(seed, 40)
            for seed in range(120)
        ],
    )
    invalid_labels = [(None, 0), (50, None), (51, 7), (999, 0), (3, 1)]
    return docs, make_df(
        spark,
        [(seed, int(seed >= 30)) for seed in range(120)] + invalid_labels,
        LABELS_SCHEMA,
    )


def test_fitted_weights_minimize_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.random((80, 12)) < 0.4
    labels = features[:, :4].sum(axis=1) + rng.normal(size=80) > 1.5
    model = fit_support_vectors(
        [np.flatnonzero(row) for row in features], labels, cost=2.0, tolerance=1e-6
    )
    scaled = features * model.ratios[:12]
    inputs = np.column_stack(
        [
            scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-30),
            np.ones(80),
        ]
    )

    def loss(weights):
        return (
            weights @ weights / 2
            + 2.0
            * np.maximum(1 - np.where(labels, 1, -1) * (inputs @ weights), 0).sum()
        )

    fitted = np.append(model.weights[:12], model.bias)
    assert all(
        loss(fitted) < loss(fitted + perturbation) + 1e-4
        for perturbation in rng.normal(0, 0.01, (500, 13))
    )
    assert (
        model.ratios[:4].mean() > 0 > model.ratios[4:12].mean()
        and not model.ratios[12:].any()
    )


def test_ngram_features_cover_entire_long_text():
    long_text = generate_text(0, 200_000).encode()
    suffix = b"the very last words"
    assert set(ngram_features(suffix)) <= set(ngram_features(long_text + b" " + suffix))
    assert len(ngram_features(b"word " * 200_000)) == len(ngram_features(b"word " * 5))


def test_drops_unseen_spam_and_scores_edge_case_rows(spark, labelled):
    classifier = quality.train_quality_classifier(*labelled)
    unseen_docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                generate_spam(200),
                generate_spam(201),
                generate_text(202, 40),
                generate_text(202, 40),
            ],
        )
    )
    assert (
        collect_rows(drop_low_quality(unseen_docs, classifier))
        == collect_rows(unseen_docs)[2:]
    )
    edge_case_docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS))
    scored = collect_rows(
        score_quality(edge_case_docs, classifier), "score", "predicted"
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for score, predicted in scored
    )
    assert scored[0] == scored[1] == scored[2]


@pytest.mark.parametrize(
    ("bound", "most"), [({"max_examples": 20}, 20), ({"max_features": 1000}, 30)]
)
def test_training_sample_respects_size_limits(labelled, monkeypatch, bound, most):
    samples = []

    def fit_spy(examples, *args):
        samples.append(examples)
        return fit_support_vectors(examples, *args)

    monkeypatch.setattr(quality, "fit_support_vectors", fit_spy)
    quality.train_quality_classifier(*labelled, **bound)
    assert 5 < len(samples[-1]) <= most and sum(map(len, samples[-1])) <= bound.get(
        "max_features", 10_000
    )


def test_empty_training_set_scores_every_text_one_half(spark, labelled):
    classifier = quality.train_quality_classifier(
        make_documents_df(spark, []), labelled[1]
    )
    assert set(
        collect_rows(score_quality(labelled[0], classifier), "score", "predicted")
    ) == {(0.5, 1)}
    assert score_quality(make_documents_df(spark, []), classifier).collect() == []


def test_held_out_accuracy_in_both_classes(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    result = (
        document_quality(spark, medium_dir).filter("held_out").join(labels, "doc_id")
    )
    acceptance_rates = dict(collect_rows(result.groupBy("quality").avg("predicted")))
    assert acceptance_rates[0] <= 0.15 and acceptance_rates[1] >= 0.97
