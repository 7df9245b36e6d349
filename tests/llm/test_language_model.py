"""Test the GRU model against finite differences, a reference implementation, unigram counts and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from milkshed.llm import gru
from milkshed.llm.language_model import NetworkConfig, score_documents
from milkshed.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

HIDDEN, CLASSES, MEMBERS = 3, 2, 4


@pytest.fixture
def weights():
    template = gru.init_weights(np.ones((CLASSES, MEMBERS)), HIDDEN, seed=0)
    return template.like(np.random.default_rng(0).normal(size=len(template.flat())))


def reference_log_likelihood(weights, document):
    state, total = np.zeros(HIDDEN), 0.0
    for input_token, target_token in zip([gru.END_TOKEN, *document], document):
        input_proj = (
            weights.input_to_gates @ weights.embedding[input_token]
            + weights.gate_bias[:, 0]
        ).reshape(3, HIDDEN)
        hidden_proj = (weights.state_to_gates @ state).reshape(3, HIDDEN)
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_idx, member_idx = divmod(target_token, MEMBERS)
        class_scores = np.exp(weights.class_weights @ state + weights.class_bias[:, 0])
        member_scores = np.exp(
            weights.member_weights[class_idx] @ state
            + weights.member_bias[class_idx, :, 0]
        )
        total += math.log(
            class_scores[class_idx]
            / class_scores.sum()
            * member_scores[member_idx]
            / member_scores.sum()
        )
    return total


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    window = (
        *rng.integers(CLASSES * MEMBERS, size=(2, 6, 5)),
        rng.normal(size=(HIDDEN, 5)),
    )

    def compute_loss(params):
        return gru.window_gradients(weights.like(params), *window)[0]

    params = weights.flat()
    numerical_grads = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert gru.window_gradients(weights, *window)[1] == pytest.approx(
        numerical_grads, abs=1e-5
    )


def test_hidden_state_persists_within_documents_and_resets_between_them(weights):
    rng = np.random.default_rng(2)
    documents = [
        [*rng.integers(1, 8, size).tolist(), gru.END_TOKEN]
        for size in [0, 9000, 0, 1, *rng.integers(40, size=200)]
    ]
    offsets = np.cumsum([0, *map(len, documents)])
    scores = gru.log_likelihoods(
        weights, np.concatenate(documents).astype(np.uint16), offsets
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(weights, document) for document in documents]
    )


def test_training_learns_multi_step_dependency():
    first_tokens = np.random.default_rng(3).integers(1, 3, 4000).tolist()
    tokens = np.array(
        [[first, 3, 3, 3, first + 4, gru.END_TOKEN] for first in first_tokens],
        np.uint16,
    ).ravel()
    initial_weights = gru.init_weights(np.ones((2, 4)), 8, seed=0)
    trained_weights = initial_weights.like(
        gru.train(initial_weights, tokens, window=12, learning_rate=0.1)
    )
    valid_score, invalid_score = gru.log_likelihoods(
        trained_weights,
        np.array([1, 3, 3, 3, 5, 0, 1, 3, 3, 3, 6, 0]),
        np.array([0, 6, 12]),
    )
    assert valid_score > math.log(0.3) and invalid_score < math.log(0.02)


def test_counts_and_base_scores_are_exact_including_non_broadcast_words(spark):
    texts = EDGE_CASE_TEXTS + [generate_text(seed, 80) for seed in range(60)]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    rows += [
        rows[20],
        {"doc_id": None, "text": generate_text(0, 80)},
        {"doc_id": 99, "text": generate_text(99, 12_000)},
    ]
    tokenized_docs = [
        [*(row["text"] or "").encode().lower().split(), "end"] for row in rows
    ]
    train_mask = [row["doc_id"] is not None and row["doc_id"] % 3 > 0 for row in rows]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    base_scores = [
        sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        for tokens in tokenized_docs
    ]
    expected = [
        (
            row["doc_id"],
            is_train,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        )
        for row, is_train, tokens, base_score in zip(
            rows, train_mask, tokenized_docs, base_scores
        )
    ]
    untrained_config = NetworkConfig(classes=4, learning_rate=0.0)
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result = collect_rows(
        score_documents(
            docs_df, expr("doc_id % 3 > 0"), untrained_config, common_words=30
        )
    )
    assert_same_rows([row[:-1] for row in result], expected)
    # The untrained model equals the unigram baseline, except that it adds a 0.5 pseudocount for 8 shared symbols instead of 1.
    for _, _, n_tokens, *_, base_score, score in result:
        assert score == pytest.approx(
            base_score + n_tokens * math.log10(smoothed_total / (smoothed_total + 3.5)),
            rel=1e-5,
        )


def test_word_order_affects_model_score_but_not_base_score(spark):
    texts = [generate_text(seed, 200) for seed in range(400)]
    shuffled_texts = [
        " ".join(random.Random(0).sample(text.split(), 200)) for text in texts[-10:]
    ]
    result_df = score_documents(
        make_documents_df(spark, texts + shuffled_texts), expr("doc_id < 390")
    ).filter("NOT learned")
    original_scores, shuffled_scores = np.array(
        collect_rows(result_df.orderBy("doc_id"), "base_score", "score")
    ).reshape(2, 10, 2)
    assert (
        original_scores[:, 0] == pytest.approx(shuffled_scores[:, 0])
        and (original_scores[:, 1] != shuffled_scores[:, 1]).all()
    )


def test_handles_empty_training_set(spark):
    result_df = score_documents(
        make_documents_df(spark, ["some words", None]), lit(False)
    )
    assert_same_rows(
        result_df.drop("score"), [(0, False, 3, 0, 0, 0.0), (1, False, 1, 0, 0, 0.0)]
    )
    assert score_documents(make_documents_df(spark, [])).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = language_model_scores(spark, medium_dir).filter("held_out")
    gain_per_token, win_rate = held_out_df.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    ).first()
    assert gain_per_token > 0.2 and win_rate > 0.9
