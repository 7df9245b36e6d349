"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Binary n-gram features are scaled by their log-count ratio between good and bad texts, and a linear hinge-loss
model is fitted to them by dual coordinate descent (Hsieh et al., 2008).
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from milkshed.llm.tasks import broadcast_model, utf8_bytes
from milkshed.llm.texts import HASH_MULTIPLIER, split_overlapping_chunks, run_starts
from milkshed.sources.folders import materialize

FEATURE_BITS = 20
CALIBRATION_FOLDS = 3

_WORD_NGRAM, _SHAPE_NGRAM = 2, 3
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)


def ngram_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct hashed n-grams of the full text: up to two words or three word shapes each.

    A word shape keeps punctuation, collapses runs of capitals, other letters and digits, and records
    whether the word repeats the previous one. Shapes generalise to words not seen in training.
    """
    features = np.empty(0, np.int32)
    for chunk in split_overlapping_chunks(text, overlap=_SHAPE_NGRAM):
        words = _word_hashes(chunk)
        char_classes = np.frombuffer(chunk.translate(_WORD_SHAPE_TABLE), np.uint8)
        shapes = ~_word_hashes(char_classes[run_starts(char_classes)].tobytes())
        shapes[1:] -= words[1:] == words[:-1]
        features = np.sort(
            np.concatenate(
                [
                    features,
                    *_hash_ngrams(words, _WORD_NGRAM),
                    *_hash_ngrams(shapes, _SHAPE_NGRAM),
                ]
            )
        )
        features = features[run_starts(features)]
    return features


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def _hash_ngrams(tokens: np.ndarray, max_length: int) -> list[np.ndarray]:
    hashes = [tokens * HASH_MULTIPLIER]
    for length in range(1, max_length):
        hashes.append((hashes[-1][:-1] ^ tokens[length:]) * HASH_MULTIPLIER)
    return [
        (ngrams >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for ngrams in hashes
    ]


@dataclass(frozen=True)
class SupportVectorModel:
    """A linear SVM over binary features that are scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return (
            float(
                (
                    self.weights.take(features) * _scale_features(self.ratios, features)
                ).sum()
            )
            + self.bias
        )


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    values = ratios.take(features)
    return values / (math.sqrt(np.square(values).sum()) or 1.0)


def log_count_ratios(examples: Sequence[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good texts to that in bad texts.

    Both counts are smoothed in proportion to the class size, so an unseen feature gets 0.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for features, label in zip(examples, is_good):
        counts[int(label), features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 1 / totals.min()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def fit_support_vectors(
    examples: Sequence[np.ndarray],
    is_good: np.ndarray,
    cost: float = 1.0,
    tolerance: float = 0.1,
) -> SupportVectorModel:
    """Minimise the L2-regularised hinge loss by dual coordinate descent with exact steps.

    Examples whose dual variable stays at a bound are skipped until the active set converges (shrinking).
    Fitting stops only when a pass over all examples finds no projected gradient above ``tolerance``.
    """
    ratios = log_count_ratios(examples, is_good)
    weights = np.zeros(1 << FEATURE_BITS)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    active = list(range(len(examples)))
    while active:
        max_gradient, updated = 0.0, []
        for index in rng.permutation(active).tolist():
            features = examples[index].astype(np.intp)
            sign = 1.0 if is_good[index] else -1.0
            values = _scale_features(ratios, features).astype(float)
            feature_weights = weights.take(features)
            gradient = sign * (feature_weights @ values + bias) - 1
            dual = min(max(duals[index] - gradient / (values @ values + 1), 0.0), cost)
            if step := sign * (dual - duals[index]):
                weights[features] = feature_weights + step * values
                bias, duals[index], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                updated.append(index)
        if max_gradient > tolerance:
            active = updated
        else:
            active = list(range(len(examples))) if len(active) < len(examples) else []
    return SupportVectorModel(ratios, weights.astype(np.float32), float(bias))


@dataclass(frozen=True)
class QualityClassifier:
    """A linear SVM with a logistic calibration that converts its margins to probabilities."""

    model: SupportVectorModel
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = np.array(
            [self.model.margin(ngram_features(text.as_py())) for text in texts], float
        )
        return _logistic(self.slope * margins + self.intercept)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, regularised towards slope 1 and intercept 0.

    Each step minimises an upper bound on the loss, so it cannot overshoot.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    inverse_curvature = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = prior
    while True:
        step = inverse_curvature @ (
            inputs.T @ (_logistic(inputs @ params) - targets) + params - prior
        )
        params = params - step
        if np.abs(step).max() < 1e-4:
            return float(params[0]), float(params[1])


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_features: int = 20_000_000,
    cost: float = 1.0,
) -> QualityClassifier:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The training sample is capped at ``max_examples`` documents, selected in order of their id hash, and at
    ``max_features`` n-gram features in total. Null ids and other labels are ignored. Duplicate ids
    count once, with their lowest label. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", xxhash64("doc_id"))
    sampled_labels = matched_labels.orderBy("draw").limit(max_examples)

    @arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [ngram_features(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features_df = texts.select(
        "draw", "good", extract_packed_features(utf8_bytes()).alias("features")
    )
    sample = materialize(
        features_df.groupBy("draw", "good").agg(F.min("features").alias("features"))
    )
    sizes = (
        sample.select("draw", (F.length("features") / 4).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    if over_limit := sizes["draw"].filter(
        np.cumsum(sizes["size"].to_numpy()) > max_features
    ):
        sample = sample.filter(col("draw") < over_limit[0].as_py())
    collected = sample.toArrow()
    order = np.argsort(collected["draw"].to_numpy())
    examples = [
        np.frombuffer(collected["features"][index].as_buffer(), np.int32)
        for index in order
    ]
    is_good = collected["good"].to_numpy().astype(bool)[order]

    # Margins on training examples are overconfident, so calibrate on out-of-fold margins.
    margins = np.zeros(len(examples))
    folds = np.arange(len(examples)) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = fit_support_vectors(
            [examples[index] for index in train_indices], is_good[train_indices], cost
        )
        margins[folds == fold] = [
            model.margin(features) for features in examples[fold::CALIBRATION_FOLDS]
        ]
    slope, intercept = _fit_platt_scaling(margins, is_good)
    calibration = (slope, intercept) if slope > 0 else (1.0, 0.0)
    return QualityClassifier(fit_support_vectors(examples, is_good, cost), *calibration)


def quality_score(
    spark: SparkSession, classifier: QualityClassifier, text: str | Column = "text"
) -> Column:
    """Return the probability that the full text is good. Null is scored as empty text, using only the bias."""
    get_classifier = broadcast_model(spark, classifier)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(get_classifier().probabilities(texts))

    return score(utf8_bytes(text))


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add the ``quality_score`` as ``score``, and ``predicted``: 1 at or above the threshold, otherwise 0.

    Null, empty and blank texts all get the same score, and long texts are never truncated. All rows are kept,
    including duplicates. Other columns are preserved, but ``score`` and ``predicted`` are overwritten. An empty
    input returns an empty result.
    """
    scored = docs.withColumn("score", quality_score(docs.sparkSession, classifier))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose ``quality_score`` is at least the threshold, unchanged. Requires no shuffle."""
    return docs.filter(quality_score(docs.sparkSession, classifier) >= threshold)
