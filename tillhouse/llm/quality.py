"""A document quality classifier trained on pairwise preferences (the Bradley-Terry model).

A document's raw score (its Bradley-Terry strength) is a weighted sum of text features. The probability that one
document is preferred to another is the logistic function of their raw score difference. Training pairs match
documents labelled good with documents labelled bad. Pairwise differences leave the intercept undetermined, so
the decision threshold is chosen after training, at a quantile of the raw scores of the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import as_matrix, list_array
from tillhouse.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Columns,
    bounded_sample,
    select_keyed_texts,
    get_batch_keys,
    scan_texts,
    store,
    stored,
)
from tillhouse.llm.text_features import FEATURES, extract_text_features

# Segments per feature. Effects are piecewise linear because both low and high values can indicate poor quality.
_NUM_SEGMENTS = 4
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 25
# Number of equal-width bins in the raw score histogram, which sets the resolution of the threshold.
_HISTOGRAM_BINS = 1 << 14


@dataclass(frozen=True)
class Ranker:
    """A piecewise linear ranking model over features shifted by `low` and divided by `step`."""

    low: np.ndarray
    step: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        positive_indices: np.ndarray,
        negative_indices: np.ndarray,
    ) -> "Ranker":
        """Minimise the pairwise logistic loss with Newton's method. Pairs are row indices into `features`."""
        low, high = np.quantile(features, [0.002, 0.998], axis=0)
        ranker = cls(
            low,
            np.maximum(high - low, 0.01) / _NUM_SEGMENTS,
            np.zeros(features.shape[1] * _NUM_SEGMENTS),
        )
        basis = ranker._basis(features)
        weights = ranker.weights
        differences = basis[positive_indices] - basis[negative_indices]
        # Pairs reuse documents, so the effective sample size is that of the minority class.
        ridge = (
            _RIDGE_PENALTY
            / min(len(np.unique(positive_indices)), len(np.unique(negative_indices)))
            ** 0.5
        )
        for _ in range(_NEWTON_STEPS):
            misrank_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
            gradient = ridge * weights - misrank_prob @ differences / len(misrank_prob)
            hessian = (
                (differences.T * (misrank_prob * (1 - misrank_prob)))
                @ differences
                / len(misrank_prob)
            )
            newton_step = np.linalg.solve(
                hessian + ridge * np.eye(len(weights)), gradient
            )
            weights -= newton_step
            if np.abs(newton_step).max() < 1e-6:
                break
        return ranker

    @classmethod
    def indifferent(cls) -> "Ranker":
        """Create a ranker that gives every document a raw score of 0."""
        return cls(
            np.zeros(len(FEATURES)),
            np.ones(len(FEATURES)),
            np.zeros(len(FEATURES) * _NUM_SEGMENTS),
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Compute the raw score for each row of `features`."""
        return (self._basis(features) * self.weights).sum(axis=1)

    def _basis(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - self.low) / self.step
        return np.clip(scaled[:, :, None] - np.arange(_NUM_SEGMENTS), 0, 1).reshape(
            len(features), len(self.weights)
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    score_threshold: float = 0.7,
    reject_share: float | None = None,
    max_examples: int = 10_000,
    num_pairs: int = 40_000,
) -> DataFrame:
    """Train on `labels` (`doc_id`; `quality` 1 or 0) and score every document using only its text.

    Null, conflicting and unmatched labels are ignored. If either class has no examples, no model is trained
    and every document is kept. Null and empty texts are scored like any other, and identical texts get
    identical scores.

    Args:
        score_threshold: The output score that the decision threshold is mapped to.
        reject_share: The corpus quantile below which documents are rejected. Defaults to the quantile that
            misclassifies the fewest labelled documents, so that nothing is dropped from a clean corpus.
        max_examples: Maximum number of training documents per class.
        num_pairs: Number of preference pairs sampled from the training documents.

    Returns:
        Each row's key, raw score as `strength`, `score` between 0 and 1, and `keep` (`score >= score_threshold`).
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("share"))
    )
    consistent_labels = mean_labels.filter(F.col("share").isin(0, 1)).select(
        "doc_id", (F.col("share") == 1).alias("good")
    )
    doc_features = scan_texts(
        select_keyed_texts(docs),
        _extract_features,
        f"{KEY_SCHEMA}, features array<float>",
    )
    with stored(
        doc_features.join(consistent_labels, "doc_id", "left"), "features"
    ) as features:
        ranker = _fit_on_labels(features, max_examples, num_pairs)
        raw_scores = store(
            features.select(
                *KEY_COLUMNS, "good", _build_raw_score(ranker).alias("strength")
            ),
            "strengths",
        )
    raw_threshold = _compute_threshold(
        raw_scores,
        max(np.abs(ranker.weights).sum(), 1.0) / _HISTOGRAM_BINS,
        reject_share,
    )
    score = 1 / (
        1
        + F.exp(
            raw_threshold
            - math.log(score_threshold / (1 - score_threshold))
            - F.col("strength")
        )
    )
    return raw_scores.select(
        *KEY_COLUMNS,
        "strength",
        score.alias("score"),
        (score >= score_threshold).alias("keep"),
    )


def _extract_features(batch: pa.RecordBatch) -> Columns:
    values = extract_text_features(batch["text"]).astype(np.float32).ravel()
    return {
        **get_batch_keys(batch),
        "features": list_array(values, np.full(batch.num_rows, len(FEATURES))),
    }


def _fit_on_labels(features: DataFrame, max_examples: int, num_pairs: int) -> Ranker:
    class_counts = features.agg(
        F.count_if(F.col("good")), F.count_if(~F.col("good"))
    ).first()
    if not all(class_counts):
        return Ranker.indifferent()
    class_dfs = (
        features.filter(condition).select("doc_id", "features")
        for condition in (F.col("good"), ~F.col("good"))
    )
    positives, negatives = (
        as_matrix(
            bounded_sample(class_df, "doc_id", max_examples, class_count).toArrow()[
                "features"
            ],
            len(FEATURES),
        )
        for class_df, class_count in zip(class_dfs, class_counts, strict=True)
    )
    rng = np.random.default_rng(0)
    positive_indices = rng.integers(len(positives), size=num_pairs)
    negative_indices = len(positives) + rng.integers(len(negatives), size=num_pairs)
    return Ranker.fit(
        np.vstack((positives, negatives)), positive_indices, negative_indices
    )


def _build_raw_score(ranker: Ranker) -> Column:
    @F.arrow_udf("double")
    def compute_raw_score(features: pa.Array) -> pa.Array:
        return pa.array(ranker.strengths(as_matrix(features, len(FEATURES))))

    return compute_raw_score("features")


def _compute_threshold(
    raw_scores: DataFrame, bin_width: float, reject_share: float | None
) -> float:
    """Compute the raw score threshold at a corpus quantile, using a histogram of at most `_HISTOGRAM_BINS` rows."""
    count_exprs = F.count("*"), F.count_if(F.col("good")), F.count_if(~F.col("good"))
    histogram = sorted(
        raw_scores.groupBy(F.floor(F.col("strength") / bin_width))
        .agg(*count_exprs)
        .collect()
    )
    if not histogram:
        return 0.0
    bins, *bin_counts = np.array(histogram).T
    cum_total, cum_positives, cum_negatives = (
        np.append(0, np.cumsum(counts)) for counts in bin_counts
    )
    # A split point is indexed by the number of non-empty bins below it. If adjacent splits tie, use their midpoint.
    if reject_share is None:
        errors = (cum_positives - cum_negatives)[:-1]
        first_split = np.argmin(errors)
        last_split = (
            first_split
            + np.argmax(np.append(errors[first_split:], np.inf) > errors[first_split])
            - 1
        )
    else:
        first_split = last_split = (
            np.searchsorted(cum_total, reject_share * cum_total[-1], side="right") - 1
        )
    padded_bins = [bins[0] - 2, *bins, bins[-1] + 2]
    return (
        float(padded_bins[first_split] + 1 + padded_bins[last_split + 1])
        / 2
        * bin_width
    )
