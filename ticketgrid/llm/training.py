"""Shared classifier utilities for sampling labelled examples and calibrating scores."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm.kernels import sanitize_text
from ticketgrid.llm.tables import bounded_sample, stored

# Weak regularization keeps the slopes finite when the classes are perfectly separable.
_L2_PENALTY = 0.01


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``text`` and boolean ``label`` for up to `max_rows` labelled document ids.

    Labels other than 0 and 1, null ids and empty texts are dropped. Conflicting labels for an id
    resolve to 1. The limit allows the labels to be broadcast, which avoids shuffling the corpus.
    """
    label_value = F.col(label_col).try_cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label_value.isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(label_value) == 1).alias("label")
    )
    sampled_labels = F.broadcast(bounded_sample(doc_labels, "doc_id", max_rows))
    examples = (
        docs.select("doc_id", "text")
        .filter(F.col("text") != "")
        .join(sampled_labels, "doc_id")
    )
    return examples.select(sanitize_text("text").alias("text"), "label")


def materialize_examples(examples: DataFrame, name: str, max_rows: int) -> DataFrame:
    """Materialize distinct examples, capped at `max_rows` because one id can match many rows."""
    examples = stored(examples, name)
    sample = bounded_sample(examples, F.xxhash64("text", "label"), max_rows)
    if sample is examples:
        return examples
    return stored(
        sample.repartition(examples.sparkSession.sparkContext.defaultParallelism), name
    )


@dataclass(frozen=True)
class Calibration:
    """A logistic curve that maps a classifier's raw scores to the probability of label 1."""

    slopes: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame, scores: Sequence[Column], prior: float) -> Self:
        """Fit the curve to a bounded sample from `sample_labelled_examples`.

        If the scores are constant or either class is missing, the curve is flat at the positive
        rate, smoothed with one pseudo-example whose label is `prior`.
        """
        names = [f"measure{i}" for i in range(len(scores))]
        table = examples.select(*scores, "label").toDF(*names, "label").toArrow()
        *columns, labels = map(
            np.asarray, table.sort_by([(n, "ascending") for n in names])
        )
        features = np.column_stack(columns)
        n_positive = int(labels.sum())
        n_negative = int((~labels).sum())
        if not (n_positive and n_negative and np.ptp(features, axis=0).any()):
            return cls(
                (0.0,) * len(scores),
                math.log((n_positive + prior) / (n_negative + 1 - prior)),
            )
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-9
        weights = _logistic_regression((features - mean) / scale, labels)
        slopes = weights[:-1] / scale
        return cls(tuple(slopes.tolist()), float(weights[-1] - slopes @ mean))

    def probability(self, scores: Sequence[Column]) -> Column:
        """Convert raw scores to a calibrated probability between 0 and 1."""
        terms = (
            score * slope for score, slope in zip(scores, self.slopes, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with step halving, and return the slopes followed by the intercept."""
    design = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (design.T * (probs * (1 - probs))) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + _L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights) + 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-10:
            break
    return weights
