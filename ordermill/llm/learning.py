"""Shared training utilities: bounded sampling of labelled texts and the Adam optimizer."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.text import null_to_empty

Weights = dict[str, np.ndarray]


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` full texts, each with its ``quality`` and a pseudorandom ``draw``.

    The sample depends only on the ids, not on partitioning or row order. Labels that are null or
    have no matching document are ignored, and multiple labels for a document are averaged. Texts
    with the same id are deduplicated, keeping the first in sort order.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("quality"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", null_to_empty("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "quality")
        .agg(F.min("text").alias("text"))
    )


class SparseGradient(NamedTuple):
    """A gradient that is zero except at the indices in ``rows``, which must be unique."""

    rows: np.ndarray
    values: np.ndarray


Gradients = dict[str, np.ndarray | SparseGradient]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Gradients, rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            state = [self._weights[name], self._mean[name], self._square[name]]
            if isinstance(gradient, SparseGradient):
                state_rows = [array.take(gradient.rows, axis=0) for array in state]
                _apply_adam_update(*state_rows, gradient.values, rate)
                for array, updated_rows in zip(state, state_rows):
                    array[gradient.rows] = updated_rows
            else:
                _apply_adam_update(*state, gradient, rate)


def _apply_adam_update(
    weights: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    gradient: np.ndarray,
    rate: float,
) -> None:
    first_moment += 0.1 * (gradient - first_moment)
    second_moment += 0.01 * (gradient * gradient - second_moment)
    weights -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
