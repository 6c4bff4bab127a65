"""A small causal self-attention network over subword IDs, with backpropagation, in NumPy.

A single attention head with learned relative position biases feeds a residual stream. The output
is class-factored (Goodman, 2001): the network predicts the class of the next subword, and corpus
counts give the subword's probability within that class. This keeps probabilities normalised over
the full vocabulary while being cheap enough to train on and score every token of a corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ordermill.llm.batches import concat_ranges
from ordermill.llm.learning import Gradients, SparseGradient, Weights

# Each window scores STRIDE tokens and uses OVERLAP preceding tokens as additional context.
STRIDE = 16
OVERLAP = 8
WINDOW = OVERLAP + STRIDE
_DISTANCE = OVERLAP + np.arange(STRIDE)[:, None] - np.arange(WINDOW)
_IS_VISIBLE = _DISTANCE >= 0
# Scores are base-2 logits. Up to this magnitude, exp2 stays well within the float32 range.
_MAX_EXPONENT = 40.0
_LOG_2 = math.log(2)


class WindowBatch(NamedTuple):
    """A batch of windows, each with a ``text`` index, ``WINDOW + 1`` tokens and a scoring mask."""

    text: np.ndarray
    tokens: np.ndarray
    is_scored: np.ndarray


class _ForwardPass(NamedTuple):
    rows: np.ndarray
    inputs: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    stream: np.ndarray
    of_target: np.ndarray
    odds: np.ndarray
    total: np.ndarray
    targets: np.ndarray


def iter_window_batches(
    tokens: np.ndarray,
    offsets: np.ndarray,
    boundary_token: int,
    batch_size: int,
    rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows that score each token exactly once.

    Windows never span the texts delimited by ``offsets``: each text is padded on both sides with
    ``boundary_token``.
    """
    lengths = np.diff(offsets)
    window_counts = -(-lengths // STRIDE)
    text_ids = np.repeat(np.arange(len(lengths)), window_counts)
    window_offsets = STRIDE * concat_ranges(0, window_counts)
    padded = np.insert(tokens, np.repeat(offsets, WINDOW), boundary_token)
    starts = offsets[text_ids] + WINDOW * (text_ids + 1) + window_offsets - OVERLAP - 1
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 1)
    order = np.arange(len(text_ids)) if rng is None else rng.permutation(len(text_ids))
    text_ids, starts, remaining = (
        text_ids[order],
        starts[order],
        (lengths[text_ids] - window_offsets)[order],
    )
    for batch_start in range(0, len(text_ids), batch_size):
        rows = slice(batch_start, batch_start + batch_size)
        yield WindowBatch(
            text_ids[rows],
            windows[starts[rows]],
            np.arange(STRIDE) < remaining[rows, None],
        )


@dataclass(frozen=True)
class AttentionModel:
    """A single-head attention language model with a class-factored softmax.

    ``row``, ``group`` and ``log_share`` map each subword ID to its embedding row, its class and
    its log probability within that class.
    """

    row: np.ndarray
    group: np.ndarray
    log_share: np.ndarray
    weights: Weights

    @classmethod
    def from_counts(
        cls,
        counts: np.ndarray,
        lexical_order: np.ndarray,
        dim: int = 16,
        groups: int = 64,
    ) -> "AttentionModel":
        """Create an untrained model that predicts smoothed unigram frequencies.

        Classes are contiguous ranges of the lexicographically sorted vocabulary with roughly equal
        counts, so predicting a class predicts the next subword's prefix. Unseen subwords share
        an embedding.
        """
        probs = (counts + 0.05) / (counts + 0.05).sum()
        cdf_midpoints = np.cumsum(probs[lexical_order]) - probs[lexical_order] / 2
        class_ids = np.empty(len(counts), np.intp)
        class_ids[lexical_order] = np.unique(
            (cdf_midpoints * groups).astype(int), return_inverse=True
        )[1]
        class_probs = np.bincount(class_ids, probs)
        rng = np.random.default_rng(0)
        weights = {
            "embeddings": rng.normal(0, 0.3, (np.count_nonzero(counts) + 1, dim)),
            "query": rng.normal(0, 0.1 / dim, (dim, dim)),
            "distance": -np.log2(1 + np.arange(WINDOW)),
            "value": rng.normal(0, 1 / dim, (dim, dim)),
            # The residual stream's last component is always 1, so the last row acts as the bias.
            "output": np.vstack(
                [np.zeros((dim - 1, len(class_probs))), np.log2(class_probs)]
            ),
        }
        return cls(
            np.cumsum(counts > 0) * (counts > 0),
            class_ids,
            np.log(probs / class_probs[class_ids]),
            {name: value.astype(np.float32) for name, value in weights.items()},
        )

    def log_probabilities(self, batch: WindowBatch) -> np.ndarray:
        """Return the natural log probability of each scored token per window, or 0 for padding."""
        forward = self._forward(batch)
        class_log_probs = _LOG_2 * forward.of_target - np.log(forward.total)
        in_class_log_probs = self.log_share.take(batch.tokens[:, -STRIDE:])
        return (
            class_log_probs.reshape(-1, STRIDE) + in_class_log_probs
        ) * batch.is_scored

    def gradients(self, batch: WindowBatch) -> Gradients:
        """Return the gradients of the mean negative log-likelihood of the scored tokens."""
        forward = self._forward(batch)
        weights = self.weights
        batch_size, _, dim = forward.inputs.shape
        loss_weights = batch.is_scored.ravel() * forward.total.dtype.type(
            _LOG_2 / batch.is_scored.sum()
        )
        # Apply the scale to the narrow matrices instead of the wide error matrix.
        errors = forward.odds
        scale = np.repeat(loss_weights / forward.total, dim).reshape(-1, dim)
        errors.ravel()[forward.targets] -= forward.total
        grad_output = (
            _split_into_tiles(forward.stream * scale).transpose(0, 2, 1)
            @ _split_into_tiles(errors)
        ).sum(0)
        grad_stream = (_split_into_tiles(errors) @ weights["output"].T.copy()).reshape(
            -1, dim
        ) * scale
        grad_stream[:, -1] = 0

        grad_context = grad_stream @ weights["value"].T.copy()
        expected_grad = np.einsum("ts,ts->t", grad_context, forward.context).reshape(
            batch_size, STRIDE, 1
        )
        grad_context = grad_context.reshape(batch_size, STRIDE, dim)
        grad_scores = grad_context @ forward.keys
        grad_scores -= expected_grad
        grad_scores *= forward.attention
        grad_scores *= _LOG_2
        grad_queries = (grad_scores @ forward.inputs).reshape(-1, dim)
        grad_inputs = forward.attention.transpose(0, 2, 1) @ grad_context
        grad_inputs += grad_scores.transpose(0, 2, 1) @ forward.queries
        grad_query_inputs = grad_stream + grad_queries @ weights["query"].T.copy()
        grad_inputs[:, OVERLAP:] += grad_query_inputs.reshape(batch_size, STRIDE, dim)
        return {
            "embeddings": _sum_by_row_index(
                forward.rows.ravel(), grad_inputs.reshape(-1, dim)
            ),
            "query": forward.own.T @ grad_queries,
            "distance": np.bincount(
                _DISTANCE[_IS_VISIBLE], grad_scores.sum(0)[_IS_VISIBLE]
            ),
            "value": forward.context.T @ grad_stream,
            "output": grad_output,
        }

    def _forward(self, batch: WindowBatch) -> _ForwardPass:
        """Run the forward pass.

        With a single head, the key projection is absorbed into ``query`` and the attention output
        projection into ``value``.
        """
        weights = self.weights
        rows = self.row.take(batch.tokens[:, :-1])
        inputs = weights["embeddings"].take(rows, axis=0)
        batch_size, _, dim = inputs.shape
        query_inputs = inputs[:, OVERLAP:].reshape(-1, dim)
        queries = (query_inputs @ weights["query"]).reshape(batch_size, STRIDE, dim)
        keys = inputs.transpose(0, 2, 1).copy()
        attention = queries @ keys
        np.exp2(
            attention.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=attention), out=attention
        )
        attention *= np.exp2(weights["distance"][_DISTANCE]) * _IS_VISIBLE
        attention *= (1 / _row_sums(attention.reshape(-1, WINDOW))).reshape(
            batch_size, STRIDE, 1
        )
        context = (attention @ inputs).reshape(-1, dim)
        stream = query_inputs + context @ weights["value"]
        stream[:, -1] = 1
        target_classes = self.group.take(batch.tokens[:, -STRIDE:]).ravel()
        targets = np.arange(len(stream)) * weights["output"].shape[1] + target_classes
        activations = (
            rows,
            inputs,
            keys,
            query_inputs,
            queries,
            attention,
            context,
            stream,
        )
        return _ForwardPass(
            *activations,
            *_compute_softmax_terms(stream, weights["output"], targets),
            targets
        )


def _split_into_tiles(matrix: np.ndarray) -> np.ndarray:
    """Split ``matrix`` into tiles, since BLAS multiplies small matrices without copying them."""
    return matrix.reshape(STRIDE, -1, matrix.shape[1])


def _sum_by_row_index(rows: np.ndarray, values: np.ndarray) -> SparseGradient:
    row_to_index = np.bincount(rows)
    unique_rows = np.flatnonzero(row_to_index > 0)
    row_to_index[unique_rows] = np.arange(len(unique_rows))
    indices = row_to_index.take(rows)
    sums = np.zeros((len(unique_rows), values.shape[1]), values.dtype)
    # View column pairs as complex numbers to accumulate two columns per call.
    complex_dtype = np.promote_types(values.dtype, np.complex64)
    for total, column in zip(sums.view(complex_dtype).T, values.view(complex_dtype).T):
        np.add.at(total, indices, column)
    return SparseGradient(unique_rows, sums)


def _compute_softmax_terms(
    stream: np.ndarray, output_weights: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the logits of the ``targets``, all exponentiated logits, and their row sums.

    The row maximum is subtracted only when needed for numerical stability, which is rare.
    """
    for subtract_max in (False, True):
        scores = (_split_into_tiles(stream) @ output_weights).reshape(len(stream), -1)
        if subtract_max:
            scores -= scores.max(1, keepdims=True)
        target_logits = scores.take(targets)
        with np.errstate(over="ignore", invalid="ignore"):
            sum_exp = _row_sums(np.exp2(scores, out=scores))
        if 2**-_MAX_EXPONENT < sum_exp.min() <= sum_exp.max() < 2**_MAX_EXPONENT:
            break
    return target_logits, scores, sum_exp


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
