"""A byte-level convolutional network for classifying document quality.

Each text is split into overlapping chunks. A chunk is embedded by applying convolutional filters,
max pooling and a hidden layer. Mean and max pooling over all chunk embeddings produce a single
probability, so low-quality content affects the score wherever it appears in the text.

Filters receive both the bytes and the distance to their next occurrence. Without that feature, they
could detect repetitive text only from words seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    iter_slices_by_size,
    concat_ranges,
)
from ordermill.llm.learning import Adam, Weights, sample_labelled_documents
from ordermill.llm.text import null_to_empty

CHUNK_SIZE = 144
STRIDE = 128
# Token id for positions past the end of a text.
PADDING_ID = 256
MAX_REPEAT_DISTANCE = 20
# Small enough for a batch's activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 48
_BYTES_PER_BATCH = 1 << 21


class _Chunks:
    """Overlapping chunks for a batch of texts. An empty text gets one padding-only chunk."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        chunk_counts = 1 + np.maximum(-((CHUNK_SIZE - np.diff(offsets)) // STRIDE), 0)
        self.first = lengths_to_offsets(chunk_counts)[:-1]
        self.text = np.repeat(np.arange(len(texts)), chunk_counts)
        self._data = data if len(data) else np.zeros(1, np.uint8)
        self._starts = offsets[self.text] + STRIDE * concat_ranges(0, chunk_counts)
        self._ends = offsets[self.text + 1]
        lengths = np.clip(self._ends - self._starts, 1, CHUNK_SIZE).astype(np.float32)
        self.share = (lengths / np.add.reduceat(lengths, self.first)[self.text])[
            :, None
        ]

    def inputs(self, width: int) -> Iterator[list[np.ndarray]]:
        """Yield the inputs to each filter tap in batches, with shape (position, chunk)."""
        for start in range(0, len(self.text), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            positions = self._starts[batch_slice] + np.arange(CHUNK_SIZE)[:, None]
            byte_values = self._data.take(positions, mode="clip").astype(np.intp)
            token_ids = np.where(
                positions < self._ends[batch_slice], byte_values, PADDING_ID
            )
            taps = [
                token_ids[tap : tap + CHUNK_SIZE - width + 1] for tap in range(width)
            ]
            yield [*taps, _compute_repeat_distances(taps)]


def _compute_repeat_distances(taps: list[np.ndarray]) -> np.ndarray:
    """Return the distance to each n-gram's next occurrence in its chunk.

    The distance is 0 if the n-gram does not recur within ``MAX_REPEAT_DISTANCE``.
    """
    ngrams = reduce(lambda acc, token_ids: acc * (PADDING_ID + 1) + token_ids, taps)
    distances = np.zeros_like(ngrams)
    for lag in range(MAX_REPEAT_DISTANCE, 0, -1):
        np.copyto(distances[:-lag], lag, where=ngrams[:-lag] == ngrams[lag:])
    return distances


@dataclass(frozen=True)
class QualityNetwork:
    """The quality classifier and its weights. An untrained network scores every text 0.5."""

    weights: Weights

    @classmethod
    def untrained(
        cls, width: int = 5, n_filters: int = 24, hidden_size: int = 32, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        weights = {
            "filters": rng.normal(0, 0.1, (width + 1, PADDING_ID + 1, n_filters)),
            "hidden": rng.normal(0, n_filters**-0.5, (n_filters, hidden_size)),
            "hidden_bias": np.full(hidden_size, 0.1),
            "output": np.zeros(2 * hidden_size),
            "output_bias": np.zeros(1),
        }
        # Make the initial filters sensitive to any repetition, so a few examples suffice to learn it.
        weights["filters"][-1, 1:] += rng.normal(0, 2, n_filters)
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    @property
    def width(self) -> int:
        """The number of bytes that a filter spans."""
        return len(self.weights["filters"]) - 1

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks = _Chunks(texts)
        pooled = np.concatenate(
            [self._responses(taps).max(0) for taps in chunks.inputs(self.width)]
        )
        return self._combine(chunks, pooled)[-1]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss.

        Max pooling routes each filter's gradient to the position of its highest activation.
        """
        chunks = _Chunks(texts)
        pooled, argmax_inputs = [], []
        for taps in chunks.inputs(self.width):
            activations = self._responses(taps)
            pooled.append(activations.max(0))
            positions = (activations == pooled[-1]).argmax(0)
            argmax_inputs.append(
                np.stack(taps)[:, positions, np.arange(len(positions))[:, None]]
            )
        pooled = np.concatenate(pooled)
        argmax_inputs = np.concatenate(argmax_inputs, axis=1)
        hidden, text_embeddings, probabilities = self._combine(chunks, pooled)

        grad_logits = ((probabilities - labels) / len(labels)).astype(hidden.dtype)
        mean_weights, max_weights = np.split(self.weights["output"], 2)
        is_max = hidden == text_embeddings[chunks.text, hidden.shape[1] :]
        max_share = (
            is_max
            / np.add.reduceat(is_max, chunks.first, dtype=hidden.dtype)[chunks.text]
        )
        grad_hidden = grad_logits[chunks.text, None] * (
            chunks.share * mean_weights + max_share * max_weights
        )
        grad_hidden *= hidden > 0
        grad_filters = np.zeros_like(self.weights["filters"])
        tap_idx, _, filter_idx = np.indices(argmax_inputs.shape, sparse=True)
        flat_idx = np.ravel_multi_index(
            (tap_idx, argmax_inputs, filter_idx), grad_filters.shape
        )
        grad_pooled = np.broadcast_to(
            grad_hidden @ self.weights["hidden"].T, flat_idx.shape
        )
        np.add.at(grad_filters.ravel(), flat_idx.ravel(), grad_pooled.ravel())
        return {
            "filters": grad_filters,
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(0),
            "output": grad_logits @ text_embeddings,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _responses(self, taps: list[np.ndarray]) -> np.ndarray:
        """Compute the convolution, with shape (position, chunk, filter).

        For one-hot encoded bytes, this reduces to a sum of table lookups.
        """
        filters = self.weights["filters"]
        activations = filters[0].take(taps[0], axis=0)
        for tap_weights, tap_inputs in zip(filters[1:], taps[1:]):
            activations += tap_weights.take(tap_inputs, axis=0)
        return activations

    def _combine(self, chunks: _Chunks, pooled: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the chunk embeddings, text embeddings and per-text probabilities."""
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        mean = np.add.reduceat(hidden * chunks.share, chunks.first)
        text_embeddings = np.hstack([mean, np.maximum.reduceat(hidden, chunks.first)])
        logits = (
            text_embeddings.astype(np.float64) @ self.weights["output"]
            + self.weights["output_bias"]
        )
        return hidden, text_embeddings, 0.5 + 0.5 * np.tanh(logits / 2)


def fit_network(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    steps: int = 600,
    batch_size: int = 32,
    seed: int = 0,
) -> QualityNetwork:
    """Train a network to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) from text alone.

    Training uses a sample of at most ``max_rows`` untruncated texts, up to ``max_bytes`` in total.
    Texts larger than 1% of ``max_bytes`` are excluded. If there are no usable labels, the network
    is returned untrained.
    """
    text_bytes = F.octet_length("text")
    examples = (
        sample_labelled_documents(documents, labels, max_rows)
        .filter(text_bytes <= max_bytes // 100)
        .withColumn("bytes_so_far", F.sum(text_bytes).over(Window.orderBy("draw")))
        .filter(F.col("bytes_so_far") <= max_bytes)
        .select("draw", "quality", F.col("text").cast("binary"))
        .toArrow()
        .sort_by("draw")
    )
    network = QualityNetwork.untrained(seed=seed)
    if examples.num_rows:
        texts = examples["text"].combine_chunks()
        quality = examples["quality"].to_numpy()
        _train(network, texts, quality, steps, batch_size, np.random.default_rng(seed))
    return network


def score_quality(
    documents: DataFrame, network: QualityNetwork, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently on its full text, without a shuffle, so duplicate rows and rows
    with a null id are preserved. A null text is scored as an empty string.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        scores = [
            network.probabilities(texts[batch])
            for batch in iter_slices_by_size(texts, _BYTES_PER_BATCH)
        ]
        return pa.array(np.concatenate(scores))

    scored = documents.withColumn("score", predict_proba(null_to_empty("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _train(
    network: QualityNetwork,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    batch_size: int,
    rng: np.random.Generator,
) -> None:
    """Train ``network`` in place with class-balanced sampling.

    Low-quality texts are rare, so both classes are sampled equally often and the output bias is
    corrected for the class prior afterwards. Within a class, short texts are oversampled because
    they are the hardest to classify and the cheapest to process.
    """
    is_good = labels >= 0.5
    class_counts = np.maximum(np.bincount(is_good, minlength=2), 1)
    sample_weights = (np.diff(flatten_bytes(texts)[1]) + CHUNK_SIZE) ** -0.5
    sample_weights /= np.bincount(is_good, sample_weights)[is_good.astype(int)]
    optimiser = Adam(network.weights)
    batches = rng.choice(
        len(texts), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches):
        gradients = network.gradients(texts.take(batch), labels[batch])
        optimiser.step(gradients, rate=0.02 * min(1, 2 * (1 - step / steps)))
    network.weights["output_bias"] += np.log(class_counts[1] / class_counts[0])
