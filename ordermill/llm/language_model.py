"""Score texts with a self-attention model and a unigram baseline, both trained on a corpus.

Spark counts all words in the training texts, and the corpus is tokenized once and materialized.
The model is warmed up on a small sample of the training texts, then trained for one epoch on all of
them, in shards that start from the same weights and whose results are averaged (McDonald, Hall and
Mann, 2010). Texts are split into words on whitespace, with ASCII letters lowercased and one
end-of-sequence (EOS) token appended.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordermill.llm.attention import AttentionModel, iter_window_batches
from ordermill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_batches_by_size,
    lengths_to_offsets,
    iter_slices_by_size,
    split_words,
)
from ordermill.llm.frames import stored
from ordermill.llm.learning import Adam
from ordermill.llm.text import null_to_empty
from ordermill.operators.sizes import repartition_for_parallelism

TOKENIZER_FILE = "piece_bpe_32k.model"
# The word count table represents the EOS token as an empty word.
END_TOKEN = b""
_TOKEN_ID_DTYPE = np.dtype("<u2")
_MAX_COMMON_WORD_BYTES = 32
_BYTES_PER_BATCH = 1 << 22
_WINDOWS_PER_BATCH = 128
_WARM_UP_EPOCHS = 2


@dataclass(frozen=True)
class Lexicon:
    """The tokenizer and the most common words with their counts and subwords, sent to each task."""

    tokenizer: SentencePieceProcessor
    words: pa.BinaryArray
    counts: np.ndarray
    subwords: pa.ListArray

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's subword ids, token count, common-word log count sum and rare words."""
        words = split_words(texts)
        lexicon_indices = (
            pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        )
        is_rare = lexicon_indices < 0
        rare_subwords = _encode_subwords(self.tokenizer, words.distinct.filter(is_rare))
        lookup_indices = np.where(
            is_rare, len(self.words) + np.cumsum(is_rare) - 1, lexicon_indices
        )
        subwords = (
            pa.concat_arrays([self.subwords, rare_subwords])
            .take(lookup_indices)
            .take(words.codes)
        )
        offsets = subwords.offsets.to_numpy()[words.offsets]
        ids = np.insert(
            subwords.values.to_numpy(), offsets[1:], self.tokenizer.eos_id()
        )

        log_counts = np.log10(np.append(self.counts, 0)[lexicon_indices] + 1).take(
            words.codes
        )
        rare_positions = np.flatnonzero(is_rare.take(words.codes))
        rare_words = words.distinct.take(words.codes[rare_positions])
        fields = {
            "subwords": to_binary_array(ids, ids.itemsize * (np.diff(offsets) + 1)),
            "n_tokens": np.diff(words.offsets) + 1,
            "log_counts": [
                values.sum() for values in np.split(log_counts, words.offsets[1:-1])
            ],
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, words.offsets), rare_words
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Vocabulary:
    """Corpus counts. ``rare_words`` has the ``word`` and ``count`` of words not in the lexicon."""

    lexicon: Lexicon
    rare_words: DataFrame
    subword_counts: np.ndarray
    tokens: int
    distinct_tokens: int


def count_words(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_common_words: int = 1 << 18,
) -> Vocabulary:
    """Count the words and subwords in all texts, including duplicates. Null texts count as empty.

    ``tokenizer_path`` is a SentencePiece model of at most 65,536 pieces, by default
    ``TOKENIZER_FILE`` in the ``TOKENIZER_DIR`` directory. At most ``max_common_words`` are sent to
    the tasks and the rest are looked up with a join; this limit does not affect scores.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = SentencePieceProcessor(model_file=str(path))
    counts = stored(
        _aggregate_word_counts(documents.select(null_to_empty("text").alias("text")))
    )
    is_common, n_tokens, n_distinct = _build_common_word_filter(
        counts, max_common_words
    )
    common_words = counts.filter(is_common).toArrow()
    words = common_words["word"].combine_chunks()
    lexicon = Lexicon(
        tokenizer,
        words,
        common_words["count"].to_numpy(),
        _encode_subwords(tokenizer, words),
    )
    subword_counts = _count_subwords(counts, tokenizer)
    return Vocabulary(
        lexicon, counts.filter(~is_common), subword_counts, n_tokens, n_distinct
    )


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full text and materialize it with its ``doc_id`` for training and scoring.

    A null text is treated as empty and encodes to just the EOS token.
    """
    lexicon = vocabulary.lexicon

    @F.arrow_udf(
        "subwords binary, n_tokens bigint, log_counts double, rare array<binary>"
    )
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                lexicon.encode(texts[chunk])
                for chunk in iter_slices_by_size(texts, _BYTES_PER_BATCH)
            ]
        )

    texts = repartition_for_parallelism(
        documents.select("doc_id", null_to_empty("text").alias("text")), "doc_id"
    )
    encoded = texts.withColumn("encoded", encode("text")).select("doc_id", "encoded.*")
    return stored(encoded.withColumn("number", F.monotonically_increasing_id()))


def train_network(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    warm_up_tokens: int = 1 << 18,
    shard_tokens: int = 1 << 22,
) -> AttentionModel:
    """Train on every token of the ``encoded`` texts. The result is independent of partitioning.

    The warm-up uses about ``warm_up_tokens`` words, and each shard about ``shard_tokens``. With an
    empty corpus, all subwords are equally likely.
    """
    tokenizer = vocabulary.lexicon.tokenizer
    n_tokens = vocabulary.tokens
    lexicographic_order = np.argsort(
        tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
    )
    model = AttentionModel.from_counts(vocabulary.subword_counts, lexicographic_order)
    texts = encoded.select(F.xxhash64("doc_id", "subwords").alias("draw"), "subwords")
    warm_up_sample = texts.filter(
        F.pmod("draw", F.lit(n_tokens // warm_up_tokens + 1)) == 0
    )
    model = _train_and_average_shards(
        model, warm_up_sample, tokenizer.eos_id(), 1, _WARM_UP_EPOCHS, rate=0.02
    )
    return _train_and_average_shards(
        model, texts, tokenizer.eos_id(), n_tokens // shard_tokens + 1, 1, rate=0.003
    )


def score_texts(
    encoded: DataFrame, vocabulary: Vocabulary, model: AttentionModel
) -> DataFrame:
    """Return ``doc_id``, ``n_subwords`` and ``score`` (the model's log10 probability) for each row.

    Also returns the baseline's ``n_tokens`` (words plus EOS), ``n_known`` (in-vocabulary tokens)
    and ``base_score`` (unigram log10 probability with add-one smoothing). Scores depend only on a
    row's text, not on its id.
    """
    eos_id = vocabulary.lexicon.tokenizer.eos_id()

    @F.arrow_udf("double")
    def log_probability(subwords: pa.Array) -> pa.Array:
        scores = np.zeros(len(subwords))
        for chunk in iter_slices_by_size(subwords, _BYTES_PER_BATCH):
            for batch in iter_window_batches(
                *_unpack_token_ids(subwords[chunk]), eos_id, _WINDOWS_PER_BATCH
            ):
                np.add.at(
                    scores[chunk], batch.text, model.log_probabilities(batch).sum(1)
                )
        return pa.array(scores / math.log(10))

    rare_word_stats = (
        encoded.select("number", F.explode("rare").alias("word"))
        .join(vocabulary.rare_words.hint("shuffle_hash"), "word")
        .groupBy("number")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("more"),
        )
    )
    scored = encoded.withColumns(
        {
            "n_rare": F.size("rare"),
            "n_subwords": (F.length("subwords") / _TOKEN_ID_DTYPE.itemsize).cast(
                "long"
            ),
            "score": log_probability("subwords"),
        }
    )
    eos_count = int(vocabulary.subword_counts[eos_id])
    log_total = math.log10(vocabulary.tokens + vocabulary.distinct_tokens + 1)
    log_counts = F.col("log_counts") + F.zeroifnull("more") + math.log10(eos_count + 1)
    n_known = (
        F.col("n_tokens")
        - F.col("n_rare")
        + F.zeroifnull("known")
        - int(eos_count == 0)
    )
    return scored.join(rare_word_stats, "number", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        "n_subwords",
        "score",
    )


def _unpack_token_ids(subwords: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(subwords)
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


def _encode_subwords(
    tokenizer: SentencePieceProcessor, words: pa.BinaryArray
) -> pa.ListArray:
    ids = (
        tokenizer.encode(words.to_numpy(False).tolist(), num_threads=1)
        if len(words)
        else []
    )
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE),
    )


def _aggregate_word_counts(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", 4 * _BYTES_PER_BATCH):
            words = split_words(batch["text"])
            yield pa.record_batch(
                [words.distinct, np.bincount(words.codes)], ["word", "count"]
            )
            yield pa.record_batch([[END_TOKEN], [batch.num_rows]], ["word", "count"])

    partial_counts = texts.mapInArrow(count_partition, "word binary, count bigint")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_common_word_filter(
    counts: DataFrame, max_words: int
) -> tuple[Column, int, int]:
    """Build a predicate that selects up to ``max_words`` of the most common short words.

    Returns the predicate, the total token count and the distinct token count.
    """
    is_short = F.length("word").between(1, _MAX_COMMON_WORD_BYTES)
    bucket = F.when(is_short, F.floor(4 * F.log2("count"))).otherwise(-1)
    histogram = sorted(
        counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    bucket_ids, distinct_counts, token_counts = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    cutoff = bucket_ids[np.cumsum(distinct_counts) > max_words].max(initial=-1)
    return bucket > int(cutoff), int(token_counts.sum()), int(distinct_counts.sum())


def _count_subwords(counts: DataFrame, tokenizer: SentencePieceProcessor) -> np.ndarray:
    vocab_size = tokenizer.vocab_size()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size)
        for batch in batches:
            subwords = _encode_subwords(tokenizer, batch["word"])
            occurrences = batch["count"].to_numpy()
            weights = np.repeat(occurrences, subwords.value_lengths())
            totals += np.bincount(subwords.values, weights, vocab_size)
            totals[tokenizer.eos_id()] += occurrences[
                pc.equal(batch["word"], END_TOKEN)
            ].sum()
        yield _vector_to_batch(totals)

    return _sum_vectors(
        counts.mapInArrow(count_partition, "place bigint, value double"), vocab_size
    )


def _train_and_average_shards(
    initial_model: AttentionModel,
    texts: DataFrame,
    eos_id: int,
    n_shards: int,
    epochs: int,
    rate: float,
) -> AttentionModel:
    """Train a copy of ``initial_model`` per shard and average the results, weighted by token count.

    Each shard reads its texts in a deterministic order, so a retried task gives the same weights.
    """

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = replace(
            initial_model,
            weights={
                name: param.copy() for name, param in initial_model.weights.items()
            },
        )
        optimizer = Adam(model.weights)
        rng = np.random.default_rng(0)
        n_tokens = 0
        for batch in split_batches_by_size(batches, "subwords", _BYTES_PER_BATCH):
            tokens, offsets = _unpack_token_ids(batch["subwords"])
            n_tokens += len(tokens)
            for _ in range(epochs):
                for minibatch in iter_window_batches(
                    tokens, offsets, eos_id, _WINDOWS_PER_BATCH, rng
                ):
                    optimizer.step(model.gradients(minibatch), rate)
        yield _vector_to_batch(
            n_tokens * np.concatenate([[1.0], *map(np.ravel, model.weights.values())])
        )

    shard_id = F.pmod("draw", F.lit(n_shards)).cast("int")
    sharded_texts = texts.repartitionById(n_shards, shard_id).sortWithinPartitions(
        "draw"
    )
    param_offsets = np.cumsum(
        [1, *[param.size for param in initial_model.weights.values()]]
    )
    sums = _sum_vectors(
        sharded_texts.mapInArrow(train_shard, "place bigint, value double"),
        param_offsets[-1],
    )
    if not sums[0]:
        return initial_model
    means = np.split((sums / sums[0]).astype(np.float32), param_offsets[:-1])[1:]
    averaged_weights = {
        name: mean.reshape(param.shape)
        for (name, param), mean in zip(initial_model.weights.items(), means)
    }
    return replace(initial_model, weights=averaged_weights)


def _vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch([indices, vector[indices]], ["place", "value"])


def _sum_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task vectors in Spark, so only one vector is collected to the driver."""
    sums = vectors.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return vector
