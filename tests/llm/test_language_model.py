import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.attention import OVERLAP, STRIDE, AttentionModel, iter_window_batches
from ordermill.llm.batches import lengths_to_offsets
from ordermill.llm.language_model import (
    count_words,
    encode_texts,
    score_texts,
    train_network,
)
from ordermill.plain_sql import load_sql
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients
from tests.support.compare import assert_same_rows, connect_duckdb, collect_sorted_rows

VOCABULARY_SIZE = 30
BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def make_random_model() -> AttentionModel:
    rng = np.random.default_rng(2)
    model = AttentionModel.from_counts(
        rng.integers(0, 9, VOCABULARY_SIZE), np.arange(VOCABULARY_SIZE), groups=8
    )
    return replace(
        model,
        weights={
            name: rng.normal(0, 0.3, weight.shape)
            for name, weight in model.weights.items()
        },
    )


def train_and_score(train_df, eval_df, max_common_words=10_000):
    vocabulary = count_words(train_df, max_common_words=max_common_words)
    assert len(vocabulary.lexicon.words) <= max_common_words
    network = train_network(
        encode_texts(train_df, vocabulary), vocabulary, shard_tokens=20_000
    )
    return score_texts(encode_texts(eval_df, vocabulary), vocabulary, network)


def score_tokens(model, tokens):
    [batch] = iter_window_batches(np.array(tokens), np.array([0, len(tokens)]), 0, 100)
    return model.log_probabilities(batch)[batch.is_scored]


def test_windows_score_each_token_once_and_respect_document_boundaries():
    offsets = lengths_to_offsets([1, STRIDE, STRIDE + 1, 5 * STRIDE - 1])
    tokens, scored_tokens = np.arange(offsets[-1]), []
    for batch in iter_window_batches(tokens, offsets, -1, 3, np.random.default_rng(0)):
        scored_tokens += batch.tokens[:, -STRIDE:][batch.is_scored].tolist()
        for doc_index, window in zip(batch.text, batch.tokens):
            assert set(window) <= {
                -1,
                *range(offsets[doc_index], offsets[doc_index + 1]),
            }
    assert sorted(scored_tokens) == tokens.tolist()


def test_model_is_causal_normalised_and_attends_across_windows():
    model = make_random_model()
    tokens = np.random.default_rng(3).integers(0, VOCABULARY_SIZE, 40).tolist()
    total_probability = sum(
        math.exp(score_tokens(model, [*tokens, token])[-1])
        for token in range(VOCABULARY_SIZE)
    )
    assert total_probability == pytest.approx(1)
    index = STRIDE - OVERLAP
    perturbed_tokens = [
        *tokens[:index],
        (tokens[index] + 7) % VOCABULARY_SIZE,
        *tokens[index + 1 :],
    ]
    score_changed = (
        np.abs(score_tokens(model, perturbed_tokens) - score_tokens(model, tokens))
        > 1e-12
    )
    assert not score_changed[:index].any() and score_changed[STRIDE + 1]


def test_probabilities_sum_to_one_with_extreme_weights():
    model = make_random_model()
    for weights in model.weights.values():
        weights *= 30
    probabilities = [
        math.exp(score_tokens(model, [1, 2, token])[-1])
        for token in range(VOCABULARY_SIZE)
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_gradients_match_finite_differences():
    model = make_random_model()
    [batch] = iter_window_batches(
        np.random.default_rng(4).integers(0, VOCABULARY_SIZE, 50),
        np.array([0, 20, 50]),
        0,
        100,
    )
    assert_gradients(
        model.weights,
        model.gradients(batch),
        lambda: -model.log_probabilities(batch).sum() / 50,
    )


def test_edge_case_scores_are_independent_of_partitioning_and_lexicon_size(session):
    train_rows = [
        *[(i, generate_text(i)) for i in range(30)],
        *make_edge_case_texts(),
        (1, generate_text(1)),
        (None, "No Id"),
    ]
    eval_rows = [*train_rows, (100, "unseen WORD " + generate_text(100))]

    def tokenize(text):
        return [*(text or "").encode().lower().split(), b""]

    token_counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = token_counts.total() + len(token_counts) + 1
    counts_by_doc = [
        (doc_id, [token_counts[token] for token in tokenize(text)])
        for doc_id, text in eval_rows
    ]
    expected = [
        (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 1) / smoothed_total) for count in counts),
        )
        for doc_id, counts in counts_by_doc
    ]
    results = []
    for num_partitions, max_common_words in ((1, 10_000), (4, 20)):
        train_df = with_conflicting_columns(
            make_documents_df(session, train_rows, num_partitions)
        )
        eval_df = with_conflicting_columns(
            make_documents_df(session, eval_rows, num_partitions)
        )
        scored_df = train_and_score(train_df, eval_df, max_common_words)
        assert_same_rows(collect_sorted_rows(scored_df, *BASELINE_COLUMNS), expected)
        results.append(
            [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
        )
    assert results[0] == pytest.approx(results[1], rel=1e-5) and all(
        -1e7 < score < 0 for score in results[0]
    )


def test_network_learns_word_order(session):
    words = "one two three four five six seven eight nine ten".split() * 20
    train_df = make_documents_df(
        session, [(i, " ".join(words[i % 10 :])) for i in range(300)]
    )
    eval_df = make_documents_df(
        session,
        [(1, " ".join(words)), (2, " ".join(random.Random(0).sample(words, 200)))],
    )
    ordered, shuffled = train_and_score(train_df, eval_df).sort("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 4 and shuffled.score < ordered.base_score
    )


def test_handles_empty_tables(session):
    empty_df = make_documents_df(session, [])
    [row] = train_and_score(empty_df, make_documents_df(session, [(1, None)])).collect()
    assert row[:4] == (1, 1, 0, 0.0)
    assert row.score == pytest.approx(-math.log10(32_000), rel=1e-5)
    assert train_and_score(empty_df, empty_df).collect() == []


def test_query_matches_reference_sql_and_generalises(spark, samples):
    data_dir = str(samples / "sf0.01")
    scored_rows = queries.language_model_scores(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    assert_same_rows(
        [row[:6] for row in scored_rows],
        connection.sql(load_sql("word_frequency_scores")).fetchall(),
    )
    held_out = [row for row in scored_rows if row.held_out]
    assert (
        sum(row.score for row in held_out) / sum(row.n_subwords for row in held_out)
        > -2.05
    )
