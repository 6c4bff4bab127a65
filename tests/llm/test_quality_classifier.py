import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.learning import sample_labelled_documents
from ordermill.llm.quality_classifier import (
    CHUNK_SIZE,
    QualityNetwork,
    fit_network,
    score_quality,
)
from tests.llm.corpus import (
    make_documents_df,
    generate_low_quality_text,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients
from tests.support.compare import collect_sorted_rows
from tests.support.plans import physical_plan


@pytest.fixture(scope="module")
def network(labelled):
    return fit_network(*labelled, steps=120)


def make_random_network() -> QualityNetwork:
    rng = np.random.default_rng(1)
    initial_weights = QualityNetwork.untrained().weights
    return QualityNetwork(
        {
            name: rng.normal(0, 0.2, weight.shape)
            for name, weight in initial_weights.items()
        }
    )


def test_gradients_match_finite_differences():
    network = make_random_network()
    labels = np.array([1.0, 0.0, 1.0])
    texts = pa.array([generate_text(1, 70), generate_low_quality_text(2, 40), ""])

    def compute_loss() -> float:
        return -np.mean(np.log(np.abs(1 - labels - network.probabilities(texts))))

    assert_gradients(network.weights, network.gradients(texts, labels), compute_loss)


def test_every_byte_affects_score():
    size = 3 * CHUNK_SIZE + 7
    texts = ["a" * size] + ["a" * i + "#" + "a" * (size - i - 1) for i in range(size)]
    baseline_score, *perturbed_scores = make_random_network().probabilities(
        pa.array(texts)
    )
    assert np.abs(np.array(perturbed_scores) - baseline_score).min() > 1e-9


def test_classifies_unseen_documents(session, network):
    rows = [
        (i, generate_text(i) if i % 2 else generate_low_quality_text(i))
        for i in range(1000, 1060)
    ]
    scored_df = score_quality(make_documents_df(session, rows), network)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (doc_id, doc_id % 2) for doc_id, _ in rows
    ]


def test_scores_all_edge_case_rows(session, network):
    rows = [
        *make_edge_case_texts(),
        (None, "word"),
        (1, generate_low_quality_text(1)),
        (1, generate_low_quality_text(1)),
    ]
    input_df = with_conflicting_columns(make_documents_df(session, rows)).withColumn(
        "score", F.lit("old")
    )
    scored_rows = score_quality(input_df, network).collect()
    assert len(scored_rows) == len(rows) and preserves_conflicting_columns(scored_rows)
    for row in scored_rows:
        assert row.score == pytest.approx(
            network.probabilities(pa.array([row.text or ""]))[0], abs=1e-5
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_accepts_all_documents_when_labels_are_empty(labelled):
    docs_df, labels_df = labelled
    untrained_network = fit_network(docs_df, labels_df.limit(0))
    assert set(
        collect_sorted_rows(
            score_quality(docs_df, untrained_network), "score", "predicted"
        )
    ) == {(0.5, 1)}
    assert (
        score_quality(
            docs_df.limit(0), fit_network(docs_df.limit(0), labels_df)
        ).collect()
        == []
    )


def test_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    sample = collect_sorted_rows(sample_labelled_documents(docs_df, labels_df, 50))
    assert len(sample) == 50
    assert (
        collect_sorted_rows(
            sample_labelled_documents(docs_df.union(docs_df).coalesce(1), labels_df, 50)
        )
        == sample
    )


def test_held_out_recall_exceeds_per_class_thresholds(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = queries.quality_classifier(spark, data_dir).filter("held_out")
    predictions = collect_sorted_rows(
        scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        assert (
            np.mean(
                [
                    predicted == label
                    for expected, predicted in predictions
                    if expected == label
                ]
            )
            > min_recall
        )


def test_scoring_does_not_shuffle(spark, samples, network):
    docs_df = queries.read_table(spark, str(samples / "sf0.001"), "documents")
    assert "Exchange" not in physical_plan(score_quality(docs_df, network))
