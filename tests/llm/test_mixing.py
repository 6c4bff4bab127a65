import math
from collections import Counter

import pytest

from ordermill.llm.mixing import mix_sources, compute_source_weights
from ordermill.session import create_small_df
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"
SOURCE_TOTALS = {"web": 900_000, "books": 90_000, None: 10_000, "void": 0}


def collect_source_weights(session, **kwargs):
    totals_df = create_small_df(
        session, SOURCE_TOTALS.items(), "source string, tokens bigint"
    )
    return {
        row.source: row for row in compute_source_weights(totals_df, **kwargs).collect()
    }


def test_exponent_achieves_target_entropy(session):
    source_weights = collect_source_weights(session, target_entropy=1.2, max_epochs=100)
    entropy = -sum(
        row.weight * math.log2(row.weight) for row in source_weights.values()
    )
    assert entropy == pytest.approx(1.2, abs=1e-5)
    raw_weights = {
        source: SOURCE_TOTALS[source] ** row.exponent
        for source, row in source_weights.items()
    }
    assert [row.weight for row in source_weights.values()] == pytest.approx(
        [weight / sum(raw_weights.values()) for weight in raw_weights.values()]
    )
    assert "void" not in source_weights


def test_max_epochs_takes_precedence_over_target_entropy(session):
    quota = collect_source_weights(session, target_entropy=1.5, max_epochs=3)[
        None
    ].quota
    assert quota == pytest.approx(30_000, abs=1)
    assert collect_source_weights(session, target_entropy=0.1)["web"].exponent == 1
    with pytest.raises(ValueError, match="cannot supply"):
        collect_source_weights(session, budget=5_000_000)


def test_each_source_fills_quota_from_full_epochs_and_permuted_blocks(session):
    sources = ["web"] * 500 + ["books"] * 80 + [None] * 20
    rows = [
        (i, generate_text(i, 5 + i % 16), source) for i, source in enumerate(sources)
    ]
    input_df = create_small_df(session, rows, SCHEMA)
    mixed_rows = mix_sources(
        input_df.repartition(5), budget=6_000, block_tokens=100
    ).collect()

    for source in set(sources):
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            abs(
                sum(row.n_tokens for row in source_rows) - source_rows[0].weight * 6_000
            )
            <= 10.5
        )
        counts_by_doc = Counter(row.doc_id for row in source_rows)
        sample_counts = [
            counts_by_doc[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1 and max(sample_counts) <= 4
        assert len({(row.epoch, row.block) for row in source_rows}) == len(
            {row.position for row in source_rows}
        )
    assert all(0 < row.position <= 1 + 1e-9 for row in mixed_rows)
    assert max(row.epoch for row in mixed_rows if row.source is None) >= 2
    assert sum(row.source == "web" for row in mixed_rows) < 400
    assert collect_sorted_rows(
        mix_sources(input_df.coalesce(1), budget=6_000, block_tokens=100)
    ) == sort_rows(mixed_rows)


def test_single_source_with_edge_case_rows_is_sampled_once(session):
    rows = [
        (*row, "only")
        for row in [
            *make_edge_case_texts(),
            (1, "twice"),
            (1, "twice"),
            (None, "no id"),
        ]
    ]
    input_df = create_small_df(session, [*rows, (2, "", "without tokens")], SCHEMA)
    mixed_rows = mix_sources(with_conflicting_columns(input_df)).collect()
    assert sort_rows(row[:3] for row in mixed_rows) == sort_rows(
        rows
    ) and preserves_conflicting_columns(mixed_rows)


def test_empty_input_returns_no_rows(session):
    assert mix_sources(create_small_df(session, [], SCHEMA)).collect() == []
