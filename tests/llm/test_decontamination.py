import re

import pytest

from ordermill.llm import queries
from ordermill.llm.decontamination import (
    drop_contaminated,
    measure_contamination,
    remove_hit_spans,
)
from ordermill.session import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.support.plans import physical_plan

LONG_TEXT = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (2, LONG_TEXT),
    (10, LONG_TEXT.title() + " more"),
    (3, "Tiny, item!"),
    (4, "word"),
    (5, "?!"),
    (6, None),
    (None, "no id"),
]
THIRTEEN_GRAM = " ".join(LONG_TEXT.split()[:13])


def make_benchmark_df(session, items=BENCHMARK_ITEMS):
    return create_small_df(session, items, "item_id bigint, text string")


def brute_force_contamination(doc_id, text):
    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS if tokenize(item)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(doc_words),
        sorted(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_contamination_report_matches_brute_force(session, broadcast_bytes):
    rows = [
        *make_edge_case_texts(),
        (
            1,
            f"{generate_text(5)} {LONG_TEXT.replace(' ', ' -- ')} {generate_text(6)} {LONG_TEXT}",
        ),
        (2, " ".join(LONG_TEXT.split()[:12])),
        (3, f"{generate_text(7, 247)} {THIRTEEN_GRAM}"),
        (4, f"{generate_text(7, 248)} {THIRTEEN_GRAM}"),
        (5, "a TINY item, and tiny"),
        (5, "a TINY item, and tiny"),
        (5, "no id"),
        (None, f"{generate_text(8, 30_000)} {LONG_TEXT}"),
    ]
    input_df = with_conflicting_columns(make_documents_df(session, rows))
    report_df = measure_contamination(
        input_df, make_benchmark_df(session), max_broadcast_bytes=broadcast_bytes
    )
    assert ("Broadcast" in physical_plan(report_df)) == bool(broadcast_bytes)
    actual = collect_sorted_rows(
        report_df, "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    )
    assert actual == sort_rows(brute_force_contamination(*row) for row in set(rows))
    assert [row[-1] for row in actual if row[0] in (3, 4)] == [True, False]


def test_removes_contaminated_documents_or_spans(session):
    rows = [
        (1, f"Before: {LONG_TEXT}; between, TINY item. After"),
        (1, "Clean, text."),
        (2, None),
        (2, None),
        (None, "word"),
    ]
    input_df = with_conflicting_columns(make_documents_df(session, rows))
    report_df = measure_contamination(input_df, make_benchmark_df(session))
    filtered_df = drop_contaminated(input_df, report_df)
    redacted_df = remove_hit_spans(input_df, report_df)
    assert (
        filtered_df.columns == redacted_df.columns == input_df.columns
        and preserves_conflicting_columns(redacted_df.collect())
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == rows[1:4]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (None, ""),
        (1, "Before: ; between, . After"),
        *rows[1:4],
    ]


def test_handles_empty_tables(session):
    docs_df = make_documents_df(session, [(1, LONG_TEXT)])
    actual = collect_sorted_rows(
        measure_contamination(docs_df, make_benchmark_df(session, [])),
        "n_words",
        "n_hit",
    )
    assert actual == [(30, 0)]
    assert (
        measure_contamination(docs_df.limit(0), make_benchmark_df(session)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        queries.benchmark_decontamination(spark, data_dir),
        "benchmark_decontamination",
        data_dir,
    )
