from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import queries
from ordermill.llm.minhash import MinHash
from ordermill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(rows, width):
    shingles_by_doc = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles_by_doc[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
        } - {b""}
    components = {doc_id: doc_id for doc_id in shingles_by_doc}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles_by_doc.items(), 2
    ):
        if left_shingles and 0.8 <= len(right_shingles) / len(left_shingles) <= 1.25:
            overlap = len(left_shingles & right_shingles)
            if 100 * overlap >= 80 * (
                len(left_shingles) + len(right_shingles) - overlap
            ):
                min_label, max_label = sorted(
                    (components[left_id], components[right_id])
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return sorted(
        (doc_id, len(shingles_by_doc[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    )


def make_number_text(start, end):
    return " ".join(map(str, range(start, end)))


@pytest.mark.parametrize(("width", "block_texts"), [(2, 256), (5, 3)])
def test_near_duplicate_groups_match_brute_force(session, width, block_texts):
    texts = [
        *[generate_text(1)] * 30,
        *[replace_random_words(generate_text(2, 150), i, i % 12) for i in range(90)],
        *[
            replace_random_words(generate_text(3, 150), i, 16 // width)
            for i in range(100, 130)
        ],
        *[make_number_text(1000 + 8 * i, 1100 + 8 * i) for i in range(25)],
        *[f"{generate_text(4, 80)} {generate_text(i, 40)}" for i in range(200, 230)],
        *[
            make_number_text(5000 * i, 5000 * i + num_shingles + width - 1)
            for i in range(1, 21)
            for num_shingles in (100, 80 - i % 2)
        ],
        "one Two\tthree",
        "ONE two three ",
    ]
    rows = [*enumerate(reversed(texts), -5), *make_edge_case_texts()]
    input_df = with_conflicting_columns(make_documents_df(session, rows))
    actual = group_near_duplicates(input_df, MinHash(width), block_texts).collect()
    assert sort_rows(
        [row[name] for name in RESULT_COLUMNS] for row in actual
    ) == brute_force_near_duplicates(rows, width)
    assert preserves_conflicting_columns(actual)


def test_deduplication_keeps_one_row_per_group(session):
    text = generate_text(1, 300)
    expected = [
        (None, generate_text(5)),
        (1, text),
        (1, generate_text(2)),
        (7, None),
        (8, None),
        (9, " "),
    ]
    duplicates = [
        (1, text),
        (2, replace_random_words(text, 1, 1)),
        (None, replace_random_words(text, 2, 1)),
        (None, text),
        (7, None),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(session, duplicates + expected)
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)
        and deduplicated_df.columns == input_df.columns
    )


def test_minhash_collisions_estimate_jaccard_similarity():
    minhash = MinHash(width=1)
    texts = [
        make_number_text(1000 * i, 1000 * i + size)
        for i in range(300)
        for size in (100, 80)
    ]
    signatures = np.array(minhash.sign(pa.array(texts)).field("signature").to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(1)
    assert collisions.mean() == pytest.approx(0.8 * 128, abs=1)
    assert collisions.std() < 1.1 * (128 * 0.8 * 0.2) ** 0.5
    assert minhash.min_collisions == 80 < collisions.min()


def test_empty_input_returns_no_rows(session):
    assert group_near_duplicates(make_documents_df(session, [])).collect() == []


def test_query_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_near_duplicates(rows, 2)
