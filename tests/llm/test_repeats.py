import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries, repeats
from ordermill.llm.batches import lengths_to_offsets
from ordermill.llm.frames import stored
from ordermill.llm.repeats import remove_duplicate_substrings
from ordermill.llm.suffix_buckets import find_anchored_runs, compute_bucket_pointers
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def brute_force_remove_repeats(rows, length):
    """Map each document ID to its retained bytes and removed spans."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                duplicate_mask[pos : pos + length] = b"x" * length
            seen.add(data[pos : pos + length])
        kept_bytes = bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
        results[doc_id] = kept_bytes, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
    return results


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\xff", b"aaaaaaaaab"]), min_size=1),
    st.integers(8, 50),
)
def test_bucket_pointers_match_suffix_array_ranks(parts, depth):
    data = b"".join(parts) + bytes(depth)
    prefixes = [data[pos : pos + depth].ljust(depth, b"\0") for pos in range(len(data))]
    ranks = list(map(sorted(prefixes).index, prefixes))
    assert (
        compute_bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist() == ranks
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=90)), st.integers(8, 50))
def test_every_window_is_in_one_run_and_equal_windows_share_a_bucket(texts, length):
    texts = [*texts, *["b" + text for text in texts]]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    runs = find_anchored_runs(
        data, lengths_to_offsets([len(text) for text in texts]), length
    )
    windows = [
        (i, pos, bucket)
        for i, start, end, bucket in zip(*runs)
        for pos in range(start, end)
    ]
    assert [window[:2] for window in windows] == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]
    buckets = {}
    assert all(
        buckets.setdefault(texts[i][pos : pos + length], bucket) == bucket
        for i, pos, bucket in windows
    )


@pytest.mark.parametrize(("length", "max_bucket"), [(100, 256), (100, 3), (21, 8)])
def test_substring_deduplication_matches_brute_force(session, length, max_bucket):
    passage = generate_text(1, 60)
    ascii_text = generate_text(2, 90).encode("ascii", "replace").decode()
    rows = [
        *make_edge_case_texts(),
        *[
            (i, f"{generate_text(i, 30)} {passage} {generate_text(-i - 500, i)}")
            for i in range(10, 50)
        ],
        *[
            (i, replace_random_words(generate_text(3, 200), i, i % 4))
            for i in range(50, 70)
        ],
        (-5, ascii_text),
        (1, f"<{ascii_text[:length]}>"),
        (2, f"({ascii_text[:length - 1]})"),
        (3, generate_text(4, 30)[:60]),
        (4, generate_text(4, 30)[60:]),
        (5, generate_text(4, 30)),
        (2**40, generate_text(9000, 40_000)[100:-100]),
    ]
    actual = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(session, rows)), length, max_bucket
    ).collect()
    results = {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in actual
    }
    assert results == brute_force_remove_repeats(rows, length)
    assert (
        results[1][0] == b"<>"
        and not results[2][1]
        and preserves_conflicting_columns(actual)
    )


def test_boilerplate_keeps_bucket_sizes_and_intermediate_row_counts_bounded(
    session, monkeypatch
):
    def make_filler(seed):
        return hashlib.sha256(str(seed).encode()).hexdigest()[:40]

    # Synthetic boilerplate: the same passage with a unique prefix and suffix in each document.
    passage = make_filler("a") + make_filler("b") + make_filler("c")
    rows = [(i, make_filler(i) + passage + make_filler(-i)) for i in range(1, 301)]
    stored_dfs = []
    refine_inputs = []
    original_refine = repeats._refined

    def spy_store(df):
        stored_dfs.append(stored(df))
        return stored_dfs[-1]

    def spy_refine(segments, length):
        refine_inputs.append(segments)
        return original_refine(segments, length)

    monkeypatch.setattr(repeats, "stored", spy_store)
    monkeypatch.setattr(repeats, "_refined", spy_refine)
    actual = remove_duplicate_substrings(
        make_documents_df(session, rows), max_bucket=8
    ).collect()
    results = {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in actual
    }
    window_count = sum(len(text) - 99 for _, text in rows)
    assert results == brute_force_remove_repeats(rows, 100)
    assert max(df.count() for df in stored_dfs) < window_count / 5
    assert refine_inputs[0].groupBy("bucket").count().filter("count > 8").isEmpty()


def test_handles_duplicate_and_null_ids(session):
    text = generate_text(1, 60)
    rows = [
        (1, "a" + text),
        (1, "a" + text),
        (None, "b" + text),
        (2, "c" + generate_text(2)),
        (2, "d" + generate_text(2)),
    ]
    actual = collect_sorted_rows(
        remove_duplicate_substrings(make_documents_df(session, rows)),
        "doc_id",
        "kept_text",
    )
    assert actual[:3] == [(None, "b"), *rows[:2]]
    assert sorted(len(text) for _, text in actual[3:]) == [1, 1 + len(generate_text(2))]


def test_empty_input_returns_no_rows(session):
    assert remove_duplicate_substrings(make_documents_df(session, [])).collect() == []


def test_query_matches_brute_force(spark, samples):
    folder = str(samples / "sf0.01")
    rows = collect_sorted_rows(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, folder)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in brute_force_remove_repeats(rows, 100).items()
    ]
