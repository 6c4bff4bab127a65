import re
from collections import Counter

from ordermill.llm import queries
from ordermill.llm.quality_rules import (
    COUNT_COLUMNS,
    Condition,
    apply_rules,
    learn_rules,
)
from ordermill.session import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    generate_low_quality_text,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.plans import physical_plan


def compute_expected_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_computes_statistics_for_edge_case_rows(session):
    half_repeated_text = " ".join(map(str, range(30))) + " z" * 30
    extra_texts = [
        "a b c x a b c d",
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \n<#>\r\n<#>",
        half_repeated_text,
        half_repeated_text + " z",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    rows = [
        *make_edge_case_texts(),
        *enumerate(extra_texts),
        (1, "a a a"),
        (None, "no id"),
    ]
    result_rows = apply_rules(
        with_conflicting_columns(make_documents_df(session, rows)), []
    ).collect()
    assert len(result_rows) == len(rows) and preserves_conflicting_columns(result_rows)
    for row in result_rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_expected_counts(
            row.text or ""
        )
        assert row.kept != row.base_failed
    assert sorted(row.doc_id for row in result_rows if row.kept) == [4, 7, 9008]


def test_learned_rules_reject_unseen_low_quality_documents(session, labelled):
    rows = [
        (i, generate_text(i) if i % 2 else generate_low_quality_text(i))
        for i in range(1000, 1060)
    ]
    result_df = apply_rules(make_documents_df(session, rows), learn_rules(*labelled))
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (doc_id, doc_id % 2 == 1) for doc_id, _ in rows
    ]


def test_learns_conjunction_without_overfitting_label_noise(session):
    def make_text(doc_id):
        base_text = (
            generate_text(doc_id).upper() if doc_id & 1 else generate_text(doc_id)
        )
        return base_text + ("\nagain" * 4 if doc_id & 2 else "\nok\nor\nno\nso")

    label_rows = [(i, int((i % 4 != 3) != (i % 41 == 0))) for i in range(400)]
    labels_df = create_small_df(session, label_rows, "doc_id bigint, quality int")
    first_rule = learn_rules(
        make_documents_df(session, [(i, make_text(i)) for i in range(400)]), labels_df
    )[0]
    eval_df = make_documents_df(session, [(i, make_text(i)) for i in range(1000, 1040)])
    assert len(first_rule) == 2
    assert collect_sorted_rows(
        apply_rules(eval_df, [first_rule]).filter("NOT kept"), "doc_id"
    ) == [(doc_id,) for doc_id in range(1003, 1040, 4)]


def test_rejected_by_reports_first_matching_rule(session):
    rules = [
        (Condition("symbols_per_word", True, 1),),
        (Condition("mean_word_length", False, 50),),
    ]
    result_df = apply_rules(
        make_documents_df(
            session, [(1, generate_low_quality_text(0)), (2, generate_text(0))]
        ),
        rules,
    )
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by") == [
        (1, "symbols_per_word > 1"),
        (2, "mean_word_length <= 50"),
    ]


def test_handles_empty_tables(labelled):
    docs_df, labels_df = labelled
    assert (
        learn_rules(docs_df, labels_df.limit(0))
        == learn_rules(docs_df.limit(0), labels_df)
        == []
    )
    assert apply_rules(docs_df.limit(0), []).collect() == []


def test_rules_generalise_to_another_corpus_without_shuffle(spark, samples):
    def read_sample_table(scale, name):
        return queries.read_table(spark, str(samples / scale), name)

    rules = learn_rules(
        read_sample_table("sf0.01", "documents"), read_sample_table("sf0.01", "labels")
    )
    result_df = apply_rules(
        read_sample_table("sf0.1", "documents").filter("doc_id >= 9000"), rules
    )
    assert "Exchange" not in physical_plan(result_df)
    joined_df = result_df.filter("NOT base_failed").join(
        read_sample_table("sf0.1", "labels"), "doc_id"
    )
    is_correct = [
        kept == quality
        for kept, quality in collect_sorted_rows(joined_df, "kept", "quality")
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_query_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        queries.quality_rules(spark, data_dir).drop("kept", "rejected_by"),
        "text_statistics",
        data_dir,
    )
