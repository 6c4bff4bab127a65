import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordermill.llm.frames import stored
from ordermill.session import create_small_df
from tests.llm.corpus import (
    replace_random_words,
    generate_low_quality_text,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import physical_plan

BENCHMARK_ITEM = generate_text(5000, 40)
# Synthetic email address.
EMAIL_ADDRESS = "someone@example.org"
INJECTED_DOCUMENTS = {
    300: generate_low_quality_text(300),
    301: generate_text(1),
    302: replace_random_words(generate_text(2), 1, 1),
    303: f"{generate_text(303)} {BENCHMARK_ITEM}",
    304: f"{generate_text(304, 2000)} {BENCHMARK_ITEM}",
    305: f"{generate_text(305, 600)} {EMAIL_ADDRESS}",
}


@pytest.fixture(scope="module")
def folder(session, labelled, tmp_path_factory):
    docs_df, labels_df = labelled
    extra_rows = [
        *INJECTED_DOCUMENTS.items(),
        *make_edge_case_texts(),
        (3, generate_text(3)),
        (None, generate_text(6000)),
    ]
    source_col = F.when(F.col("doc_id") % 5 > 0, "large").when(
        F.col("doc_id") % 2 == 0, "small"
    )
    columns = {
        "lang": F.lit(None).cast("string"),
        "source": source_col,
        "n_chars": F.length("text").cast("long"),
    }
    tables = {
        "documents": with_conflicting_columns(
            docs_df.union(
                create_small_df(session, extra_rows, docs_df.schema)
            ).withColumns(columns)
        ),
        "labels": labels_df,
        "benchmark": create_small_df(
            session, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
        df.limit(0).write.parquet(f"{path}/empty/{name}.parquet")
    return str(path)


def test_each_stage_affects_only_targeted_documents(session, folder):
    docs_df = session.read.parquet(f"{folder}/documents.parquet").withColumn(
        "score", F.lit("mine")
    )
    input_dtypes = docs_df.dtypes
    results = [docs_df.collect()]
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES):
        output_df = stage(session, docs_df, folder)
        assert stage_index < 2 or not re.search(
            "Python|Arrow|Pandas", physical_plan(output_df)
        )
        docs_df = stored(output_df)
        results.append(docs_df.collect())
        assert docs_df.dtypes[: len(input_dtypes)] == input_dtypes and (
            stage_index == 4 or docs_df.dtypes == input_dtypes
        )
        assert preserves_conflicting_columns(results[-1])

    original, filtered, deduplicated, decontaminated, redacted, _ = (
        {row.doc_id: row.text for row in rows} for rows in results
    )
    assert (original.keys() - filtered.keys()) - dict(
        make_edge_case_texts()
    ).keys() == {*range(0, 240, 4), 300}
    assert (filtered.keys() - deduplicated.keys()) - {9004} == {301, 302} and len(
        results[2]
    ) == len(deduplicated)
    assert deduplicated.keys() - decontaminated.keys() == {303}
    assert [
        doc_id for doc_id in decontaminated if redacted[doc_id] != original[doc_id]
    ] == [305]
    assert EMAIL_ADDRESS not in redacted[305]
    small_source_counts = [
        sum(row.source == "small" for row in rows) for rows in results[-2:]
    ]
    assert small_source_counts[1] > 1.5 * small_source_counts[0]


def test_empty_corpus_returns_no_rows(session, folder):
    assert corpus_pipeline.run(session, f"{folder}/empty").collect() == []
