"""Tests that table writes are atomic, idempotent and limited to the affected partitions."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill.errors import MissingTableError
from ordermill.session import create_small_df
from ordermill.storage import by_key_range, by_value, with_descriptions
from tests.support.compare import collect_sorted_rows
from tests.support.plans import count_files_read, physical_plan


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(
        spark, rows, "key bigint, value bigint"
    ).coalesce(1)


@pytest.fixture
def table(warehouse, frame):
    """Return a table with five partitions, written in two appends."""
    table = warehouse.table("layer.table", partition_by=by_value("key"))
    table.append(frame((None, 0), (1, 10), (2, 20)))
    table.append(frame((3, 30), (4, 40)))
    return table


def get_input_files(table) -> set[str]:
    return set(table.read().inputFiles())


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def test_reading_missing_table_raises(warehouse):
    table = warehouse.table("layer.table")
    assert not table.exists
    with pytest.raises(MissingTableError, match="layer/table"):
        table.read()


def test_overwrite_preserves_snapshot_for_existing_readers(table, frame):
    snapshot_df = table.read()
    table.overwrite(frame((9, 90)))
    assert collect_sorted_rows(table.read()) == [(9, 90)]
    assert snapshot_df.count() == 5


def test_upsert_rewrites_only_affected_partitions(table, frame):
    files_before = get_input_files(table)
    table.upsert(frame((None, 1), (2, 21), (5, 50)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (None, 1),
        (1, 10),
        (2, 21),
        (3, 30),
        (4, 40),
        (5, 50),
    ]
    assert len(files_before & get_input_files(table)) == 3


def test_merge_is_idempotent_for_same_progress_marker(warehouse, table, frame):
    for writer in (table, warehouse.table("layer.table", partition_by=by_value("key"))):
        writer.merge(frame((4, 1), (5, 1)), add_up, {"batch": 0})
    table.merge(frame((5, 1)), add_up, {"batch": 1})
    assert collect_sorted_rows(table.read())[-3:] == [(3, 30), (4, 41), (5, 2)]


def test_replace_where_keeps_rows_when_predicate_is_null(table, frame):
    table.replace_where(F.col("key") < 2, frame())
    assert collect_sorted_rows(table.read(), "key") == [(None,), (2,), (3,), (4,)]


def test_partition_pruning_applies_to_table_and_view(warehouse, table):
    warehouse.publish_table("layer.view", table)
    for df in (warehouse.table("layer.table").read(), warehouse.view("layer.view")):
        filtered_df = df.filter("key = 3")
        assert (
            list(map(tuple, filtered_df.collect())) == [(3, 30)]
            and count_files_read(filtered_df) == 1
        )
        assert re.search(r"PartitionFilters: \[.*key", physical_plan(filtered_df))


def test_key_range_partition_count_is_bounded(spark, warehouse):
    table = warehouse.table("layer.table", partition_by=by_key_range("id"))
    assert len(table.partitions_of(spark.range(0, 10 << 20, 1000))) == 10
    partition_count = len(
        table.partitions_of(spark.range(500_000).select(F.xxhash64("id").alias("id")))
    )
    assert partition_count < 15_000
    partition_count = len(
        table.partitions_of(
            create_small_df(spark, zip([None, -(2**63), 2**63 - 1]), "id bigint")
        )
    )
    assert partition_count == 3


def test_added_column_is_null_in_existing_rows(table, frame):
    table.upsert(frame((4, 41)).withColumn("note", F.lit("new")), ["key"])
    assert collect_sorted_rows(table.read(), "key", "note")[2:] == [
        (2, None),
        (3, None),
        (4, "new"),
    ]


def test_draft_commit_fails_after_concurrent_write(warehouse, table, frame):
    draft = table.draft(frame((9, 90)))
    assert collect_sorted_rows(table.read(draft)) == [(9, 90)]
    warehouse.table("layer.table", partition_by=by_value("key")).append(frame((5, 50)))
    with pytest.raises(RuntimeError, match="Another job"):
        table.commit(draft)
    assert table.read().count() == 6


def test_partition_is_compacted_after_max_appends(table, frame, monkeypatch):
    monkeypatch.setattr("ordermill.storage.table.MAX_APPENDS", 2)
    rows_before = collect_sorted_rows(table.read())
    table.append(frame((4, 41)), {"batch": 7})
    table.append(frame((4, 42)))
    assert (collect_sorted_rows(table.read()), table.progress) == (
        [*rows_before, (4, 41), (4, 42)],
        {"batch": 7},
    )
    assert len(get_input_files(table)) == 5


def test_published_view_preserves_descriptions_and_supports_partition_filter(
    spark, warehouse, frame
):
    table_description = "The table's grain."
    table = warehouse.table(
        "layer.table", description=table_description, partition_by=by_value("key")
    )
    column_descriptions = {"key": "The row's key.", "value": "A \\ sign."}
    table.overwrite(
        with_descriptions(frame((1, 10), (11, 110), (None, 0)), column_descriptions)
    )
    for name, partitions in {
        "whole": None,
        "one": ["key=1"],
        "absent": ["key=2"],
    }.items():
        warehouse.publish_table(f"layer.{name}", table, partitions)

    assert collect_sorted_rows(warehouse.view("layer.whole")) == collect_sorted_rows(
        table.read()
    )
    assert collect_sorted_rows(warehouse.view("layer.one")) == [(1, 10)]
    assert warehouse.view("layer.absent").isEmpty()
    view_name = warehouse.view_name("layer.whole")
    assert spark.catalog.getTable(view_name).description == table_description
    assert {
        column.name: column.description
        for column in spark.catalog.listColumns(view_name)
    } == column_descriptions
