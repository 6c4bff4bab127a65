"""Tests for the SCD Type 2 order history across runs."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp
from ordermill.history.store import OrderHistory
from ordermill.sources import schemas
from tests.support import rows
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.landing import to_arrow_table
from tests.support.rows import extract, run

VERSION_COLUMNS = ("order_id", "valid_from", "valid_to", "order_status")


@pytest.fixture
def history(warehouse):
    return OrderHistory(warehouse)


@pytest.fixture
def merge(spark, history):
    def merge_rows(*extract_rows):
        table = to_arrow_table(schemas.ORDER_EXTRACTS, extract_rows)
        history.merge_extracts(
            spark.createDataFrame(table, schemas.ORDER_EXTRACTS.schema)
        )

    return merge_rows


def test_only_status_or_price_changes_create_new_version(history, merge):
    merge(
        *[extract(key, run(1)) for key in (1, 2, 3, 4)], extract(5, run(1), status=None)
    )
    merge(
        extract(1, run(2), status="F"),
        extract(2, run(2), price=101),
        extract(3, run(2), by=2, priority="1-URGENT"),
        extract(5, run(2), status=None),
        extract(6, run(2)),
    )
    assert collect_sorted_rows(history.read(), *VERSION_COLUMNS) == [
        (1, run(1), run(2), "O"),
        (1, run(2), None, "F"),
        (2, run(1), run(2), "O"),
        (2, run(2), None, "O"),
        (3, run(1), None, "O"),
        (4, run(1), None, "O"),
        (5, run(1), None, None),
        (6, run(2), None, "O"),
    ]
    assert set(
        collect_sorted_rows(history.read(), "customer_id", "order_priority")
    ) == {(1, "3-MEDIUM")}


def test_incremental_merges_match_full_history_without_rewriting_closed_files(
    awkward, history
):
    extracts = awkward.sources().read(schemas.ORDER_EXTRACTS)
    closed_files = set()
    for day in (1, 6, 16, 17, 30):
        history.merge_extracts(
            extracts.filter(F.col("extracted_at") <= timestamp(run(day)))
        )
        assert closed_files <= set(history.read().inputFiles())
        closed_files = {
            file for file in history.read().inputFiles() if "=false/" in file
        }
    assert closed_files
    assert_matches_sql(history.view(), "mart_orders_history", awkward.folder)


def test_as_of_includes_valid_from_and_excludes_valid_to(history, merge):
    merge(extract(1, run(1)), extract(1, run(2), status="F"), extract(2, run(2)))
    just_before = run(2) - timedelta(microseconds=1)
    assert collect_sorted_rows(
        history.as_of(just_before), "order_id", "order_status"
    ) == [(1, "O")]
    assert collect_sorted_rows(history.as_of(run(2)), "order_id", "order_status") == [
        (1, "F"),
        (2, "O"),
    ]


def test_second_purge_removes_newly_expired_versions(history, merge):
    for days in ((1, 2), (1, 2, 3)):
        merge(*[extract(1, run(day), price=day) for day in days])
        history.purge(run(9))
        assert collect_sorted_rows(history.read(), "valid_from") == [(run(days[-1]),)]


def test_staged_orders_can_be_merged_in_place_of_extract(landing, history, merge):
    merge(extract(1, run(1)))
    orders = (
        landing.add(schemas.ORDERS, [rows.order(1, status="F")] * 2).staging().orders
    )
    history.merge_orders(orders, run(2))
    history.merge_orders(orders, run(3))
    assert collect_sorted_rows(history.read(), *VERSION_COLUMNS) == [
        (1, run(1), run(2), "O"),
        (1, run(2), None, "F"),
    ]


def test_run_split_across_two_merges_produces_same_history(awkward, history):
    extracts = awkward.sources().read(schemas.ORDER_EXTRACTS)
    history.merge_extracts(
        extracts.filter(
            (F.col("extracted_at") < timestamp(run(30)))
            | (F.col("o_orderkey") % 2 == 0)
        )
    )
    history.merge_extracts(extracts)
    assert_matches_sql(history.read(), "orders_snapshot", awkward.folder)
    assert not history.quarantine.exists


def test_late_arriving_extracts_are_merged_or_quarantined_on_conflict(history, merge):
    on_time_rows = [extract(key, run(1)) for key in (1, 2, 3)]
    on_time_rows += [
        extract(1, run(3)),
        extract(2, run(3), status="F"),
        extract(3, run(3), status="F"),
    ]
    late_rows = [
        extract(1, run(2), status="P"),
        extract(2, run(2), status="P"),
        extract(3, run(2)),
        extract(4, run(2)),
    ]
    merge(*on_time_rows)
    merge(*on_time_rows, *late_rows)
    merge(*on_time_rows, *late_rows, *late_rows)
    assert collect_sorted_rows(
        history.read(), "order_id", "valid_from", "order_status"
    ) == [
        *[(1, run(1), "O"), (1, run(2), "P"), (1, run(3), "O")],
        *[
            (key, run(day), status)
            for key in (2, 3)
            for day, status in ((1, "O"), (3, "F"))
        ],
        (4, run(2), "O"),
    ]
    assert collect_sorted_rows(history.quarantine.read(), "order_id", "run_at") == [
        (2, run(2))
    ]


def test_merge_reads_only_current_partition(history, merge, partitions_used):
    earlier_rows = [extract(1, run(day), price=day) for day in (1, 2, 3)]
    merge(*earlier_rows)
    merge(*earlier_rows, extract(1, run(4)))
    assert partitions_used.read == {(history.table.path, "is_current=true/part=0")}


def test_purge_deletes_same_run_files_and_lists_older_files_as_superseded(
    spark, warehouse, history, merge
):
    def read_prices_on_disk():
        files = Path(history.table.path.removeprefix("file:")).rglob("*.parquet")
        return [
            price
            for (price,) in collect_sorted_rows(
                spark.read.parquet(*map(str, files)), "order_total_price"
            )
        ]

    merge(*[extract(1, run(day), price=day) for day in (1, 2, 3, 4)])
    history.purge(run(2))
    assert read_prices_on_disk() == [2, 3, 4]
    OrderHistory(warehouse).purge(run(3))
    assert read_prices_on_disk() == [2, 3, 4]
    [(superseded_path,)] = collect_sorted_rows(history.table.superseded_files(), "path")
    assert f"part={run(3).date()}" in superseded_path
