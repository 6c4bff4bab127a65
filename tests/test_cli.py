"""Tests for the CLI, including the exit codes that report data quality failures to a scheduler."""

import pytest

from ordermill.cli import main
from ordermill.history.store import OrderHistory
from ordermill.sources import schemas
from tests.support import rows
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def command(clean, warehouse):
    def run_cli(*args, at="2025-07-01T06:00"):
        path_args = ["--sources", clean.folder, "--warehouse", warehouse.root]
        return main([*path_args, "--run-at", at, *map(str, args)])

    return run_cli


def test_failed_checks_and_stale_sources_exit_with_1(clean, command, capsys):
    assert command("check", "stg_parts") == command("freshness") == 0
    clean.add(schemas.PARTS, [rows.product(1)])
    assert command("check", "stg_parts") == 1
    assert "unique(stg_parts.part_id)" in capsys.readouterr().err
    assert command("alerts") == 0
    assert "failing_since" in capsys.readouterr().out
    assert command("rebuild", "stg_parts") == command("release") == 1
    assert (
        command("freshness", at="2026-01-01")
        == command("refresh", at="2026-01-01")
        == 1
    )


def test_merges_and_purges_history_and_lists_superseded_files(
    spark, command, warehouse, tmp_path
):
    assert command("snapshot") == command("snapshot", "--from-orders") == 0
    assert command("purge", "--keep-days", 1) == 0
    versions = collect_sorted_rows(
        OrderHistory(warehouse).read(), "order_id", "order_status"
    )
    assert versions == [(1, "F"), (1, "O"), (2, "O")]
    exit_code = command(
        "superseded",
        "snapshots.orders_snapshot",
        "--keep-days",
        0,
        "--out",
        tmp_path / "list",
    )
    assert exit_code == 0
    assert spark.read.csv(str(tmp_path / "list"), header=True).count() == 2


def test_load_and_stream_commands_populate_warehouse(clean, command, warehouse):
    clean.add(schemas.ORDER_CHANGES, [rows.change(1, key=1, at=rows.run(1))])
    assert command("load", "mart_orders") == command("stream", "current_orders") == 0
    assert warehouse.table("marts.incremental_mart_orders").read().count() == 2
    assert warehouse.table("streams.current_orders.orders").read().count() == 1


def test_query_derives_as_of_date_from_run_at(spark, command, tmp_path):
    assert (
        command(
            "query", "at_risk_customers", "--out", tmp_path / "out", at="2025-05-30"
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(result_df, "customer_id", "days_since_last_order") == [
        (1, 10)
    ]


def test_unknown_model_is_a_usage_error(command, capsys):
    with pytest.raises(SystemExit, match="2"):
        command("rebuild", "mart_typo")
    assert "mart_typo" in capsys.readouterr().err


def test_query_respects_namespace_system_and_run_at_options(
    spark, samples, command, tmp_path
):
    path_args = [
        "--sources",
        str(samples / "sf0.001"),
        "--warehouse",
        str(tmp_path / "other"),
    ]
    exit_code = main(
        [
            *path_args,
            "--system",
            "second",
            "--namespace",
            "trial",
            "query",
            "mart_orders",
        ]
    )
    assert exit_code == 0
    orders_df = spark.read.parquet(str(samples / "sf0.001" / "orders.parquet"))
    assert spark.table("trial_marts.mart_orders").count() == orders_df.count()

    assert (
        command("query", "source_freshness", "--out", tmp_path / "out", at="2026-01-01")
        == 0
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "status")
    ) == {("error",)}


def test_purge_requires_retention_period(command, capsys):
    with pytest.raises(SystemExit, match="2"):
        command("query", "history_retention_purge")
    assert "needs --keep-days" in capsys.readouterr().err
