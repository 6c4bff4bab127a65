"""End-to-end tests for the daily refresh, gated releases, partial rebuilds and incremental loads."""

from datetime import date, timedelta

import pytest

from ordermill.defaults import RUN_AT
from ordermill.errors import SourceContractError
from ordermill.history.store import OrderHistory
from ordermill.models.build import build_marts
from ordermill.models.catalog import MARTS
from ordermill.plans import queries
from ordermill.plans.certification import CertifiedSources, certify
from ordermill.plans.incremental import IncrementalOrders, IncrementalRevenue
from ordermill.plans.refresh import DailyRefresh
from ordermill.plans.release import rebuild_models, run_release
from ordermill.plans.runs import RUN_REPORTS_TABLE
from ordermill.quality.alerts import CheckHistory, AlertOutbox
from ordermill.sources import SecondSource, Sources, schemas
from ordermill.storage import Warehouse
from tests.support import rows
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.landing import to_arrow_table
from tests.support.rows import run


def versions(warehouse) -> dict[str, int]:
    """Return the current table version of each mart and the order history."""
    tables = {name: mart.table(warehouse) for name, mart in MARTS.items()}
    tables["history"] = OrderHistory(warehouse).table
    return {name: table.current.version for name, table in tables.items()}


def collect_reported_runs(warehouse) -> list[tuple]:
    timed_runs_df = warehouse.table(RUN_REPORTS_TABLE).read().filter("seconds > 0")
    return collect_sorted_rows(timed_runs_df, "status", "failed_step")


def get_step_statuses(report) -> list[str]:
    return [step.status for step in report.steps]


def test_stale_source_aborts_refresh_before_build(spark, clean, warehouse):
    late_run_at = RUN_AT + timedelta(days=30)
    assert queries.daily_refresh(
        spark, clean.folder, warehouse.root, late_run_at
    ).isEmpty()
    assert not any(versions(warehouse).values())
    assert collect_reported_runs(warehouse) == [("failed", "source_checks")]


def test_refresh_supports_source_without_load_timestamps_or_extracts(
    spark, samples, warehouse
):
    folder = str(samples / "sf0.001")
    DailyRefresh(
        SecondSource(spark, folder), warehouse, RUN_AT
    ).run().raise_on_failure()
    state_columns = ("order_id", "order_status", "order_total_price")
    staged_rows = collect_sorted_rows(
        warehouse.view("staging.stg_orders"), *state_columns
    )
    assert len(staged_rows) == spark.read.parquet(f"{folder}/orders.parquet").count()
    assert (
        collect_sorted_rows(warehouse.view("marts.mart_orders"), *state_columns)
        == staged_rows
    )
    assert (
        collect_sorted_rows(OrderHistory(warehouse).as_of(RUN_AT), *state_columns)
        == staged_rows
    )


def test_observability_report_lists_anomalies_failed_checks_and_schema_changes(
    spark, landing, warehouse
):
    tables = rows.make_valid_tables()
    regions = to_arrow_table(schemas.REGIONS, tables.pop(schemas.REGIONS))
    landing.add_all(tables).add_file(
        schemas.REGIONS, regions.append_column("r_code", [["N"]])
    )
    landing.add(schemas.ORDER_EXTRACTS, [rows.extract(1, run(27), price=None)])
    report = queries.observability_report(
        spark, landing.folder, warehouse.root
    ).collect()

    assert {"run_time", "model", "freshness"} < {row["section"] for row in report}
    findings = [row for row in report if row["status"] not in ("ok", "pass")]
    assert sorted((row["section"], row["item"], row["status"]) for row in findings) == [
        ("anomaly", "rows_landed", "empty"),
        ("check_history", "not_null(o_totalprice)", "fail"),
        ("schema_change", "r_code", "added"),
    ]


def test_failed_quality_gate_preserves_previous_release(clean, warehouse):
    assert (
        get_step_statuses(run_release(clean.sources(), warehouse, RUN_AT)) == ["ok"] * 6
    )
    released_versions = versions(warehouse)
    assert all(released_versions.values())

    # A month with no line items passes the staging checks but has no net revenue.
    clean.add(schemas.ORDERS, [rows.order(3, day=date(2025, 1, 1))])
    clean.add(schemas.ORDER_EXTRACTS, [rows.extract(3, RUN_AT)])
    mart_failure_report = run_release(clean.sources(), warehouse, RUN_AT)
    assert get_step_statuses(mart_failure_report) == [*["ok"] * 4, "failed", "skipped"]
    assert "net_revenue" in str(mart_failure_report.failure.error)

    clean.add(schemas.ORDERS, [rows.order(4, by=9, status="?")])
    staging_failure_report = run_release(clean.sources(), warehouse, RUN_AT)
    assert get_step_statuses(staging_failure_report) == [
        "ok",
        "ok",
        "failed",
        *["skipped"] * 3,
    ]
    assert staging_failure_report.failure.failed_checks == 2
    assert versions(warehouse) == released_versions


def test_missing_column_in_one_file_fails_release_at_source_contract(clean, warehouse):
    orders = to_arrow_table(schemas.ORDERS, [rows.order(3)])
    clean.add_file(schemas.ORDERS, orders.drop_columns("o_orderkey"))
    report = run_release(clean.sources(), warehouse, RUN_AT)
    assert get_step_statuses(report) == ["failed", *["skipped"] * 5]
    with pytest.raises(SourceContractError, match="o_orderkey"):
        report.raise_on_failure()


def test_rebuild_replaces_and_checks_only_selected_marts(clean, warehouse):
    build_marts(clean.staging(), warehouse)
    clean.add(schemas.CUSTOMERS, [rows.customer(3)]).add(
        schemas.ORDERS, [rows.order(3, by=3)]
    )
    selected_marts = ["mart_customers_rfm", "mart_customers"]
    assert rebuild_models(clean.sources(), warehouse, selected_marts, RUN_AT).succeeded

    assert {
        name for name, version in versions(warehouse).items() if version == 2
    } == set(selected_marts)
    assert warehouse.view("marts.mart_customers_rfm").count() == 3
    checked_models = collect_sorted_rows(
        CheckHistory(warehouse).of_run(RUN_AT), "model"
    )
    assert {model for (model,) in checked_models} == set(selected_marts)
    with pytest.raises(ValueError, match="mart_typo"):
        rebuild_models(clean.sources(), warehouse, ["mart_typo"], RUN_AT)


@pytest.mark.parametrize("job", [IncrementalOrders, IncrementalRevenue])
def test_next_incremental_load_includes_late_arriving_rows(clean, warehouse, job):
    clean.add(schemas.LINEITEMS, [rows.line(3)]).add(
        schemas.ORDERS, [rows.order(9, day=None)]
    )
    job(clean.sources(), warehouse).load(None)
    clean.add(
        schemas.ORDERS,
        [rows.order(3, loaded_at=run(1)), rows.order(2, by=2, price=250)],
    )
    clean.add(schemas.LINEITEMS, [rows.line(1)])
    for _ in range(2):
        mart = job(clean.sources(), warehouse).load(run(2), None)
    assert set(collect_sorted_rows(mart, "order_month", "last_load")) == {
        (None, 1),
        (date(2025, 5, 1), 2),
    }
    assert_matches_sql(mart.drop("last_load"), job.mart.name, clean.folder)


@pytest.mark.parametrize("job", [IncrementalOrders, IncrementalRevenue])
def test_loading_new_days_does_not_rewrite_intermediate_tables(landing, warehouse, job):
    source_rows = {
        schemas.ORDERS: [
            rows.order(1, loaded_at=run(1)),
            rows.order(2, loaded_at=run(3)),
        ],
        schemas.LINEITEMS: [rows.line(1, loaded_at=run(day)) for day in (1, 3)],
    }
    landing.add_all(rows.make_valid_tables() | source_rows)
    loader = job(landing.sources(), warehouse)

    def list_intermediate_files():
        return {
            *loader.orders.read().inputFiles(),
            *loader.line_sums.read().inputFiles(),
        }

    loader.update(run(2))
    initial_files = list_intermediate_files()
    mart = loader.load(None)
    assert initial_files < list_intermediate_files()
    assert_matches_sql(mart.drop("last_load"), job.mart.name, landing.folder)


@pytest.mark.parametrize(
    ("job", "lines", "expected"),
    [
        (IncrementalOrders, "line_item_count", [(None, 1), (None, 2), (4, 2), (4, 2)]),
        (IncrementalRevenue, "total_line_items", [(None, 2), (8, 2)]),
    ],
)
def test_incremental_loads_count_duplicates_and_rows_with_null_key_or_date(
    landing, warehouse, job, lines, expected
):
    def load_batch(orders):
        landing.add(schemas.ORDERS, orders)
        for load_date in (rows.DEFAULT_LOAD_TIME.date(), "__HIVE_DEFAULT_PARTITION__"):
            landing.add(
                schemas.LINEITEMS,
                [rows.line(1), rows.line(None)],
                f"load_date={load_date}",
            )
        return job(landing.sources(), warehouse).load(None)

    tables = rows.make_valid_tables()
    del tables[schemas.ORDERS], tables[schemas.LINEITEMS]
    landing.add_all(tables)
    load_batch([rows.order(1), rows.order(2, by=None, day=None)])
    mart = load_batch(
        [
            rows.order(1),
            rows.order(None, by=None, day=None),
            rows.order(3, loaded_at=None),
        ]
    )
    assert collect_sorted_rows(mart, lines, "last_load") == expected


def test_gated_release_reports_all_six_steps(spark, clean):
    clean.add(schemas.ORDERS, [rows.order(4, by=9, status="?")])
    steps = collect_sorted_rows(queries.gated_release_build(spark, clean.folder))
    assert [(*step[:4], step[4] is not None) for step in steps] == [
        (1, "source_contract", "ok", None, False),
        (2, "staging", "ok", None, False),
        (3, "staging_checks", "failed", 2, True),
        (4, "marts", "skipped", None, False),
        (5, "mart_checks", "skipped", None, False),
        (6, "snapshot", "skipped", None, False),
    ]


def test_volume_freshness_and_null_rate_alerts_are_written_to_outbox_once(
    landing, warehouse
):
    overrides = {
        schemas.SUPPLIERS: [rows.supplier(1, loaded_at=run(20))],
        schemas.ORDER_EXTRACTS: [
            rows.extract(1, run(day), priority="5-LOW" if day < 29 else None)
            for day in range(21, 31)
        ],
    }
    landing.add_all(rows.make_valid_tables() | overrides)
    landing.add(schemas.LINEITEMS, [rows.line(1, loaded_at=run(27))] * 5)
    assert (
        not DailyRefresh(landing.sources(), warehouse, RUN_AT, strict=True)
        .run()
        .succeeded
    )
    assert not any(versions(warehouse).values())
    assert DailyRefresh(landing.sources(), warehouse, RUN_AT).run().succeeded
    assert collect_sorted_rows(
        AlertOutbox(warehouse).table.read(), "model", "check_type", "severity"
    ) == [
        ("order_extracts", "null_rate", "warn"),
        ("raw_lineitems", "volume", "error"),
        ("raw_suppliers", "freshness", "warn"),
    ]


def test_quarantine_cascades_to_dependent_rows(spark, clean, warehouse):
    def collect_quarantined_rows(table_name, key_column):
        return collect_sorted_rows(
            warehouse.table(f"quarantine.{table_name}").read(), key_column, "reasons"
        )

    clean.add(schemas.CUSTOMERS, [rows.customer(3, c_name=None)])
    clean.add(schemas.ORDERS, [rows.order(1), rows.order(3, by=3), rows.order(4)])
    clean.add(schemas.LINEITEMS, [rows.line(3), rows.line(4, discount=2)])
    summary = collect_sorted_rows(
        queries.certified_delivery(spark, clean.folder, warehouse)
    )
    assert ("mart_orders", 2, None, 350) in summary and (
        "raw_orders",
        2,
        2,
        350,
    ) in summary
    assert collect_quarantined_rows("raw_customers", "c_custkey") == [
        (3, "not_null(c_name)")
    ]
    assert collect_quarantined_rows("raw_orders", "o_orderkey") == [
        (3, "quarantined_customer"),
        (4, "no_passing_line"),
    ]
    assert collect_quarantined_rows("raw_lineitems", "l_orderkey") == [
        (3, "no_certified_order"),
        (4, "accepted_range(l_discount),no_certified_order"),
    ]
    assert (
        collect_sorted_rows(CheckHistory(warehouse).of_run(RUN_AT), "status")
        == [("pass",)] * 67
    )


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_rows_with_null_or_duplicate_keys_are_validated_individually(
    request, clean, warehouse, session
):
    spark = request.getfixturevalue(session)
    invalid_orders = [rows.order(key, status="?") for key in (1, 4, 5)]
    invalid_lines = [rows.line(key, discount=None) for key in (None, 2, 7)]
    clean.add(schemas.ORDERS, [*map(rows.order, (None, 1, 3, 3)), *invalid_orders])
    clean.add(schemas.LINEITEMS, [*map(rows.line, (None, 1, 4, 6, 6)), *invalid_lines])
    certified = CertifiedSources(Warehouse(spark, warehouse.root))
    certify(Sources(spark, clean.folder), certified)

    assert collect_sorted_rows(
        certified.table(schemas.ORDERS).read(), "o_orderkey"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        certified.quarantine(schemas.ORDERS).read(), "o_orderkey", "reasons"
    ) == [
        (None, "no_passing_line"),
        (1, "bad_status"),
        (3, "no_passing_line"),
        (3, "no_passing_line"),
        (4, "bad_status"),
        (5, "bad_status,no_passing_line"),
    ]
    lines = collect_sorted_rows(certified.table(schemas.LINEITEMS).read(), "l_orderkey")
    assert lines == [(None,), (1,), (1,), (2,)]
    assert collect_sorted_rows(
        certified.quarantine(schemas.LINEITEMS).read(), "l_orderkey", "reasons"
    ) == [
        (None, "not_null(l_discount)"),
        (2, "not_null(l_discount)"),
        (4, "no_certified_order"),
        (6, "no_certified_order"),
        (6, "no_certified_order"),
        (7, "not_null(l_discount),no_certified_order"),
    ]
