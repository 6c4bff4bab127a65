"""Tests for data quality checks, monitors and alerts."""

from collections import Counter
from datetime import date, timedelta

import pytest

from ordermill.errors import FailedChecksError, StaleSourceError
from ordermill.quality import checks, monitors, queries, suite
from ordermill.quality.alerts import CheckHistory, AlertOutbox
from ordermill.session import create_small_df
from ordermill.sources import schemas
from tests.support import rows
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.rows import DEFAULT_LOAD_TIME, extract, run


def test_suite_has_no_duplicate_checks():
    unique_checks = {*suite.STAGING_CHECKS, *suite.MART_CHECKS}
    assert (len(suite.STAGING_CHECKS), len(suite.MART_CHECKS)) == (27, 40)
    assert Counter(check.check_type for check in unique_checks) == {
        "unique": 9,
        "not_null": 42,
        "accepted_values": 8,
        "accepted_range": 5,
        "relationships": 3,
    }


def test_failure_counts_and_null_handling_per_check_type(spark):
    child_rows = [
        (1, "a"),
        (1, "A"),
        (1, "A"),
        (5, "a "),
        (9, "a"),
        (9, "b"),
        (None, None),
    ]
    models = {
        "child": create_small_df(
            spark, [*child_rows, (None, None)], "key int, code string"
        ),
        "parent": create_small_df(spark, zip([1, 1, None]), "id int"),
    }
    expected = {
        checks.NotNull("child", "key"): 2,
        checks.Unique("child", "key"): 2,
        checks.Unique("child", "key", together_with=("code",)): 1,
        checks.AcceptedValues("child", "code", ("a", "b")): 2,
        checks.AcceptedRange("child", "key", 1, 5): 2,
        checks.AcceptedRange("parent", "id", 1, 1): 0,
        checks.Relationship("child", "key", "parent", "id"): 3,
    }
    assert collect_sorted_rows(checks.run_checks(list(expected), models)) == sorted(
        (
            check.model,
            check.column_name,
            check.check_type,
            count,
            "fail" if count else "pass",
        )
        for check, count in expected.items()
    )


def test_strict_mode_error_lists_failed_checks(spark, clean):
    assert queries.dq_staging_checks(spark, clean.folder, strict=True).count() == 27
    clean.add(schemas.ORDERS, [rows.order(1)]).add(
        schemas.LINEITEMS, [rows.line(1, discount=2)]
    )
    with pytest.raises(FailedChecksError) as exc_info:
        queries.dq_staging_checks(spark, clean.folder, strict=True)
    assert exc_info.value.checks == [
        "accepted_range(stg_lineitems.discount_rate)",
        "unique(stg_orders.order_id)",
    ]


def test_history_records_each_selected_check_once_per_run(spark, clean, warehouse):
    for model, day in [
        ("stg_parts", 1),
        ("stg_regions", 1),
        ("stg_parts", 1),
        ("stg_parts", 2),
    ]:
        queries.dq_suite(spark, clean.folder, warehouse.root, [model], run(day))
    counts_df = (
        CheckHistory(warehouse).results.read().groupBy("run_at", "model").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (run(1), "stg_parts", 3),
        (run(1), "stg_regions", 2),
        (run(2), "stg_parts", 3),
    ]


def test_freshness_thresholds_are_exclusive(spark, clean):
    ages = [
        timedelta(days, microseconds=offset) for days in (7, 30) for offset in (0, 1)
    ]
    check_times = [DEFAULT_LOAD_TIME + age for age in ages]
    freshness_df = monitors.check_freshness(
        clean.sources(), check_times, watched=[schemas.ORDERS]
    )
    assert [row[-1] for row in collect_sorted_rows(freshness_df)] == [
        "pass",
        "warn",
        "warn",
        "error",
    ]
    queries.source_freshness(spark, clean.folder, check_times[:3], strict=True)
    with pytest.raises(StaleSourceError, match="raw_orders"):
        queries.source_freshness(spark, clean.folder, check_times, strict=True)


def test_delivery_is_flagged_truncated_only_below_half_of_expected_volume(spark):
    load_times = [
        run(day)
        for day, row_count in {1: 10, 2: 5, 3: 4, 5: 9}.items()
        for _ in range(row_count)
    ]
    volume_df = monitors.check_delivery_volume(
        create_small_df(spark, zip(load_times), "at timestamp_ntz"), "at"
    )
    assert [row[-1] for row in collect_sorted_rows(volume_df)] == [
        "ok",
        "ok",
        "truncated",
        "empty",
        "ok",
    ]


def test_null_rates_are_measured_once_per_run(spark, landing, warehouse):
    def collect_null_rates():
        trend_df = queries.dq_null_rate_trend(spark, landing.folder, warehouse.root)
        return collect_sorted_rows(
            trend_df.filter("column_name = 'o_custkey'"), "run_at", "null_rate"
        )

    landing.add(schemas.ORDER_EXTRACTS, [extract(1, run(1))])
    assert collect_null_rates() == collect_null_rates() == [(run(1), 0.0)]
    landing.add(
        schemas.ORDER_EXTRACTS, [extract(1, run(2)), extract(2, run(2), by=None)]
    )
    assert collect_null_rates() == [(run(1), 0.0), (run(2), 0.5)]


def test_suite_builds_only_marts_required_by_selected_checks(spark, clean, warehouse):
    queries.dq_suite(spark, clean.folder, warehouse.root, ["mart_revenue_by_month"])
    assert list(warehouse.releases.latest().tables) == ["mart_revenue_by_month"]


def test_late_rows_and_out_of_order_runs_trigger_recheck(spark, landing, warehouse):
    landing.add(schemas.CUSTOMERS, [rows.customer(1)])
    for batch in (
        [extract(1, run(2)), extract(1, run(3))],
        [extract(2, run(3), by=None), extract(1, run(1), price=None)],
    ):
        landing.add(schemas.ORDER_EXTRACTS, batch)
        for query in (
            queries.dq_null_rate_trend,
            queries.dq_trend,
            queries.check_alert_digest,
        ):
            assert_matches_sql(
                query(spark, landing.folder, warehouse.root),
                query.__name__,
                landing.folder,
            )


def test_validation_gate_enforces_min_rows_and_warns_on_amount_overflow(
    spark, clean, warehouse
):
    clean.add(
        schemas.LINEITEMS, [rows.line(1, gross="9999999999.99", tax="9999999999.99")]
    )
    gate_results = set(
        collect_sorted_rows(
            queries.source_validation_gate(
                spark, clean.folder, warehouse.root, [DEFAULT_LOAD_TIME], strict=True
            ),
            "status",
            "may_build",
        )
    )
    assert gate_results == {("pass", True)}
    with pytest.raises(FailedChecksError, match=r"min_rows\(raw_orders\)"):
        queries.source_validation_gate(
            spark,
            clean.folder,
            warehouse.root,
            [DEFAULT_LOAD_TIME],
            {"raw_orders": 3, "raw_lineitems": 3},
            strict=True,
        )
    alerts = collect_sorted_rows(
        AlertOutbox(warehouse).table.read(), "check_type", "observed"
    )
    assert alerts == [("amount_range", 1), ("min_rows", 2)]


def test_incident_alerts_once_and_closes_on_recovery(spark, clean, warehouse):
    def load_and_collect_volume_incidents(day, row_count):
        clean.add(
            schemas.ORDER_EXTRACTS,
            [extract(key, run(30) + timedelta(day)) for key in range(row_count)],
        )
        incidents_df = queries.monitor_incident_alerts(
            spark, clean.folder, warehouse.root
        )
        return collect_sorted_rows(
            incidents_df.filter("monitor = 'volume'"), "finding", "days", "ended_on"
        )

    assert load_and_collect_volume_incidents(1, row_count=9) == []
    assert load_and_collect_volume_incidents(2, row_count=1) == [("truncated", 1, None)]
    assert load_and_collect_volume_incidents(3, row_count=1) == [("truncated", 2, None)]
    assert load_and_collect_volume_incidents(4, row_count=9) == [
        ("truncated", 2, date(2025, 7, 4))
    ]
    assert (
        AlertOutbox(warehouse).table.read().filter("check_type = 'volume'").count() == 1
    )
