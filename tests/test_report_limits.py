"""Boundary tests for the business reports, using hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from ordermill.reports import campaigns, customers, operations, revenue
from ordermill.session import create_small_df
from tests.support.compare import collect_sorted_rows
from tests.support.rows import amount

REVENUE_SCHEMA = "customer_id bigint, lifetime_revenue decimal(18,2)"


def month(month_number: int) -> date:
    return date(2024 + (month_number - 1) // 12, (month_number - 1) % 12 + 1, 1)


def test_revenue_rank_breaks_ties_by_lowest_customer_id(spark):
    data = [(3, amount(40)), (2, amount(40)), (1, amount(20)), (4, None)]
    totals_df = create_small_df(spark, data, REVENUE_SCHEMA).selectExpr(
        "*", "1 total_orders", "'' customer_tier"
    )
    accounts_df = create_small_df(
        spark, [(2, "Two")], "customer_id bigint, customer_name string"
    )
    top_customers_df = customers.get_top_by_revenue(totals_df, accounts_df, 2)
    actual = collect_sorted_rows(
        top_customers_df,
        "revenue_rank",
        "customer_id",
        "customer_name",
        "revenue_share",
    )
    assert actual == [(1, 2, "Two", 0.4), (2, 3, None, 0.4)]


def test_campaign_lists_use_rfm_segments_and_exclusive_thresholds(spark):
    data = [
        (1, amount(5), 13, "Champions", "Platinum", amount(10), amount("0.3")),
        (2, None, 12, "Loyal Customers", "Gold", amount("10.1"), None),
        (3, amount(1), 12, "Loyal Customers", "Gold", None, amount("0.3001")),
        (4, amount(9), 7, "Potential Loyalists", "Gold", None, None),
        (5, amount(9), 6, "At Risk", "Gold", None, None),
        (6, amount(9), 4, "Lost", "Gold", None, None),
    ]
    schema = f"""{REVENUE_SCHEMA}, rfm_score int, rfm_segment string, customer_tier string,
        avg_days_to_shipment decimal(9,1), avg_return_rate decimal(9,4)"""
    scored_df = create_small_df(spark, data, schema)
    assert collect_sorted_rows(
        campaigns.filter_at_risk_customers(scored_df), "customer_id"
    ) == [(5,), (6,)]
    priorities = collect_sorted_rows(
        campaigns.rank_priority_customers(scored_df), "priority", "customer_id"
    )
    assert priorities == [(1, 1), (2, 3), (3, 2)]
    assert collect_sorted_rows(
        campaigns.build_customer_actions(scored_df), "customer_id", "action"
    ) == [
        (1, "account_manager"),
        (1, "reward"),
        (2, "operations_review"),
        (3, "crm_follow_up"),
        (5, "re_engage"),
        (6, "win_back"),
    ]


def test_growth_compares_calendar_months_not_adjacent_rows(spark):
    data = [
        (month(month_number), amount(price))
        for month_number, price in {1: 100, 2: 150, 4: 0, 5: 10, 13: 75}.items()
    ]
    orders_df = create_small_df(
        spark, data, "order_date date, order_total_price decimal(12,2)"
    )
    growth_df = revenue.compute_revenue_growth(
        orders_df.selectExpr("*", "'N' region_name", "'B' market_segment")
    )
    columns = ("order_month", "previous_month_revenue", "month_growth", "year_growth")
    assert collect_sorted_rows(growth_df, *columns) == [
        (month(1), None, 0, 0),
        (month(2), 100, 0.5, 0),
        (month(4), None, 0, 0),
        (month(5), 0, 0, 0),
        (month(13), None, 0, -0.25),
    ]


def test_unshipped_orders_are_counted_but_excluded_from_fulfilment_times(spark):
    data = [("N", "5-LOW", days) for days in (-1, 2, 3, 8, None)]
    orders_df = create_small_df(
        spark,
        data,
        "region_name string, order_priority string, days_to_first_shipment int",
    )
    columns = (
        "orders",
        "measured_orders",
        "avg_days",
        "min_days",
        "median_days",
        "max_days",
    )
    assert collect_sorted_rows(
        operations.compute_fulfilment_times(orders_df), *columns
    ) == [(5, 4, 3.0, -1, 2, 8)]


def test_trailing_return_rate_is_ratio_of_sums_over_three_calendar_months(spark):
    data = [(month(1), 1, 1), (month(3), 7, 0), (month(4), None, None)]
    facts_df = create_small_df(
        spark, data, "order_date date, line_item_count int, returned_line_count int"
    )
    trend = collect_sorted_rows(
        revenue.compute_return_trend(facts_df),
        "order_month",
        "return_rate",
        "trailing_return_rate",
    )
    assert trend == [
        (month(1), 1, 1),
        (month(3), 0, Decimal("0.125")),
        (month(4), 0, 0),
    ]


def test_rate_equal_to_threshold_does_not_alert(spark):
    data = [
        (month(1), amount("0.05"), amount("0.1001")),
        (month(2), amount("0.0501"), amount("0.1")),
    ]
    rates_df = create_small_df(
        spark,
        data,
        "order_month date, overall_return_rate decimal(9,4), late_delivery_rate decimal(9,4)",
    )
    mart_df = rates_df.selectExpr(
        "*", "1 market_segment", "1 region_name", "1 nation_name", "1 total_line_items"
    )
    alerts = collect_sorted_rows(revenue.alerts(mart_df), "order_month", "alert")
    assert alerts == [(month(1), "late_delivery_rate"), (month(2), "return_rate")]


def test_lifetime_value_includes_null_revenue_in_count_but_not_average(spark):
    data = list(enumerate(map(amount, [1, 2, 5, 12, None])))
    mart_df = create_small_df(spark, data, REVENUE_SCHEMA).selectExpr(
        "*",
        "'B' market_segment",
        "'N' region_name",
        "if(customer_id = 3, 'Gold', 'Bronze') customer_tier",
    )
    assert collect_sorted_rows(customers.summarize_lifetime_value(mart_df)) == [
        ("B", "N", 5, 20, 5.0, 3.5)
    ]
    assert collect_sorted_rows(customers.summarize_tiers(mart_df)) == [
        ("Bronze", 4, 8, 0.8, 0.4),
        ("Gold", 1, 12, 0.2, 0.6),
    ]


def test_problem_customers_must_exceed_return_or_late_delivery_threshold(spark):
    data = [
        (1, amount("0.3"), 10, 100),
        (2, amount("0.3001"), None, None),
        (3, amount(0), 11, 100),
    ]
    schema = (
        "customer_id int, avg_return_rate decimal(9,4), "
        "total_late_deliveries int, total_line_items int"
    )
    problem_customers_df = customers.filter_problem_customers(
        create_small_df(spark, data, schema)
    )
    assert collect_sorted_rows(
        problem_customers_df, "customer_id", "high_returns", "high_lateness"
    ) == [
        (2, True, False),
        (3, False, True),
    ]
