"""Transformations for the order, customer and revenue marts.

``order_facts`` holds order rows with their line item aggregates, either computed from staging or
read from a newly written order mart. It is pre-aggregated by customer before the customer join, so
a hot key, such as a customer with a third of all orders, does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import customer_tier
from ordermill.functions.numbers import RATE_TYPE, mean, money_sum, rate, rounded_mean
from ordermill.functions.times import truncate_to_month, truncate_to_quarter
from ordermill.models.catalog import CUSTOMER_MART, ORDER_MART, REVENUE_MART
from ordermill.models.enrichment import enrich_summary_with_customer
from ordermill.models.staging import Staging
from ordermill.operators.keyed import get_latest_per_key

MARKET_COLUMNS = ("market_segment", "region_name", "nation_name")


def order_mart(enriched_orders: DataFrame) -> DataFrame:
    """Build the order mart by adding the calendar periods that dashboards group by."""
    period_columns = {
        "order_month": truncate_to_month("order_date"),
        "order_quarter": truncate_to_quarter("order_date"),
        "order_year": F.year("order_date"),
    }
    return ORDER_MART.select(enriched_orders.withColumns(period_columns))


def aggregate_customer_totals(orders: DataFrame, *more: Column) -> DataFrame:
    """Compute the order count, revenue, last order date and tier of each customer with orders."""
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            money_sum("order_total_price").alias("lifetime_revenue"),
            F.max("order_date").alias("last_order_date"),
            *more,
        )
        .withColumn("customer_tier", customer_tier("lifetime_revenue"))
    )


def aggregate_customer_metrics(order_facts: DataFrame) -> DataFrame:
    """Extend :func:`aggregate_customer_totals` with order, return, delivery and tenure metrics."""
    return aggregate_customer_totals(
        order_facts,
        mean("order_total_price", places=2).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.sum("line_item_count").alias("total_line_items"),
        F.sum("returned_line_count").alias("total_returned_lines"),
        F.sum("late_delivery_count").alias("total_late_deliveries"),
        rounded_mean("return_rate", RATE_TYPE, places=4).alias("avg_return_rate"),
        rounded_mean("days_to_first_shipment", "decimal(9,1)").alias(
            "avg_days_to_shipment"
        ),
        F.count_if(F.col("order_status") == "O").alias("open_orders"),
        F.count_if(F.col("order_status") == "F").alias("fulfilled_orders"),
    ).withColumn(
        "customer_tenure_days", F.datediff("last_order_date", "first_order_date")
    )


def build_customer_mart(order_facts: DataFrame, staging: Staging) -> DataFrame:
    """Build one row per customer with orders, including those with no matching account."""
    return CUSTOMER_MART.select(
        enrich_summary_with_customer(aggregate_customer_metrics(order_facts), staging)
    )


def build_revenue_mart(order_facts: DataFrame, staging: Staging) -> DataFrame:
    """Aggregate monthly totals by market.

    Each order has one customer and each customer one market, so distinct counts per customer and
    month are additive. This avoids the Expand step needed for two distinct counts in one aggregate.
    """
    amount_columns = {
        "gross_revenue": "order_total_price",
        "net_revenue": "total_net_amount",
        "net_revenue_with_tax": "total_net_amount_with_tax",
    }
    line_count_columns = {
        "total_line_items": "line_item_count",
        "total_returns": "returned_line_count",
        "total_late_deliveries": "late_delivery_count",
    }
    by_customer = order_facts.groupBy(
        "customer_id", truncate_to_month("order_date").alias("order_month")
    ).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count("order_total_price").alias("priced_orders"),
        *[money_sum(column).alias(name) for name, column in amount_columns.items()],
        *[F.sum(column).alias(name) for name, column in line_count_columns.items()],
    )
    by_market = (
        enrich_summary_with_customer(by_customer, staging)
        .groupBy("order_month", *MARKET_COLUMNS)
        .agg(
            F.count("customer_id").alias("active_customers"),
            *[money_sum(name).alias(name) for name in amount_columns],
            *[
                F.sum(name).alias(name)
                for name in (*line_count_columns, "order_count", "priced_orders")
            ],
        )
    )
    derived_columns = {
        "order_year": F.year("order_month"),
        "avg_order_value": F.try_divide(
            F.col("gross_revenue").cast("double"), "priced_orders"
        ),
        "overall_return_rate": rate("total_returns", "total_line_items"),
        "late_delivery_rate": rate("total_late_deliveries", "total_line_items"),
    }
    return REVENUE_MART.select(by_market.withColumns(derived_columns))


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's most recent order.

    Ties are broken by the highest ``order_id``, and null dates sort as the oldest.
    """
    customer_orders = orders.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "order_date", "order_status", "order_total_price"
    )
    return get_latest_per_key(
        customer_orders, "customer_id", ["order_date", "order_id"]
    )
