"""Reconciliation reports that check reported figures against source control totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.functions.numbers import to_money, to_money_or_zero, money_sum, share
from ordermill.functions.times import truncate_to_month
from ordermill.models.staging import Staging
from ordermill.operators.joins import union_all
from ordermill.sources.schemas import LOAD_TIME

# Mart name -> (revenue column, line count column), for the marts that have both.
CONTROL_COLUMNS = {
    "mart_orders": ("order_total_price", "line_item_count"),
    "mart_customers": ("lifetime_revenue", "total_line_items"),
    "mart_revenue_by_month": ("gross_revenue", "total_line_items"),
}


def reconcile_order_totals(staging: Staging) -> DataFrame:
    """Return orders whose header total and line item total differ, or where either is missing."""
    headers = staging.orders.select(
        "order_id", "order_total_price", F.lit(True).alias("is_header")
    )
    lines = staging.lineitems.select(
        "order_id", "net_amount_with_tax", F.lit(False).alias("is_header")
    )
    difference = to_money(F.col("header_total") - F.col("lines_total"))
    finding_rules = {
        "no_header": ~F.col("has_header"),
        "no_lines": F.col("line_count") == 0,
        "not_comparable": difference.isNull(),
        "mismatch": difference != 0,
    }
    # A union and one aggregation replace two aggregations and a full outer join.
    return (
        union_all([headers, lines])
        .groupBy("order_id")
        .agg(
            F.bool_or("is_header").alias("has_header"),
            to_money(F.max("order_total_price")).alias("header_total"),
            money_sum("net_amount_with_tax").alias("lines_total"),
            F.count_if(~F.col("is_header")).alias("line_count"),
        )
        .withColumns(
            {"difference": difference, "finding": first_matching_label(finding_rules)}
        )
        .filter(F.col("finding").isNotNull())
        .drop("has_header")
    )


def reconcile_marts(marts: Mapping[str, DataFrame], staging: Staging) -> DataFrame:
    """Return each mart's revenue and line item count, with their gaps to the source totals."""
    totals = [
        marts[name].agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            to_money_or_zero(money_sum(revenue_col)).alias("revenue"),
            F.coalesce(F.sum(line_count_col), F.lit(0)).alias("line_items"),
        )
        for name, (revenue_col, line_count_col) in CONTROL_COLUMNS.items()
    ]
    source_revenue = staging.orders.agg(
        to_money_or_zero(money_sum("order_total_price"))
    ).scalar()
    source_line_count = staging.lineitems.agg(F.count("*")).scalar()
    return union_all(totals).withColumns(
        {
            "revenue_gap": to_money(source_revenue - F.col("revenue")),
            "line_gap": source_line_count - F.col("line_items"),
        }
    )


def compute_double_counted_revenue(orders: DataFrame) -> DataFrame:
    """Compute how much duplicate order loads inflate the marts' revenue in each month."""
    price = F.col("order_total_price")
    duplicate_count = F.col("count") - 1
    return (
        orders.groupBy(
            "order_id", truncate_to_month("order_date").alias("order_month"), price
        )
        .count()
        .groupBy("order_month")
        .agg(
            F.sum(duplicate_count).alias("extra_rows"),
            to_money_or_zero(money_sum(price * F.col("count"))).alias("gross_revenue"),
            to_money_or_zero(money_sum(price * duplicate_count)).alias(
                "double_counted"
            ),
        )
        .withColumn("double_counted_share", share("double_counted", "gross_revenue"))
    )


def summarize_late_arrivals(orders: DataFrame, closing_days: int) -> DataFrame:
    """Summarize, by order month, the orders loaded more than ``closing_days`` after month end.

    ``orders`` must include the load time column.
    """
    is_late = (
        F.datediff(F.col(LOAD_TIME).cast("date"), F.last_day("order_date"))
        > closing_days
    )
    price = F.col("order_total_price")
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_late).alias("late_orders"),
            to_money_or_zero(money_sum(price)).alias("gross_revenue"),
            to_money_or_zero(money_sum(F.when(is_late, price))).alias("late_revenue"),
            F.max(LOAD_TIME).alias("last_loaded_at"),
        )
        .withColumn("late_share", share("late_revenue", "gross_revenue"))
    )
