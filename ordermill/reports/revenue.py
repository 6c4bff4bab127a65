"""Finance reports on revenue by period and market."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.functions.numbers import money_sum, rate, share
from ordermill.functions.times import month_number, truncate_to_month
from ordermill.models.enrichment import enrich_summary_with_customer
from ordermill.models.marts import MARKET_COLUMNS
from ordermill.models.staging import Staging

# Alert name -> (monitored revenue mart column, threshold above which the alert fires).
ALERT_THRESHOLDS = {
    "return_rate": ("overall_return_rate", Decimal("0.05")),
    "late_delivery_rate": ("late_delivery_rate", Decimal("0.10")),
}


def aggregate_by_customer_and_month(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders by customer and month to avoid hot keys in a downstream join."""
    return orders.groupBy(
        "customer_id", truncate_to_month("order_date").alias("order_date")
    ).agg(money_sum("order_total_price").alias("order_total_price"))


def compute_revenue_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth by region and segment.

    ``orders`` must include the customer's region and market segment, as the order mart does.
    """
    market_cols = ("region_name", "market_segment")
    market_window = Window.partitionBy(*market_cols).orderBy(
        month_number("order_month")
    )
    revenue = F.col("gross_revenue")

    def lag_revenue(months: int) -> Column:
        return F.max(revenue).over(market_window.rangeBetween(-months, -months))

    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(truncate_to_month("order_date").alias("order_month"), *market_cols)
        .agg(money_sum("order_total_price").alias("gross_revenue"))
        .withColumns(
            {
                "previous_month_revenue": lag_revenue(1),
                "previous_year_revenue": lag_revenue(12),
                "month_growth": share(revenue - lag_revenue(1), lag_revenue(1)),
                "year_growth": share(revenue - lag_revenue(12), lag_revenue(12)),
            }
        )
    )


def compute_return_trend(facts: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Compute the line item return rate for each month and over the trailing months."""
    window = Window.orderBy(month_number("order_month")).rangeBetween(
        1 - trailing_months, 0
    )
    returned = F.col("returned_lines")
    lines = F.col("line_items")
    trailing_rate = rate(F.sum(returned).over(window), F.sum(lines).over(window))
    return (
        facts.filter(F.col("order_date").isNotNull())
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.coalesce(F.sum("line_item_count"), F.lit(0)).alias("line_items"),
            F.coalesce(F.sum("returned_line_count"), F.lit(0)).alias("returned_lines"),
        )
        .withColumns(
            {
                "return_rate": rate(returned, lines),
                "trailing_return_rate": trailing_rate,
            }
        )
    )


def alerts(revenue_mart: DataFrame) -> DataFrame:
    """Return one row per month, market and exceeded threshold in :data:`ALERT_THRESHOLDS`."""
    alert_exprs = [
        F.when(
            F.col(column) > threshold,
            F.struct(F.lit(alert), F.col(column).alias("rate")),
        )
        for alert, (column, threshold) in ALERT_THRESHOLDS.items()
    ]
    return revenue_mart.select(
        "order_month",
        *MARKET_COLUMNS,
        F.inline(F.array(*alert_exprs)).alias("alert", "rate"),
        "total_line_items"
    ).filter(F.col("alert").isNotNull())


def rollup(staging: Staging) -> DataFrame:
    """Roll up totals by year, region and nation, with exact distinct counts in the subtotals.

    Each customer belongs to one nation, so per-customer counts are additive within a year. Only
    the grand total would double-count customers, so it counts each in their first year only.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_year")
    customer_year_totals = (
        staging.orders.groupBy("customer_id", F.year("order_date").alias("order_year"))
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            money_sum("order_total_price").alias("revenue"),
        )
        .withColumn("is_first_year", F.row_number().over(customer_window) == 1)
    )
    levels = {"nation": "nation_name", "region": "region_name", "year": "order_year"}
    is_grouped = {level: F.grouping(column) == 0 for level, column in levels.items()}
    distinct_count = F.count(F.when(F.col("is_first_year"), F.col("customer_id")))
    customer_count = F.when(is_grouped["year"], F.count("customer_id")).otherwise(
        distinct_count
    )
    totals = (
        enrich_summary_with_customer(customer_year_totals, staging)
        .rollup("order_year", "region_name", "nation_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            customer_count.alias("active_customers"),
            money_sum("revenue").alias("gross_revenue"),
            first_matching_label(is_grouped, "all").alias("level"),
        )
    )
    return totals.select("level", *totals.drop("level").columns)
