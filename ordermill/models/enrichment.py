"""Joins and per-order aggregations shared by the marts. Nothing here is persisted."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import (
    from_cents,
    to_money,
    money_sum,
    product_in_cents,
    rate,
    safe_divide,
)
from ordermill.models.staging import Staging
from ordermill.operators.joins import lookup_join
from ordermill.operators.sizes import broadcast_if_small
from ordermill.operators.skew import KeySkewProfile


def is_returned() -> Column:
    """Return whether a staged line item was returned."""
    return F.col("return_flag") == "R"


def is_late() -> Column:
    """Return whether a staged line item arrived after its promised date, or null if unknown."""
    return F.col("days_late") > 0


def with_geography(df: DataFrame, staging: Staging) -> DataFrame:
    """Replace ``nation_id`` with the nation and region names, which are null if unmatched."""
    nations = broadcast_if_small(
        staging.nations.select("nation_id", "nation_name", "region_id")
    )
    regions = broadcast_if_small(staging.regions.select("region_id", "region_name"))
    return (
        df.join(nations, "nation_id", "left")
        .join(regions, "region_id", "left")
        .drop("nation_id", "region_id")
    )


def _select_customer_columns(staging: Staging) -> DataFrame:
    return staging.customers.select(
        "customer_id",
        "customer_name",
        "market_segment",
        "nation_id",
        to_money("account_balance").alias("customer_account_balance"),
    )


def with_customer(
    df: DataFrame, staging: Staging, skew_profile: KeySkewProfile | None = None
) -> DataFrame:
    """Add the customer's name, segment, balance and geography to orders or events."""
    joined_df = lookup_join(
        df, _select_customer_columns(staging), "customer_id", profile=skew_profile
    )
    return with_geography(joined_df, staging)


def enrich_summary_with_customer(summary: DataFrame, staging: Staging) -> DataFrame:
    """Like :func:`with_customer`, for data already aggregated to a few rows per customer."""
    return with_geography(
        summary.join(_select_customer_columns(staging), "customer_id", "left"), staging
    )


def summarize_lines(lineitems: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Aggregate line items by order: amounts, ship date range, returns and late deliveries."""
    net_factors = (F.col("gross_amount"), Decimal("1.00") - F.col("discount_rate"))
    net_with_tax_factors = (*net_factors, Decimal("1.00") + F.col("tax_rate"))
    return lineitems.groupBy("order_id", *extra_group_columns).agg(
        F.count("*").alias("line_item_count"),
        money_sum("gross_amount").alias("total_gross_amount"),
        from_cents(F.sum(product_in_cents(*net_factors))).alias("total_net_amount"),
        from_cents(F.sum(product_in_cents(*net_with_tax_factors))).alias(
            "total_net_amount_with_tax"
        ),
        F.min("ship_date").alias("first_ship_date"),
        F.max("ship_date").alias("last_ship_date"),
        F.count_if(is_returned()).alias("returned_line_count"),
        F.count_if(is_late()).alias("late_delivery_count"),
    )


def merge_line_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial :func:`summarize_lines` results by order, e.g. from incremental loads."""
    return summaries.groupBy("order_id").agg(
        F.sum("line_item_count").alias("line_item_count"),
        money_sum("total_gross_amount").alias("total_gross_amount"),
        money_sum("total_net_amount").alias("total_net_amount"),
        money_sum("total_net_amount_with_tax").alias("total_net_amount_with_tax"),
        F.min("first_ship_date").alias("first_ship_date"),
        F.max("last_ship_date").alias("last_ship_date"),
        F.sum("returned_line_count").alias("returned_line_count"),
        F.sum("late_delivery_count").alias("late_delivery_count"),
    )


def select_order_headers(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the order header columns used by the marts, plus any ``extra_columns``."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_date",
        "order_priority",
        to_money("order_total_price").alias("order_total_price"),
        *extra_columns,
    )


def with_line_summary(
    orders: DataFrame,
    line_summary: DataFrame,
    skew_profile: KeySkewProfile | None = None,
) -> DataFrame:
    """Join each order row to its line item aggregates.

    An order without line items keeps null counts but gets a return rate of 0, which is included in
    the customer's average.
    """
    return lookup_join(
        select_order_headers(orders), line_summary, "order_id", profile=skew_profile
    ).withColumns(
        {
            "days_to_first_shipment": F.datediff("first_ship_date", "order_date"),
            "return_rate": rate("returned_line_count", "line_item_count"),
        }
    )


def build_order_facts(staging: Staging) -> DataFrame:
    """Return every order row with its line item aggregates, without customer attributes."""
    return with_line_summary(
        staging.orders, summarize_lines(staging.lineitems), staging.order_keys
    )


def build_enriched_orders(staging: Staging) -> DataFrame:
    """Return every order row with its line item aggregates, customer attributes and geography."""
    return with_customer(build_order_facts(staging), staging, staging.order_keys)


def with_part(
    lineitems: DataFrame, parts: DataFrame, skew_profile: KeySkewProfile | None = None
) -> DataFrame:
    """Add part attributes, the actual unit price and its discount from the retail price."""
    part_lookup = parts.select(
        "part_id", "part_name", "brand", "part_type", "retail_price"
    )
    unit_price = safe_divide("gross_amount", "quantity")
    return lookup_join(
        lineitems, part_lookup, "part_id", profile=skew_profile
    ).withColumns(
        {
            "actual_unit_price": to_money(unit_price),
            "discount_vs_retail": to_money(F.col("retail_price") - unit_price),
        }
    )


def build_enriched_lineitems(staging: Staging) -> DataFrame:
    """Return every line item with its part, unit price, supplier and supplier geography."""
    lineitems = staging.lineitems.drop("ship_instructions", "line_comment")
    lineitems = lineitems.select(
        "order_id", "line_number", *lineitems.drop("order_id", "line_number").columns
    )
    suppliers = staging.suppliers.select("supplier_id", "supplier_name", "nation_id")
    skew_profile = KeySkewProfile(lineitems, "part_id", "supplier_id")
    lines_with_part = with_part(lineitems, staging.parts, skew_profile)
    lines_with_supplier = lookup_join(
        lines_with_part, suppliers, "supplier_id", profile=skew_profile
    )
    return with_geography(lines_with_supplier, staging).select(
        *lines_with_part.columns,
        "supplier_name",
        F.col("nation_name").alias("supplier_nation"),
        F.col("region_name").alias("supplier_region"),
    )
