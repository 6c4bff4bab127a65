"""Built-in report queries that read directly from the source data directory.

Each query computes only the part of a mart that it needs. To report on stored marts instead, pass
them to the underlying report functions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.defaults import CAMPAIGN_START, HALF_YEAR_START, REPORT_DATE
from ordermill.functions.masking import SECRET_CONFIG_KEY, derive_secret_from_rows
from ordermill.models import enrichment, marts, rfm
from ordermill.models.build import get_or_build_marts
from ordermill.models.staging import ORDERS, Staging
from ordermill.reports import (
    activity,
    campaigns,
    customers,
    duplicates,
    exports,
    operations,
    reconciliation,
    revenue,
)
from ordermill.session import materialize
from ordermill.storage import Warehouse


def top_customers(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` customers by lifetime revenue."""
    staging = Staging.at(spark, data_dir)
    return customers.get_top_by_revenue(
        _materialize_customer_totals(staging), staging.customers, count
    )


def customer_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of customers and revenue across the four tiers."""
    return customers.summarize_tiers(
        marts.aggregate_customer_totals(Staging.at(spark, data_dir).orders)
    )


def ltv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer lifetime value by market segment and region."""
    staging = Staging.at(spark, data_dir)
    enriched_totals = enrichment.enrich_summary_with_customer(
        marts.aggregate_customer_totals(staging.orders), staging
    )
    return customers.summarize_lifetime_value(
        materialize(
            enriched_totals.select("market_segment", "region_name", "lifetime_revenue")
        )
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue share by customer and flag those who account for the top 80%."""
    return customers.compute_revenue_concentration(
        marts.aggregate_customer_totals(Staging.at(spark, data_dir).orders)
    )


def problem_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a high return rate or late delivery rate."""
    staging = Staging.at(spark, data_dir)
    mart = marts.build_customer_mart(enrichment.build_order_facts(staging), staging)
    return customers.filter_problem_customers(mart).select(
        "customer_id",
        "customer_name",
        "total_line_items",
        "avg_return_rate",
        "late_delivery_rate",
        "high_returns",
        "high_lateness",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    return customers.compute_cohort_retention(Staging.at(spark, data_dir).orders)


def tier_upgrade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each customer first reached Silver, Gold and Platinum."""
    return customers.find_tier_upgrades(Staging.at(spark, data_dir).orders)


def at_risk_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return customers in the At Risk and Lost segments."""
    staging = Staging.at(spark, data_dir)
    at_risk = campaigns.filter_at_risk_customers(_score_customers(staging, as_of))
    return customers.with_customer_names(at_risk, staging.customers).select(
        "customer_id",
        "customer_name",
        "total_orders",
        "lifetime_revenue",
        "last_order_date",
        "days_since_last_order",
        "rfm_score",
        "rfm_segment",
    )


def priority_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All Champions and Loyal Customers, in the order in which to approach them."""
    staging = Staging.at(spark, data_dir)
    ranked = campaigns.rank_priority_customers(
        rfm.with_scores(_materialize_customer_totals(staging))
    )
    return customers.with_customer_names(ranked, staging.customers).select(
        "priority",
        "customer_id",
        "customer_name",
        "lifetime_revenue",
        "rfm_score",
        "rfm_segment",
    )


def rfm_segment_counts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate customer count, revenue, and average frequency and recency per RFM segment."""
    return campaigns.summarize_segments(
        _score_customers(Staging.at(spark, data_dir), as_of)
    )


def customer_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CRM action list, with one row per customer and triggered rule."""
    customer_metrics = marts.aggregate_customer_metrics(
        enrichment.build_order_facts(Staging.at(spark, data_dir))
    )
    required_metrics = customer_metrics.select(
        "customer_id",
        "customer_tier",
        "last_order_date",
        "total_orders",
        "lifetime_revenue",
        "avg_days_to_shipment",
        "avg_return_rate",
    )
    return campaigns.build_customer_actions(
        rfm.with_scores(materialize(required_metrics))
    )


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    earlier: date = HALF_YEAR_START,
    later: date = REPORT_DATE,
) -> DataFrame:
    """Count customers per RFM segment transition between two dates."""
    return campaigns.compute_segment_migration(
        Staging.at(spark, data_dir).orders, earlier, later
    )


def winback_inactive_customers(
    spark: SparkSession, data_dir: str, start: date = CAMPAIGN_START
) -> DataFrame:
    """Report whether each lost customer ordered within 30 days of a win-back campaign's start."""
    return campaigns.compute_winback_outcomes(Staging.at(spark, data_dir).orders, start)


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth by region and segment."""
    staging = Staging.at(spark, data_dir)
    monthly_revenue = revenue.aggregate_by_customer_and_month(staging.orders)
    return revenue.compute_revenue_growth(
        enrichment.enrich_summary_with_customer(monthly_revenue, staging)
    )


def return_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly return rate and its three-month trend."""
    return revenue.compute_return_trend(
        enrichment.build_order_facts(Staging.at(spark, data_dir))
    )


def revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months and markets with excessive returns or late deliveries."""
    staging = Staging.at(spark, data_dir)
    return revenue.alerts(
        marts.build_revenue_mart(enrichment.build_order_facts(staging), staging)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by year, region and nation, with subtotals, for executive reporting."""
    return revenue.rollup(Staging.at(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order totals that differ from their lines, orders without lines, and orphaned lines."""
    return reconciliation.reconcile_order_totals(Staging.at(spark, data_dir))


def mart_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile stored marts' control totals with the source, building any missing marts first."""
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    stored_marts = get_or_build_marts(
        staging, warehouse, reconciliation.CONTROL_COLUMNS
    )
    return reconciliation.reconcile_marts(stored_marts, staging)


def double_counted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue attributable to duplicate order loads."""
    return reconciliation.compute_double_counted_revenue(
        Staging.at(spark, data_dir).orders
    )


def late_revenue(
    spark: SparkSession, data_dir: str, closing_days: int = 3
) -> DataFrame:
    """Compute each month's revenue from late-arriving orders loaded after month-end close."""
    orders = Staging.at(spark, data_dir).with_load_time(ORDERS)
    return reconciliation.summarize_late_arrivals(orders, closing_days)


def fulfilment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to first shipment by region and order priority."""
    return operations.compute_fulfilment_times(
        enrichment.build_enriched_orders(Staging.at(spark, data_dir))
    )


def approx_fulfilment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of order-to-receipt lead time by quarter and shipping mode."""
    return operations.compute_delivery_percentiles(Staging.at(spark, data_dir))


def supplier_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier late delivery and return rates, ranked by lateness within each region."""
    return operations.build_supplier_scorecard(Staging.at(spark, data_dir))


def brand_price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unit price discounts relative to list price by brand and product type."""
    return operations.compute_price_realization(Staging.at(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate active customers per region by month, quarter and year."""
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    orders = enrichment.with_customer(staging.orders, staging)
    return activity.estimate_active_customers(
        activity.store_monthly_sketches(warehouse, orders)
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared phone numbers or addresses."""
    return duplicates.group_linked_accounts(Staging.at(spark, data_dir).customers)


def masked_customer_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish each region's customers with their names and phone numbers masked.

    The masking secret comes from ``secret`` or the Spark config ``spark.ordermill.masking.secret``.
    It is optional only for a dry run, which has no ``warehouse_dir`` and publishes to no consumers.
    The fallback secret is derived from the accounts, so the masks change whenever any account does.
    """
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    secret = secret or spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret and warehouse_dir is None:
        secret = derive_secret_from_rows(staging.customers)
    return exports.publish_masked_customers(staging, warehouse, secret)


def _materialize_customer_totals(staging: Staging) -> DataFrame:
    return materialize(marts.aggregate_customer_totals(staging.orders))


def _score_customers(staging: Staging, as_of: date) -> DataFrame:
    return rfm.with_days_since_last_order(
        rfm.with_scores(_materialize_customer_totals(staging)), as_of
    )
