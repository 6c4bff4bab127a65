"""Predefined queries on the staging layer and the marts.

Each query takes the source data directory. Queries that persist a mart write it to
``warehouse_dir``, or to a temporary warehouse if none is given, and return the stored table.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.defaults import REPORT_DATE
from ordermill.functions.numbers import to_money
from ordermill.models import enrichment, marts, rfm
from ordermill.models.build import build_marts, get_or_build_marts
from ordermill.models.catalog import (
    CUSTOMER_MART,
    MARTS,
    ORDER_MART,
    REVENUE_MART,
    RFM_MART,
)
from ordermill.models.dictionary import describe, describe_sources
from ordermill.models.staging import (
    STAGING_MODELS,
    Staging,
    StagingModel,
    publish_staging,
)
from ordermill.operators.joins import union_all
from ordermill.operators.profiling import count_nulls
from ordermill.session import run_concurrently, materialize
from ordermill.sources import SecondSource, Sources
from ordermill.storage import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with standardized column names."""
    return Staging.at(spark, data_dir).orders


def stg_lineitems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items with standardized column names, exact net amounts and delivery delays."""
    return Staging.at(spark, data_dir).lineitems


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts with standardized column names."""
    return Staging.at(spark, data_dir).customers


def stg_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parts with standardized column names."""
    return Staging.at(spark, data_dir).parts


def stg_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers with standardized column names."""
    return Staging.at(spark, data_dir).suppliers


def stg_nations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nations with standardized column names."""
    return Staging.at(spark, data_dir).nations


def stg_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions with standardized column names."""
    return Staging.at(spark, data_dir).regions


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source column with its description, foreign key target and staged name."""
    return describe_sources(Sources.at(spark, data_dir))


def staging_layer_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the seven staging views and return row and null counts for each column."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    publish_staging(Sources.at(spark, data_dir), warehouse)

    def profile_model(model: StagingModel) -> DataFrame:
        return count_nulls(warehouse.view(model.view)).select(
            F.lit(model.name).alias("model"), "*"
        )

    profiling_tasks = [
        partial(profile_model, model) for model in STAGING_MODELS.values()
    ]
    return union_all(run_concurrently(spark, *profiling_tasks))


def order_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items by order: amounts, ship date range, returns and late deliveries."""
    return enrichment.summarize_lines(Staging.at(spark, data_dir).lineitems)


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with line item aggregates, customer and geography, without persisting them."""
    return enrichment.build_enriched_orders(Staging.at(spark, data_dir))


def int_lineitems_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items with their part, supplier, unit price and discount from retail."""
    return enrichment.build_enriched_lineitems(Staging.at(spark, data_dir))


def mart_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the order mart: each order with its customer, line totals, returns and time to ship."""
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    return build_marts(staging, warehouse, [ORDER_MART.name])[ORDER_MART.name]


def mart_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the customer mart: lifetime revenue, metrics and tier of each customer with orders."""
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    return build_marts(staging, warehouse, [CUSTOMER_MART.name])[CUSTOMER_MART.name]


def mart_customers_rfm(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Build the RFM mart: recency, frequency and monetary scores, and the resulting segment."""
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    built_marts = build_marts(
        staging, warehouse, [CUSTOMER_MART.name, RFM_MART.name], as_of
    )
    return built_marts[RFM_MART.name]


def mart_revenue_by_month(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the revenue mart: monthly revenue, returns and late deliveries by market."""
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    return build_marts(staging, warehouse, [REVENUE_MART.name])[REVENUE_MART.name]


def data_dictionary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each mart column with its description and null count, building missing marts first."""
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    get_or_build_marts(staging, warehouse, as_of=REPORT_DATE)
    return union_all(
        [describe(name, mart.table(warehouse)) for name, mart in MARTS.items()]
    )


def revenue_from_second_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revenue mart logic to a second source system, which has no delivery dates."""
    staging = Staging(SecondSource(spark, Sources.at(spark, data_dir).location))
    return marts.build_revenue_mart(
        enrichment.build_order_facts(staging), staging
    ).select(
        "order_month",
        *marts.MARKET_COLUMNS,
        "order_count",
        "active_customers",
        "gross_revenue",
        "net_revenue",
        "total_line_items",
        "total_returns",
        "overall_return_rate",
    )


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most recent order."""
    latest_orders = marts.get_latest_orders(Staging.at(spark, data_dir).orders)
    return latest_orders.withColumn("order_total_price", to_money("order_total_price"))


def customer_percent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact percent rank (0 to 1) by recency, order count and revenue."""
    return rfm.with_ranks(_build_customer_measures(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from cut points approximated in a single pass over the customers."""
    customers = _build_customer_measures(spark, data_dir)
    return rfm.with_scores(customers, rfm.compute_approx_cut_points(customers))


def _build_customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = marts.aggregate_customer_totals(Staging.at(spark, data_dir).orders)
    return materialize(
        totals.select(
            "customer_id", "last_order_date", "total_orders", "lifetime_revenue"
        )
    )
