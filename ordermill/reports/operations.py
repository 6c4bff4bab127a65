"""Operations reports on fulfilment times, supplier performance and price realization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import MONEY_TYPE, mean, money_sum, rate, rounded_mean
from ordermill.functions.times import truncate_to_quarter
from ordermill.models.enrichment import is_late, is_returned, with_geography, with_part
from ordermill.models.staging import Staging
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import compute_day_percentiles
from ordermill.session import materialize


def compute_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Summarize days to first shipment for enriched ``orders`` by region and priority."""
    days = F.col("days_to_first_shipment")
    count = F.col("count")
    measured_count = F.sum(F.when(days.isNotNull(), count).otherwise(0))
    return compute_day_percentiles(
        orders,
        ["region_name", "order_priority"],
        "days_to_first_shipment",
        {"median_days": 50, "p90_days": 90},
        F.sum(count).alias("orders"),
        measured_count.alias("measured_orders"),
        F.try_divide(F.sum(days * count), measured_count).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )


def compute_delivery_percentiles(staging: Staging) -> DataFrame:
    """Compute percentiles of order-to-receipt lead time by quarter and shipping mode.

    Lead times are whole days, so a histogram is as compact as a sketch and gives exact results.
    """
    dated_orders = staging.orders.select("order_id", "order_date").filter(
        F.col("order_date").isNotNull()
    )
    order_dates = dated_orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date")
    )
    received_lines = staging.lineitems.filter(F.col("receipt_date").isNotNull())
    lead_times = lookup_join(received_lines, order_dates, "order_id", "inner").select(
        truncate_to_quarter("order_date").alias("order_quarter"),
        "ship_mode",
        F.datediff("receipt_date", "order_date").alias("days"),
    )
    return compute_day_percentiles(
        lead_times,
        ["order_quarter", "ship_mode"],
        "days",
        {"p50_days": 50, "p90_days": 90, "p99_days": 99},
        F.sum("count").alias("line_items"),
    )


def build_supplier_scorecard(staging: Staging) -> DataFrame:
    """Compute supplier late delivery and return rates, ranked by lateness within each region."""
    line_count = F.count("*")
    supplier_metrics = staging.lineitems.groupBy("supplier_id").agg(
        line_count.alias("line_items"),
        rate(F.count_if(is_late()), line_count).alias("late_delivery_rate"),
        rate(F.count_if(is_returned()), line_count).alias("return_rate"),
        mean("days_to_receive").alias("avg_days_to_receive"),
    )
    enriched_metrics = supplier_metrics.join(staging.suppliers, "supplier_id", "left")
    scorecard = materialize(
        with_geography(enriched_metrics, staging).select(
            "supplier_id",
            "supplier_name",
            F.col("region_name").alias("supplier_region"),
            *supplier_metrics.drop("supplier_id").columns,
        )
    )
    # Rates have four decimal places, so each region has at most 10,001 distinct rates to rank.
    rank_keys = ["supplier_region", "late_delivery_rate"]
    region_window = Window.partitionBy("supplier_region").orderBy(
        F.desc("late_delivery_rate")
    )
    rank = F.sum("count").over(region_window) - F.col("count") + 1
    ranks = (
        scorecard.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.alias("lateness_rank"))
    )
    return lookup_join(scorecard, ranks, rank_keys, match_nulls=True)


def compute_price_realization(staging: Staging) -> DataFrame:
    """Summarize unit price discounts relative to list price by brand and product type."""
    discount = F.col("discount_vs_retail")
    return (
        with_part(staging.lineitems, staging.parts)
        .groupBy("brand", "part_type")
        .agg(
            F.count("*").alias("line_items"),
            money_sum("gross_amount").alias("gross_amount"),
            F.count_if(discount > 0).alias("below_retail_lines"),
            rounded_mean(discount, MONEY_TYPE, places=2).alias(
                "avg_discount_vs_retail"
            ),
        )
    )
