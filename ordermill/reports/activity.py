"""Approximate active customer counts per period, from stored monthly HyperLogLog sketches.

Monthly distinct counts cannot be summed into quarters or years, but sketches can be merged. Orders
are therefore scanned once, and longer periods are rolled up from a few kilobytes of sketches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import truncate_to_month
from ordermill.storage import Warehouse

# 2**15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15
GRAINS = ("month", "quarter", "year")


def store_monthly_sketches(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Write an HLL sketch of customer IDs per month and region, and return the stored table."""
    table = warehouse.table(
        "marts.monthly_customer_sketches", description="One row per month and region."
    )
    table.overwrite(
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy(truncate_to_month("order_date").alias("order_month"), "region_name")
        .agg(
            F.count("*").alias("order_rows"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )
    return table.read()


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Count order rows and estimate distinct customers per region by month, quarter and year."""
    return (
        sketches.withColumn("grain", F.explode(F.lit(list(GRAINS))))
        .withColumn("period_start", F.call_function("trunc", "order_month", "grain"))
        .groupBy("grain", "period_start", "region_name")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )
