"""Split incoming orders into clean and quarantine tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import ORDER_STATUSES, all_matching_labels
from ordermill.models.staging import Staging
from ordermill.operators.joins import lookup_join
from ordermill.session import run_concurrently, materialize
from ordermill.storage import Table, Warehouse


def with_rejection_reasons(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing every failed staging check, or null for valid orders."""
    # Unknown customers are far fewer than known ones, so this join rarely needs a shuffle.
    customer_ids = orders.select("customer_id").distinct()
    unknown_ids = materialize(customer_ids.join(accounts, "customer_id", "left_anti"))
    reasons = {
        "null_customer": F.col("customer_id").isNull(),
        "unknown_customer": F.col("is_unknown"),
        "null_status": F.col("order_status").isNull(),
        "bad_status": ~F.col("order_status").isin(*ORDER_STATUSES),
        "null_price": F.col("order_total_price").isNull(),
        "null_date": F.col("order_date").isNull(),
    }
    flagged = lookup_join(
        orders, unknown_ids.withColumn("is_unknown", F.lit(True)), "customer_id"
    )
    return flagged.withColumn("reasons", all_matching_labels(reasons)).drop(
        "is_unknown"
    )


def split_orders(staging: Staging, warehouse: Warehouse) -> dict[str, Table]:
    """Overwrite the clean and quarantine order tables, and return them keyed by layer.

    Each order goes to exactly one table. Identical rows are deduplicated and counted in ``copies``.
    """
    validated = with_rejection_reasons(staging.orders, staging.customers)
    is_clean = F.col("reasons").isNull()
    orders_by_layer = {
        "clean": validated.filter(is_clean),
        "quarantine": validated.filter(~is_clean),
    }
    tables = {layer: warehouse.table(f"{layer}.orders") for layer in orders_by_layer}

    def write_layer(layer: str) -> None:
        deduplicated = (
            orders_by_layer[layer]
            .groupBy(*validated.columns)
            .agg(F.count("*").alias("copies"))
        )
        tables[layer].overwrite(deduplicated)

    run_concurrently(
        warehouse.spark, *[partial(write_layer, layer) for layer in orders_by_layer]
    )
    return tables
