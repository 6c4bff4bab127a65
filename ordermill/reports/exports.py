"""Customer exports for regional analysts, with PII masked and data partitioned by region."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.masking import mask
from ordermill.models.marts import aggregate_customer_totals
from ordermill.models.staging import Staging
from ordermill.operators.sizes import broadcast_if_small
from ordermill.session import run_concurrently
from ordermill.storage import Warehouse, by_value, with_descriptions

EXPORT_TABLE = "exports.customers"
EXPORT_COLUMNS = {
    "customer_id": "The customer's account number.",
    "region_id": "The region whose analysts may see the row.",
    "market_segment": "The customer's market segment.",
    "name_mask": "Equal for equal names; reveals nothing else without the secret.",
    "phone_mask": "Equal for equal phone numbers; reveals nothing else without the secret.",
    "total_orders": "The number of the customer's order rows.",
    "lifetime_revenue": "The sum of the stated totals of the customer's orders.",
}


def mask_customers(staging: Staging, secret: str) -> DataFrame:
    """Return the accounts that belong to a known region, with PII masked."""
    nations = staging.nations.join(staging.regions, "region_id", "left_semi")
    accounts = staging.customers.join(broadcast_if_small(nations), "nation_id")
    derived_columns = {
        "name_mask": mask("customer_name", secret, purpose="name"),
        "phone_mask": mask("phone", secret, purpose="phone"),
        "total_orders": F.coalesce("total_orders", F.lit(0)),
    }
    accounts_with_totals = accounts.join(
        aggregate_customer_totals(staging.orders), "customer_id", "left"
    )
    return with_descriptions(
        accounts_with_totals.withColumns(derived_columns), EXPORT_COLUMNS
    )


def publish_masked_customers(
    staging: Staging, warehouse: Warehouse, secret: str
) -> DataFrame:
    """Write masked customers partitioned by region, with one view per region for access control.

    Returns the written rows for all regions.
    """
    table = warehouse.table(
        EXPORT_TABLE, "One row per customer account.", by_value("region_id")
    )
    table.overwrite(mask_customers(staging, secret))
    region_ids = [
        region_id for (region_id,) in staging.regions.select("region_id").collect()
    ]
    publish_tasks = [
        partial(
            warehouse.publish_table,
            region_view_name(region_id),
            table,
            [f"region_id={region_id}"],
        )
        for region_id in region_ids
    ]
    run_concurrently(warehouse.spark, *publish_tasks)
    return table.read()


def region_view_name(region_id: int) -> str:
    """Return the name of a region's customer view."""
    return f"{EXPORT_TABLE}_region_{region_id}".replace("-", "minus_")
