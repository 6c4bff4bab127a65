"""Query entry points for end-to-end pipeline runs.

Each uses the warehouse in ``warehouse_dir``, or a temporary warehouse if none is given.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.defaults import LOAD_ENDS, RUN_AT
from ordermill.errors import StaleSourceError
from ordermill.plans.certification import summarize_delivery, run_certified_release
from ordermill.plans.incremental import IncrementalOrders, IncrementalRevenue
from ordermill.plans.observability import build_health_report
from ordermill.plans.refresh import SOURCE_SCHEMAS_TABLE, SUMMARY_SCHEMA, DailyRefresh
from ordermill.plans.release import run_release
from ordermill.plans.runs import read_step_history
from ordermill.session import create_small_df
from ordermill.sources import Sources
from ordermill.storage import Warehouse


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the daily refresh and return row and failed check counts for each published model.

    If a source is stale, nothing is built and the result is empty.
    """
    refresh = DailyRefresh(
        Sources.at(spark, data_dir), Warehouse.at(spark, warehouse_dir), run_at
    )
    try:
        refresh.run().raise_on_failure()
    except StaleSourceError:
        return create_small_df(spark, [], SUMMARY_SCHEMA)
    return refresh.summary()


def gated_release_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run a release, stopping at the first failed quality gate, and return each step's status."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    report = run_release(Sources.at(spark, data_dir), warehouse, run_at)
    steps = read_step_history(warehouse).filter(F.col("run_id") == report.run_id)
    return steps.select("step_no", "step", "status", "failed_checks", "error")


def certified_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Quarantine invalid rows and dependents, publish marts from the rest, and return counts."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_certified_release(
        Sources.at(spark, data_dir), warehouse, run_at
    ).raise_on_failure()
    return summarize_delivery(warehouse)


def incremental_mart_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_ends: Sequence[datetime | None] = LOAD_ENDS,
) -> DataFrame:
    """Update and return the order mart, upserting the orders affected by each load."""
    mart = IncrementalOrders(
        Sources.at(spark, data_dir), Warehouse.at(spark, warehouse_dir)
    )
    return mart.load(*load_ends)


def incremental_revenue_by_month(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_ends: Sequence[datetime | None] = LOAD_ENDS,
) -> DataFrame:
    """Update and return the finance mart, overwriting the month partitions each load affects."""
    mart = IncrementalRevenue(
        Sources.at(spark, data_dir), Warehouse.at(spark, warehouse_dir)
    )
    return mart.load(*load_ends)


def observability_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Return run times, check history, schema changes, freshness and anomalies in one table.

    Runs a daily refresh first if the warehouse has never had one.
    """
    sources = Sources.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    if not warehouse.table(SOURCE_SCHEMAS_TABLE).exists:
        DailyRefresh(sources, warehouse, run_at).run()
    return build_health_report(sources, warehouse)
