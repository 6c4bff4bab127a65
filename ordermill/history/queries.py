"""Predefined queries on the order history.

Queries that take ``warehouse_dir`` first merge the pending extracts into the history stored there.
Audit queries derive the versions from the extracts without storing them.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.defaults import LOOKUP_AT, RETENTION_CUTOFF, RUN_AT
from ordermill.history import audits
from ordermill.history.change_log import get_valid_changes
from ordermill.history.store import OrderHistory
from ordermill.history.versions import to_observations, to_versions
from ordermill.models.staging import Staging
from ordermill.sources import Sources
from ordermill.sources.schemas import ORDER_CHANGES, ORDER_EVENTS, ORDER_EXTRACTS
from ordermill.storage import Warehouse


def orders_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all order versions. A status or price change in an extract opens a new version."""
    return _build_merged_history(spark, data_dir, warehouse_dir).read()


def staged_orders_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Return the history after merging all staged orders, including those missing from extracts.

    The merge is recorded as a run at ``run_at``, by default one day after the latest extract.
    """
    history = _build_merged_history(spark, data_dir, warehouse_dir)
    run_at = run_at or (history.latest_extract or RUN_AT) + timedelta(days=1)
    history.merge_orders(Staging.at(spark, data_dir).orders, run_at)
    return history.read()


def mart_orders_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the published history view, which flags each order's current version."""
    return _build_merged_history(spark, data_dir, warehouse_dir).view()


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    moment: datetime = LOOKUP_AT,
) -> DataFrame:
    """Return each order's status and price as of ``moment``."""
    return _build_merged_history(spark, data_dir, warehouse_dir).as_of(moment)


def history_retention_purge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Purge versions closed at or before ``cutoff`` and return the remaining history."""
    history = _build_merged_history(spark, data_dir, warehouse_dir)
    history.purge(cutoff)
    return history.read()


def order_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the audit trail as status and price change counts per order."""
    return audits.count_order_changes(_load_order_versions(Sources.at(spark, data_dir)))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order status transition counts and the time spent in the prior status."""
    return audits.compute_status_transitions(
        _load_order_versions(Sources.at(spark, data_dir))
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of unfinished orders at each run."""
    sources = Sources.at(spark, data_dir)
    runs = (
        sources.read(ORDER_EXTRACTS)
        .select(F.col("extracted_at").alias("run_at"))
        .distinct()
    )
    return audits.compute_backlog(_load_order_versions(sources), runs)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's change in monthly revenue into new and restated revenue."""
    return audits.compute_restatements(
        _load_order_versions(Sources.at(spark, data_dir))
    )


def events_with_order_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order event with the order's status and price at event time."""
    sources = Sources.at(spark, data_dir)
    return audits.with_order_version(
        sources.read(ORDER_EVENTS), _load_order_versions(sources)
    )


def cdc_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest extract with the CDC log to find mismatches before a cutover."""
    sources = Sources.at(spark, data_dir)
    changes = get_valid_changes(sources.read(ORDER_CHANGES))
    return audits.reconcile_with_change_log(sources.read(ORDER_EXTRACTS), changes)


def _load_order_versions(sources: Sources) -> DataFrame:
    return to_versions(to_observations(sources.read(ORDER_EXTRACTS)))


def _build_merged_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> OrderHistory:
    history = OrderHistory(Warehouse.at(spark, warehouse_dir))
    history.merge_extracts(Sources.at(spark, data_dir).read(ORDER_EXTRACTS))
    return history
