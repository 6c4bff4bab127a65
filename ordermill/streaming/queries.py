"""Convenience functions for running the streaming jobs as queries.

Each processes the files that have landed in ``data_dir`` since its last run in ``warehouse_dir``
and returns its output table. Without ``warehouse_dir``, it processes all files in a new scratch
warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import Sources
from ordermill.storage import Warehouse
from ordermill.streaming.activity import PhotoSessions, ShipmentDelays
from ordermill.streaming.changes import CurrentOrders, OrderVersions
from ordermill.streaming.events import DailyEvents, OrderIntake, StagedEvents
from ordermill.streaming.health import FeedHealth
from ordermill.streaming.job import StreamJob
from ordermill.streaming.uploads import CustomerRefresh, UploadedOrders


def stream_cdc_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return current orders from the CDC log, handling late changes, duplicates and deletes."""
    return _run_to_completion(CurrentOrders, spark, data_dir, warehouse_dir)


def stream_cdc_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return order versions from the CDC log, recomputed when changes arrive out of order."""
    return _run_to_completion(OrderVersions, spark, data_dir, warehouse_dir)


def stream_event_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return deduplicated events with parsed payloads."""
    return _run_to_completion(StagedEvents, spark, data_dir, warehouse_dir)


def stream_events_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return event counts and amounts by day and type, excluding events over 24 hours late."""
    return _run_to_completion(DailyEvents, spark, data_dir, warehouse_dir)


def stream_revenue_by_segment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return order intake by market segment and region in 24-hour windows sliding every 6 hours."""
    return _run_to_completion(OrderIntake, spark, data_dir, warehouse_dir)


def stream_shipment_delays(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orders that were neither shipped nor cancelled within ten days of being placed."""
    return _run_to_completion(ShipmentDelays, spark, data_dir, warehouse_dir)


def stream_photo_upload_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each studio's photo upload sessions, using a 30-minute inactivity gap."""
    return _run_to_completion(PhotoSessions, spark, data_dir, warehouse_dir)


def stream_feed_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return delivery counts and lateness metrics by arrival hour and event type."""
    return _run_to_completion(FeedHealth, spark, data_dir, warehouse_dir)


def stream_order_uploads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest valid record for each order across all uploaded files."""
    return _run_to_completion(UploadedOrders, spark, data_dir, warehouse_dir)


def stream_upload_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return revenue and tier per customer, refreshed on each upload rather than on a schedule."""
    return _run_to_completion(CustomerRefresh, spark, data_dir, warehouse_dir)


def _run_to_completion(
    job: type[StreamJob], spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return job(
        Sources.at(spark, data_dir), Warehouse.at(spark, warehouse_dir)
    ).catch_up()
