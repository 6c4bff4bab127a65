"""Streaming jobs that consume the order system's change data capture (CDC) log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.history.change_log import (
    build_versions_from_changes,
    latest_changes,
    rejection_reason,
    get_valid_changes,
)
from ordermill.session import cached, run_concurrently
from ordermill.sources import Sources
from ordermill.sources.schemas import ORDER_CHANGES
from ordermill.storage import Warehouse, by_key_range
from ordermill.streaming.job import StreamJob


class CurrentOrders(StreamJob):
    """Maintain the latest state of each order.

    Deletes are retained as tombstones and filtered out on read, so a late-arriving older change
    cannot restore a deleted order.
    """

    name = "current_orders"
    source = ORDER_CHANGES

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.orders = self._table("orders", by_key_range("order_id"))
        self.quarantine = self._table("quarantine", by_key_range("change_id"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("old_row")

    def apply(self, batch_df: DataFrame, progress: dict) -> None:
        latest_df = latest_changes(get_valid_changes(batch_df))
        rejected_df = batch_df.withColumn("reason", rejection_reason()).dropna(
            subset="reason"
        )
        run_concurrently(
            self.spark,
            partial(self.orders.merge, latest_df, latest_changes, progress),
            partial(self.quarantine.append, rejected_df, progress),
        )

    def read(self) -> DataFrame:
        return self.orders.read().filter(~F.col("is_delete")).drop("is_delete")


class OrderVersions(StreamJob):
    """Build the versioned order history directly from the change log.

    A late-arriving change can make a previously no-op change start a new version. All changes are
    therefore retained and used to recompute the versions of each order in a batch.
    """

    name = "order_versions"
    source = ORDER_CHANGES

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.changes = self._table("changes", by_key_range("order_id"))
        self.versions = self._table("versions", by_key_range("order_id"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_valid_changes(stream_df).filter(~F.col("is_delete")).drop("is_delete")
        )

    def apply(self, batch_df: DataFrame, progress: dict) -> None:
        self.changes.append(batch_df, progress)
        if not self.versions.exists:
            self.versions.overwrite(
                build_versions_from_changes(self.changes.read()), progress
            )
            return
        with cached(batch_df.select("order_id").distinct()) as order_ids_df:
            versions_df = build_versions_from_changes(
                self.changes.matching(order_ids_df)
            )
            self.versions.replace_keys(order_ids_df, versions_df, progress)

    def read(self) -> DataFrame:
        return self.versions.read()
