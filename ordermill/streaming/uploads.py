"""Streaming jobs that process order files uploaded by studios."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.ingest import uploads
from ordermill.models.marts import aggregate_customer_totals
from ordermill.operators.joins import lookup_join, union_all
from ordermill.session import cached, run_concurrently
from ordermill.sources import Sources
from ordermill.sources.schemas import ORDER_UPLOADS, ORDERS
from ordermill.storage import Warehouse, by_key_range
from ordermill.streaming.job import StreamJob

_ORDER_CUSTOMER_KEYS = ("order_id", "customer_id")
_EFFECTIVE_ORDER_COLUMNS = (
    *_ORDER_CUSTOMER_KEYS,
    "order_total_price",
    "order_date",
    "upload_id",
)


class UploadedOrders(StreamJob):
    """Keep the latest valid record per uploaded order and quarantine invalid files and records."""

    name = "uploaded_orders"
    source = ORDER_UPLOADS

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.orders = self._table("orders", by_key_range("order_id"))
        self.quarantine = uploads.UploadQuarantine(
            self._table("rejected_files", by_key_range("upload_id")),
            self._table("bad_records", by_key_range("upload_id")),
        )

    def apply(self, batch_df: DataFrame, progress: dict) -> None:
        files_df = uploads.inspect_files(batch_df)
        with cached(uploads.parse_records(files_df)) as records_df:
            run_concurrently(
                self.spark,
                partial(
                    self.accept, uploads.get_latest_valid_orders(records_df), progress
                ),
                partial(self.quarantine.add, files_df, records_df, progress),
            )

    def accept(self, orders_df: DataFrame, progress: dict) -> None:
        """Merge the batch's validated orders into the orders table."""
        self.orders.merge(orders_df, uploads.last_records, progress)

    def read(self) -> DataFrame:
        return self.orders.read().select(*uploads.ORDER_COLUMNS, "upload_id")


class CustomerRefresh(UploadedOrders):
    """Maintain revenue and tier per customer, with uploads overriding source orders by order ID.

    The first batch builds the full table. Later batches recompute only the current and previous
    customers of the uploaded orders. To support these lookups, the source orders are copied into
    tables partitioned by order ID and by customer ID, once per source delivery, not per batch.
    """

    name = "customer_refresh"

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.customers = self._table("customers", by_key_range("customer_id"))
        self.owners = self._table("source_owners", by_key_range("order_id"))
        self.by_customer = self._table(
            "orders_by_customer", by_key_range("customer_id")
        )

    def accept(self, orders_df: DataFrame, progress: dict) -> None:
        with cached(orders_df):
            if self.orders.exists:
                self._follow_source()
                self._refresh(orders_df, progress)
            else:
                effective_df = _get_effective_orders(self._staging().orders, orders_df)
                self.customers.overwrite(
                    _aggregate_customer_totals(effective_df), progress
                )
            # Merge last: the refresh needs the pre-merge table to find previous customers.
            super().accept(orders_df, progress)

    def read(self) -> DataFrame:
        return self.customers.read()

    def _follow_source(self) -> None:
        signature = self.sources.reopened().signature(ORDERS)
        if self.by_customer.progress.get("source") != signature:
            source_df = self._staging().orders
            progress = {"source": signature, "batch": None}
            self.owners.overwrite(source_df.select(*_ORDER_CUSTOMER_KEYS), progress)
            self.by_customer.overwrite(
                _get_effective_orders(source_df, self.orders.read()), progress
            )

    def _refresh(self, incoming_df: DataFrame, progress: dict) -> None:
        order_ids_df = incoming_df.select("order_id")
        uploaded_df = union_all([self.orders.matching(order_ids_df), incoming_df])
        owners_df = union_all([uploaded_df, self.owners.matching(order_ids_df)]).select(
            *_ORDER_CUSTOMER_KEYS
        )
        with cached(owners_df.distinct()) as affected_keys_df:
            latest_df = uploads.last_records(uploaded_df).select(
                *_EFFECTIVE_ORDER_COLUMNS
            )
            self.by_customer.replace_keys(affected_keys_df, latest_df, progress)
            customer_ids_df = affected_keys_df.select("customer_id").distinct()
            totals_df = _aggregate_customer_totals(
                self.by_customer.matching(customer_ids_df)
            )
            self.customers.replace_keys(customer_ids_df, totals_df, progress)


def _get_effective_orders(source_df: DataFrame, uploaded_df: DataFrame) -> DataFrame:
    """Return the uploaded orders plus the source orders that they do not override."""
    source_only_df = lookup_join(
        source_df, uploaded_df.select("order_id"), "order_id", "left_anti"
    )
    return union_all([uploaded_df, source_only_df]).select(*_EFFECTIVE_ORDER_COLUMNS)


def _aggregate_customer_totals(orders_df: DataFrame) -> DataFrame:
    return aggregate_customer_totals(
        orders_df, F.count("upload_id").alias("uploaded_orders")
    ).select(
        "customer_id",
        "total_orders",
        "uploaded_orders",
        "lifetime_revenue",
        "last_order_date",
        "customer_tier",
    )
