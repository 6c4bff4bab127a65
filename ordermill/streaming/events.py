"""Streaming jobs that stage and aggregate order and photo events."""

from abc import abstractmethod
from datetime import timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.functions.numbers import money_sum
from ordermill.functions.payloads import (
    get_json_field,
    may_exceed_parser_limits,
    with_json_object,
)
from ordermill.functions.times import to_interval
from ordermill.models.enrichment import with_customer
from ordermill.session import cached, run_concurrently
from ordermill.sources import Sources
from ordermill.sources.schemas import ORDER_EVENTS
from ordermill.storage import Warehouse, by_key_range, by_period
from ordermill.streaming.job import StreamJob

ALLOWED_LATENESS = timedelta(hours=24)


def is_too_late() -> Column:
    """Check whether an event arrived more than :data:`ALLOWED_LATENESS` after its event time."""
    return F.col("event_ts") < F.col("received_at") - to_interval(ALLOWED_LATENESS)


class StagedEvents(StreamJob):
    """Append all deliveries to a raw table and deduplicated, parsed events to a staging table."""

    name = "staged_events"
    source = ORDER_EVENTS

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.raw = self._table("raw", by_key_range("event_id"))
        self.staged = self._table("staged", by_key_range("event_id"))

    def apply(self, batch_df: DataFrame, progress: dict) -> None:
        new_df = self.staged.without_stored(
            batch_df.distinct(), "event_id", keys_like=batch_df
        )
        parsed_df = with_json_object(new_df, "payload", "document").select(
            *batch_df.drop("payload").columns,
            F.col("document").isNotNull().alias("payload_ok"),
            get_json_field("document", "channel", "string").alias("channel"),
            get_json_field("document", "photos", "bigint").alias("photos"),
            (F.col("document").isNull() & may_exceed_parser_limits("payload")).alias(
                "is_oversized"
            ),
        )
        run_concurrently(
            self.spark,
            partial(self.raw.append, batch_df, progress),
            partial(self.staged.append, parsed_df, progress),
        )

    def read(self) -> DataFrame:
        return self.staged.read().drop("is_oversized")

    def oversized(self) -> DataFrame:
        """Return events that may have failed parsing only due to size. Payloads stay in ``raw``."""
        return self.staged.read().filter("is_oversized").drop("is_oversized")


class EventConsumer(StreamJob):
    """Base class for jobs that deduplicate events across batches to process each exactly once."""

    source = ORDER_EVENTS

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.seen = self._table("seen", by_key_range("event_id"))

    @abstractmethod
    def consume(self, events_df: DataFrame, progress: dict) -> None:
        """Update the output with deduplicated events not seen in any earlier batch."""

    def apply(self, batch_df: DataFrame, progress: dict) -> None:
        new_df = self.seen.without_stored(
            batch_df.distinct(), "event_id", keys_like=batch_df
        )
        with cached(new_df):
            self.consume(new_df, progress)
            # Mark events as seen last, so that a retried batch still treats them as new.
            self.seen.append(new_df.select("event_id"), progress)


class EventTotals(EventConsumer):
    """Maintain event counts and total amounts grouped by ``key``."""

    key: ClassVar[tuple[str, ...]]
    count_name: ClassVar[str]
    amount_name: ClassVar[str]

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.totals = self._table("totals", by_period(self.key[0]))

    @abstractmethod
    def with_key(self, events_df: DataFrame) -> DataFrame:
        """Add the grouping ``key`` columns, returning one row per event and group it belongs to."""

    def consume(self, events_df: DataFrame, progress: dict) -> None:
        measures = {self.count_name: F.lit(1), self.amount_name: F.col("amount")}
        batch_totals_df = self._add_up(self.with_key(events_df).withColumns(measures))
        self.totals.merge(batch_totals_df, self._add_up, progress)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            F.sum(self.count_name).alias(self.count_name),
            money_sum(self.amount_name).alias(self.amount_name),
        )


class DailyEvents(EventTotals):
    """Aggregate event counts and amounts by day and event type.

    Lateness is based on each event's own event and arrival times rather than a watermark, so the
    counts do not depend on batch boundaries. Rejected deliveries are written to a separate table.
    """

    name = "daily_events"
    key = ("event_date", "event_type")
    count_name = "events"
    amount_name = "total_amount"

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.rejected = self._table("rejected", by_key_range("event_id"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        reasons = {
            "no_event_time": F.col("event_ts").isNull(),
            "too_late": is_too_late(),
        }
        return stream_df.drop("payload").withColumn(
            "reason", first_matching_label(reasons)
        )

    def apply(self, batch_df: DataFrame, progress: dict) -> None:
        on_time_df = batch_df.filter(F.col("reason").isNull())
        events_df = on_time_df.select("event_id", "event_type", "event_ts", "amount")
        run_concurrently(
            self.spark,
            partial(super().apply, events_df, progress),
            partial(self.rejected.append, batch_df.dropna(subset="reason"), progress),
        )

    def with_key(self, events_df: DataFrame) -> DataFrame:
        return events_df.withColumn("event_date", F.col("event_ts").cast("date"))


class OrderIntake(EventTotals):
    """Aggregate placed orders by customer market segment and region in 24-hour sliding windows."""

    name = "order_intake"
    key = ("window_start", "market_segment", "region_name")
    count_name = "orders_placed"
    amount_name = "revenue"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        placed_df = stream_df.filter(
            (F.col("event_type") == "order_placed") & F.col("event_ts").isNotNull()
        )
        return placed_df.select("event_id", "event_ts", "customer_id", "amount")

    def with_key(self, events_df: DataFrame) -> DataFrame:
        enriched_df = with_customer(events_df, self._staging())
        windowed_df = enriched_df.withColumn(
            "window", F.window("event_ts", "24 hours", "6 hours")
        )
        return windowed_df.withColumn("window_start", F.col("window.start"))
