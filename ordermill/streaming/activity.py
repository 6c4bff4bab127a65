"""Stateful streaming jobs for upload sessionization and overdue shipment alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import to_interval
from ordermill.operators.joins import union_all
from ordermill.operators.sessions import build_partial_sessions, merge_sessions
from ordermill.session import cached
from ordermill.sources import Sources
from ordermill.sources.schemas import ORDER_EVENTS
from ordermill.storage import Warehouse, by_key_range, by_period
from ordermill.streaming.events import EventConsumer
from ordermill.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)
SHIPPING_SLA = timedelta(days=10)
# Maps each event type to the column holding its earliest timestamp per order.
MILESTONE_COLUMNS = {
    "order_placed": "placed_at",
    "order_shipped": "first_shipped_at",
    "order_cancelled": "cancelled_at",
}


class PhotoSessions(EventConsumer):
    """Sessionize each studio's photo uploads. A late upload can merge two existing sessions."""

    name = "photo_sessions"

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.sessions = self._table("sessions", by_period("session_end", "week"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        uploads_df = stream_df.filter(F.col("event_type") == "photo_uploaded")
        return uploads_df.select("event_id", "customer_id", "event_ts").dropna()

    def consume(self, events_df: DataFrame, progress: dict) -> None:
        partial_df = build_partial_sessions(
            events_df, "customer_id", "event_ts", SESSION_GAP
        )
        weeks = []
        max_days = self.sessions.progress.get("longest_days", 0)
        if self.sessions.exists:
            # Prune partitions: an event can only merge with a session that ends between
            # event_ts - gap and event_ts + gap + the longest session duration.
            start_date, end_date = (
                F.to_date(F.col("event_ts") + sign * to_interval(SESSION_GAP))
                for sign in (-1, 1)
            )
            dates = F.explode(
                F.sequence(start_date, F.date_add(end_date, max_days))
            ).alias("session_end")
            weeks = self.sessions.partitions_of(events_df.select(dates))
            partial_df = union_all([self.sessions.read(partitions=weeks), partial_df])
        with cached(
            merge_sessions(partial_df, "customer_id", SESSION_GAP)
        ) as sessions_df:
            [batch_max_days] = sessions_df.agg(
                F.max(F.datediff("session_end", "session_start"))
            ).first()
            self.sessions.replace(
                weeks,
                sessions_df,
                {**progress, "longest_days": max(batch_max_days or 0, max_days)},
            )

    def read(self) -> DataFrame:
        return self.sessions.read().withColumnRenamed("events", "uploads")


class ShipmentDelays(StreamJob):
    """Alert on orders that were neither shipped nor cancelled within the SLA.

    The current time is the latest ``received_at`` seen so far. An alert is retracted when a
    late-arriving event shows that the order met the SLA.
    """

    name = "shipment_delays"
    source = ORDER_EVENTS

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.milestones = self._table("milestones", by_key_range("order_id"))
        self.deadlines = self._table("deadlines", by_period("deadline", "week"))
        self.alerts = self._table("alerts", by_key_range("order_id"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("order_id", "event_type", "event_ts", "received_at")

    def apply(self, batch_df: DataFrame, progress: dict) -> None:
        prev_clock = _timestamp_literal(self.alerts.progress.get("clock"))
        [clock] = batch_df.agg(
            F.greatest(F.max("received_at"), prev_clock).cast("string")
        ).first()
        now = _timestamp_literal(clock)
        progress = {**progress, "clock": clock}

        with cached(_extract_milestones(batch_df)) as milestones_df:
            upcoming_df = milestones_df.select("order_id", _shipping_deadline()).filter(
                F.col("deadline") >= now
            )
            self.deadlines.append(upcoming_df, progress)
            self.milestones.merge(milestones_df, _get_earliest_milestones, progress)
            if not self.alerts.exists:
                self.alerts.overwrite(
                    _find_overdue_orders(self.milestones.read(), now), progress
                )
                return
            affected_df = union_all(
                [self._fell_due(prev_clock, now), milestones_df]
            ).select("order_id")
            with cached(affected_df.distinct()) as order_ids_df:
                overdue_df = _find_overdue_orders(
                    self.milestones.matching(order_ids_df), now
                )
                self.alerts.replace_keys(order_ids_df, overdue_df, progress)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _fell_due(self, start_ts: Column, end_ts: Column) -> DataFrame:
        dates = F.explode(F.sequence(F.to_date(start_ts), F.to_date(end_ts))).alias(
            "deadline"
        )
        candidates_df = self.deadlines.near(self.spark.range(1).select(dates))
        return candidates_df.filter(F.col("deadline").between(start_ts, end_ts))


def _timestamp_literal(value: str | None) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _extract_milestones(events_df: DataFrame) -> DataFrame:
    event_type = F.col("event_type")
    ts_cols = {
        name: F.when(event_type == value, F.col("event_ts"))
        for value, name in MILESTONE_COLUMNS.items()
    }
    filtered_df = events_df.filter(
        event_type.isin(*MILESTONE_COLUMNS) & F.col("order_id").isNotNull()
    )
    return _get_earliest_milestones(filtered_df.withColumns(ts_cols))


def _get_earliest_milestones(milestones: DataFrame) -> DataFrame:
    min_exprs = [F.min(name).alias(name) for name in MILESTONE_COLUMNS.values()]
    return milestones.groupBy("order_id").agg(*min_exprs)


def _shipping_deadline() -> Column:
    return (F.col("placed_at") + to_interval(SHIPPING_SLA)).alias("deadline")


def _find_overdue_orders(milestones: DataFrame, now: Column) -> DataFrame:
    deadline = F.col("deadline")
    resolved_at = F.least("first_shipped_at", "cancelled_at")
    return (
        milestones.withColumn("deadline", _shipping_deadline())
        .filter((deadline < now) & (resolved_at.isNull() | (resolved_at > deadline)))
        .select("order_id", "placed_at", deadline, "first_shipped_at")
    )
