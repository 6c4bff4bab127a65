"""Live operational metrics for monitoring the event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import hours_between
from ordermill.sources import Sources
from ordermill.sources.schemas import ORDER_EVENTS
from ordermill.storage import Warehouse, by_period
from ordermill.streaming.events import is_too_late
from ordermill.streaming.job import StreamJob


class FeedHealth(StreamJob):
    """Track delivery counts, late arrivals and maximum delay by arrival hour and event type.

    Duplicates are counted because they also add load. Files may land in any order, so no watermark
    is applied: each batch is merged into the stored hourly aggregates.
    """

    name = "feed_health"
    source = ORDER_EVENTS

    def __init__(self, sources: Sources, warehouse: Warehouse):
        super().__init__(sources, warehouse)
        self.hours = self._table("hours", by_period("hour_start"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("hour", F.window("received_at", "1 hour")).select(
            F.col("hour.start").alias("hour_start"),
            "event_type",
            F.lit(1).alias("deliveries"),
            F.col("event_ts").isNull().cast("int").alias("untimed"),
            F.when(is_too_late(), 1).otherwise(0).alias("late"),
            hours_between("event_ts", "received_at").alias("max_delay_hours"),
        )

    def apply(self, batch_df: DataFrame, progress: dict) -> None:
        self.hours.merge(_add_up(batch_df), _add_up, progress)

    def read(self) -> DataFrame:
        return self.hours.read()


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "event_type").agg(
        *[F.sum(name).alias(name) for name in ("deliveries", "untimed", "late")],
        F.max("max_delay_hours").alias("max_delay_hours"),
    )
