"""Base class for streaming jobs that read a feed and apply each micro-batch exactly once.

Records may be redelivered or arrive weeks late and must still be counted correctly. A watermark
cannot guarantee that, and without one Spark's state store would grow unbounded on the executors.
Jobs therefore keep their state in tables, and each batch reads and rewrites only the affected
partitions.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import format_duration
from ordermill.models.staging import Staging
from ordermill.sources import Sources
from ordermill.sources.schemas import Source
from ordermill.storage import Table, Warehouse
from ordermill.storage.layouts import Layout

FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """A job that reads ``source`` and stores its tables and checkpoint in ``streams/<name>``."""

    name: ClassVar[str]
    source: ClassVar[Source]

    def __init__(self, sources: Sources, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.sources = sources
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream. Only filters applied here are pushed down to the Parquet scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, progress: dict) -> None:
        """Apply one prepared micro-batch to the job's tables.

        Every write must pass ``progress`` to be idempotent. When Spark replays the batch after a
        restart, tables that have already committed it skip the write.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, every: timedelta | None = None, files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if None.

        The source must already contain a file so that its schema can be validated. Otherwise the
        stream would read a missing column as null and a mistyped path as an empty source.
        """
        self.sources.fetch()
        self.sources.reopened().validate([self.source])
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": format_duration(every)}
        )
        return (
            self.prepare(self.sources.stream(self.source, files_per_batch))
            .writeStream.foreachBatch(self._apply_batch)
            .option(
                "checkpointLocation",
                self.warehouse.path(f"streams.{self.name}.checkpoint"),
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Process all pending files and return the job's output."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def _staging(self) -> Staging:
        """Reload the staging models so that a long-running job does not read stale data."""
        return Staging(self.sources.reopened())

    def _table(self, name: str, layout: Layout) -> Table:
        return self.warehouse.table(f"streams.{self.name}.{name}", partition_by=layout)

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so include the query ID to disambiguate.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.apply(batch_df, {"query": query_id, "batch": batch_id})
