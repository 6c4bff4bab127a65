"""Storage for the SCD Type 2 order history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import to_money
from ordermill.functions.times import timestamp
from ordermill.history.versions import (
    TRACKED_COLUMNS,
    is_current_version,
    to_observations,
    to_versions,
    is_valid_at,
)
from ordermill.operators.joins import union_all
from ordermill.session import materialize
from ordermill.storage import (
    Warehouse,
    by_key_range,
    by_value,
    pending_runs,
    run_sizes,
    with_descriptions,
)

SNAPSHOT_TABLE = "snapshots.orders_snapshot"
HISTORY_VIEW = "marts.mart_orders_history"
LATE_OBSERVATIONS_TABLE = "quarantine.late_sightings"
COLUMNS = {
    "order_id": "The order's number.",
    "customer_id": "The customer when the version opened.",
    "order_status": "The status throughout the version.",
    "order_total_price": "The stated total throughout the version.",
    "order_date": "The order date when the version opened.",
    "order_priority": "The priority when the version opened.",
    "valid_from": "The run that opened the version.",
    "valid_to": "The run that opened the next version; null while this one is current.",
    "is_current": "Whether this is the order's latest version.",
}
_CLOSED_PARTITION_PREFIX = "is_current=false/part="

log = logging.getLogger(__name__)


class OrderHistory:
    """SCD Type 2 history of all order versions, persisted across runs.

    Current versions are partitioned by order ID range, and closed versions by end date. Merging
    new runs reads and overwrites only the current partitions of the affected orders, so the cost
    does not grow with the length of the history.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        [key_range] = by_key_range("order_id").values()
        partition_col = F.coalesce(
            F.col("valid_to").cast("date").cast("string"), key_range.cast("string")
        )
        self.table = warehouse.table(
            SNAPSHOT_TABLE,
            description="One row per order version; each order has exactly one that is current.",
            partition_by={**by_value("is_current"), "part": partition_col},
        )
        self.quarantine = warehouse.table(
            LATE_OBSERVATIONS_TABLE, partition_by=by_key_range("order_id")
        )

    @property
    def latest_extract(self) -> datetime | None:
        """The timestamp of the latest merged extract run, if any."""
        latest_run = max(self.table.progress.get("extracts", {}), default=None)
        return datetime.fromisoformat(latest_run) if latest_run else None

    def read(self) -> DataFrame:
        """Return all stored versions."""
        return self.table.read().drop("is_current")

    def view(self) -> DataFrame:
        """Return the analyst-facing history view, which includes ``is_current``."""
        return self.warehouse.view(HISTORY_VIEW)

    def as_of(self, point_in_time: datetime) -> DataFrame:
        """Return the version of each order that was valid at ``point_in_time``."""
        return self._not_ended_before(point_in_time.date().isoformat()).filter(
            is_valid_at(point_in_time)
        )

    def merge_extracts(self, extracts: DataFrame) -> None:
        """Merge the runs in ``extracts`` that are new or have gained rows since the last merge."""
        observations = to_observations(extracts)
        self._merge(observations, "extracts", run_sizes(observations, "valid_from"))

    def merge_orders(self, orders: DataFrame, run_at: datetime) -> None:
        """Merge a snapshot of the staged ``orders``, using ``run_at`` as the run timestamp."""
        state_columns = [name for name in COLUMNS if name in orders.columns]
        observations = orders.select(
            *state_columns, timestamp(run_at).alias("valid_from")
        )
        observations = observations.withColumn(
            "order_total_price", to_money("order_total_price")
        )
        self._merge(
            observations,
            "orders",
            run_sizes(observations, "valid_from", ("order_id", *TRACKED_COLUMNS)),
        )

    def purge(self, cutoff: datetime) -> None:
        """Delete versions closed at or before ``cutoff``. Lookups from then on are unaffected.

        Fully expired daily partitions are dropped without being read, and only the cutoff day's
        partition is rewritten. Directories written by the current run are deleted immediately;
        those from earlier runs become superseded files for the table's owner to clean up.
        """
        state = self.table.current
        is_expired = F.col("valid_to") <= timestamp(cutoff)
        cutoff_partition = _CLOSED_PARTITION_PREFIX + cutoff.date().isoformat()
        expired_partitions = [
            name
            for name in state.partitions
            if _CLOSED_PARTITION_PREFIX < name < cutoff_partition
        ]
        cutoff_rows = self.table.read(partitions=[cutoff_partition])
        if expired_partitions or not cutoff_rows.filter(is_expired).isEmpty():
            purged_until = max(str(cutoff), state.progress.get("purged_until", ""))
            progress = {"purged_until": purged_until, "purged_version": state.version}
            self.table.replace(
                [*expired_partitions, cutoff_partition],
                cutoff_rows.filter(~is_expired),
                progress,
            )
        self.warehouse.publish_table(HISTORY_VIEW, self.table)
        self.table.erase_own_superseded()

    def _merge(
        self, observations: DataFrame, source: str, sizes: dict[str, str]
    ) -> None:
        """Merge the observations of all pending runs in a single pass and a single commit.

        The result matches merging the runs sequentially, so retrying or resuming is idempotent.
        If rows arrive late for an earlier run, all runs from that one on are replayed. Closed
        versions are immutable: late rows that conflict with them are quarantined.
        """
        if pending := pending_runs(self.table, source, sizes):
            affected_partitions = []
            merge_input = observations
            if pending.runs and self.table.exists:
                first_run = pending.runs[0]
                observations = observations.filter(
                    F.col("valid_from") >= F.lit(first_run).cast("timestamp_ntz")
                )
                current_markers = {"is_current": F.lit(True), "valid_to": F.lit(None)}
                affected_partitions = self.table.partitions_of(
                    observations.withColumns(current_markers)
                )
                current = self.table.read(partitions=affected_partitions).select(
                    *observations.columns
                )
                is_late = first_run <= self.table.progress.get("newest_run", "")
                new_observations = (
                    self._replayed(observations, current, first_run)
                    if is_late
                    else observations
                )
                merge_input = union_all([new_observations, current])
            versions = to_versions(merge_input, keys_like=observations).withColumn(
                "is_current", is_current_version()
            )
            latest_run = max([self.table.progress.get("newest_run", ""), *pending.runs])
            progress = {**pending.progress, "newest_run": latest_run}
            self.table.replace(
                affected_partitions, with_descriptions(versions, COLUMNS), progress
            )
        self.warehouse.publish_table(HISTORY_VIEW, self.table)

    def _not_ended_before(self, day: str) -> DataFrame:
        all_partitions = self.table.current.partitions.keys()
        pruned = {
            name
            for name in all_partitions
            if _CLOSED_PARTITION_PREFIX < name < _CLOSED_PARTITION_PREFIX + day
        }
        return self.table.read(partitions=all_partitions - pruned).drop("is_current")

    def _replayed(
        self, observations: DataFrame, current: DataFrame, first_run: str
    ) -> DataFrame:
        """Return observations newer than their order's current version; check the rest for conflicts."""
        version_starts = current.select(
            "order_id", F.col("valid_from").alias("opened_at")
        )
        joined = observations.join(version_starts, "order_id", "left")
        is_historical = F.coalesce(
            F.col("valid_from") <= F.col("opened_at"), F.lit(False)
        )
        historical = (
            joined.filter(is_historical)
            .drop("opened_at")
            .withColumnRenamed("valid_from", "run_at")
        )
        self._set_aside_contradictions(
            historical, self._not_ended_before(first_run.partition(" ")[0])
        )
        return joined.filter(~is_historical).drop("opened_at")

    def _set_aside_contradictions(
        self, observations: DataFrame, versions: DataFrame
    ) -> None:
        """Quarantine conflicting observations, skipping expired ones from before the purge cutoff."""
        tracked_state = F.struct("order_id", *TRACKED_COLUMNS)
        stored_states = versions.select(
            tracked_state.alias("told"), "valid_from", "valid_to"
        )
        purged_until = self.table.progress.get("purged_until", "")
        conflicts = (
            observations.filter(F.col("run_at").cast("string") >= purged_until)
            .distinct()
            .join(
                stored_states,
                (tracked_state == F.col("told")) & is_valid_at(F.col("run_at")),
                "left_anti",
            )
        )
        new_conflicts = materialize(
            self.quarantine.without_stored(conflicts, "order_id", "run_at")
        )
        if count := new_conflicts.count():
            log.warning(
                "%d late rows contradict the order history; see %s.",
                count,
                LATE_OBSERVATIONS_TABLE,
            )
            self.quarantine.append(new_conflicts)
