"""Process the order system's change data capture (CDC) log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.history.versions import (
    TRACKED_COLUMNS,
    is_current_version,
    order_state_columns,
)
from ordermill.operators.joins import union_all
from ordermill.operators.keyed import is_distinct_from, get_latest_per_key
from ordermill.operators.ordering import with_range_partition_id, with_adjacent_row
from ordermill.operators.skew import split_hot_keys

# Changes are applied in this order, regardless of arrival order.
LOG_SORT_COLUMNS = ("changed_at", "change_id")


def rejection_reason() -> Column:
    """Return the reason a raw change record is rejected, or null if it is valid."""
    op = F.col("op")
    return first_matching_label(
        {
            "unknown_op": op.isNull() | ~op.isin("c", "u", "d"),
            "no_new_row": (op != "d") & F.col("new_row").isNull(),
        }
    )


def get_valid_changes(change_log: DataFrame) -> DataFrame:
    """Return valid creates, updates and deletes with staging names. Deletes have null state."""
    is_delete = F.col("op") == "d"
    return (
        change_log.filter(rejection_reason().isNull())
        .withColumn("new_row", F.when(~is_delete, F.col("new_row")))
        .select(
            F.col("o_orderkey").alias("order_id"),
            F.col("o_custkey").alias("customer_id"),
            *order_state_columns("new_row"),
            "change_id",
            "changed_at",
            is_delete.alias("is_delete"),
        )
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order."""
    return get_latest_per_key(changes, "order_id", LOG_SORT_COLUMNS)


def build_versions_from_changes(changes: DataFrame) -> DataFrame:
    """Build SCD2 versions from creates and updates, each keyed by the ``change_id`` that opens it.

    Changes per order are unbounded, so hot keys are range partitioned across multiple tasks.
    """
    regular_changes, hot_changes = split_hot_keys(changes, "order_id")
    subsets = [regular_changes]
    if hot_changes is not None:
        subsets.append(
            with_range_partition_id(
                hot_changes.distinct(), ["order_id", *LOG_SORT_COLUMNS]
            )
        )
    return (
        union_all([_filter_tracked_changes(subset) for subset in subsets])
        .select(
            "change_id",
            *changes.drop(*LOG_SORT_COLUMNS).columns,
            F.col("changed_at").alias("valid_from"),
            F.col("next.changed_at").alias("valid_to"),
        )
        .withColumn("is_current", is_current_version())
    )


def _filter_tracked_changes(changes: DataFrame) -> DataFrame:
    """Keep changes that modify a tracked column, adding the order's next such change as ``next``."""
    previous_state = F.struct(*[F.col(f"previous.{name}") for name in TRACKED_COLUMNS])
    tracked_changes = with_adjacent_row(
        changes, "order_id", LOG_SORT_COLUMNS, "previous", TRACKED_COLUMNS
    ).filter(
        F.col("previous").isNull()
        | is_distinct_from(F.struct(*TRACKED_COLUMNS), previous_state)
    )
    return with_adjacent_row(
        tracked_changes,
        "order_id",
        LOG_SORT_COLUMNS,
        "next",
        ["changed_at"],
        following=True,
    )
