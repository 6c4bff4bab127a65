"""Distributed running totals and lag/lead that avoid moving all rows to a single task.

A window function processes each window partition in one task. These operators instead split rows
into range partitions of roughly equal size and process each independently. Cross-partition values
come from a summary with one row per partition, so its size is bounded by the number of tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.sizes import get_shuffle_partitions
from ordermill.session import checkpoint

RANGE_PARTITION_ID = "_slice"


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range partition ``df`` and add each row's partition ID. IDs follow the sort order.

    The partition count is at most the number of shuffle partitions. Spark samples the data to
    choose range boundaries, so the result is checkpointed to keep them stable.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_ID, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, and a grand total for each of ``measures``.

    The new columns are ``<name>`` and ``<name>_total``. ``order_by`` must have no ties and the
    measures must be non-null. ``group_cols`` defines a small, fixed number of groups, each with
    its own totals.
    """
    partitioned_df = with_range_partition_id(df, [*group_cols, *order_by])
    partition_key = F.struct(*group_cols, RANGE_PARTITION_ID)
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy(RANGE_PARTITION_ID)
    summary_df = (
        partitioned_df.groupBy(*group_cols, RANGE_PARTITION_ID)
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .select(
            partition_key.alias("_part"),
            *[
                (F.sum(name).over(offset_window) - F.col(name)).alias(f"_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    partition_window = Window.partitionBy(*group_cols, RANGE_PARTITION_ID).orderBy(
        *order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _repartition_by_range_id(partitioned_df)
        .withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in measures.items()}
        )
        .join(F.broadcast(summary_df), partition_key == F.col("_part"))
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in measures})
        .drop(RANGE_PARTITION_ID, "_part", *[f"_{name}" for name in measures])
    )


def with_adjacent_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    value_cols: Sequence[str],
    following: bool = False,
) -> DataFrame:
    """Add ``value_cols`` from the preceding (or following) row with the same ``key`` as a struct.

    The struct is null if there is no such row. All rows for a key are processed in one task unless
    ``df`` comes from :func:`with_range_partition_id` on ``key`` and ``order_by``. It may have been
    filtered after partitioning.
    """
    offset_fn, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    row_struct = F.struct(key, *value_cols)
    if RANGE_PARTITION_ID not in df.columns:
        key_window = Window.partitionBy(key).orderBy(*order_by)
        return df.withColumn(output_col, offset_fn(row_struct).over(key_window))

    boundaries_df = (
        df.groupBy(RANGE_PARTITION_ID)
        .agg(boundary_agg(row_struct, F.struct(key, *order_by)).alias("edge"))
        .select(
            RANGE_PARTITION_ID,
            offset_fn("edge")
            .over(Window.orderBy(RANGE_PARTITION_ID))
            .alias("_beyond_slice"),
        )
    )
    adjacent_in_partition = offset_fn(row_struct).over(
        Window.partitionBy(RANGE_PARTITION_ID).orderBy(key, *order_by)
    )
    adjacent_row = F.coalesce(output_col, "_beyond_slice")
    return (
        _repartition_by_range_id(df)
        .withColumn(output_col, adjacent_in_partition)
        .join(F.broadcast(boundaries_df), RANGE_PARTITION_ID)
        .withColumn(output_col, F.when(adjacent_row[key] == F.col(key), adjacent_row))
        .drop("_beyond_slice")
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition directly by range ID; a window's hashing would give some tasks several ranges."""
    return df.repartitionById(get_shuffle_partitions(df), RANGE_PARTITION_ID)
