"""Event sessionization that avoids sending all events for a hot key to a single task.

A session has a ``session_start``, a ``session_end`` and an ``events`` count. Consecutive events
belong to the same session if they are at most ``gap`` apart.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import format_duration, to_interval


def build_partial_sessions(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate each key's events into partial sessions using tumbling windows of length ``gap``.

    Events are pre-aggregated before the shuffle, and the time range bounds the windows per key.
    """
    return (
        events.groupBy(key, F.window(time_col, format_duration(gap)))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count("*").alias("events"),
        )
        .drop("window")
    )


def merge_sessions(sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``gap`` apart."""
    key_window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_after_gap", F.col("session_start") > max_previous_end + to_interval(gap)
        )
        .withColumn("_session", F.count_if("_after_gap").over(key_window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )
