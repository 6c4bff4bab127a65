"""Source monitors for schema drift, freshness, volume and null rates.

The window functions run over one row per day or run, so they scale with the date range rather than
data volume.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.errors import StaleSourceError
from ordermill.functions.labels import first_matching_label
from ordermill.functions.times import to_interval, timestamp
from ordermill.operators.joins import union_all
from ordermill.operators.profiling import count_rows_per_day, count_nulls
from ordermill.session import create_small_df
from ordermill.sources import Sources
from ordermill.sources.contract import compare_schemas
from ordermill.sources.schemas import (
    LINEITEMS,
    LOAD_TIME,
    LOADED_SOURCES,
    ORDERS,
    Source,
)
from ordermill.storage import Warehouse, pending_runs, run_sizes

# Warning and error thresholds for the age of a source's latest row.
WARN_AFTER = timedelta(days=7)
ERROR_AFTER = timedelta(days=30)


def check_source_schemas(sources: Sources) -> DataFrame:
    """Label each declared or actual column of the staged sources: ok, missing, retyped or added."""
    statuses = [
        (source.name, column, status)
        for source, actual_schema in sources.schemas().items()
        for column, status in compare_schemas(source.schema, actual_schema).items()
    ]
    return create_small_df(
        sources.spark, statuses, "source string, column_name string, status string"
    )


def check_freshness(
    sources: Sources,
    check_times: Sequence[datetime],
    time_column: str = LOAD_TIME,
    watched: Sequence[Source] = LOADED_SOURCES,
) -> DataFrame:
    """Return each source's latest load time and its freshness status at each of ``check_times``."""
    latest_load_time = F.col("newest_loaded_at")
    checked_at = F.col("checked_at")
    latest_load_dfs = [
        sources.delivered(source).agg(
            F.lit(source.table).alias("source"),
            F.max(time_column).cast("timestamp_ntz").alias("newest_loaded_at"),
        )
        for source in sources.schemas(watched)
    ]
    return (
        union_all(latest_load_dfs)
        .withColumn("checked_at", F.explode(F.array(*map(timestamp, check_times))))
        .select(
            "source",
            checked_at,
            latest_load_time,
            freshness_status(latest_load_time, checked_at).alias("status"),
        )
    )


def freshness_status(latest_load_time: Column, checked_at: Column) -> Column:
    """Classify freshness as pass, warn or error. A null load time (empty source) is an error."""
    conditions = {
        "error": latest_load_time.isNull()
        | (latest_load_time < checked_at - to_interval(ERROR_AFTER)),
        "warn": latest_load_time < checked_at - to_interval(WARN_AFTER),
    }
    return first_matching_label(conditions, "pass")


def raise_on_stale(statuses: DataFrame) -> None:
    """Raise :class:`StaleSourceError` listing any sources with a :func:`check_freshness` error."""
    errors = statuses.filter(F.col("status") == "error").collect()
    if stale := sorted({row["source"] for row in errors}):
        raise StaleSourceError(
            f"No rows for over {ERROR_AFTER.days} days: {', '.join(stale)}"
        )


def check_delivery_volume(
    df: DataFrame, time_column: str, baseline_days: int = 7
) -> DataFrame:
    """Flag days with no rows, or under half the peak count of the preceding ``baseline_days``."""
    baseline_window = Window.orderBy("load_date").rowsBetween(-baseline_days, -1)
    row_count = F.col("row_count")
    conditions = {
        "empty": row_count == 0,
        "truncated": row_count * 2 < F.col("baseline_rows"),
    }
    return (
        count_rows_per_day(df, time_column)
        .withColumn("baseline_rows", F.max(row_count).over(baseline_window))
        .withColumn("status", first_matching_label(conditions, "ok"))
    )


def detect_volume_anomalies(
    sources: Sources,
    watched: Sequence[Source] = (ORDERS, LINEITEMS),
    baseline_days: int = 28,
    z_threshold: int = 3,
) -> DataFrame:
    """Flag daily row counts over ``z_threshold`` standard deviations from the trailing mean."""
    load_time_dfs = [
        sources.read_with_load_time(source).select(
            F.lit(source.table).alias("source"), LOAD_TIME
        )
        for source in watched
    ]
    baseline_window = (
        Window.partitionBy("source")
        .orderBy("load_date")
        .rowsBetween(-baseline_days, -1)
    )

    def compute_baseline(aggregate: Column) -> Column:
        return F.when(
            F.count("*").over(baseline_window) == baseline_days,
            aggregate.over(baseline_window),
        )

    # Square both sides and cross-multiply so rounding cannot flag a day exactly at the threshold.
    count = _to_decimal("row_count")
    days = baseline_days
    total = compute_baseline(F.sum(count))
    sum_squares = compute_baseline(F.sum(count * count))
    scaled_deviation = count * days - total
    scaled_variance = sum_squares * days - total * total
    is_anomaly = (
        scaled_deviation * scaled_deviation * (days - 1)
        > scaled_variance * days * z_threshold**2
    )
    return count_rows_per_day(
        union_all(load_time_dfs), LOAD_TIME, ["source"]
    ).withColumns(
        {
            "baseline_mean": compute_baseline(F.avg("row_count")),
            "baseline_stddev": compute_baseline(F.stddev_samp("row_count")),
            "is_anomaly": F.coalesce(is_anomaly, F.lit(False)),
        }
    )


def record_null_counts(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Store null counts for runs that are new or have gained rows, and return the full history."""
    history = warehouse.table("monitoring.null_counts")
    runs = extracts.drop("o_orderkey").withColumnRenamed("extracted_at", "run_at")
    if pending := pending_runs(history, "extracts", run_sizes(runs, "run_at")):
        is_pending = pending.include("run_at")
        null_counts = count_nulls(runs.filter(is_pending), ["run_at"])
        history.replace_where(is_pending, null_counts, pending.progress)
    return history.read()


def compute_null_rate_trend(
    null_counts: DataFrame,
    lookback_runs: int = 7,
    tolerance: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Flag columns whose null rate rose by over ``tolerance`` since ``lookback_runs`` runs ago."""
    column_window = Window.partitionBy("column_name").orderBy("run_at")

    def lag(value: Column) -> Column:
        return F.lag(value, lookback_runs).over(column_window)

    null_count = _to_decimal("null_count")
    row_count = _to_decimal("row_count")
    scaled_increase = null_count * lag(row_count) - lag(null_count) * row_count
    is_rising = (
        scaled_increase * tolerance.denominator
        > row_count * lag(row_count) * tolerance.numerator
    )
    null_rate = F.col("null_count") / F.col("row_count")
    return null_counts.withColumns(
        {
            "null_rate": null_rate,
            "earlier_null_rate": lag(null_rate),
            "rising": F.coalesce(is_rising, F.lit(False)),
        }
    )


def _to_decimal(count_column: str) -> Column:
    """Cast a count column to decimal so that multiplying two counts cannot overflow."""
    return F.col(count_column).cast("decimal(38,0)")
