"""Incident tracking: a finding repeated on consecutive days becomes one incident with one alert.

The window functions run over one row per day and finding, so they scale with the date range rather
than data volume.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import to_interval
from ordermill.operators.joins import union_all
from ordermill.quality import monitors
from ordermill.quality.alerts import AlertOutbox
from ordermill.session import materialize
from ordermill.sources import Sources
from ordermill.sources.schemas import LOAD_TIME, LOADED_SOURCES, ORDER_EXTRACTS
from ordermill.storage import Warehouse

INCIDENTS_TABLE = "monitoring.incidents"
EXTRACT_MONITORS = ("volume", "null_rate")
MONITORS = ("freshness", *EXTRACT_MONITORS)
# The time of day at which the monitors check the sources.
CHECK_TIME_OFFSET = timedelta(hours=6)
_FINDING_COLUMNS = ("monitor", "subject", "finding")


def track_incidents(
    sources: Sources, warehouse: Warehouse, monitor_names: Collection[str] = MONITORS
) -> DataFrame:
    """Open, extend and close the stored incidents for the given monitors, and return them.

    Every day from the first extract to the last is monitored. ``ended_on`` is the first day without
    the finding, or null while the incident is open.
    """
    extracts = sources.read(ORDER_EXTRACTS)
    volume = materialize(monitors.check_delivery_volume(extracts, "extracted_at"))
    date_spine = volume.select(F.col("load_date").alias("day"))
    detectors = {
        "freshness": lambda: _find_stale_sources(sources, date_spine),
        "volume": lambda: _find_incomplete_extracts(volume),
        "null_rate": lambda: _find_rising_null_rates(
            monitors.record_null_counts(warehouse, extracts)
        ),
    }
    findings = [
        detectors[name]()
        .toDF("day", "subject", "finding")
        .withColumn("monitor", F.lit(name))
        for name in monitor_names
    ]
    table = warehouse.table(INCIDENTS_TABLE)
    monitor_filter = F.col("monitor").isin(*monitor_names)
    table.replace_where(
        monitor_filter,
        _group_into_incidents(
            union_all(findings), date_spine.agg(F.max("day")).scalar()
        ),
    )

    incidents = table.read().filter(monitor_filter)
    is_column_level = F.col("monitor") == "null_rate"
    alerts = incidents.select(
        _check_time("opened_on").alias("run_at"),
        F.when(is_column_level, ORDER_EXTRACTS.table)
        .otherwise(F.col("subject"))
        .alias("model"),
        F.when(is_column_level, F.col("subject")).alias("column_name"),
        F.col("monitor").alias("check_type"),
        F.when(F.col("finding").isin("warn", "rising"), "warn")
        .otherwise("error")
        .alias("severity"),
    )
    AlertOutbox(warehouse).add(alerts)
    return incidents


def _group_into_incidents(findings: DataFrame, last_day: Column) -> DataFrame:
    """Group findings on consecutive days into incidents.

    Uses gaps and islands: the date minus its row number is constant across consecutive days.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_FINDING_COLUMNS).orderBy("day")
    )
    ended_on = F.date_add("opened_on", "days")
    return (
        findings.withColumn("series", F.date_sub("day", row_number))
        .groupBy(*_FINDING_COLUMNS, "series")
        .agg(F.min("day").alias("opened_on"), F.count("*").cast("int").alias("days"))
        .select(
            *_FINDING_COLUMNS,
            "opened_on",
            "days",
            F.when(ended_on <= last_day, ended_on).alias("ended_on")
        )
    )


def _find_stale_sources(sources: Sources, date_spine: DataFrame) -> DataFrame:
    load_time_dfs = [
        sources.read_with_load_time(source).select(
            F.lit(source.table).alias("subject"), LOAD_TIME
        )
        for source in LOADED_SOURCES
    ]
    load_date = F.col(LOAD_TIME).cast("date")
    first_check_date = F.date_add(
        load_date, (F.col(LOAD_TIME) > _check_time(load_date)).cast("int")
    )
    loads_by_day = union_all(load_time_dfs).groupBy(
        "subject", first_check_date.alias("day")
    )
    latest_daily_loads = loads_by_day.agg(F.max(LOAD_TIME).alias("newest"))
    subjects = F.explode(F.lit([source.table for source in LOADED_SOURCES])).alias(
        "subject"
    )
    latest_load_time = F.max("newest").over(
        Window.partitionBy("subject").orderBy("day")
    )
    return (
        union_all([date_spine.select("day", subjects), latest_daily_loads])
        .withColumn(
            "status", monitors.freshness_status(latest_load_time, _check_time("day"))
        )
        .filter(F.col("newest").isNull() & (F.col("status") != "pass"))
        .select("day", "subject", "status")
    )


def _find_incomplete_extracts(volume: DataFrame) -> DataFrame:
    incomplete_df = volume.filter(F.col("status") != "ok")
    return incomplete_df.select("load_date", F.lit(ORDER_EXTRACTS.table), "status")


def _find_rising_null_rates(null_counts: DataFrame) -> DataFrame:
    rising_df = monitors.compute_null_rate_trend(null_counts).filter("rising")
    return rising_df.select(
        F.col("run_at").cast("date"), "column_name", F.lit("rising")
    ).distinct()


def _check_time(day: Column | str) -> Column:
    return F.to_date(day).cast("timestamp_ntz") + to_interval(CHECK_TIME_OFFSET)
