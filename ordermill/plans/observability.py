"""Platform-wide health report, in long format for filtering in dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import as_column
from ordermill.operators.joins import union_all
from ordermill.plans.refresh import MART_BUILDS_TABLE, SOURCE_SCHEMAS_TABLE
from ordermill.plans.runs import read_step_history
from ordermill.quality import monitors
from ordermill.quality.alerts import CheckHistory
from ordermill.quality.gate import SOURCE_CHECKS_TABLE
from ordermill.session import run_concurrently
from ordermill.sources import Sources
from ordermill.sources.schemas import LOAD_DATE, LOAD_TIME, ORDER_EXTRACTS
from ordermill.storage import Warehouse

# Report columns after ``section``. Columns that a section does not populate are null.
REPORT_COLUMNS = {
    "subject": "string",
    "item": "string",
    "observed_at": "timestamp_ntz",
    "value": "double",
    "expected": "double",
    "status": "string",
    "detail": "string",
}


def build_health_report(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Report run times, check history, schema changes, freshness and anomalies.

    Requires a prior daily refresh. Any missing check results and null counts for the extracts are
    recorded first.
    """
    check_history = CheckHistory(warehouse)
    extracts = sources.read(ORDER_EXTRACTS)
    _, null_counts = run_concurrently(
        warehouse.spark,
        lambda: check_history.check_extracts(sources),
        lambda: monitors.record_null_counts(warehouse, extracts),
    )
    builds = warehouse.table(MART_BUILDS_TABLE)
    return union_all(
        [
            _run_time_section(read_step_history(warehouse)),
            *([_build_time_section(builds.read())] if builds.exists else []),
            _check_history_section(check_history.results.read()),
            _schema_change_section(warehouse.table(SOURCE_SCHEMAS_TABLE).read()),
            _freshness_section(warehouse.table(SOURCE_CHECKS_TABLE).read()),
            _volume_anomaly_section(monitors.detect_volume_anomalies(sources)),
            _incomplete_extract_section(
                monitors.check_delivery_volume(extracts, "extracted_at")
            ),
            _null_rate_section(monitors.compute_null_rate_trend(null_counts)),
        ]
    )


def _build_section(section: str, df: DataFrame, **columns: Column | str) -> DataFrame:
    projection = [
        as_column(columns.get(name, F.lit(None))).cast(data_type).alias(name)
        for name, data_type in REPORT_COLUMNS.items()
    ]
    return df.select(F.lit(section).alias("section"), *projection)


def _run_time_section(steps: DataFrame) -> DataFrame:
    return _build_section(
        "run_time",
        steps,
        subject="plan",
        item="step",
        observed_at="run_at",
        value="seconds",
        status="status",
        detail="error",
    )


def _build_time_section(builds: DataFrame) -> DataFrame:
    return _build_section(
        "model",
        builds,
        subject="model",
        item=F.lit("seconds_to_build"),
        observed_at="run_at",
        value="seconds",
        status=F.lit("ok"),
    )


def _check_history_section(results: DataFrame) -> DataFrame:
    return _build_section(
        "check_history",
        results,
        subject="model",
        item=F.format_string("%s(%s)", "check_type", "column_name"),
        observed_at="run_at",
        value="failures",
        expected=F.lit(0),
        status="status",
    )


def _schema_change_section(schema_checks: DataFrame) -> DataFrame:
    """Report columns whose status changed since the previous run, or was not ok on their first."""
    run_window = Window.partitionBy("source", "column_name").orderBy("run_at")
    changes = (
        schema_checks.filter(~F.col("column_name").isin(LOAD_TIME, LOAD_DATE))
        .withColumn("before", F.lag("status", default="ok").over(run_window))
        .filter(F.col("status") != F.col("before"))
    )
    return _build_section(
        "schema_change",
        changes,
        subject="source",
        item="column_name",
        observed_at="run_at",
        status="status",
    )


def _freshness_section(source_checks: DataFrame) -> DataFrame:
    return _build_section(
        "freshness",
        source_checks.filter(F.col("check_type") == "freshness"),
        subject="source",
        item=F.lit("hours_since_last_load"),
        observed_at="run_at",
        value="observed",
        status="status",
    )


def _volume_anomaly_section(daily_volumes: DataFrame) -> DataFrame:
    return _build_section(
        "anomaly",
        daily_volumes.filter("is_anomaly"),
        subject="source",
        item=F.lit("rows_landed"),
        observed_at="load_date",
        value="row_count",
        expected="baseline_mean",
        status=F.when(F.col("row_count") < F.col("baseline_mean"), "low").otherwise(
            "high"
        ),
    )


def _incomplete_extract_section(daily_volumes: DataFrame) -> DataFrame:
    return _build_section(
        "anomaly",
        daily_volumes.filter(F.col("status") != "ok"),
        subject=F.lit(ORDER_EXTRACTS.table),
        item=F.lit("rows_landed"),
        observed_at="load_date",
        value="row_count",
        expected="baseline_rows",
        status="status",
    )


def _null_rate_section(trend: DataFrame) -> DataFrame:
    return _build_section(
        "anomaly",
        trend.filter("rising"),
        subject=F.lit(ORDER_EXTRACTS.table),
        item=F.format_string("null_rate(%s)", "column_name"),
        observed_at="run_at",
        value="null_rate",
        expected="earlier_null_rate",
        status=F.lit("rising"),
    )
