"""Built-in data quality queries.

Each query returns its results as a DataFrame. With ``strict``, a failure raises
:class:`~ordermill.errors.DataError` instead, so that a scheduler stops the pipeline. Queries that
record history write it to ``warehouse_dir``, or to a temporary warehouse if none is given.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.defaults import (
    FRESHNESS_CHECK_TIMES,
    REPORT_DATE,
    RUN_AT,
    SOURCE_CHECK_TIMES,
)
from ordermill.models.build import get_or_build_marts
from ordermill.models.catalog import MARTS
from ordermill.models.selection import LAYERS, read_models, select_models
from ordermill.models.staging import Staging
from ordermill.operators.joins import union_all
from ordermill.quality import findings, gate, monitors, suite
from ordermill.quality.alerts import CheckHistory, compute_check_trend
from ordermill.quality.checks import (
    Models,
    get_required_models,
    raise_on_failure,
    run_checks,
)
from ordermill.quality.incidents import track_incidents
from ordermill.session import run_concurrently
from ordermill.sources import SecondSource, Sources
from ordermill.sources.contract import VIOLATION_STATUSES, raise_on_violations
from ordermill.sources.schemas import (
    LOAD_TIME,
    LOADED_SOURCES,
    ORDER_EXTRACTS,
    STAGED_SOURCES,
)
from ordermill.storage import Warehouse


def dq_staging_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the staging layer's checks and return the result of each."""
    results = run_checks(suite.STAGING_CHECKS, Staging.at(spark, data_dir).models())
    return _require_passing_checks(results) if strict else results


def dq_mart_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Run the checks on the stored marts, building any missing marts first."""
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    results = run_checks(
        suite.MART_CHECKS, _load_models(staging, warehouse, MARTS, as_of)
    )
    return _require_passing_checks(results) if strict else results


def dq_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    select: Iterable[str] = tuple(LAYERS),
    run_at: datetime = RUN_AT,
    strict: bool = False,
) -> DataFrame:
    """Run the checks for the selected layers or models and record the results in the history."""
    staging = Staging.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    checks = suite.get_model_checks(select_models(select))
    models = _load_models(
        staging, warehouse, get_required_models(checks), run_at.date()
    )
    results = CheckHistory(warehouse).run(checks, models, run_at)
    return _require_passing_checks(results) if strict else results


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order and line item keys, distinguishing exact duplicates from conflicts."""
    tables = _read_raw_tables(
        spark, data_dir, get_required_models(suite.SOURCE_UNIQUE_CHECKS)
    )
    renames = {
        "o_orderkey": "order_id",
        "l_orderkey": "order_id",
        "l_linenumber": "line_number",
    }
    tasks = [
        partial(findings.repeated_keys, tables, check)
        for check in suite.SOURCE_UNIQUE_CHECKS
    ]
    duplicate_keys = union_all(
        [df.withColumnsRenamed(renames) for df in run_concurrently(spark, *tasks)]
    )
    return duplicate_keys.select(
        "source", "order_id", "line_number", "row_count", "distinct_rows"
    )


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source records with a missing value in a required column."""
    tables = _read_raw_tables(spark, data_dir, suite.SOURCE_REQUIRED_COLUMNS)
    violations = [
        findings.find_missing_values(
            tables, table, required_columns
        ).withColumnsRenamed(
            {tables[table].columns[0]: "record_id", "l_linenumber": "line_number"}
        )
        for table, required_columns in suite.SOURCE_REQUIRED_COLUMNS.items()
    ]
    return union_all(violations).select(
        "source", "column_name", "record_id", "line_number", LOAD_TIME
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unexpected values in categorical source columns and report when they arrived."""
    tables = _read_raw_tables(
        spark, data_dir, get_required_models(suite.SOURCE_ACCEPTED_VALUES_CHECKS)
    )
    return union_all(
        [
            findings.find_unexpected_values(tables, check)
            for check in suite.SOURCE_ACCEPTED_VALUES_CHECKS
        ]
    )


def dq_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose discount is outside the range 0 to 1."""
    tables = _read_raw_tables(spark, data_dir, suite.SOURCE_DISCOUNT_CHECK.reads)
    return findings.find_out_of_range_rows(tables, suite.SOURCE_DISCOUNT_CHECK).select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_extendedprice").alias("gross_amount"),
        F.col("l_discount").alias("discount_rate"),
        "side",
    )


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the source tables."""
    checks = suite.SOURCE_FOREIGN_KEY_CHECKS
    tables = _read_raw_tables(spark, data_dir, get_required_models(checks))
    return union_all([findings.find_orphan_keys(tables, check) for check in checks])


def dq_source_contract(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report schema drift in both source systems: missing or added columns and type changes."""
    location = Sources.at(spark, data_dir).location
    source_systems = {
        "raw": Sources(spark, location),
        "shared": SecondSource(spark, location),
    }
    statuses = union_all(
        [
            monitors.check_source_schemas(sources).select(
                F.lit(system_name).alias("delivery"), "*"
            )
            for system_name, sources in source_systems.items()
        ]
    )
    if strict:
        violations = statuses.filter(
            F.col("status").isin(*VIOLATION_STATUSES)
        ).collect()
        raise_on_violations(["{} {}.{} is {}".format(*row) for row in violations])
    return statuses


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
    time_column: str = LOAD_TIME,
    strict: bool = False,
) -> DataFrame:
    """Check the freshness of each source at each of ``check_times``."""
    statuses = monitors.check_freshness(
        Sources.at(spark, data_dir), check_times, time_column
    )
    if strict:
        monitors.raise_on_stale(statuses)
    return statuses


def source_validation_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    check_times: Sequence[datetime] = SOURCE_CHECK_TIMES,
    min_rows: Mapping[str, int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate before a build that no source is stale, empty, truncated or has unexpected codes."""
    sources = Sources.at(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    results = gate.check_sources(sources, warehouse, check_times, min_rows)
    if strict:
        gate.raise_on_errors(results)
    return results.filter(F.col("check_type") != gate.AMOUNT_RANGE)


def monitor_incident_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Alert once per incident.

    An incident spans consecutive days with a stale source, a bad extract or a rising null rate.
    """
    return track_incidents(
        Sources.at(spark, data_dir), Warehouse.at(spark, warehouse_dir)
    )


def dq_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each daily order extract as complete, truncated or empty."""
    return monitors.check_delivery_volume(
        Sources.at(spark, data_dir).read(ORDER_EXTRACTS), "extracted_at"
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's order and line item load volumes for unusual drops or spikes."""
    return monitors.detect_volume_anomalies(Sources.at(spark, data_dir))


def dq_null_rate_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track null rates across extract runs and flag gradual increases."""
    extracts = Sources.at(spark, data_dir).read(ORDER_EXTRACTS)
    null_counts = monitors.record_null_counts(
        Warehouse.at(spark, warehouse_dir), extracts
    )
    return monitors.compute_null_rate_trend(null_counts)


def dq_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check new extracts and report whether each check improved or regressed in each run."""
    history = CheckHistory(Warehouse.at(spark, warehouse_dir))
    history.check_extracts(Sources.at(spark, data_dir))
    return compute_check_trend(history.results.read())


def check_alert_digest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check new extracts and alert on the latest day's failures, with the duration of each."""
    history = CheckHistory(Warehouse.at(spark, warehouse_dir))
    history.check_extracts(Sources.at(spark, data_dir))
    return (
        history.raise_alerts()
        .filter(F.col("model") == ORDER_EXTRACTS.table)
        .drop("model")
    )


def _require_passing_checks(results: DataFrame) -> DataFrame:
    raise_on_failure(results)
    return results


def _load_models(
    staging: Staging, warehouse: Warehouse, names: Collection[str], as_of: date
) -> Models:
    """Load the named models, first building any requested marts that are not stored yet."""
    get_or_build_marts(
        staging, warehouse, [name for name in names if name in MARTS], as_of
    )
    return read_models(staging, warehouse, names)


def _read_raw_tables(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> Models:
    """Read the named raw tables, including the load timestamp where available."""
    sources = Sources.at(spark, data_dir)
    selected_sources = [source for source in STAGED_SOURCES if source.table in names]
    sources.validate(selected_sources)
    return {
        source.table: (
            sources.read_with_load_time(source)
            if source in LOADED_SOURCES
            else sources.read(source)
        )
        for source in selected_sources
    }
