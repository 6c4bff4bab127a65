"""Quality gate that validates the raw sources before downstream models are built."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.errors import FailedChecksError
from ordermill.functions.labels import first_matching_label
from ordermill.functions.numbers import integer_divide
from ordermill.functions.times import timestamp
from ordermill.models.staging import AMOUNT_OVERFLOW_SQL
from ordermill.operators.joins import union_all
from ordermill.quality.alerts import AlertOutbox
from ordermill.quality.monitors import freshness_status
from ordermill.quality.suite import SOURCE_ACCEPTED_VALUES_CHECKS
from ordermill.session import create_small_df
from ordermill.sources import Sources
from ordermill.sources.schemas import (
    LINEITEMS,
    LOAD_TIME,
    LOADED_SOURCES,
    ORDERS,
    STAGED_SOURCES,
    Source,
)
from ordermill.storage import Warehouse

SOURCE_CHECKS_TABLE = "monitoring.source_checks"
# Warns about line items whose net amount would overflow in staging. Never blocks a build.
AMOUNT_RANGE = "amount_range"
BASELINE_DAYS = 7


def check_sources(
    sources: Sources,
    warehouse: Warehouse,
    run_times: Sequence[datetime],
    min_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Validate the sources as of each of ``run_times``, scanning each source once.

    Results overwrite those of earlier attempts, and each warning or error is added to the outbox
    once. ``may_build`` is true for runs with no errors. ``min_rows`` sets the minimum row count per
    table, which defaults to 1.
    """
    history = warehouse.table(SOURCE_CHECKS_TABLE)
    run_filter = F.col("run_at").isin(*map(timestamp, run_times))
    history.replace_where(
        run_filter,
        _evaluate_source_metrics(
            _compute_source_metrics(sources, run_times), min_rows or {}
        ),
    )
    results = history.read().filter(run_filter)
    column_mapping = {"source": "model", "status": "severity"}
    AlertOutbox(warehouse).add(
        results.filter(F.col("status") != "pass").withColumnsRenamed(column_mapping)
    )
    return results


def raise_on_errors(results: DataFrame) -> None:
    """Raise :class:`FailedChecksError` listing any blocking errors from :func:`check_sources`."""
    errors = (
        results.filter(F.col("status") == "error")
        .select("check_type", "source")
        .collect()
    )
    if errors:
        raise FailedChecksError(
            sorted({f"{check}({source})" for check, source in errors})
        )


def _compute_source_metrics(
    sources: Sources, run_times: Sequence[datetime]
) -> DataFrame:
    """Compute one row of metrics per run and source, including empty sources."""
    sources.validate()
    run_source_pairs = [
        (run_at, source.table) for run_at in run_times for source in STAGED_SOURCES
    ]
    spine_df = create_small_df(
        sources.spark, run_source_pairs, "run_at timestamp_ntz, source string"
    )
    daily_counts = [
        F.zeroifnull(F.sum(F.when(F.col("days_back") == days, F.col("rows"))))
        for days in range(BASELINE_DAYS + 1)
    ]
    return (
        union_all(
            [
                spine_df,
                *[
                    _aggregate_source_counts(sources, source, run_times)
                    for source in STAGED_SOURCES
                ],
            ]
        )
        .groupBy("run_at", "source")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("rows"),
            F.max("newest").alias("newest"),
            daily_counts[0].alias("last_day"),
            F.greatest(*daily_counts[1:]).alias("busiest_day"),
            F.count_distinct("unlisted").alias("unlisted"),
            F.zeroifnull(F.sum("overflows")).alias("overflows"),
        )
    )


def _aggregate_source_counts(
    sources: Sources, source: Source, run_times: Sequence[datetime]
) -> DataFrame:
    if source in LOADED_SOURCES:
        df = sources.read_with_load_time(source)
    else:
        df = sources.read(source).withColumn(LOAD_TIME, timestamp(min(run_times)))
    is_overflow = F.expr(AMOUNT_OVERFLOW_SQL) if source == LINEITEMS else F.lit(False)
    unexpected_values = [
        F.when(check.offends(), F.col(check.column))
        for check in SOURCE_ACCEPTED_VALUES_CHECKS
        if check.model == source.table
    ]
    return (
        df.withColumn("run_at", F.explode(F.array(*map(timestamp, set(run_times)))))
        .filter(F.col(LOAD_TIME) <= F.col("run_at"))
        .groupBy(
            "run_at",
            F.least(_age(LOAD_TIME, hours=24), F.lit(BASELINE_DAYS + 1)).alias(
                "days_back"
            ),
            F.coalesce(*unexpected_values, F.lit(None).cast("string")).alias(
                "unlisted"
            ),
        )
        .agg(
            F.lit(source.table).alias("source"),
            F.count("*").alias("rows"),
            F.max(LOAD_TIME).alias("newest"),
            F.count_if(is_overflow).alias("overflows"),
        )
    )


def _evaluate_source_metrics(
    metrics: DataFrame, min_rows: Mapping[str, int]
) -> DataFrame:
    source = F.col("source")
    row_count = F.col("rows")
    last_day_count = F.col("last_day")
    unexpected_count = F.col("unlisted")
    overflow_count = F.col("overflows")
    min_row_count = F.coalesce(
        *[F.when(source == table, n) for table, n in min_rows.items()], F.lit(1)
    )
    is_low_volume = (last_day_count == 0) | (2 * last_day_count < F.col("busiest_day"))

    def build_result(
        name: str, tables: Sequence[Source], observed: Column, status: Column
    ) -> Column:
        result = F.struct(
            F.lit(name).alias("check_type"),
            observed.alias("observed"),
            status.alias("status"),
        )
        return F.when(source.isin([src.table for src in tables]), result)

    def build_status(**conditions: Column) -> Column:
        return first_matching_label(conditions, "pass")

    value_checked_sources = [
        src
        for src in STAGED_SOURCES
        if src.table in {check.model for check in SOURCE_ACCEPTED_VALUES_CHECKS}
    ]
    freshness = freshness_status(F.col("newest"), F.col("run_at"))
    checks = F.array(
        build_result("freshness", LOADED_SOURCES, _age("newest", hours=1), freshness),
        build_result(
            "min_rows",
            STAGED_SOURCES,
            row_count,
            build_status(error=row_count < min_row_count),
        ),
        build_result(
            "volume",
            [ORDERS, LINEITEMS],
            last_day_count,
            build_status(error=is_low_volume),
        ),
        build_result(
            "accepted_values",
            value_checked_sources,
            unexpected_count,
            build_status(error=unexpected_count > 0),
        ),
        build_result(
            AMOUNT_RANGE,
            [LINEITEMS],
            overflow_count,
            build_status(warn=overflow_count > 0),
        ),
    )
    may_build = F.every(F.col("status") != "error").over(Window.partitionBy("run_at"))
    results = metrics.select("run_at", source, F.inline(F.array_compact(checks)))
    return results.withColumn("may_build", may_build)


def _age(time_column: str, hours: int) -> Column:
    """Return the number of full ``hours``-hour periods between ``time_column`` and ``run_at``."""
    return integer_divide(
        (F.col("run_at") - F.col(time_column)).cast("long"), 3600 * hours
    )
