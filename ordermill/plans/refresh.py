"""Daily refresh pipeline: builds marts, history, check results and alerts from the raw sources."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp
from ordermill.history.store import HISTORY_VIEW, OrderHistory
from ordermill.models.build import MartBuild
from ordermill.models.catalog import MARTS
from ordermill.models.selection import MODELS, read_models
from ordermill.models.staging import STAGING_MODELS, Staging, publish_staging
from ordermill.operators.joins import union_all
from ordermill.plans.runs import RunReport, run_plan
from ordermill.quality import gate, monitors
from ordermill.quality.alerts import CheckHistory
from ordermill.quality.checks import failed_checks
from ordermill.quality.incidents import EXTRACT_MONITORS, track_incidents
from ordermill.quality.suite import get_model_checks
from ordermill.session import run_concurrently, create_small_df
from ordermill.sources import Sources
from ordermill.sources.schemas import ORDER_EXTRACTS
from ordermill.storage import Warehouse

SOURCE_SCHEMAS_TABLE = "monitoring.source_schemas"
MART_BUILDS_TABLE = "monitoring.mart_builds"
_BUILD_SCHEMA = "run_at timestamp_ntz, model string, seconds double"
SUMMARY_SCHEMA = "model string, row_count bigint, checks int, failed_checks int"


class DailyRefresh:
    """The daily refresh run for ``run_at``.

    Invalid or stale sources fail the run before anything is built. An incomplete load or an unknown
    code raises an alert before the build, and fails the run only in ``strict`` mode. Failed model
    checks raise alerts but roll nothing back. Every step is safe to retry, so an interrupted run
    can simply be restarted.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        run_at: datetime,
        strict: bool = False,
    ):
        self.sources = sources
        self.warehouse = warehouse
        self.run_at = run_at
        self.strict = strict
        self._staging = Staging(sources)
        self._checks = CheckHistory(warehouse)

    def run(self) -> RunReport:
        """Run the refresh, then save and return its report."""
        source_checks = {"source_contract": self._check_schemas}
        if self.sources.has_load_times:
            source_checks["source_checks"] = self._check_sources
        build_steps = {
            "staging": partial(publish_staging, self.sources, self.warehouse),
            "marts": self._build_marts,
            "snapshot": partial(
                update_history, self.sources, self.warehouse, self.run_at
            ),
        }
        if self.sources.has_extracts:
            build_steps["monitors"] = self._watch_extracts
        stages = [
            source_checks,
            build_steps,
            {"checks": self._run_checks},
            {"alerts": self._raise_alerts},
        ]
        return run_plan(self.warehouse, "daily_refresh", self.run_at, stages)

    def summary(self) -> DataFrame:
        """Return each published model's row count and its total and failed checks for this run."""
        views = [model.view for model in (STAGING_MODELS | MARTS).values()] + [
            HISTORY_VIEW
        ]

        def count_rows(view: str) -> DataFrame:
            model = F.lit(view.partition(".")[2]).alias("model")
            return self.warehouse.view(view).agg(model, F.count("*").alias("row_count"))

        row_counts = run_concurrently(
            self.warehouse.spark, *[partial(count_rows, view) for view in views]
        )
        return (
            union_all(
                [
                    *row_counts,
                    self._checks.of_run(self.run_at).select("model", "status"),
                ]
            )
            .groupBy("model")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.count("status").cast("int").alias("checks"),
                F.count_if(F.col("status") == "fail")
                .cast("int")
                .alias("failed_checks"),
            )
            .filter(F.col("row_count").isNotNull())
        )

    def _check_schemas(self) -> None:
        results = monitors.check_source_schemas(self.sources).withColumn(
            "run_at", timestamp(self.run_at)
        )
        is_current_run = F.col("run_at") == timestamp(self.run_at)
        self.warehouse.table(SOURCE_SCHEMAS_TABLE).replace_where(
            is_current_run, results.coalesce(1)
        )
        self.sources.validate()

    def _check_sources(self) -> None:
        results = gate.check_sources(self.sources, self.warehouse, [self.run_at])
        if not results.filter(
            "check_type = 'freshness' AND status = 'error'"
        ).isEmpty():
            # Recheck freshness, since the build would also read rows that landed after run_at.
            monitors.raise_on_stale(
                monitors.check_freshness(self.sources, [self.run_at])
            )
        if self.strict:
            gate.raise_on_errors(results)

    def _watch_extracts(self) -> None:
        track_incidents(self.sources, self.warehouse, EXTRACT_MONITORS)

    def _build_marts(self) -> None:
        build = MartBuild(self._staging, self.warehouse, as_of=self.run_at.date())
        build.write()
        build.publish()
        timings = [
            (self.run_at, model, seconds) for model, seconds in build.seconds.items()
        ]
        timings_df = create_small_df(self.warehouse.spark, timings, _BUILD_SCHEMA)
        self.warehouse.table(MART_BUILDS_TABLE).append(timings_df.coalesce(1))

    def _run_checks(self) -> int:
        models = read_models(self._staging, self.warehouse, MODELS)
        return len(
            failed_checks(
                self._checks.run(get_model_checks(MODELS), models, self.run_at)
            )
        )

    def _raise_alerts(self) -> None:
        self._checks.raise_alerts()
        quarantine = OrderHistory(self.warehouse).quarantine
        if quarantine.exists:
            alert_fields = {
                "model": ORDER_EXTRACTS.table,
                "check_type": "late_rows",
                "severity": "error",
            }
            late_counts = (
                quarantine.read().groupBy("run_at").agg(F.count("*").alias("failures"))
            )
            self._checks.outbox.add(
                late_counts.withColumns(
                    {name: F.lit(value) for name, value in alert_fields.items()}
                )
            )


def update_history(sources: Sources, warehouse: Warehouse, run_at: datetime) -> None:
    """Merge pending extracts into the history, or current orders if there is no extract source."""
    history = OrderHistory(warehouse)
    if sources.has_extracts:
        history.merge_extracts(sources.read(ORDER_EXTRACTS))
    else:
        history.merge_orders(Staging(sources).orders, run_at)
