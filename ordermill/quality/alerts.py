"""Check result history and alerting."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.labels import first_matching_label
from ordermill.functions.times import to_interval, timestamp
from ordermill.quality.checks import CHECK_KEY, Check, Models, run_checks
from ordermill.quality.suite import EXTRACT_CHECKS
from ordermill.sources import Sources
from ordermill.sources.schemas import CUSTOMERS, ORDER_EXTRACTS
from ordermill.storage import Warehouse, pending_runs, run_sizes

RESULT_KEY = ("run_at", *CHECK_KEY)
LOOKBACK = timedelta(hours=24)
_ALERT_SCHEMA = """run_at timestamp_ntz, model string, column_name string, check_type string,
    severity string, failures bigint, previous_failures bigint, failing_since timestamp_ntz,
    observed bigint"""


class AlertOutbox:
    """Alerts for a notifier to send, raised by failed checks, source checks and incidents."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("monitoring.alerts")

    def add(self, alerts: DataFrame) -> None:
        """Append the ``alerts`` that are not already stored, filling missing columns with null."""
        conformed_alerts = alerts.to(StructType.fromDDL(_ALERT_SCHEMA))
        self.table.append(
            self.table.without_stored(conformed_alerts, *RESULT_KEY, "severity")
        )


class CheckHistory:
    """Stores the result of each check for every run."""

    def __init__(self, warehouse: Warehouse):
        self.results = warehouse.table("monitoring.check_results")
        self.outbox = AlertOutbox(warehouse)

    def run(
        self, checks: Sequence[Check], models: Models, run_at: datetime
    ) -> DataFrame:
        """Run ``checks`` and overwrite this run's results for the checked models.

        Results are replaced per model, so ``checks`` must include every check for those models.
        """
        results = run_checks(checks, models).select(
            timestamp(run_at).alias("run_at"), "*"
        )
        is_checked = F.col("model").isin(sorted({check.model for check in checks}))
        self.results.replace_where(
            (F.col("run_at") == timestamp(run_at)) & is_checked, results
        )
        return self.of_run(run_at).filter(is_checked)

    def of_run(self, run_at: datetime) -> DataFrame:
        """Return the stored results for one run."""
        return (
            self.results.read()
            .filter(F.col("run_at") == timestamp(run_at))
            .drop("run_at")
        )

    def check_extracts(self, sources: Sources) -> None:
        """Check all daily extract runs that are new or have gained rows, in a single job."""
        extracts = sources.read(ORDER_EXTRACTS).withColumnRenamed(
            "extracted_at", "run_at"
        )
        if pending := pending_runs(
            self.results, "extracts", run_sizes(extracts, "run_at")
        ):
            is_pending = pending.include("run_at")
            tables = {
                ORDER_EXTRACTS.table: extracts.filter(is_pending),
                CUSTOMERS.table: sources.read(CUSTOMERS),
            }
            replace_condition = is_pending & (F.col("model") == ORDER_EXTRACTS.table)
            results = run_checks(EXTRACT_CHECKS, tables, ["run_at"])
            self.results.replace_where(replace_condition, results, pending.progress)

    def raise_alerts(self, lookback: timedelta = LOOKBACK) -> DataFrame:
        """Add recent failures to the outbox, skipping duplicates, and return the full digest."""
        digest = build_alert_digest(self.results.read(), lookback)
        self.outbox.add(digest.withColumn("severity", F.lit("error")))
        return digest


def compute_check_trend(results: DataFrame) -> DataFrame:
    """Compare each result with the check's previous run and record when it started failing."""
    check_window = Window.partitionBy(*CHECK_KEY).orderBy("run_at")
    current = F.col("failures")
    previous = F.zeroifnull("previous_failures")
    trends = {
        "passing": (current == 0) & (previous == 0),
        "resolved": current == 0,
        "new": previous == 0,
        "worse": current > previous,
        "better": current < previous,
    }
    streak_start = F.max(F.when(F.col("trend") == "new", F.col("run_at"))).over(
        check_window
    )
    return (
        results.select(
            *RESULT_KEY,
            current,
            F.lag(current).over(check_window).alias("previous_failures"),
        )
        .withColumn("trend", first_matching_label(trends, "unchanged"))
        .withColumn("failing_since", F.when(current > 0, streak_start))
    )


def build_alert_digest(results: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return failures within ``lookback`` of each check's latest run, with ``failing_since``."""
    is_recent = F.col("run_at") > F.col("latest_run") - to_interval(lookback)
    return (
        compute_check_trend(results)
        .withColumn("latest_run", F.max("run_at").over(Window.partitionBy(*CHECK_KEY)))
        .filter((F.col("failures") > 0) & is_recent)
        .drop("trend", "latest_run")
    )
