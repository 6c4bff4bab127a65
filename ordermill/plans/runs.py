"""Execute the steps of a plan and record a report for each run."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import DataError, FailedChecksError
from ordermill.session import run_concurrently, create_small_df
from ordermill.storage import Warehouse

RUN_REPORTS_TABLE = "monitoring.runs"
_RUN_REPORT_SCHEMA = """
    run_id string, plan string, run_at timestamp_ntz, started_at timestamp_ntz, status string,
    seconds double, failed_step string,
    steps array<struct<step string, status string, seconds double, failed_checks int, error string>>
"""

# A step that runs checks returns the number of failed checks.
Step = Callable[[], int | None]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    """The outcome of a step. ``status`` is ok, failed or skipped."""

    step: str
    status: str
    seconds: float | None = None
    failed_checks: int | None = None
    error: Exception | None = None

    def as_record(self) -> dict:
        message = self.error and f"{type(self.error).__name__}: {self.error}"
        return {**vars(self), "error": message}


@dataclass(frozen=True)
class RunReport:
    """The outcome of a run, with one result per step."""

    steps: list[StepResult] = field(default_factory=list)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def failure(self) -> StepResult | None:
        """The first step that failed, if any."""
        return next((step for step in self.steps if step.status == "failed"), None)

    @property
    def succeeded(self) -> bool:
        return self.failure is None

    def raise_on_failure(self) -> None:
        """Raise the error that stopped the run, if any."""
        if self.failure:
            raise self.failure.error


def run_plan(
    warehouse: Warehouse,
    plan: str,
    run_at: datetime,
    stages: Sequence[Mapping[str, Step]],
) -> RunReport:
    """Run ``stages`` in order, skipping the remaining stages after a failure.

    Steps within a stage run concurrently. The report is always saved. A ``DataError`` results in a
    failed report; any other error is re-raised.
    """
    report = RunReport()
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    timer_start = time.monotonic()
    for stage in stages:
        if report.succeeded:
            tasks = [partial(_run_step, name, step) for name, step in stage.items()]
            report.steps.extend(run_concurrently(warehouse.spark, *tasks))
        else:
            report.steps.extend(StepResult(name, "skipped") for name in stage)

    row = (
        report.run_id,
        plan,
        run_at,
        started_at,
        "ok" if report.succeeded else "failed",
        time.monotonic() - timer_start,
        report.failure and report.failure.step,
        [step.as_record() for step in report.steps],
    )
    warehouse.table(RUN_REPORTS_TABLE).append(
        create_small_df(warehouse.spark, [row], _RUN_REPORT_SCHEMA)
    )
    for step in report.steps:
        if step.error and not isinstance(step.error, DataError):
            raise step.error
    return report


def read_step_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per step of every recorded run."""
    runs = warehouse.table(RUN_REPORTS_TABLE).read()
    run_columns = ["run_id", "plan", "run_at", "started_at"]
    steps = runs.select(*run_columns, F.posexplode("steps").alias("position", "result"))
    return steps.select(
        *run_columns, (F.col("position") + 1).alias("step_no"), "result.*"
    )


def _run_step(name: str, step: Step) -> StepResult:
    timer_start = time.monotonic()
    try:
        failed_checks = step()
    except Exception as error:
        log.warning("Step %s failed: %s", name, error)
        failed_checks = (
            len(error.checks) if isinstance(error, FailedChecksError) else None
        )
        return StepResult(
            name, "failed", time.monotonic() - timer_start, failed_checks, error
        )
    return StepResult(name, "ok", time.monotonic() - timer_start, failed_checks)
