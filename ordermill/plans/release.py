"""On-demand builds: releases with quality gates, and rebuilds of selected models."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from ordermill.errors import FailedChecksError
from ordermill.models.build import MartBuild
from ordermill.models.catalog import MARTS
from ordermill.models.selection import read_models, select_models
from ordermill.models.staging import STAGING_MODELS, Staging, publish_staging
from ordermill.plans.refresh import update_history
from ordermill.plans.runs import RunReport, Step, run_plan
from ordermill.quality.alerts import CheckHistory
from ordermill.quality.checks import Check, Models, failed_checks, get_required_models
from ordermill.quality.gate import check_sources, raise_on_errors
from ordermill.quality.suite import MART_CHECKS, STAGING_CHECKS, get_model_checks
from ordermill.sources import Sources
from ordermill.storage import Warehouse


def run_release(
    sources: Sources, warehouse: Warehouse, run_at: datetime, strict: bool = False
) -> RunReport:
    """Build layer by layer, and stop at the first layer whose checks fail.

    New marts replace the published ones only after passing their checks, so bad data reaches
    neither analysts nor the order history. A stale or incomplete load raises an alert in the first
    step, and fails the release there in ``strict`` mode.
    """
    snapshot_stage = {"snapshot": partial(update_history, sources, warehouse, run_at)}
    stages = [*build_gated_stages(sources, warehouse, run_at, strict), snapshot_stage]
    return run_plan(warehouse, "release", run_at, stages)


def build_gated_stages(
    sources: Sources, warehouse: Warehouse, run_at: datetime, strict: bool = False
) -> list[dict[str, Step]]:
    """Return the release stages up to and including publishing the marts."""
    staging = Staging(sources)
    build = MartBuild(staging, warehouse, as_of=run_at.date())

    def validate_sources() -> None:
        sources.validate()
        if sources.has_load_times:
            results = check_sources(sources, warehouse, [run_at])
            if strict:
                raise_on_errors(results)

    def enforce_checks(checks: Sequence[Check], models: Models) -> int:
        if failed := failed_checks(CheckHistory(warehouse).run(checks, models, run_at)):
            raise FailedChecksError(failed)
        return 0

    def check_and_publish_marts() -> int:
        failure_count = enforce_checks(MART_CHECKS, build.read())
        build.publish()
        return failure_count

    return [
        {"source_contract": validate_sources},
        {"staging": partial(publish_staging, sources, warehouse)},
        {"staging_checks": lambda: enforce_checks(STAGING_CHECKS, staging.models())},
        {"marts": build.write},
        {"mart_checks": check_and_publish_marts},
    ]


def rebuild_models(
    sources: Sources, warehouse: Warehouse, selection: Iterable[str], run_at: datetime
) -> RunReport:
    """Rebuild and check the selected layers or models, leaving all others unchanged.

    Upstream marts that are not selected are read from storage. Failed checks are recorded and
    counted in the report, but roll nothing back.
    """
    staging = Staging(sources)
    selected = select_models(selection)
    views = [name for name in selected if name in STAGING_MODELS]
    build = MartBuild(staging, warehouse, set(selected) & set(MARTS), run_at.date())

    def run_checks() -> int:
        checks = get_model_checks(selected)
        models = read_models(staging, warehouse, get_required_models(checks))
        return len(failed_checks(CheckHistory(warehouse).run(checks, models, run_at)))

    stages = [
        {"staging": partial(publish_staging, sources, warehouse, views)},
        {"marts": build.write},
        {"publish": build.publish},
        {"checks": run_checks},
    ]
    return run_plan(warehouse, "rebuild", run_at, stages)
