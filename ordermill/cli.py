"""Order and customer analytics on Spark. Exits with 1 if the data stops a run or fails a check."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame

from ordermill.errors import DataError
from ordermill.history.store import OrderHistory
from ordermill.models.releases import RETENTION, ReleaseManager
from ordermill.models.selection import LAYERS, read_models, select_models
from ordermill.models.staging import Staging
from ordermill.plans.certification import run_certified_release
from ordermill.plans.incremental import IncrementalOrders, IncrementalRevenue
from ordermill.plans.refresh import DailyRefresh, update_history
from ordermill.plans.release import rebuild_models, run_release
from ordermill.plans.runs import RunReport
from ordermill.quality import monitors
from ordermill.quality.alerts import CheckHistory
from ordermill.quality.checks import get_required_models, raise_on_failure
from ordermill.quality.suite import get_model_checks
from ordermill.registry import QUERIES
from ordermill.session import create_session
from ordermill.sources import DropFolder, SecondSource, Sources
from ordermill.storage import Warehouse
from ordermill.storage.warehouse import NAMESPACE
from ordermill.streaming import JOBS

SYSTEMS = {"raw": Sources, "second": SecondSource}
INCREMENTAL_MARTS = {
    job.mart.name: job for job in (IncrementalOrders, IncrementalRevenue)
}
MAX_DISPLAY_ROWS = 100

Command = Callable[[Sources, Warehouse, argparse.Namespace], None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    spark = create_session()
    sources = SYSTEMS[options.system](spark, options.sources)
    warehouse = Warehouse(spark, options.warehouse, options.namespace)
    try:
        options.command(sources, warehouse, options)
    except DataError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def refresh(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Do the daily run: source checks, staging, marts, history, checks and alerts."""
    _finalize_report(
        DailyRefresh(sources, warehouse, options.run_at, options.strict).run()
    )


def release(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Build layer by layer, and publish the marts only if all checks pass."""
    _finalize_report(run_release(sources, warehouse, options.run_at, options.strict))
    print(f"Published release {ReleaseManager(warehouse).current}.")


def certify(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Quarantine bad rows with their dependants, and release marts built from the rest."""
    _finalize_report(run_certified_release(sources, warehouse, options.run_at))
    print(f"Published release {ReleaseManager(warehouse).current}.")


def restore(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Show what has changed since an earlier release of the marts, and publish that one again."""
    releases = ReleaseManager(warehouse, timedelta(days=options.keep_days))
    _show_and_return(releases.compare(options.release, releases.current))
    releases.restore(options.release)


def rebuild(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Rebuild and check the given layers or models only."""
    _finalize_report(rebuild_models(sources, warehouse, options.models, options.run_at))
    results = CheckHistory(warehouse).of_run(options.run_at)
    raise_on_failure(
        results.filter(results["model"].isin(select_models(options.models)))
    )


def check(sources: Sources, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the declared checks of the given layers or models, or all of them."""
    checks = get_model_checks(select_models(options.models or LAYERS))
    models = read_models(Staging(sources), warehouse, get_required_models(checks))
    raise_on_failure(
        _show_and_return(CheckHistory(warehouse).run(checks, models, options.run_at))
    )


def alerts(sources: Sources, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Put the failed checks of the last days in the outbox, and show them."""
    _show_and_return(
        CheckHistory(warehouse).raise_alerts(timedelta(days=options.days_back))
    )


def freshness(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Check that every source still receives rows."""
    monitors.raise_on_stale(
        _show_and_return(monitors.check_freshness(sources, [options.run_at]))
    )


def snapshot(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Merge the pending extracts, or the orders as they are now, into the order history."""
    if options.from_orders:
        OrderHistory(warehouse).merge_orders(Staging(sources).orders, options.run_at)
    else:
        update_history(sources, warehouse, options.run_at)


def purge(sources: Sources, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop the order versions that ended longer ago than the retention period."""
    OrderHistory(warehouse).purge(options.run_at - timedelta(days=options.keep_days))


def load(sources: Sources, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Update an incremental mart with the rows that landed before the time of the run."""
    INCREMENTAL_MARTS[options.mart](sources, warehouse).update(options.run_at)


def stream(sources: Sources, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that have landed, or keep it running."""
    if options.drop_folder:
        archive = warehouse.path(f"streams.{options.job}.dropped_files")
        sources = DropFolder(
            sources.spark, sources.location, options.drop_folder, archive
        )
    job = JOBS[options.job](sources, warehouse)
    every = None if options.every is None else timedelta(seconds=options.every)
    running = job.start(every)
    while running.awaitTermination(options.every) is False:
        sources.fetch()


def superseded(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Write the list of a table's files that nobody needs any more and may be removed."""
    files = warehouse.table(options.table).superseded_files(
        timedelta(days=options.keep_days)
    )
    files.write.csv(options.out, header=True)


def query(sources: Sources, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    function = QUERIES[options.name]
    today = options.run_at.date()
    kept_for = None if options.keep_days is None else timedelta(days=options.keep_days)
    required = {
        "cutoff": (
            "--keep-days",
            None if kept_for is None else options.run_at - kept_for,
        ),
        "start": ("--since", options.since),
        "earlier": ("--since", options.since),
    }
    offered = {
        "warehouse_dir": warehouse,
        **dict.fromkeys(("run_at", "moment"), options.run_at),
        **dict.fromkeys(("check_times", "load_ends"), [options.run_at]),
        **dict.fromkeys(("as_of", "later", "end"), today),
        **{name: value for name, (_, value) in required.items()},
    }
    accepted = inspect.signature(function).parameters.keys() & offered
    if lacking := [required[name][0] for name in accepted if offered[name] is None]:
        _build_parser().error(f"{options.name} needs {', '.join(lacking)}")
    result = function(
        sources.spark, sources, **{name: offered[name] for name in accepted}
    )
    if options.out:
        result.write.parquet(options.out)
    else:
        _show_and_return(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument(
        "--sources", required=True, help="a folder, or catalog:<schema>"
    )
    parser.add_argument(
        "--system", choices=SYSTEMS, default="raw", help="who delivers the sources"
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder of everything that is stored"
    )
    parser.add_argument(
        "--namespace", default=NAMESPACE, help="prefix of the views' schemas"
    )
    parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0),
        help="time of the run in UTC, such as 2025-07-01T06:00; now by default",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        added = commands.add_parser(command.__name__, help=command.__doc__)
        added.set_defaults(command=command)
        return added

    for build in (refresh, release):
        add(build).add_argument(
            "--strict", action="store_true", help="stop at any source error"
        )
    add(certify)
    restoring = add(restore)
    restoring.add_argument("release", type=int)
    restoring.add_argument("--keep-days", type=int, default=RETENTION.days)
    add(rebuild).add_argument("models", nargs="+", type=_layer_or_model)
    add(check).add_argument("models", nargs="*", type=_layer_or_model)
    add(alerts).add_argument("--days-back", type=int, default=1)
    add(freshness)
    add(snapshot).add_argument(
        "--from-orders", action="store_true", help="instead of extracts"
    )
    add(purge).add_argument("--keep-days", type=int, required=True)
    add(load).add_argument("mart", choices=INCREMENTAL_MARTS)
    streaming = add(stream)
    streaming.add_argument("job", choices=JOBS)
    streaming.add_argument(
        "--every", type=int, help="seconds between looks for new files"
    )
    streaming.add_argument(
        "--drop-folder", help="take the uploads from this folder of CSV files"
    )
    listing = add(superseded)
    listing.add_argument("table", help="such as snapshots.orders_snapshot")
    listing.add_argument("--out", required=True, help="new folder for the list as CSV")
    listing.add_argument("--keep-days", type=int, default=RETENTION.days)
    querying = add(query)
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    querying.add_argument("--out", help="new folder for the result as Parquet")
    querying.add_argument(
        "--since", type=date.fromisoformat, help="first day, for a period"
    )
    querying.add_argument("--keep-days", type=int, help="retention period, for a purge")
    return parser


def _layer_or_model(name: str) -> str:
    try:
        select_models([name])
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    return name


def _finalize_report(report: RunReport) -> None:
    for step in report.steps:
        duration = "" if step.seconds is None else f"{step.seconds:8.1f} s"
        failures = f"  {step.failed_checks} checks failed" if step.failed_checks else ""
        print(f"{step.step:18}{step.status:8}{duration}{failures}")
    report.raise_on_failure()


def _show_and_return(rows: DataFrame) -> DataFrame:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
    return rows
