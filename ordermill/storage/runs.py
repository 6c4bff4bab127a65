"""Change detection for incremental loads from sources that arrive in runs or daily batches.

A high-water mark would miss late-arriving rows with old timestamps. Instead, a table records the
size of each processed run and reprocesses the run when that size changes. Counting scans one
column, or only the Parquet footers if the source is partitioned by that column.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.storage.table import Table


class PendingRuns(NamedTuple):
    """New or changed ``runs``, and the ``progress`` to commit with their rows.

    Runs are sorted timestamp or date strings. ``newest_taken`` is the latest run already processed.
    """

    runs: list[str]
    newest_taken: str | None
    progress: dict

    def include(self, run: str) -> Column:
        """Return a predicate matching rows whose ``run`` column is one of the pending runs."""
        return (
            F.lit(True)
            if self.newest_taken is None
            else _run_as_string(run).isin(self.runs)
        )


def run_sizes(
    rows: DataFrame, run: str, identity: Sequence[str] = ()
) -> dict[str, str]:
    """Collect the row count for each value of ``run``. Runs are dated, so the result stays small.

    If rows can be replaced, pass ``identity`` columns to include their checksum in the size.
    """
    checksum = [F.bit_xor(F.xxhash64(*identity))] if identity else []
    sizes = rows.groupBy(run).agg(
        F.concat_ws(" ", F.count("*"), *checksum).alias("size")
    )
    return dict(sizes.select(_run_as_string(run), "size").collect())


def pending_runs(
    table: Table, source: str, sizes: dict[str, str]
) -> PendingRuns | None:
    """Return the new or changed runs of ``source``, or ``None`` if ``table`` is up to date."""
    processed_sizes = table.progress.get(source, {})
    runs = sorted(
        run for run, size in sizes.items() if processed_sizes.get(run) != size
    )
    if not runs and source in table.progress:
        return None
    return PendingRuns(
        runs, max(processed_sizes, default=None), {source: processed_sizes | sizes}
    )


def _run_as_string(run: str) -> Column:
    return F.coalesce(F.col(run).cast("string"), F.lit(""))
