"""Read, compare and roll back to earlier releases of the marts."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.errors import MissingTableError
from ordermill.models.build import publish_marts
from ordermill.models.catalog import MARTS, Mart
from ordermill.operators.joins import union_all
from ordermill.storage import Warehouse
from ordermill.storage.commits import Commit

RETENTION = timedelta(days=7)
# Derived from other columns and, as a double, subject to floating-point noise.
_DIFF_EXCLUDED_COLUMN = "avg_order_value"


class ReleaseManager:
    """Manage the numbered releases created when marts are published.

    A replaced release stays readable for ``retention``; only then are its files considered
    superseded. No operation reads the source tables.
    """

    def __init__(self, warehouse: Warehouse, retention: timedelta = RETENTION):
        self._warehouse = warehouse
        self._retention = retention

    @property
    def current(self) -> int:
        """The number of the release currently visible to readers."""
        return self._warehouse.releases.latest().number

    def read(self, release_number: int) -> dict[str, DataFrame]:
        """Return the marts of a release, keyed by name."""
        commits = self._states(release_number)
        return {
            name: MARTS[name].table(self._warehouse).read(commits[name])
            for name in commits
        }

    def compare(self, old_release: int, new_release: int) -> DataFrame:
        """Count the added, removed, changed and unchanged keys of each mart in both releases."""
        old_marts = self.read(old_release)
        new_marts = self.read(new_release)
        return union_all(
            [
                _diff_mart(MARTS[name], old_marts[name], new_marts[name])
                for name in old_marts
                if name in new_marts
            ]
        )

    def restore(self, release_number: int) -> None:
        """Atomically roll back to a release by republishing its files, unless already current."""
        current_commits = self._warehouse.releases.latest().tables
        restored_commits = {}
        for name, commit in self._states(release_number).items():
            has_changed = commit.partitions != current_commits[name].partitions
            restored_commits[name] = (
                replace(commit, version=current_commits[name].version + 1)
                if has_changed
                else current_commits[name]
            )
        publish_marts(self._warehouse, restored_commits)

    def _states(self, release_number: int) -> dict[str, Commit]:
        for release in self._warehouse.releases.within(self._retention):
            if release.number == release_number:
                return release.tables
        raise MissingTableError(
            f"Release {release_number} does not exist, or has expired."
        )


def _diff_mart(mart: Mart, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count keys by change type between two versions of a mart.

    Only keys and row hashes are shuffled, and duplicates are combined map-side first.
    """
    compared_columns = F.struct(
        *[name for name in mart.columns if name != _DIFF_EXCLUDED_COLUMN]
    )
    row_hash = F.sha2(F.to_json(compared_columns), 256)
    sides = {"old": old_df, "new": new_df}
    hashes_by_key = (
        union_all(
            [df.select(*mart.key, row_hash.alias(side)) for side, df in sides.items()]
        )
        .groupBy(*mart.key)
        .agg(*[F.max(side).alias(side) for side in sides])
    )
    change_conditions: dict[str, Column] = {
        "added_keys": F.col("old").isNull(),
        "removed_keys": F.col("new").isNull(),
        "changed_keys": F.col("old") != F.col("new"),
        "unchanged_keys": F.col("old") == F.col("new"),
    }
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in change_conditions.items()
    ]
    return hashes_by_key.agg(F.lit(mart.name).alias("model"), *counts)
