"""Build and store marts using the write-audit-publish pattern."""

import time
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ordermill.models import enrichment, marts, rfm
from ordermill.models.catalog import (
    CUSTOMER_MART,
    MARTS,
    ORDER_MART,
    REVENUE_MART,
    RFM_MART,
    Mart,
)
from ordermill.models.staging import Staging
from ordermill.session import run_concurrently
from ordermill.sources import schemas
from ordermill.storage import Warehouse
from ordermill.storage.commits import Commit

MART_SOURCES = (
    schemas.ORDERS,
    schemas.LINEITEMS,
    schemas.CUSTOMERS,
    schemas.NATIONS,
    schemas.REGIONS,
)


class MartBuild:
    """Build draft versions of the named marts, hidden from other readers until published.

    ``seconds`` maps each mart name to its write duration.
    """

    def __init__(
        self,
        staging: Staging,
        warehouse: Warehouse,
        mart_names: Collection[str] = tuple(MARTS),
        as_of: date | None = None,
    ):
        if unknown := set(mart_names) - set(MARTS):
            raise ValueError(f"Unknown marts: {', '.join(sorted(unknown))}")
        self._staging = staging
        self._warehouse = warehouse
        self._names = set(mart_names)
        self._as_of = as_of
        self._drafts: dict[str, Commit] = {}
        self.seconds: dict[str, float] = {}

    def write(self) -> None:
        """Write the drafts in dependency order, running independent marts concurrently."""
        if self._names - {RFM_MART.name}:
            self._staging.sources.validate(MART_SOURCES)
        if ORDER_MART.name in self._names:
            self._draft(
                ORDER_MART,
                marts.order_mart(enrichment.build_enriched_orders(self._staging)),
            )
        run_concurrently(
            self._warehouse.spark, self._write_customer_marts, self._write_revenue_mart
        )

    def read(self) -> dict[str, DataFrame]:
        """Return the marts written by this build, keyed by name."""
        return {name: self._rows(MARTS[name]) for name in MARTS if name in self._drafts}

    def publish(self) -> None:
        """Atomically replace the published marts with this build's drafts."""
        publish_marts(self._warehouse, self._drafts)

    def _write_customer_marts(self) -> None:
        if CUSTOMER_MART.name in self._names:
            self._draft(
                CUSTOMER_MART, marts.build_customer_mart(self._facts(), self._staging)
            )
        if RFM_MART.name in self._names:
            self._draft(
                RFM_MART, rfm.build_rfm_mart(self._rows(CUSTOMER_MART), self._as_of)
            )

    def _write_revenue_mart(self) -> None:
        if REVENUE_MART.name in self._names:
            self._draft(
                REVENUE_MART, marts.build_revenue_mart(self._facts(), self._staging)
            )

    def _facts(self) -> DataFrame:
        """Return order facts, reusing this build's order mart if there is one.

        Reuse avoids rescanning the line items, which are by far the largest input.
        """
        if ORDER_MART.name in self._drafts:
            return self._rows(ORDER_MART)
        return enrichment.build_order_facts(self._staging)

    def _draft(self, mart: Mart, df: DataFrame) -> None:
        start_time = time.monotonic()
        self._drafts[mart.name] = mart.table(self._warehouse).draft(df)
        self.seconds[mart.name] = time.monotonic() - start_time

    def _rows(self, mart: Mart) -> DataFrame:
        """Read this build's draft of the mart, falling back to the published version."""
        return mart.table(self._warehouse).read(self._drafts.get(mart.name))


def publish_marts(warehouse: Warehouse, commits: Mapping[str, Commit]) -> None:
    """Publish any changed ``commits`` in one atomic release, then refresh the views."""
    current_commits = warehouse.releases.latest().tables
    if changed := {
        name: commit
        for name, commit in commits.items()
        if commit != current_commits.get(name)
    }:
        warehouse.releases.add(changed)
    published_marts = [MARTS[name] for name in commits]
    refresh_tasks = [
        partial(warehouse.publish_table, mart.view, mart.table(warehouse))
        for mart in published_marts
    ]
    run_concurrently(warehouse.spark, *refresh_tasks)


def build_marts(
    staging: Staging,
    warehouse: Warehouse,
    mart_names: Collection[str] = tuple(MARTS),
    as_of: date | None = None,
) -> dict[str, DataFrame]:
    """Run a full refresh of the named marts and return the published tables."""
    build = MartBuild(staging, warehouse, mart_names, as_of)
    build.write()
    build.publish()
    return build.read()


def get_or_build_marts(
    staging: Staging,
    warehouse: Warehouse,
    mart_names: Collection[str] = tuple(MARTS),
    as_of: date | None = None,
) -> dict[str, DataFrame]:
    """Read the named marts, first building any that do not exist yet."""
    required = (
        {*mart_names, CUSTOMER_MART.name} if RFM_MART.name in mart_names else mart_names
    )
    missing = [name for name in required if not MARTS[name].table(warehouse).exists]
    build_marts(staging, warehouse, missing, as_of)
    return read_marts(warehouse, mart_names)


def read_marts(
    warehouse: Warehouse, mart_names: Collection[str] = tuple(MARTS)
) -> dict[str, DataFrame]:
    """Read the published versions of the named marts."""
    return {name: MARTS[name].table(warehouse).read() for name in mart_names}
