"""Marts that are updated incrementally instead of being fully rebuilt.

Each load processes the load dates that are new or have received rows since they were last
processed, and stores the results per order and load date in two state tables. This supports line
items that arrive long before or after their order, as well as rows with backdated load times.
"""

from abc import ABC, abstractmethod
from datetime import datetime, timedelta
from functools import partial, reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import truncate_to_month, timestamp
from ordermill.models import marts
from ordermill.models.build import MART_SOURCES
from ordermill.models.catalog import ORDER_MART, REVENUE_MART, Mart
from ordermill.models.enrichment import (
    summarize_lines,
    merge_line_summaries,
    select_order_headers,
    with_customer,
    with_line_summary,
)
from ordermill.models.staging import LINEITEMS, ORDERS, Staging
from ordermill.operators.joins import union_all
from ordermill.operators.skew import KeySkewProfile
from ordermill.session import run_concurrently, materialize
from ordermill.sources import Sources
from ordermill.sources.schemas import LOAD_DATE, LOAD_TIME
from ordermill.storage import (
    Table,
    Warehouse,
    by_key_range,
    by_value,
    pending_runs,
    run_sizes,
)
from ordermill.storage.runs import PendingRuns

_MONTH_PARTITION_COLUMN = "order_month"


class IncrementalMart(ABC):
    """Base class for incremental marts. ``last_load`` is the last load number to change a row."""

    mart: ClassVar[Mart]

    def __init__(self, sources: Sources, warehouse: Warehouse):
        self.staging = Staging(sources)
        self.warehouse = warehouse
        self.name = f"marts.incremental_{self.mart.name}"
        self.table = warehouse.table(
            self.name,
            description=self.mart.description,
            partition_by=by_value(_MONTH_PARTITION_COLUMN),
        )
        self.orders, self.line_sums = (
            warehouse.table(
                f"state.{self.mart.name}_{name}", partition_by=by_key_range("order_id")
            )
            for name in ("orders", "line_sums")
        )

    def load(self, *ends: datetime | None) -> DataFrame:
        """Run :meth:`update` and return the updated mart."""
        self.update(*ends)
        return self.table.read()

    def update(self, *ends: datetime | None) -> None:
        """Run one load per cutoff in ``ends``, then publish the mart.

        Each load picks up all unprocessed rows that landed before its cutoff; ``None`` means no
        cutoff. Completed loads are skipped, and an interrupted load is resumed.
        """
        self.staging.sources.validate(MART_SOURCES)
        source_dfs = {
            model.name: self.staging.with_load_day(model)
            for model in (ORDERS, LINEITEMS)
        }
        size_tasks = [partial(run_sizes, df, LOAD_DATE) for df in source_dfs.values()]
        day_sizes = dict(
            zip(source_dfs, run_concurrently(self.warehouse.spark, *size_tasks))
        )
        last_day = max(
            (day for sizes in day_sizes.values() for day in sizes), default="0001-01-01"
        )
        default_end = datetime.fromisoformat(last_day) + timedelta(days=1)
        for end in ends:
            self._load_until(end or default_end, source_dfs, day_sizes)
        self.warehouse.publish_table(self.name, self.table)

    @abstractmethod
    def _update(self, orders: DataFrame, line_sums: DataFrame, progress: dict) -> None:
        """Replace the stored rows that depend on the affected ``orders``.

        ``orders`` is materialized and cheap to reread; the daily ``line_sums`` are not.
        """

    def _load_until(
        self,
        end: datetime,
        source_dfs: dict[str, DataFrame],
        day_sizes: dict[str, dict],
    ) -> None:
        committed = self.table.progress
        end = max(end, datetime.fromisoformat(committed.get("until", end.isoformat())))
        progress = {"until": end.isoformat()}
        batches = {}
        source_filters = {}
        state_filters = {}
        for name, df in source_dfs.items():
            pending = pending_runs(
                self.table, name, _get_day_sizes_until(day_sizes[name], end)
            )
            source_filters[name] = (
                pending.include(LOAD_DATE) if pending else F.lit(False)
            )
            batches[name] = df.filter(
                source_filters[name] & (F.col(LOAD_TIME) < timestamp(end))
            )
            progress |= pending.progress if pending else {}
            state_filters[name] = (
                _pending_days_filter(pending) if pending else F.lit(False)
            )
        if progress.items() <= committed.items():
            return

        load = progress["load"] = committed.get("load", 0) + 1
        headers = select_order_headers(batches[ORDERS.name], LOAD_DATE)
        orders = headers.groupBy(*headers.columns).agg(F.count("*").alias("copies"))
        line_sums = summarize_lines(batches[LINEITEMS.name], LOAD_DATE)
        sum_key = ["order_id", LOAD_DATE]
        changed_id_dfs = run_concurrently(
            self.warehouse.spark,
            partial(
                _insert_new_rows,
                self.orders,
                orders,
                headers.columns,
                state_filters[ORDERS.name],
                load,
            ),
            partial(
                _insert_new_rows,
                self.line_sums,
                line_sums,
                sum_key,
                state_filters[LINEITEMS.name],
                load,
            ),
        )
        if self.table.exists:
            affected_ids = materialize(union_all(changed_id_dfs).distinct())
            orders = materialize(self.orders.matching(affected_ids))
            line_sums = self.line_sums.matching(affected_ids)
        else:
            orders = self.orders.read()
            line_sums = self.line_sums.read()
        self._update(orders, line_sums, progress)


class IncrementalOrders(IncrementalMart):
    """Incremental order mart. Each load upserts orders with a new or changed header or line."""

    mart = ORDER_MART

    def _update(self, orders: DataFrame, line_sums: DataFrame, progress: dict) -> None:
        affected_keys = _select_order_keys(orders)
        profile = KeySkewProfile(_explode_copies(orders), "order_id", "customer_id")
        facts = _facts(orders, line_sums, profile)
        if profile.hot_hashes("order_id"):
            # An order's duplicates are exploded in one task, so materialize them before salting.
            facts = materialize(facts)
        mart_df = marts.order_mart(with_customer(facts, self.staging, profile))
        self.table.replace_keys(
            affected_keys, mart_df.select("*", _last_load_column(progress)), progress
        )


class IncrementalRevenue(IncrementalMart):
    """Incremental finance mart. Loads recompute whole months to keep distinct counts exact."""

    mart = REVENUE_MART

    def _update(self, orders: DataFrame, line_sums: DataFrame, progress: dict) -> None:
        fact_table = self.warehouse.table(
            f"state.{self.mart.name}_facts",
            partition_by=by_value(_MONTH_PARTITION_COLUMN),
        )
        affected_keys = _select_order_keys(orders)
        old_partitions = fact_table.current.partitions
        fact_table.replace_keys(affected_keys, _facts(orders, line_sums), progress)
        new_partitions = fact_table.current.partitions
        changed_months = [
            month
            for month in new_partitions
            if new_partitions[month] != old_partitions.get(month)
        ]
        # No partitions change if an interrupted attempt at this load already wrote the facts.
        months = changed_months or self.table.partitions_of(affected_keys)
        mart_df = marts.build_revenue_mart(
            fact_table.read(partitions=months).drop(_MONTH_PARTITION_COLUMN),
            self.staging,
        )
        self.table.replace(
            months, mart_df.select("*", _last_load_column(progress)), progress
        )


def _get_day_sizes_until(day_sizes: dict[str, str], end: datetime) -> dict[str, str]:
    """Return day sizes up to ``end``, marking the cutoff day as partial so it stays pending."""
    cutoff_day = end.date().isoformat()
    return {
        day: size if day < cutoff_day else f"{size} until {end}"
        for day, size in day_sizes.items()
        if day <= cutoff_day
    }


def _pending_days_filter(pending: PendingRuns) -> Column:
    """Return a predicate for state table rows that may belong to a ``pending`` load date.

    Compares dates rather than strings so that Parquet predicate pushdown skips other loads' data.
    """
    if pending.newest_taken is None:
        return F.lit(True)
    days = [F.lit(day).cast("date") for day in pending.runs if day]
    return F.col(LOAD_DATE).isNull() | F.col(LOAD_DATE).isin(days)


def _insert_new_rows(
    table: Table, daily: DataFrame, key: list[str], days: Column, load: int
) -> DataFrame:
    """Write new and changed rows to ``table``, one per ``key``, and return their order IDs.

    The result includes IDs written by an earlier attempt at the same ``load``.

    Rows are compared only with stored rows that match the ``days`` predicate. New keys are
    appended, which avoids rewriting the history of every partition the load adds to.
    """
    if not table.exists:
        table.overwrite(daily.withColumn("load", F.lit(load)))
        return table.read().select("order_id")
    daily = materialize(daily)
    partitions = table.partitions_of(daily)
    changes = materialize(
        _changed(daily, table.read(partitions=partitions).filter(days), key)
    )
    changes = changes.withColumn("load", F.lit(load))
    updates, inserts = (
        changes.filter(F.col("is_new") == is_new).drop("is_new")
        for is_new in (False, True)
    )
    if not updates.isEmpty():
        table.upsert(updates, key)
    if not inserts.isEmpty():
        table.append(inserts)
    return (
        table.read(partitions=partitions)
        .filter(F.col("load") == load)
        .select("order_id")
    )


def _changed(daily: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Return the ``daily`` rows not in ``stored``, with ``is_new`` set if the ``key`` is new."""

    def columns_equal(columns: list[str]) -> Column:
        conditions = [
            F.col(f"daily.{name}").eqNullSafe(F.col(f"stored.{name}"))
            for name in columns
        ]
        return reduce(and_, conditions)

    is_new = F.col("stored.load").isNull()
    return (
        daily.alias("daily")
        .join(stored.alias("stored"), columns_equal(key), "left")
        .filter(is_new | ~columns_equal(daily.columns))
        .select("daily.*", is_new.alias("is_new"))
    )


def _explode_copies(orders: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Explode each order into ``copies`` rows, in two steps to keep the arrays small."""
    copies = F.col("copies")
    start = F.col("first_copy")
    chunk_starts = F.explode(F.sequence(F.lit(1), copies, F.lit(chunk_size)))
    copy_numbers = F.explode(F.sequence(start, F.least(start + chunk_size - 1, copies)))
    return orders.withColumn("first_copy", chunk_starts).withColumn(
        "copy", copy_numbers
    )


def _facts(
    orders: DataFrame, line_sums: DataFrame, profile: KeySkewProfile | None = None
) -> DataFrame:
    """Return one row per order copy, with its month and the total of its daily ``line_sums``."""
    facts = with_line_summary(
        _explode_copies(orders), merge_line_summaries(line_sums), profile
    )
    return facts.withColumn(_MONTH_PARTITION_COLUMN, truncate_to_month("order_date"))


def _select_order_keys(rows: DataFrame) -> DataFrame:
    return rows.select(
        "order_id", truncate_to_month("order_date").alias(_MONTH_PARTITION_COLUMN)
    ).distinct()


def _last_load_column(progress: dict) -> Column:
    metadata = {"comment": "The number of the last load that changed the row."}
    return F.lit(progress["load"]).alias("last_load", metadata=metadata)
