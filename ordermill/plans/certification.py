"""Quarantine invalid source rows and build marts only from data that passes every check."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import all_matching_labels
from ordermill.functions.numbers import MONEY_TYPE, money_sum
from ordermill.ingest.orders import with_rejection_reasons
from ordermill.models import staging
from ordermill.models.catalog import MARTS
from ordermill.operators.joins import lookup_join, union_all
from ordermill.operators.sizes import is_broadcastable
from ordermill.plans.release import build_gated_stages
from ordermill.plans.runs import RunReport, run_plan
from ordermill.quality import suite
from ordermill.quality.checks import NotNull
from ordermill.session import run_concurrently, materialize
from ordermill.sources import Sources
from ordermill.sources.schemas import (
    CUSTOMERS,
    LINEITEMS,
    LOADED_SOURCES,
    ORDERS,
    STAGED_SOURCES,
    Source,
)
from ordermill.storage import Table, Warehouse

# Row-level checks. The RFM mart also requires a non-null customer name.
_ROW_CHECKS = (
    *[
        NotNull(table, name)
        for table, names in suite.SOURCE_REQUIRED_COLUMNS.items()
        for name in names
    ],
    NotNull(CUSTOMERS.table, "c_name"),
    *suite.SOURCE_ACCEPTED_VALUES_CHECKS,
    suite.SOURCE_DISCOUNT_CHECK,
)
_REVENUE_COLUMNS = {ORDERS: "o_totalprice", LINEITEMS: "l_extendedprice"}


class CertifiedSources(Sources):
    """Sources that read a warehouse's certified tables instead of the raw tables."""

    has_load_times = False
    has_extracts = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.path("certified"))
        self.warehouse = warehouse

    def table(self, source: Source) -> Table:
        return self.warehouse.table(f"certified.{source.table}")

    def quarantine(self, source: Source) -> Table:
        """Return the quarantine table, which holds rejected rows and their ``reasons``."""
        return self.warehouse.table(f"quarantine.{source.table}")

    def relation(self, source: Source) -> str:
        return f"({self.table(source).select_sql()})"

    def _folder(self, source: Source) -> None:
        return None

    def _open(self, source: Source) -> DataFrame:
        return self.table(source).read()


def run_certified_release(
    sources: Sources, warehouse: Warehouse, run_at: datetime
) -> RunReport:
    """Certify the sources, then publish marts from the certified data if all checks pass."""
    certified = CertifiedSources(warehouse)
    stages = [
        {"certify": partial(certify, sources, certified)},
        *build_gated_stages(certified, warehouse, run_at),
    ]
    return run_plan(warehouse, "certified_release", run_at, stages)


def certify(sources: Sources, certified: CertifiedSources) -> None:
    """Overwrite the certified and quarantine tables for all staged sources.

    Rejections cascade from customers to their orders and from orders to their lines. An order with
    no valid lines is also rejected. Exact duplicates of certified orders are removed.
    """

    def read_and_check(source: Source) -> DataFrame:
        read = sources.read_with_load_time if source in LOADED_SOURCES else sources.read
        return read(source).withColumn("reasons", _failed_check_labels(source))

    def split_and_write(source: Source, df: DataFrame) -> None:
        valid_df = df.filter(F.col("reasons").isNull()).drop("reasons")
        outputs = {
            certified.table(source): (
                valid_df.distinct() if source == ORDERS else valid_df
            ),
            certified.quarantine(source): df.dropna(subset="reasons"),
        }
        run_concurrently(
            sources.spark,
            *[partial(table.overwrite, outputs[table]) for table in outputs],
        )

    sources.validate()
    dimensions = [
        source for source in STAGED_SOURCES if source not in (ORDERS, LINEITEMS)
    ]
    run_concurrently(
        sources.spark,
        *[
            partial(split_and_write, source, read_and_check(source))
            for source in dimensions
        ],
    )

    raw_orders = read_and_check(ORDERS)
    lines = read_and_check(LINEITEMS)
    orders = with_rejection_reasons(
        raw_orders.selectExpr("*", *staging.ORDERS.expressions),
        staging.Staging(sources).customers,
    )
    quarantined_customers = certified.quarantine(CUSTOMERS).read().select("c_custkey")
    orders = _add_rejection_reason(
        orders.select(*raw_orders.columns),
        "o_custkey",
        quarantined_customers,
        "quarantined_customer",
    )
    orders = materialize(orders)

    # Few orders are rejected, so their IDs can usually be broadcast to avoid shuffling orders and
    # lines. Materialize each ID list separately, since Spark bases that decision on file size.
    rejected_orders = materialize(_find_rejected_orders(orders, lines))
    ids_without_valid_lines = materialize(
        rejected_orders.filter(~F.col("line_passes").eqNullSafe(True)).select(
            "order_id"
        )
    )
    rejected_ids_with_lines = materialize(
        rejected_orders.dropna(subset="line_passes").select("order_id")
    )
    orders = _add_rejection_reason(
        orders, "o_orderkey", ids_without_valid_lines, "no_passing_line", if_null=True
    )
    split_and_write(
        ORDERS,
        orders if is_broadcastable(ids_without_valid_lines) else materialize(orders),
    )
    split_and_write(
        LINEITEMS,
        _add_rejection_reason(
            lines, "l_orderkey", rejected_ids_with_lines, "no_certified_order"
        ),
    )


def summarize_delivery(warehouse: Warehouse) -> DataFrame:
    """Return row counts and revenue per certified table and mart, plus quarantined row counts."""
    certified = CertifiedSources(warehouse)
    summaries = []

    def summarize_table(name: str, table: Table, revenue_col: str | None) -> DataFrame:
        revenue = (
            money_sum(revenue_col) if revenue_col else F.lit(None).cast(MONEY_TYPE)
        )
        return table.read().agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            revenue.alias("revenue"),
        )

    for source in STAGED_SOURCES:
        quarantined_count = (
            certified.quarantine(source).read().agg(F.count("*")).scalar()
        )
        summary_df = summarize_table(
            source.table, certified.table(source), _REVENUE_COLUMNS.get(source)
        )
        summaries.append(summary_df.withColumn("quarantined_rows", quarantined_count))
    summaries += [
        summarize_table(name, mart.table(warehouse), mart.revenue)
        for name, mart in MARTS.items()
    ]
    return union_all(summaries).select(
        "dataset", "row_count", "quarantined_rows", "revenue"
    )


def _failed_check_labels(source: Source) -> Column:
    checks = [check for check in _ROW_CHECKS if check.model == source.table]
    return all_matching_labels(
        {f"{check.check_type}({check.column})": check.offends() for check in checks}
    )


def _find_rejected_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each ``order_id`` that has no valid row in ``orders``, in ``lines`` or in both.

    ``line_passes`` indicates whether the order has any valid line, and is null if it has no lines.
    """
    is_valid = F.col("reasons").isNull()
    check_results = [
        orders.select("o_orderkey", is_valid).toDF("order_id", "order_passes"),
        lines.select("l_orderkey", is_valid).toDF("order_id", "line_passes"),
    ]
    is_certified = F.col("order_passes") & F.col("line_passes")
    return (
        union_all(check_results)
        .groupBy("order_id")
        .agg(*[F.bool_or(name).alias(name) for name in ("order_passes", "line_passes")])
        .filter(~is_certified.eqNullSafe(True))
        .drop("order_passes")
    )


def _add_rejection_reason(
    df: DataFrame, key: str, keys_df: DataFrame, reason: str, if_null: bool = False
) -> DataFrame:
    """Append ``reason`` to rows whose ``key`` is in ``keys_df``, which must have no duplicates.

    ``if_null`` controls whether rows with a null key also get the reason.
    """
    joined_df = lookup_join(
        df, keys_df.toDF(key).withColumn("is_listed", F.lit(True)), key
    )
    should_reject = F.when(F.col(key).isNull(), if_null).otherwise(F.col("is_listed"))
    updated_reasons = F.when(should_reject, F.concat_ws(",", "reasons", F.lit(reason)))
    return joined_df.withColumn("reasons", F.coalesce(updated_reasons, "reasons")).drop(
        "is_listed"
    )
