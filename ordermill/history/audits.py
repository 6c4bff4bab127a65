"""Audit queries on the order history.

An order has at most one version per run, so per-order window partitions stay small, and run-level
tables grow only with time, not with order volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.functions.numbers import to_money, to_money_or_zero, money_sum
from ordermill.functions.times import hours_between, truncate_to_month
from ordermill.history.change_log import latest_changes
from ordermill.history.versions import TRACKED_COLUMNS, to_observations, is_valid_at
from ordermill.operators.joins import lookup_join
from ordermill.operators.keyed import is_distinct_from
from ordermill.operators.skew import KeySkewProfile

UNFINISHED_STATUSES = ("O", "P")


def _with_previous_version(versions: DataFrame) -> DataFrame:
    """Add the order's preceding version as the struct ``previous`` (null for the first version)."""
    previous = F.lag(F.struct("order_status", "order_total_price")).over(
        _order_version_window()
    )
    return versions.withColumn("previous", previous)


def _order_version_window() -> WindowSpec:
    return Window.partitionBy("order_id").orderBy("valid_from")


def count_order_changes(versions: DataFrame) -> DataFrame:
    """Count status and price changes per order, and report its first price and current state."""

    def count_changes(column: str) -> Column:
        return F.count_if(
            F.col("previous").isNotNull()
            & is_distinct_from(column, f"previous.{column}")
        )

    return (
        _with_previous_version(versions)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            count_changes("order_status").alias("status_changes"),
            count_changes("order_total_price").alias("price_changes"),
            F.min("valid_from").alias("first_seen_at"),
            F.max("valid_from").alias("last_changed_at"),
            F.min_by("order_total_price", "valid_from").alias("first_price"),
            F.max_by("order_total_price", "valid_from").alias("current_price"),
            F.max_by("order_status", "valid_from").alias("current_status"),
        )
    )


def compute_status_transitions(versions: DataFrame) -> DataFrame:
    """Aggregate status transitions and time in the prior status, ignoring price-only changes."""
    is_first = F.col("previous").isNull()
    wait_hours = hours_between(
        F.lag("valid_from").over(_order_version_window()), "valid_from"
    )
    return (
        _with_previous_version(versions)
        .filter(is_first | is_distinct_from("order_status", "previous.order_status"))
        .withColumn("wait", wait_hours)
        .filter(~is_first)
        .groupBy(
            F.col("previous.order_status").alias("from_status"),
            F.col("order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("orders"),
            F.avg("wait").alias("avg_wait_hours"),
            F.max("wait").alias("max_wait_hours"),
        )
    )


def compute_backlog(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the count, value and oldest date of unfinished orders per ``run_at`` in ``runs``.

    Each version emits a positive delta at ``valid_from`` and a negative one at ``valid_to``. Deltas
    are pre-aggregated by order date and run, so only that small table is exploded across runs.
    """
    numbered_runs = runs.select(
        "run_at",
        F.row_number().over(Window.orderBy("run_at")).alias("run"),
        F.count("*").over(Window.partitionBy()).alias("last_run"),
    )
    boundary_events = F.array(
        F.struct(F.col("valid_from").alias("run_at"), F.lit(1).alias("sign")),
        F.struct(F.col("valid_to").alias("run_at"), F.lit(-1).alias("sign")),
    )
    price = F.col("order_total_price")
    sign = F.col("sign")
    deltas = (
        versions.filter(F.col("order_status").isin(*UNFINISHED_STATUSES))
        .select("order_status", "order_date", price, F.inline(boundary_events))
        .groupBy("order_status", "order_date", "run_at")
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(F.when(price.isNotNull(), sign)).alias("priced"),
            F.sum(price * sign).alias("value"),
        )
        .join(numbered_runs, "run_at")
    )
    run_window = Window.partitionBy("order_status", "order_date").orderBy("run")
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(run_window) for name in ("orders", "priced", "value")}
        | {"until_run": F.coalesce(F.lead("run").over(run_window) - 1, "last_run")}
    )
    return (
        running_totals.filter(F.col("orders") > 0)
        .withColumn("run", F.explode(F.sequence("run", F.col("until_run").cast("int"))))
        .groupBy("run", "order_status")
        .agg(
            F.sum("orders").alias("orders"),
            money_sum(F.when(F.col("priced") > 0, F.col("value"))).alias(
                "backlog_value"
            ),
            F.min("order_date").alias("oldest_order_date"),
        )
        .join(numbered_runs, "run")
        .select(
            "run_at", "order_status", "orders", "backlog_value", "oldest_order_date"
        )
    )


def compute_restatements(versions: DataFrame) -> DataFrame:
    """Break down each run's change in monthly revenue into new orders and price changes.

    An order is attributed to the order month of its first version. A null price counts as 0.
    """
    is_first = F.col("previous").isNull()
    price_delta = to_money_or_zero("order_total_price") - to_money_or_zero(
        "previous.order_total_price"
    )
    revenue_by_run = (
        _with_previous_version(versions)
        .withColumn(
            "order_month",
            truncate_to_month(F.first("order_date").over(_order_version_window())),
        )
        .groupBy("order_month", F.col("valid_from").alias("run_at"))
        .agg(
            money_sum(F.when(is_first, price_delta).otherwise(0)).alias("new_revenue"),
            money_sum(F.when(~is_first, price_delta).otherwise(0)).alias(
                "restated_revenue"
            ),
            F.count_if(~is_first & (price_delta != 0)).alias("restated_orders"),
        )
    )
    cumulative_window = Window.partitionBy("order_month").orderBy("run_at")
    closing_revenue = F.sum(F.col("new_revenue") + F.col("restated_revenue")).over(
        cumulative_window
    )
    return revenue_by_run.withColumn("closing_revenue", to_money(closing_revenue))


def with_order_version(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Deduplicate order events and left join each to the version valid at its ``event_ts``."""
    order_events = events.filter(F.col("order_id").isNotNull()).select(
        "event_id", "order_id", "event_type", "event_ts"
    )
    states = versions.select("order_id", "valid_from", "valid_to", *TRACKED_COLUMNS)
    valid_at_event = is_valid_at(F.col("event_ts"))
    skew_profile = KeySkewProfile(order_events, "order_id")
    joined = lookup_join(
        order_events.distinct(),
        states,
        "order_id",
        condition=valid_at_event,
        profile=skew_profile,
    )
    return joined.drop("valid_to")


def reconcile_with_change_log(extracts: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile each order in the latest extract with the valid ``changes`` as of that extract."""
    compared_at = extracts.agg(F.max("extracted_at")).scalar()
    latest_extract = (
        to_observations(extracts.filter(F.col("extracted_at") == compared_at))
        .select(
            "order_id",
            F.col("valid_from").alias("compared_at"),
            F.col("order_status").alias("extract_status"),
            F.col("order_total_price").alias("extract_price"),
        )
        .distinct()
    )
    changes_as_of = changes.filter(F.col("changed_at") <= compared_at).select(
        "order_id",
        "changed_at",
        "change_id",
        "is_delete",
        F.col("order_status").alias("log_status"),
        F.col("order_total_price").alias("log_price"),
    )
    mismatch_rules = {
        "not_in_log": F.col("change_id").isNull(),
        "deleted_in_log": F.col("is_delete"),
        "differs": is_distinct_from("extract_status", "log_status")
        | is_distinct_from("extract_price", "log_price"),
    }
    match_status = first_matching_label(mismatch_rules, otherwise="match")
    return latest_extract.join(
        latest_changes(changes_as_of), "order_id", "left"
    ).select(
        *latest_extract.columns,
        "log_status",
        "log_price",
        match_status.alias("verdict"),
    )
