"""Marketing target lists and summaries based on RFM scores.

``rfm_scores`` is the RFM mart, or any customers scored by :func:`ordermill.models.rfm.with_scores`.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import mean, money_sum, share
from ordermill.models import rfm
from ordermill.operators.ordering import with_running_totals
from ordermill.reports.customers import HIGH_RETURN_RATE
from ordermill.session import run_concurrently, materialize

PRIORITY_SEGMENTS = ("Champions", "Loyal Customers")
AT_RISK_SEGMENTS = ("At Risk", "Lost")
# Customers whose average time to first shipment exceeds this are flagged for operations review.
SLOW_SHIPMENT_DAYS = 10
# Lost customers who do not order within this window after a campaign starts are marked inactive.
RESPONSE_WINDOW = timedelta(days=30)


def filter_at_risk_customers(rfm_scores: DataFrame) -> DataFrame:
    """Return customers who are at risk of churning or have already churned."""
    return rfm_scores.filter(F.col("rfm_segment").isin(*AT_RISK_SEGMENTS))


def rank_priority_customers(rfm_scores: DataFrame) -> DataFrame:
    """Rank priority-segment customers by RFM score, then revenue, as a 1-based ``priority``."""
    priority_customers = rfm_scores.filter(
        F.col("rfm_segment").isin(*PRIORITY_SEGMENTS)
    ).select("customer_id", "lifetime_revenue", "rfm_score", "rfm_segment")
    sort_order = [
        F.desc("rfm_score"),
        F.desc_nulls_last("lifetime_revenue"),
        F.asc("customer_id"),
    ]
    return with_running_totals(
        priority_customers, sort_order, {"priority": F.lit(1)}
    ).drop("priority_total")


def summarize_segments(rfm_scores: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue, and average frequency and recency per RFM segment."""
    return rfm_scores.groupBy("rfm_segment").agg(
        F.count("*").alias("customers"),
        money_sum("lifetime_revenue").alias("revenue"),
        mean("total_orders").alias("avg_orders"),
        mean("days_since_last_order").alias("avg_days_since_last_order"),
    )


def build_customer_actions(rfm_scores: DataFrame) -> DataFrame:
    """Return one row per customer and triggered rule.

    ``rfm_scores`` must include the customer mart's averages.
    """
    segment = F.col("rfm_segment")
    rules = {
        "re_engage": segment == "At Risk",
        "win_back": segment == "Lost",
        "reward": segment == "Champions",
        "account_manager": F.col("customer_tier") == "Platinum",
        "operations_review": F.col("avg_days_to_shipment") > SLOW_SHIPMENT_DAYS,
        "crm_follow_up": F.col("avg_return_rate") > HIGH_RETURN_RATE,
    }
    triggered_action = F.explode(
        F.array(*[F.when(condition, action) for action, condition in rules.items()])
    )
    actions = rfm_scores.select(
        "customer_id", triggered_action.alias("action"), segment, "customer_tier"
    )
    return actions.filter(F.col("action").isNotNull())


def compute_segment_migration(
    orders: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count customers per RFM segment transition between ``from_date`` and ``to_date``.

    Both snapshots are aggregated in one pass as columns of the same row, which avoids a self-join.
    """
    snapshot_dates = {"from_segment": from_date, "to_segment": to_date}
    customers = materialize(
        orders.filter(
            F.col("customer_id").isNotNull() & (F.col("order_date") < to_date)
        )
        .groupBy("customer_id")
        .agg(
            *[
                rfm.aggregate_rfm_before(as_of).alias(name)
                for name, as_of in snapshot_dates.items()
            ]
        )
    )

    def build_segment_column(name: str) -> Column:
        rfm_metrics = F.col(name)
        cut_points = rfm.compute_exact_cut_points(
            customers.select(f"{name}.*").filter(F.col("total_orders") > 0)
        )
        has_orders = rfm_metrics["total_orders"] > 0
        return (
            F.when(has_orders, rfm.assign_segment(rfm_metrics, cut_points))
            .otherwise("New")
            .alias(name)
        )

    segments = run_concurrently(
        orders.sparkSession,
        *[partial(build_segment_column, name) for name in snapshot_dates],
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        customers.groupBy(*segments)
        .agg(F.count("*").alias("customers"))
        .withColumn("share", share("customers", from_segment_total))
    )


def compute_winback_outcomes(
    orders: DataFrame, start_date: date, response_window: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Return the win-back outcome for each customer in the Lost segment on ``start_date``."""
    order_date = F.col("order_date")
    customers = materialize(
        orders.filter(
            F.col("customer_id").isNotNull()
            & (order_date < start_date + response_window)
        )
        .groupBy("customer_id")
        .agg(
            rfm.aggregate_rfm_before(start_date).alias("standing"),
            F.min(F.when(order_date >= start_date, order_date)).alias("response_date"),
        )
        .select("customer_id", "standing.*", "response_date")
        .filter(F.col("total_orders") > 0)
    )
    outcome = F.when(F.col("response_date").isNull(), "inactive").otherwise("won_back")
    return (
        rfm.with_scores(customers)
        .filter(F.col("rfm_segment") == "Lost")
        .select(
            "customer_id", "last_order_date", "response_date", outcome.alias("outcome")
        )
    )
