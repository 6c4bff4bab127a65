"""Predict customer churn and revenue over the next six months.

Both models are trained on two earlier point-in-time snapshots. Features describe each customer as
of the snapshot date, and labels cover the following six months. To prevent leakage, no data on or
after the forecast date is used in a feature or training label.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import to_cents, from_cents, share
from ordermill.predictions.regression import (
    fit_poisson_regression,
    fit_logistic_regression,
)
from ordermill.session import materialize

HORIZON_MONTHS = 6
# Twelve months back captures the same season; six months back captures recent behavior.
TRAINING_MONTHS_BACK = (12, HORIZON_MONTHS)
# Order count at which a customer's mean order value has the same weight as the global mean.
PRIOR_VALUE_WEIGHT = 5


def build_customer_snapshots(orders: DataFrame, start: date) -> DataFrame:
    """Return each customer's history and six-month outcome at ``start`` and each training date."""
    price_cents = to_cents("order_total_price").alias("cents")
    valid_orders = (
        orders.select("order_id", "customer_id", "order_date", price_cents)
        .dropna(subset=["customer_id", "order_date"])
        .distinct()
    )
    snapshots = F.array(
        *[_aggregate_snapshot(start, months) for months in (0, *TRAINING_MONTHS_BACK)]
    )
    return materialize(
        valid_orders.groupBy("customer_id")
        .agg(snapshots.alias("outlooks"))
        .select("customer_id", F.inline("outlooks"))
        .filter(F.col("orders") > 0)
    )


def predict_churn_risk(snapshots: DataFrame) -> DataFrame:
    """Return each customer's probability of not ordering for six months, and the actual outcome."""
    churned = F.col("next_orders") == 0
    probability = fit_logistic_regression(
        snapshots.filter(F.col("months_back") > 0), _build_features(), churned
    )
    return snapshots.filter(F.col("months_back") == 0).select(
        "customer_id",
        "days_since_last_order",
        churned.alias("churned"),
        probability.alias("churn_probability"),
    )


def forecast_customer_value(snapshots: DataFrame) -> DataFrame:
    """Forecast customer revenue as expected orders times expected order value, with actuals."""
    training_df = snapshots.filter(F.col("months_back") > 0)
    scoring_df = snapshots.filter(F.col("months_back") == 0)
    expected_orders = fit_poisson_regression(
        training_df,
        _build_features(),
        F.col("next_orders"),
        (F.col("year_orders") + 1) / 2,
    )
    global_mean = scoring_df.agg(share(F.sum("revenue"), F.sum("orders"))).scalar()
    order_value = (
        F.col("revenue").cast("double") + global_mean * PRIOR_VALUE_WEIGHT
    ) / (F.col("orders") + PRIOR_VALUE_WEIGHT)
    return scoring_df.select(
        "customer_id",
        F.col("recent_revenue").alias("previous_revenue"),
        F.col("next_revenue").alias("actual_revenue"),
        (expected_orders * F.greatest(order_value, F.lit(0.0))).alias(
            "predicted_revenue"
        ),
    )


def _aggregate_snapshot(start: date, months_back: int) -> Column:
    """Aggregate a customer's orders as of ``months_back`` months before ``start``."""
    order_date = F.col("order_date")

    def offset_date(months: int) -> Column:
        return F.add_months(F.lit(start), months - months_back)

    def sum_revenue(condition: Column) -> Column:
        return from_cents(F.zeroifnull(F.sum(F.when(condition, F.col("cents")))))

    is_past = order_date < offset_date(0)
    is_recent = is_past & (order_date >= offset_date(-HORIZON_MONTHS))
    in_horizon = ~is_past & (order_date < offset_date(HORIZON_MONTHS))
    return F.struct(
        F.lit(months_back).alias("months_back"),
        F.datediff(offset_date(0), F.max(F.when(is_past, order_date))).alias(
            "days_since_last_order"
        ),
        F.datediff(offset_date(0), F.min(order_date)).alias("days_since_first_order"),
        F.count_if(is_past).alias("orders"),
        F.count_if(is_past & (order_date >= offset_date(-12))).alias("year_orders"),
        F.count_if(in_horizon).alias("next_orders"),
        sum_revenue(is_past).alias("revenue"),
        sum_revenue(is_recent).alias("recent_revenue"),
        sum_revenue(in_horizon).alias("next_revenue"),
    )


def _build_features() -> dict[str, Column]:
    # Smooth with a prior of one order in six months to avoid extreme rates for new customers.
    orders_per_day = (F.col("orders") + 1) / (F.col("days_since_first_order") + 182)
    missed_orders = F.col("days_since_last_order") * orders_per_day
    return {
        "pace": F.log(orders_per_day),
        "last_year": F.log1p("year_orders"),
        "silence": F.sqrt(F.col("days_since_last_order") / 365),
        "missed_orders": F.least(missed_orders, F.lit(20)),
        "other_season": (F.col("months_back") % 12 != 0).cast("int"),
    }
