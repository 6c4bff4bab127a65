"""Customer reports on revenue, retention, returns and late deliveries.

``customers`` is the customer mart, or materialized totals with the mart columns a report uses.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.labels import TIER_THRESHOLDS
from ordermill.functions.numbers import mean, to_money, money_sum, rate, share
from ordermill.functions.times import month_number, truncate_to_month
from ordermill.operators.ordering import with_running_totals
from ordermill.operators.ranking import compute_exact_medians

# Customers whose return or late delivery rate exceeds these thresholds need a follow-up.
HIGH_RETURN_RATE = Decimal("0.3")
HIGH_LATE_RATE = Decimal("0.10")


def with_customer_names(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``customer_name`` to a DataFrame with one row per customer; null if no account matches."""
    return df.join(
        accounts.select("customer_id", "customer_name"), "customer_id", "left"
    )


def get_top_by_revenue(
    customers: DataFrame, accounts: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` customers by revenue, with their share of total revenue."""
    sort_order = [F.desc("lifetime_revenue"), F.asc("customer_id")]
    top_customers = (
        customers.filter(F.col("lifetime_revenue").isNotNull())
        .orderBy(*sort_order)
        .limit(top_n)
    )
    total_revenue = customers.agg(F.sum("lifetime_revenue")).scalar()
    # The limit lets Spark broadcast the top customers, which avoids shuffling the accounts.
    top_accounts = accounts.join(top_customers, "customer_id", "left_semi")
    return with_customer_names(top_customers, top_accounts).select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("revenue_rank"),
        "customer_id",
        "customer_name",
        "total_orders",
        "lifetime_revenue",
        "customer_tier",
        share("lifetime_revenue", total_revenue).alias("revenue_share"),
    )


def summarize_tiers(customers: DataFrame) -> DataFrame:
    """Aggregate customer count and revenue per tier, with each tier's share of the totals."""
    global_window = Window.partitionBy()
    return (
        customers.groupBy("customer_tier")
        .agg(
            F.count("*").alias("customers"),
            money_sum("lifetime_revenue").alias("revenue"),
        )
        .withColumn(
            "customer_share", share("customers", F.sum("customers").over(global_window))
        )
        .withColumn(
            "revenue_share", share("revenue", F.sum("revenue").over(global_window))
        )
    )


def summarize_lifetime_value(customers: DataFrame) -> DataFrame:
    """Compute total, mean and exact median lifetime revenue by market segment and region."""
    market = F.struct("market_segment", "region_name").alias("market")
    customer_ltv = customers.select(market, "lifetime_revenue")
    return (
        customer_ltv.groupBy("market")
        .agg(
            F.count("*").alias("customers"),
            money_sum("lifetime_revenue").alias("total_ltv"),
            mean("lifetime_revenue", places=2).alias("avg_ltv"),
        )
        .join(
            compute_exact_medians(
                customer_ltv, ["market"], "lifetime_revenue", "median_ltv"
            ),
            "market",
            "left",
        )
        .select("market.*", "customers", "total_ltv", "avg_ltv", "median_ltv")
    )


def compute_revenue_concentration(customers: DataFrame, percent: int = 80) -> DataFrame:
    """Rank customers with positive revenue, highest first, and compute their cumulative share.

    Flags the customers who account for the top ``percent`` of revenue.
    """
    revenue = F.col("lifetime_revenue")
    cumulative_revenue = F.col("revenue")
    total_revenue = F.col("revenue_total")
    running_totals = with_running_totals(
        customers.filter(revenue > 0).select("customer_id", revenue),
        [revenue.desc(), "customer_id"],
        {"revenue_rank": F.lit(1), "revenue": revenue},
    )
    return running_totals.select(
        "customer_id",
        "revenue_rank",
        revenue,
        to_money(cumulative_revenue).alias("cumulative_revenue"),
        share(cumulative_revenue, total_revenue).alias("cumulative_share"),
        ((cumulative_revenue - revenue) * 100 < total_revenue * percent).alias(
            f"in_top_{percent}"
        ),
    )


def filter_problem_customers(customers: DataFrame) -> DataFrame:
    """Return customers with a high return rate or late delivery rate."""
    return (
        customers.withColumn(
            "late_delivery_rate", rate("total_late_deliveries", "total_line_items")
        )
        .withColumn("high_returns", F.col("avg_return_rate") > HIGH_RETURN_RATE)
        .withColumn("high_lateness", F.col("late_delivery_rate") > HIGH_LATE_RATE)
        .filter(F.col("high_returns") | F.col("high_lateness"))
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    months_since = month_number("order_month") - month_number("cohort_month")
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", truncate_to_month("order_date").alias("order_month"))
        .agg(money_sum("order_total_price").alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            share("active_customers", cohort_size).alias("retention"),
            "revenue",
        )
    )


def find_tier_upgrades(orders: DataFrame) -> DataFrame:
    """Find the date on which each customer's cumulative revenue first reached each tier.

    Orders are pre-aggregated by day, so even a high-volume customer has at most one row per day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    running_revenue = F.col("running_revenue")
    tiers = F.array(
        *[
            F.when(running_revenue >= threshold, tier)
            for tier, threshold in TIER_THRESHOLDS.items()
        ]
    )
    return (
        orders.dropna(subset=["customer_id", "order_date", "order_total_price"])
        .groupBy("customer_id", "order_date")
        .agg(money_sum("order_total_price").alias("revenue"))
        .withColumn("running_revenue", to_money(F.sum("revenue").over(customer_window)))
        .withColumn(
            "days", F.datediff("order_date", F.min("order_date").over(customer_window))
        )
        .withColumn("customer_tier", F.explode(tiers))
        .filter(F.col("customer_tier").isNotNull())
        .groupBy("customer_id", "customer_tier")
        .agg(
            F.min("order_date").alias("reached_on"),
            F.min_by(running_revenue, "order_date").alias("revenue_then"),
            F.min("days").alias("days_to_reach"),
        )
    )
