"""Monthly revenue forecasts by market.

A single market's monthly revenue is too noisy to estimate trend or seasonality, so the forecast is
top-down: total revenue is forecast from its level, yearly growth and seasonality, then allocated to
markets by their recent shares. All steps run on the small table of monthly totals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import to_money_or_zero, money_sum, share
from ordermill.functions.times import month_number, truncate_to_month
from ordermill.operators.joins import union_all
from ordermill.session import materialize

MARKET_COLUMNS = ("region_name", "market_segment")
# Yearly growth factors outside this range are treated as data anomalies and clamped.
GROWTH_LIMITS = (0.5, 2.0)


def forecast_market_revenue(
    orders: DataFrame, start: date, months: int = 6
) -> DataFrame:
    """Return forecast, prior-year and actual revenue by market and month.

    The horizon is ``months`` months (at most twelve), beginning with the month of ``start``. The
    forecast uses only earlier months. ``orders`` must include the customer's market columns.
    """
    first_month = truncate_to_month(F.lit(start))
    monthly_revenue = materialize(
        orders.withColumn(
            "ahead", month_number("order_date") - month_number(first_month)
        )
        .filter(F.col("ahead") < months)
        .groupBy(*MARKET_COLUMNS, "ahead")
        .agg(to_money_or_zero(money_sum("order_total_price")).alias("revenue"))
    )
    history = monthly_revenue.filter(F.col("ahead") < 0)
    month_offset = F.col("ahead")
    forecasts = (
        _compute_market_shares(history)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .join(_forecast_total_revenue(history), "ahead", "left")
        .withColumn("forecast", F.greatest(F.col("share") * F.col("total"), F.lit(0.0)))
    )
    last_year = history.withColumn("ahead", month_offset + 12).withColumnRenamed(
        "revenue", "last_year"
    )
    return (
        union_all([forecasts, monthly_revenue, last_year])
        .groupBy(
            *MARKET_COLUMNS,
            F.add_months(first_month, month_offset).alias("order_month")
        )
        .agg(
            to_money_or_zero(F.max("last_year")).alias("last_year_revenue"),
            to_money_or_zero(F.max("revenue")).alias("actual_revenue"),
            F.max("forecast").alias("forecast_revenue"),
        )
        .filter(F.col("forecast_revenue").isNotNull())
    )


def _trailing_revenue(months: Column | int) -> Column:
    return F.when(F.col("ahead") >= -months, F.col("revenue")).otherwise(0)


def _compute_market_shares(history: DataFrame) -> DataFrame:
    """Compute each market's share of trailing two-year revenue, weighting the last year double."""
    weight = F.sum(_trailing_revenue(12) + _trailing_revenue(24))
    return (
        history.groupBy(*MARKET_COLUMNS)
        .agg(F.greatest(weight, F.lit(0)).alias("weight"))
        .withColumn(
            "share", share("weight", F.sum("weight").over(Window.partitionBy()))
        )
    )


def _forecast_total_revenue(history: DataFrame) -> DataFrame:
    """Forecast ``total`` revenue across all markets for each of the next twelve months."""
    history_months = F.col("span")
    full_year_months = F.col("span") - F.col("span") % 12
    revenue_12m = F.sum(_trailing_revenue(12))
    revenue_24m = F.sum(_trailing_revenue(24))
    min_growth, max_growth = map(F.lit, GROWTH_LIMITS)
    growth = F.least(
        F.greatest(share(revenue_12m, revenue_24m - revenue_12m), min_growth),
        max_growth,
    )
    annual_forecast = revenue_12m.cast("double") * F.when(
        history_months >= 24, growth
    ).otherwise(1)

    def forecast_month(month_offset: int) -> Column:
        full_year_revenue = _trailing_revenue(full_year_months)
        month_revenue = F.sum(
            F.when(F.pmod("ahead", 12) == month_offset, full_year_revenue).otherwise(0)
        )
        seasonal_forecast = annual_forecast * share(
            month_revenue, F.sum(full_year_revenue)
        )
        return F.when(history_months >= 12, seasonal_forecast).otherwise(
            share(revenue_12m, history_months)
        )

    return (
        history.groupBy("ahead")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("span", -F.min("ahead").over(Window.partitionBy()))
        .groupBy("span")
        .agg(F.array(*map(forecast_month, range(12))).alias("totals"))
        .select(F.posexplode("totals").alias("ahead", "total"))
    )
