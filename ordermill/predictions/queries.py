"""Query entry points for predictions. Each forecast includes the actuals for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.defaults import HALF_YEAR_START, REPORT_DATE
from ordermill.models.enrichment import with_customer
from ordermill.models.marts import aggregate_customer_totals
from ordermill.models.rfm import with_days_since_last_order
from ordermill.models.staging import Staging
from ordermill.predictions.clusters import FEATURE_COLUMNS, with_clusters
from ordermill.predictions.customers import (
    predict_churn_risk,
    build_customer_snapshots,
    forecast_customer_value,
)
from ordermill.predictions.deliveries import predict_late_delivery_risk
from ordermill.predictions.revenue import forecast_market_revenue
from ordermill.session import materialize


def rfm_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    totals = with_days_since_last_order(
        aggregate_customer_totals(Staging.at(spark, data_dir).orders), as_of
    )
    return with_clusters(
        materialize(totals.select("customer_id", *FEATURE_COLUMNS).dropna())
    )


def churn_risk_model(
    spark: SparkSession, data_dir: str, start: date = HALF_YEAR_START
) -> DataFrame:
    """Predict each customer's risk of not ordering in the six months from ``start``."""
    return predict_churn_risk(
        build_customer_snapshots(Staging.at(spark, data_dir).orders, start)
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, start: date = HALF_YEAR_START
) -> DataFrame:
    """Forecast each customer's revenue for the six months from ``start``."""
    return forecast_customer_value(
        build_customer_snapshots(Staging.at(spark, data_dir).orders, start)
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = HALF_YEAR_START
) -> DataFrame:
    """Forecast monthly revenue by region and segment for the six months from ``start``."""
    staging = Staging.at(spark, data_dir)
    return forecast_market_revenue(with_customer(staging.orders, staging), start)


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    start: date = HALF_YEAR_START,
    end: date = REPORT_DATE,
) -> DataFrame:
    """Predict the late delivery risk for each order placed in ``[start, end)``."""
    return predict_late_delivery_risk(Staging.at(spark, data_dir), start, end)
