"""Tests that each model outperforms a simple baseline on a six-month holdout period."""

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermill.defaults import HALF_YEAR_START
from ordermill.plain_sql import load_sql
from ordermill.predictions import queries
from ordermill.predictions.clusters import FEATURE_COLUMNS
from tests.support.compare import assert_same_rows, connect_duckdb, collect_sorted_rows

PREDICTION_COLUMNS = {
    queries.churn_risk_model: ("customer_id", "churn_probability"),
    queries.customer_value_forecast: ("customer_id", "predicted_revenue"),
    queries.revenue_forecast: (
        "region_name",
        "market_segment",
        "order_month",
        "forecast_revenue",
    ),
    queries.late_delivery_model: ("order_id", "late_probability"),
}
CUSTOMER_OUTCOMES_SQL = """
    SELECT o_custkey AS customer_id,
           DATE '2025-01-01' - max(o_orderdate) FILTER (o_orderdate < '2025-01-01') AS days,
           count(*) FILTER (o_orderdate BETWEEN '2025-01-01' AND '2025-06-30') = 0 AS churned,
           sum(if(o_orderdate BETWEEN '2024-07-01' AND '2024-12-31', price, 0)) AS previous,
           sum(if(o_orderdate BETWEEN '2025-01-01' AND '2025-06-30', price, 0)) AS actual
    FROM (SELECT DISTINCT *, coalesce(o_totalprice, 0) AS price FROM raw_orders)
    GROUP BY o_custkey
    HAVING o_custkey IS NOT NULL AND days IS NOT NULL
"""
MARKET_OUTCOMES_SQL = f"""
    SELECT region_name, market_segment, month::DATE,
           coalesce(sum(o_totalprice) FILTER (ordered + INTERVAL 1 YEAR = month), 0),
           coalesce(sum(o_totalprice) FILTER (ordered = month), 0)
    FROM (SELECT *, date_trunc('month', o_orderdate) AS ordered FROM raw_orders)
    LEFT JOIN ({load_sql("accounts")}) ON o_custkey = customer_id,
         range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS months (month)
    GROUP BY region_name, market_segment, month
    HAVING min(o_orderdate) < '2025-01-01'
"""
ORDER_OUTCOMES_SQL = """
    SELECT l_orderkey, count(*), count(*) FILTER (l_receiptdate > l_commitdate) > 0
    FROM raw_lineitems
    SEMI JOIN raw_orders
        ON l_orderkey = o_orderkey AND o_orderdate BETWEEN '2025-01-01' AND '2025-06-30'
    GROUP BY l_orderkey
"""
CHURN_OUTCOMES_SQL = f"SELECT customer_id, days, churned FROM ({CUSTOMER_OUTCOMES_SQL})"
VALUE_OUTCOMES_SQL = (
    f"SELECT customer_id, previous, actual FROM ({CUSTOMER_OUTCOMES_SQL})"
)
OUTCOMES_SQL_BY_QUERY = {
    queries.churn_risk_model: CHURN_OUTCOMES_SQL,
    queries.customer_value_forecast: VALUE_OUTCOMES_SQL,
    queries.revenue_forecast: MARKET_OUTCOMES_SQL,
    queries.late_delivery_model: ORDER_OUTCOMES_SQL,
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, samples) -> str:
    return str(samples / request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def assert_outcomes(result: pd.DataFrame, folder: str, reference_sql: str) -> None:
    """Assert that ``result`` matches ``reference_sql``, ignoring the last (prediction) column."""
    outcomes = result.iloc[:, :-1].astype(object).where(result.notna(), None)
    assert_same_rows(
        outcomes.values.tolist(), connect_duckdb(folder).sql(reference_sql).fetchall()
    )


def assert_ranking_quality(probability, labels, baseline, by: float) -> None:
    assert probability.between(0, 1).all()
    assert (
        area_under_curve(probability, labels) >= area_under_curve(baseline, labels) + by
    )
    assert probability.mean() == pytest.approx(labels.mean(), abs=0.1)


def assert_forecast_accuracy(forecast, actual, baseline) -> None:
    actual = actual.astype(float)
    baseline = baseline.astype(float)
    assert forecast.between(0, 1e18).all()
    assert (forecast - actual).abs().sum() < (baseline - actual).abs().sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_churn_model_matches_or_beats_recency_baseline(spark, folder):
    predictions = queries.churn_risk_model(spark, folder).toPandas()
    assert_outcomes(predictions, folder, CHURN_OUTCOMES_SQL)
    assert_ranking_quality(
        predictions.churn_probability,
        predictions.churned,
        predictions.days_since_last_order,
        by=0,
    )


def test_late_delivery_model_beats_line_count_baseline(spark, folder):
    predictions = queries.late_delivery_model(spark, folder).toPandas()
    assert_outcomes(predictions, folder, ORDER_OUTCOMES_SQL)
    assert_ranking_quality(
        predictions.late_probability,
        predictions.was_late,
        predictions.line_items,
        by=0.03,
    )


def test_customer_value_forecast_beats_previous_half_year_baseline(spark, folder):
    forecasts = queries.customer_value_forecast(spark, folder).toPandas()
    assert_outcomes(forecasts, folder, VALUE_OUTCOMES_SQL)
    assert_forecast_accuracy(
        forecasts.predicted_revenue,
        forecasts.actual_revenue,
        forecasts.previous_revenue,
    )


def test_revenue_forecast_beats_previous_year_baseline(spark, folder):
    forecasts = queries.revenue_forecast(spark, folder).toPandas()
    assert_outcomes(forecasts, folder, MARKET_OUTCOMES_SQL)
    assert_forecast_accuracy(
        forecasts.forecast_revenue,
        forecasts.actual_revenue,
        forecasts.last_year_revenue,
    )


def test_rfm_clusters_have_lower_inertia_than_rule_based_segments(spark, folder):
    segments = connect_duckdb(folder).sql(load_sql("mart_customers_rfm")).df()
    customers = queries.rfm_clusters(spark, folder).toPandas()
    customers = customers.merge(segments[["customer_id", "rfm_segment"]])
    log_features = np.log1p(
        customers[list(FEATURE_COLUMNS)].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    centroids = scaled_features.groupby(customers.cluster).mean()
    distances = centroids.apply(
        lambda centroid: ((scaled_features - centroid) ** 2).sum(axis=1), axis=1
    ).T
    assert len(customers) == len(segments.dropna(subset=list(FEATURE_COLUMNS)))
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.idxmin(axis=1) == customers.cluster).mean() >= 0.98
    assert compute_inertia(customers.cluster) <= 0.85 * compute_inertia(
        customers.rfm_segment
    )


@pytest.mark.parametrize("model", OUTCOMES_SQL_BY_QUERY)
def test_edge_case_rows_produce_correct_outcomes_and_valid_predictions(
    spark, awkward, model
):
    result = model(spark, awkward.folder).toPandas()
    assert_outcomes(result, awkward.folder, OUTCOMES_SQL_BY_QUERY[model])
    prediction = result.iloc[:, -1]
    assert prediction.between(0, 1 if "probability" in prediction.name else 1e18).all()


@pytest.fixture(scope="module")
def other_future(samples, tmp_path_factory) -> str:
    """Copy the smallest sample, alter its holdout-period order outcomes and return its path."""
    folder = tmp_path_factory.mktemp("other_future")
    for table_path in (samples / "sf0.001").glob("raw_*"):
        shutil.copyfile(table_path, folder / table_path.name)

    def update_rows(table_name: str, predicate, **overrides) -> list[dict]:
        table = pq.read_table(folder / f"{table_name}.parquet")
        updated_rows = [
            row | overrides if predicate(row) else row for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(updated_rows, table.schema),
            folder / f"{table_name}.parquet",
        )
        return list(filter(predicate, updated_rows))

    orders = update_rows(
        "raw_orders",
        lambda order: (order["o_orderdate"] or date.min) >= HALF_YEAR_START,
        o_custkey=None,
        o_totalprice=None,
        o_orderstatus="F",
    )
    order_keys = {order["o_orderkey"] for order in orders}
    update_rows(
        "raw_lineitems",
        lambda line: line["l_orderkey"] in order_keys,
        l_shipdate=None,
        l_receiptdate=date(2024, 1, 1),
        l_returnflag="R",
    )
    return str(folder)


@pytest.mark.parametrize("model", PREDICTION_COLUMNS)
def test_no_data_leakage_from_holdout_period(spark, samples, other_future, model):
    original_df = model(spark, str(samples / "sf0.001"))
    altered_df = model(spark, other_future)
    assert collect_sorted_rows(original_df) != collect_sorted_rows(altered_df)
    assert_same_rows(
        collect_sorted_rows(original_df, *PREDICTION_COLUMNS[model]),
        collect_sorted_rows(altered_df, *PREDICTION_COLUMNS[model]),
    )
