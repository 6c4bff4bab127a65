"""Recency, frequency and monetary (RFM) scoring of each customer relative to all customers.

A score is the quintile of a customer's percent rank. It depends on only four cut points per
measure, so customers are scored by comparison with those, without a sort or shuffle.

``customers`` must have ``last_order_date``, ``total_orders`` and ``lifetime_revenue``. It is
scanned more than once, so it should be a stored mart or a materialized DataFrame.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import rfm_segment
from ordermill.functions.numbers import to_cents, money_sum, integer_divide
from ordermill.models.catalog import RFM_MART
from ordermill.operators.ranking import compute_order_statistics, with_percent_ranks

MAX_SCORE = 5
_NULL_DATE_SENTINEL = -(2**32)
_CENTS_UPPER_BOUND = 10**18

CutPoints = Mapping[str, Sequence[int]]


def aggregate_rfm_before(cutoff_date: date) -> Column:
    """Aggregate a customer's orders before ``cutoff_date`` into a struct of the RFM inputs."""
    is_before_cutoff = F.col("order_date") < cutoff_date
    return F.struct(
        F.max(F.when(is_before_cutoff, F.col("order_date"))).alias("last_order_date"),
        F.count_if(is_before_cutoff).alias("total_orders"),
        money_sum(F.when(is_before_cutoff, F.col("order_total_price"))).alias(
            "lifetime_revenue"
        ),
    )


def build_rfm_measures(rfm_struct: Column | None = None) -> dict[str, Column]:
    """Return the three RFM measures as integer expressions where higher is better.

    Inputs come from ``rfm_struct`` if given, otherwise from top-level columns. A null last order
    date ranks lowest, while null revenue ranks highest.
    """
    get_column = F.col if rfm_struct is None else rfm_struct.getField
    return {
        "recency": F.coalesce(
            F.unix_date(get_column("last_order_date")), F.lit(_NULL_DATE_SENTINEL)
        ),
        "frequency": get_column("total_orders"),
        "monetary": F.coalesce(
            to_cents(get_column("lifetime_revenue")), F.lit(_CENTS_UPPER_BOUND)
        ),
    }


def compute_exact_cut_points(customers: DataFrame) -> CutPoints:
    """Compute the inclusive upper bounds of scores 1 to 4 for each measure."""

    def get_cut_position(score: int, row_count: Column) -> Column:
        return integer_divide((row_count - 1) * score, MAX_SCORE)

    measures_df = customers.select(
        *[value.alias(name) for name, value in build_rfm_measures().items()]
    )
    unpivoted_df = measures_df.unpivot([], measures_df.columns, "measure", "value")
    positions = {
        f"cut_{score}": partial(get_cut_position, score)
        for score in range(1, MAX_SCORE)
    }
    cut_points_df = compute_order_statistics(
        unpivoted_df, ["measure"], "value", positions
    )
    return {measure: cut_points for measure, *cut_points in cut_points_df.collect()}


def compute_approx_cut_points(
    customers: DataFrame, accuracy: int = 10_000
) -> CutPoints:
    """Estimate cut points in one pass, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = [score / MAX_SCORE for score in range(1, MAX_SCORE)]
    estimates = [
        F.percentile_approx(value, quantiles, accuracy).alias(name)
        for name, value in build_rfm_measures().items()
    ]
    return customers.agg(*estimates).first().asDict()


def with_scores(customers: DataFrame, cut_points: CutPoints | None = None) -> DataFrame:
    """Add the three scores, their sum and the segment, using exact cut points by default."""
    scores = _build_score_columns(
        build_rfm_measures(),
        compute_exact_cut_points(customers) if cut_points is None else cut_points,
    )
    return (
        customers.withColumns(scores)
        .withColumn("rfm_score", sum(F.col(name) for name in scores))
        .withColumn("rfm_segment", rfm_segment("rfm_score"))
    )


def assign_segment(rfm_struct: Column, cut_points: CutPoints) -> Column:
    """Return the RFM segment for a struct produced by :func:`aggregate_rfm_before`."""
    return rfm_segment(
        sum(_build_score_columns(build_rfm_measures(rfm_struct), cut_points).values())
    )


def _build_score_columns(
    measures: Mapping[str, Column], cut_points: CutPoints
) -> dict[str, Column]:
    return {
        f"{name}_score": sum(
            ((value > cut).cast("int") for cut in cut_points.get(name) or ()), F.lit(1)
        )
        for name, value in measures.items()
    }


def with_days_since_last_order(customers: DataFrame, as_of: date | None) -> DataFrame:
    """Add the days from the last order to ``as_of``, or to the current date if it is ``None``."""
    reference_date = F.current_date() if as_of is None else F.lit(as_of)
    return customers.withColumn(
        "days_since_last_order", F.datediff(reference_date, "last_order_date")
    )


def build_rfm_mart(customer_mart: DataFrame, as_of: date | None = None) -> DataFrame:
    """Score the stored customer mart. ``as_of`` only affects ``days_since_last_order``."""
    return RFM_MART.select(
        with_days_since_last_order(with_scores(customer_mart), as_of)
    )


def with_ranks(customers: DataFrame) -> DataFrame:
    """Add the unrounded percent ranks underlying the scores."""
    rank_measures = {
        f"{name}_rank": value for name, value in build_rfm_measures().items()
    }
    return with_percent_ranks(customers, rank_measures)
