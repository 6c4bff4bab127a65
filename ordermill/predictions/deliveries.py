"""Predict late delivery risk at the time an order is placed.

A line's odds of being late are the base odds times an odds ratio for each feature (naive Bayes).
Training only needs counts, with one row per supplier regardless of cardinality. An order is late
if any of its lines is late, accounting for correlation between lines of the same order.
"""

import math
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.models.enrichment import is_late, summarize_lines
from ordermill.models.staging import Staging
from ordermill.operators.joins import filter_to_key_range, lookup_join
from ordermill.operators.skew import KeySkewProfile
from ordermill.session import run_concurrently, materialize

FEATURE_COLUMNS = ("supplier_id", "ship_mode", "order_priority", "calendar_month")
# Line count at which the late rate of a feature level (e.g. a supplier) has the same weight as the
# global rate.
PRIOR_LINES = 30


def predict_late_delivery_risk(staging: Staging, start: date, end: date) -> DataFrame:
    """Return the late delivery probability and actual outcome for orders in ``[start, end)``.

    The model is trained only on lines that were ordered and received before ``start``.
    """
    order_date = F.col("order_date")
    training_orders = staging.orders.filter(order_date < start)
    scoring_orders = staging.orders.filter((order_date >= start) & (order_date < end))
    received_lines = staging.lineitems.filter(
        (F.col("receipt_date") < start) & is_late().isNotNull()
    )
    line_profile = KeySkewProfile(staging.lineitems, "order_id", *FEATURE_COLUMNS[:2])
    order_profile = KeySkewProfile(
        _select_order_features(scoring_orders), *FEATURE_COLUMNS[2:]
    )
    (base_log_odds, effects), dependence, candidate_lines = run_concurrently(
        received_lines.sparkSession,
        lambda: _fit_effects(
            _with_order_features(received_lines, training_orders, line_profile)
        ),
        lambda: _fit_line_dependence(
            summarize_lines(received_lines).join(
                _select_order_features(training_orders), "order_id"
            )
        ),
        lambda: filter_to_key_range(staging.lineitems, scoring_orders, "order_id"),
    )

    lines = _with_order_features(candidate_lines, scoring_orders, line_profile)
    log_odds = F.lit(base_log_odds)
    for feature, effect_df in effects.items():
        profile = line_profile if feature in candidate_lines.columns else order_profile
        lines = lookup_join(lines, effect_df, feature, profile=profile)
        log_odds += F.zeroifnull(f"{feature}_effect")
    # Sum hazards as decimals for a deterministic total. Lines with no commit date cannot be late.
    hazard = F.when(
        F.col("commit_date").isNotNull(), F.log1p(F.exp(log_odds))
    ).otherwise(0)
    order_hazard = F.sum(hazard.cast("decimal(8,6)")) / F.pow(F.count("*"), dependence)
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_items"),
        (F.count_if(is_late()) > 0).alias("was_late"),
        (1 - F.exp(-order_hazard)).alias("late_probability"),
    )


def _select_order_features(orders: DataFrame) -> DataFrame:
    month = F.month("order_date").alias("calendar_month")
    return orders.select("order_id", "order_priority", month).dropDuplicates(
        ["order_id"]
    )


def _with_order_features(
    lines: DataFrame, orders: DataFrame, profile: KeySkewProfile
) -> DataFrame:
    return lookup_join(
        lines, _select_order_features(orders), "order_id", "inner", profile=profile
    )


def _fit_effects(lines: DataFrame) -> tuple[float, dict[str, DataFrame]]:
    """Return the base log odds of a late line and the additive effect of each feature level."""
    counts = materialize(
        lines.groupingSets(
            [[feature] for feature in FEATURE_COLUMNS], *FEATURE_COLUMNS
        ).agg(F.count("*").alias("lines"), F.count_if(is_late()).alias("late"))
    )
    monthly_counts = counts.filter(F.col("calendar_month").isNotNull())
    late_count, total_count = monthly_counts.agg(
        F.zeroifnull(F.sum("late")), F.zeroifnull(F.sum("lines"))
    ).first()
    base_rate = (late_count + 1) / (total_count + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    level_rate = (F.col("late") + PRIOR_LINES * base_rate) / (
        F.col("lines") + PRIOR_LINES
    )

    def compute_effects(feature: str) -> DataFrame:
        effect = (F.log(level_rate / (1 - level_rate)) - base_log_odds).alias(
            f"{feature}_effect"
        )
        return materialize(
            counts.filter(F.col(feature).isNotNull()).select(feature, effect)
        )

    effect_dfs = run_concurrently(
        lines.sparkSession,
        *[partial(compute_effects, feature) for feature in FEATURE_COLUMNS],
    )
    return base_log_odds, dict(zip(FEATURE_COLUMNS, effect_dfs))


def _fit_line_dependence(summaries: DataFrame) -> float:
    """Estimate dependence between an order's lines: 0 if independent, 1 if always late together.

    An order with n lines has the hazard of n ** (1 - dependence) independent lines. The parameter
    is fitted by least squares over order sizes, each weighted by its number of late orders.
    """
    order_size = F.col("line_item_count")
    late_lines = F.col("late_delivery_count")
    late_orders = F.count_if(late_lines > 0)
    independent_hazard = order_size * _hazard(F.sum(late_lines) / F.sum(order_size))
    log_ratio = F.log(
        F.try_divide(independent_hazard, _hazard(late_orders / F.count("*")))
    )
    by_size = summaries.groupBy(order_size).agg(
        late_orders.alias("weight"), log_ratio.alias("excess")
    )
    weighted_log_size = F.col("weight") * F.log(order_size)
    slope = F.try_divide(
        F.sum(weighted_log_size * F.col("excess")),
        F.sum(weighted_log_size * F.log(order_size)),
    )
    [dependence] = by_size.dropna().agg(F.round(F.zeroifnull(slope), 3)).first()
    return min(max(dependence, 0.0), 1.0)


def _hazard(probability: Column) -> Column:
    return -F.log1p(-probability)
