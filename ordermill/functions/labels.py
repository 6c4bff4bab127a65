"""Business labels and their thresholds."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.numbers import as_column

# Valid source system codes.
ORDER_STATUSES = ("O", "F", "P")
RETURN_FLAGS = ("R", "A", "N")
MARKET_SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "MACHINERY", "HOUSEHOLD")

# Minimum lifetime revenue for each customer tier, highest first.
TIER_THRESHOLDS = {"Platinum": 1_000_000, "Gold": 500_000, "Silver": 100_000}
BASE_TIER = "Bronze"
TIERS = (*TIER_THRESHOLDS, BASE_TIER)

# Minimum RFM score for each customer segment, highest first.
SEGMENT_THRESHOLDS = {
    "Champions": 13,
    "Loyal Customers": 10,
    "Potential Loyalists": 7,
    "At Risk": 5,
}
BASE_SEGMENT = "Lost"
RFM_SEGMENTS = (*SEGMENT_THRESHOLDS, BASE_SEGMENT)


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none match."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching rules, or null if none match."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.nullif(F.concat_ws(",", *labels), F.lit(""))


def _label_by_threshold(
    value: Column | str, thresholds: Mapping[str, int], default: str
) -> Column:
    return first_matching_label(
        {
            label: as_column(value) >= threshold
            for label, threshold in thresholds.items()
        },
        default,
    )


def customer_tier(lifetime_revenue: Column | str) -> Column:
    """Map lifetime revenue to a customer tier. Null maps to the base tier."""
    return _label_by_threshold(lifetime_revenue, TIER_THRESHOLDS, BASE_TIER)


def rfm_segment(rfm_score: Column | str) -> Column:
    """Map an RFM score to a marketing segment."""
    return _label_by_threshold(rfm_score, SEGMENT_THRESHOLDS, BASE_SEGMENT)
