"""Data quality check definitions. To validate another column, add a check here."""

from collections.abc import Collection

from ordermill.functions.labels import (
    MARKET_SEGMENTS,
    ORDER_STATUSES,
    RETURN_FLAGS,
    RFM_SEGMENTS,
    TIERS,
)
from ordermill.models.catalog import RFM_MART
from ordermill.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [Unique(model, column), NotNull(model, column)]


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [NotNull(model, column) for column in columns]


def _order_checks(model: str, customers: str) -> list[Check]:
    """Return the checks that apply to orders in every layer."""
    return [
        *_primary_key_checks(model, "order_id"),
        *_not_null_checks(
            model, "customer_id", "order_status", "order_total_price", "order_date"
        ),
        AcceptedValues(model, "order_status", ORDER_STATUSES),
        Relationship(model, "customer_id", customers, "customer_id"),
    ]


def _rfm_checks(model: str) -> list[Check]:
    """Return the checks for the RFM mart.

    The mart feeds automated campaigns, so every column except geography must be non-null.
    """
    nullable_columns = ("nation_name", "region_name")
    score_columns = ("recency_score", "frequency_score", "monetary_score")
    return [
        Unique(model, "customer_id"),
        Relationship(model, "customer_id", "mart_customers", "customer_id"),
        *[
            NotNull(model, column)
            for column in RFM_MART.columns
            if column not in nullable_columns
        ],
        AcceptedValues(model, "market_segment", MARKET_SEGMENTS),
        AcceptedValues(model, "customer_tier", TIERS),
        AcceptedValues(model, "rfm_segment", RFM_SEGMENTS),
        *[AcceptedRange(model, column, 1, 5) for column in score_columns],
        AcceptedRange(model, "rfm_score", 3, 15),
    ]


STAGING_CHECKS = (
    *_order_checks("stg_orders", customers="stg_customers"),
    *_not_null_checks(
        "stg_lineitems", "order_id", "line_number", "gross_amount", "discount_rate"
    ),
    AcceptedRange("stg_lineitems", "discount_rate", 0, 1),
    AcceptedValues("stg_lineitems", "return_flag", RETURN_FLAGS),
    *_primary_key_checks("stg_customers", "customer_id"),
    NotNull("stg_customers", "market_segment"),
    AcceptedValues("stg_customers", "market_segment", MARKET_SEGMENTS),
    *_primary_key_checks("stg_parts", "part_id"),
    NotNull("stg_parts", "retail_price"),
    *_primary_key_checks("stg_suppliers", "supplier_id"),
    *_primary_key_checks("stg_nations", "nation_id"),
    *_primary_key_checks("stg_regions", "region_id"),
)

MART_CHECKS = (
    *_order_checks("mart_orders", customers="mart_customers"),
    *_primary_key_checks("mart_customers", "customer_id"),
    *_not_null_checks(
        "mart_customers", "customer_tier", "lifetime_revenue", "total_orders"
    ),
    AcceptedValues("mart_customers", "customer_tier", TIERS),
    *_rfm_checks("mart_customers_rfm"),
    *_not_null_checks(
        "mart_revenue_by_month",
        "order_month",
        "gross_revenue",
        "net_revenue",
        "order_count",
    ),
)

# Applied separately to each daily extract run.
EXTRACT_CHECKS = (
    *_primary_key_checks("order_extracts", "o_orderkey"),
    *_not_null_checks(
        "order_extracts", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate"
    ),
    AcceptedValues("order_extracts", "o_orderstatus", ORDER_STATUSES),
    Relationship("order_extracts", "o_custkey", "raw_customers", "c_custkey"),
)

# Applied to the raw tables to identify records that must be fixed upstream.
SOURCE_REQUIRED_COLUMNS = {
    "raw_orders": ("o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate"),
    "raw_lineitems": ("l_linenumber", "l_extendedprice", "l_discount"),
    "raw_customers": ("c_mktsegment",),
    "raw_products": ("p_retailprice",),
}
SOURCE_ACCEPTED_VALUES_CHECKS = (
    AcceptedValues("raw_orders", "o_orderstatus", ORDER_STATUSES),
    AcceptedValues("raw_lineitems", "l_returnflag", RETURN_FLAGS),
    AcceptedValues("raw_customers", "c_mktsegment", MARKET_SEGMENTS),
)
SOURCE_DISCOUNT_CHECK = AcceptedRange("raw_lineitems", "l_discount", 0, 1)
SOURCE_UNIQUE_CHECKS = (
    Unique("raw_orders", "o_orderkey"),
    Unique("raw_lineitems", "l_orderkey", together_with=("l_linenumber",)),
)
SOURCE_FOREIGN_KEY_CHECKS = (
    Relationship("raw_orders", "o_custkey", "raw_customers", "c_custkey"),
    Relationship("raw_lineitems", "l_orderkey", "raw_orders", "o_orderkey"),
    Relationship("raw_lineitems", "l_partkey", "raw_products", "p_partkey"),
    Relationship("raw_lineitems", "l_suppkey", "raw_suppliers", "s_suppkey"),
    Relationship("raw_customers", "c_nationkey", "raw_nations", "n_nationkey"),
    Relationship("raw_suppliers", "s_nationkey", "raw_nations", "n_nationkey"),
    Relationship("raw_nations", "n_regionkey", "raw_regions", "r_regionkey"),
)


def get_model_checks(model_names: Collection[str]) -> list[Check]:
    """Return the checks defined for the named staging models and marts."""
    return [
        check for check in (*STAGING_CHECKS, *MART_CHECKS) if check.model in model_names
    ]
