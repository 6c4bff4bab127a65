"""Build SCD Type 2 versions with validity intervals from repeated order observations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import to_money
from ordermill.functions.times import timestamp
from ordermill.operators.keyed import is_distinct_from
from ordermill.operators.skew import deduplicate_hot_key_rows

# Only changes to these columns create a version. Other columns keep the version's initial values.
TRACKED_COLUMNS = ("order_status", "order_total_price")


def order_state_columns(struct_name: str = "") -> list[Column]:
    """Return the four order state columns with staging names, optionally read from a struct."""
    prefix = f"{struct_name}." if struct_name else ""
    return [
        F.col(f"{prefix}o_orderstatus").alias("order_status"),
        to_money(f"{prefix}o_totalprice").alias("order_total_price"),
        F.col(f"{prefix}o_orderdate").alias("order_date"),
        F.col(f"{prefix}o_orderpriority").alias("order_priority"),
    ]


def to_observations(extracts: DataFrame) -> DataFrame:
    """Map daily extracts to staging column names, with the run timestamp as ``valid_from``."""
    return extracts.select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        *order_state_columns(),
        F.col("extracted_at").alias("valid_from"),
    )


def to_versions(
    observations: DataFrame,
    key: str = "order_id",
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Keep each key's first observation and every tracked change, and add ``valid_to``.

    Expects at most one row per key and run, apart from exact duplicates, which have no effect.
    If a key is missing from a run, its version stays current. ``keys_like`` is a DataFrame with
    the same keys that is cheaper to sample.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    state = F.struct(*tracked_columns)
    return (
        deduplicate_hot_key_rows(observations, key, keys_like)
        .withColumn("_changed", is_distinct_from(state, F.lag(state).over(window)))
        .filter("_changed")
        .drop("_changed")
        .withColumn("valid_to", F.lead("valid_from").over(window))
    )


def is_current_version() -> Column:
    """Return whether a version is the current one for its key."""
    return F.col("valid_to").isNull()


def is_valid_at(as_of: datetime | Column) -> Column:
    """Return whether ``as_of`` falls in the half-open interval ``[valid_from, valid_to)``."""
    as_of = timestamp(as_of) if isinstance(as_of, datetime) else as_of
    return (F.col("valid_from") <= as_of) & (
        is_current_version() | (F.col("valid_to") > as_of)
    )
