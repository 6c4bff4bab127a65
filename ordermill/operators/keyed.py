"""Aggregations to one row per key. Partial aggregation before the shuffle keeps hot keys cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``, with nulls first."""
    value_cols = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest"))
        .select(key, "latest.*")
        .select(*df.columns)
    )


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Return a null-safe inequality condition, like SQL's ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)
