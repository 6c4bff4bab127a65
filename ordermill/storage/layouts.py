"""Table partitioning strategies. A layout maps each partition column to its expression."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Layout = Mapping[str, Column]

MIN_RANGE_BITS = 20
_SIGNIFICANT_BITS = 10


def by_value(column: str) -> Layout:
    """Partition by a numeric, date or boolean column. Filters on it enable partition pruning."""
    return {column: F.col(column)}


def by_period(time_col: str, period: str = "month") -> Layout:
    """Partition by the week, month or year of ``time_col``."""
    return {f"{time_col}_{period}": F.trunc(F.col(time_col).cast("date"), period)}


def by_key_range(key_col: str) -> Layout:
    """Partition by ranges of about one million keys.

    New keys go to the last few partitions, and a late-arriving key touches only one. Above about a
    billion, ranges widen as keys grow, so the partition count stays bounded even for random keys.
    """
    key_bits = F.length(F.bin(F.greatest(key_col, F.bitwise_not(key_col))))
    range_bits = F.greatest(key_bits - _SIGNIFICANT_BITS, F.lit(MIN_RANGE_BITS))
    range_index = F.call_function("shiftright", key_col, range_bits)
    return {f"{key_col}_from": F.call_function("shiftleft", range_index, range_bits)}
