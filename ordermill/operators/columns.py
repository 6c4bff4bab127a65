"""Helpers for controlling when expensive column expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` once per row regardless of downstream use.

    Predicate pushdown through a projection inlines the expression at every reference in the filter
    condition. Spark does not push a filter below the generator that produces its input.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
