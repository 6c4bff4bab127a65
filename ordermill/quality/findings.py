"""Reports of the records and values that fail checks, to help fix the source data.

``tables`` maps names to raw tables. Findings identify their table in the ``source`` column.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    Models,
    Relationship,
    Unique,
)
from ordermill.session import materialize
from ordermill.sources.schemas import LOAD_TIME


def find_missing_values(
    tables: Models, table: str, required_columns: Sequence[str]
) -> DataFrame:
    """Return each row once per required column that is null, identified by ``column_name``."""
    null_predicates = {name: F.col(name).isNull() for name in required_columns}
    null_columns = F.array(
        *[F.when(is_null, name) for name, is_null in null_predicates.items()]
    )
    return (
        tables[table]
        .filter(reduce(or_, null_predicates.values()))
        .select(
            F.lit(table).alias("source"),
            F.explode(null_columns).alias("column_name"),
            "*",
        )
        .filter(F.col("column_name").isNotNull())
    )


def find_unexpected_values(tables: Models, check: AcceptedValues) -> DataFrame:
    """Return each unexpected value with its row count and its first and last load times."""
    return (
        tables[check.model]
        .filter(check.offends())
        .groupBy(*_check_target_columns(check), F.col(check.column).alias("value"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(LOAD_TIME).alias("first_loaded_at"),
            F.max(LOAD_TIME).alias("last_loaded_at"),
        )
    )


def find_out_of_range_rows(tables: Models, check: AcceptedRange) -> DataFrame:
    """Return the rows outside the accepted range, with ``side`` set to "below" or "above"."""
    side = F.when(F.col(check.column) < check.low, "below").otherwise("above")
    return tables[check.model].filter(check.offends()).withColumn("side", side)


def repeated_keys(tables: Models, check: Unique) -> DataFrame:
    """Return duplicate keys with ``distinct_rows``: 1 for exact duplicates, more for conflicts.

    Duplicates are first found from the key columns alone, so only their rows are compared in full.
    """
    df = tables[check.model]
    duplicate_keys = materialize(check.offending_keys(tables).select(*check.key))
    return (
        lookup_join(df, duplicate_keys, check.key, "left_semi")
        .groupBy(*df.columns)
        .count()
        .groupBy(F.lit(check.model).alias("source"), *check.key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def find_orphan_keys(tables: Models, check: Relationship) -> DataFrame:
    """Return each foreign key value that has no parent row, with its row count."""
    missing_key = F.col(check.column).alias("missing_key")
    return check.offending_keys(tables).select(
        *_check_target_columns(check), missing_key, "row_count"
    )


def _check_target_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.model).alias("source"),
        F.lit(check.column).alias("column_name"),
    ]
