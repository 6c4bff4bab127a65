"""Skew-tolerant joins between large DataFrames and lookup tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.sizes import is_broadcastable, get_shuffle_partitions
from ordermill.operators.skew import KeySkewProfile, deterministic_row_id

# Salted keys are hash partitioned, so many buckets are needed for an even distribution.
MIN_SALT_BUCKETS = 200


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
    profile: KeySkewProfile | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row, or a bounded number of rows, per join key.

    Spark broadcasts ``lookup_df`` if it is under the session's broadcast threshold. Otherwise hot
    keys are salted: their rows are spread across all shuffle partitions and only their few lookup
    rows are replicated. Adaptive query execution handles any remaining skew.

    ``how`` is left, inner, left_semi or left_anti. ``condition`` is an additional join predicate.
    ``profile`` is the skew profile of the table ``df`` derives from, and avoids sampling ``df``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)

    hot_hashes = (
        []
        if is_broadcastable(lookup_df)
        else (profile or KeySkewProfile(df, join_keys)).hot_hashes(*join_keys)
    )
    if hot_hashes:
        num_salts = max(get_shuffle_partitions(df), MIN_SALT_BUCKETS)
        key_schema = df.select(*join_keys).schema.toNullable()
        lookup_keys = [
            F.col(key_aliases[field.name]).cast(field.dataType) for field in key_schema
        ]
        salt = F.when(
            F.xxhash64(*join_keys).isin(hot_hashes),
            deterministic_row_id(df) % num_salts,
        ).otherwise(0)
        max_salt = F.when(
            F.xxhash64(*lookup_keys).isin(hot_hashes), num_salts - 1
        ).otherwise(0)
        df = df.withColumn("_salt", salt)
        lookup_df = lookup_df.withColumn(
            "_other_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        join_conditions.append(F.col("_salt") == F.col("_other_salt"))
    return df.join(lookup_df, join_conditions, how).drop(
        *key_aliases.values(), "_salt", "_other_salt"
    )


def filter_to_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is null or within the min/max range of ``key`` in ``keys_df``.

    Apply this before joining to ``keys_df``: the bounds are pushed down to the scan, which skips
    Parquet files that cannot match.
    """
    column = F.col(key)
    bounds = keys_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    min_key, max_key = (
        F.lit(bound).cast(keys_df.schema[key].dataType) for bound in bounds
    )
    return df.filter(column.isNull() | column.between(min_key, max_key))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
