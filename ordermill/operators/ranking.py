"""Exact ranks and quantiles over any number of rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import share, integer_divide
from ordermill.operators.joins import lookup_join
from ordermill.operators.ordering import with_running_totals
from ordermill.operators.sizes import is_broadcastable
from ordermill.operators.skew import KeySkewProfile
from ordermill.session import materialize

# Adjacent histogram bins differ by about 0.1%, so 64-bit values need at most 91,000 bins.
BINS_PER_LOG_UNIT = 1024

Positions = Mapping[str, Callable[[Column], Column]]


def with_percent_ranks(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add a column per measure, equal to ``percent_rank()`` over all rows in ascending order.

    Measures must be non-null integers. Only distinct values are sorted, so ties add no cost.
    ``df`` is read twice and should be materialized.
    """
    measures_df = df.withColumns(
        {f"_{name}": expr.cast("long") for name, expr in measures.items()}
    )
    counts_df = (
        measures_df.unpivot([], [f"_{name}" for name in measures], "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    cumulative_df = with_running_totals(
        counts_df, ["value"], {"rows": F.col("count")}, ["measure"]
    )
    percent_rank = share(F.col("rows") - F.col("count"), F.col("rows_total") - 1)
    ranks_df = materialize(
        cumulative_df.select("measure", "value", percent_rank.alias("rank"))
    )
    result_df = measures_df
    profile = KeySkewProfile(measures_df, *[f"_{name}" for name in measures])
    for name in measures:
        join_key = f"_{name}"
        lookup_df = ranks_df.filter(F.col("measure") == join_key).select(
            F.col("value").alias(join_key), F.col("rank").alias(name)
        )
        result_df = lookup_join(result_df, lookup_df, join_key, profile=profile).drop(
            join_key
        )
    return result_df


def compute_order_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str, positions: Positions
) -> DataFrame:
    """Return the values at the given sorted positions in each group, without a full sort.

    ``positions`` maps each output column to a function from the group's non-null count to a
    zero-based position. Unless the input is small, a first pass builds a histogram with logarithmic
    bins, which suits amounts, counts and days. Only bins containing a requested position are then
    expanded into distinct values. ``df`` is read twice and should be materialized.
    """
    binned_df = df.filter(F.col(value_col).isNotNull()).select(
        F.struct(*group_cols).alias("group"),
        F.floor(
            F.signum(value_col) * F.log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT
        ).alias("bin"),
        F.col(value_col).alias("value"),
    )
    if not is_broadcastable(df.select(*group_cols, value_col), share=0.1):
        bins_df = _locate_positions(binned_df, ["bin"], positions)
        target_bins_df = bins_df.filter(reduce(or_, map(F.col, positions))).select(
            "group", "bin", "count"
        )
        binned_df = lookup_join(
            binned_df, materialize(target_bins_df), ["group", "bin"]
        ).select(
            "group",
            "bin",
            F.when(F.col("count").isNotNull(), F.col("value")).alias("value"),
        )
    return (
        _locate_positions(binned_df, ["bin", "value"], positions)
        .groupBy("group")
        .agg(
            *[
                F.min(F.when(F.col(name), F.col("value"))).alias(name)
                for name in positions
            ]
        )
        .select("group.*", *positions)
    )


def _locate_positions(
    df: DataFrame, bucket_cols: Sequence[str], positions: Positions
) -> DataFrame:
    """Count rows per ``group`` and bucket, and flag which positions fall in each bucket."""
    group_window = Window.partitionBy("group")
    count = F.col("count")
    counts_df = df.groupBy("group", *bucket_cols).count()
    counts_df = counts_df.withColumns(
        {
            "end": F.sum(count).over(group_window.orderBy(*bucket_cols)),
            "size": F.sum(count).over(group_window),
        }
    )
    first_pos = F.col("end") - count
    last_pos = F.col("end") - 1
    return counts_df.withColumns(
        {
            name: position_fn(F.col("size")).between(first_pos, last_pos)
            for name, position_fn in positions.items()
        }
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median as a double, ignoring nulls and omitting all-null groups."""
    middle_positions = {
        "lower": lambda size: integer_divide(size - 1, 2),
        "upper": lambda size: integer_divide(size, 2),
    }
    median = ((F.col("lower") + F.col("upper")) / 2).cast("double")
    return compute_order_statistics(df, group_cols, value_col, middle_positions).select(
        *group_cols, median.alias(output_col)
    )


def compute_day_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    days_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles of ``days_col`` for each group.

    Rows are first aggregated into a histogram of days whose size is bounded by the date range, so
    the result is exact but as cheap as a quantile sketch. Null days are ignored. ``extra_aggs``
    are computed over that histogram, whose weights are in the ``count`` column.
    """
    group_window = Window.partitionBy(*group_cols)
    non_null_count = F.when(F.col(days_col).isNotNull(), F.col("count"))
    histogram_df = (
        df.groupBy(*group_cols, days_col)
        .count()
        .withColumn(
            "_at_or_below", F.sum(non_null_count).over(group_window.orderBy(days_col))
        )
        .withColumn("_measured", F.sum(non_null_count).over(group_window))
    )
    conditions = {
        name: F.col("_at_or_below") * 100 >= F.col("_measured") * percentile
        for name, percentile in percentiles.items()
    }
    return histogram_df.groupBy(*group_cols).agg(
        *extra_aggs,
        *[
            F.min(F.when(condition, F.col(days_col))).alias(name)
            for name, condition in conditions.items()
        ],
    )
