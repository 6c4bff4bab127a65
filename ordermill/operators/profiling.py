"""Table profiling metrics: null counts and daily row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_nulls(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` for each non-grouping column in a single pass."""
    value_cols = [name for name in df.columns if name not in group_cols]
    null_counts = [(F.count("*") - F.count(name)).alias(name) for name in value_cols]
    return (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"), *null_counts)
        .unpivot([*group_cols, "row_count"], value_cols, "column_name", "null_count")
        .select(*group_cols, "column_name", "row_count", "null_count")
    )


def count_rows_per_day(
    df: DataFrame, time_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` per ``load_date`` from the first day to the last, zero-filling gaps."""
    counts_df = df.groupBy(
        *group_cols, F.col(time_col).cast("date").alias("day")
    ).count()
    next_day = F.lead("day").over(Window.partitionBy(*group_cols).orderBy("day"))
    row_count = F.when(F.col("load_date") == F.col("day"), F.col("count")).otherwise(0)
    return (
        counts_df.withColumn("last_day", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn("load_date", F.explode(F.sequence("day", "last_day")))
        .select(*group_cols, "load_date", row_count.alias("row_count"))
    )
