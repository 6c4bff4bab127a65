"""Helpers for passing input columns through an operator and materializing intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import materialize

ROW_COLUMN = "row"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into one struct to avoid name collisions, and add ``columns``."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *[value.alias(name) for name, value in columns.items()]
    )


def unpack_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the input of :func:`pack_columns`, overwriting or appending ``extra_columns``."""
    columns = {
        name.lower(): F.col(ROW_COLUMN)[name].alias(name)
        for name in df.schema[ROW_COLUMN].dataType.names
    }
    return df.select(
        *(columns | {name: F.col(name) for name in extra_columns}).values()
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss.

    Spark then removes the upstream shuffle files, so a multi-step job needs only as much local disk
    as its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
