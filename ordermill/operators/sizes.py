"""Query plan statistics and the broadcast and partitioning decisions based on them.

These only affect performance, never results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LOOKUP_BROADCAST_BYTES = 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``df.explain("cost")``, without reading any data."""
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def is_broadcastable(df: DataFrame, share: float = 1.0) -> bool:
    """Return whether the estimated size is at most ``share`` times the broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= share * _get_sql_conf(df).autoBroadcastJoinThreshold()
    )


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan with at most filters and projections applied."""
    plan = _get_optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_relation = plan.nodeName() == "LogicalRelation"
    return (
        is_relation and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return _get_sql_conf(df).numShufflePartitions()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table, such as nations, if its size estimate confirms it is small."""
    return (
        F.broadcast(df) if estimate_size_bytes(df) <= MAX_LOOKUP_BROADCAST_BYTES else df
    )


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` across all cores by its unique ``key`` before expensive per-row work.

    Tasks read whole row groups, so a small input would leave most cores idle. The shuffle is
    skipped if the input is large enough to give every core a full split.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = (
        estimate_size_bytes(df)
        >= num_cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return df if has_enough_splits else df.repartition(num_cores, key)


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_sql_conf(df: DataFrame):
    """Return the session's ``SQLConf``, which exposes settings with their units resolved."""
    return df.sparkSession._jsparkSession.sessionState().conf()
