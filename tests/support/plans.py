"""Helpers for inspecting Spark query plans and execution metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_scalable(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


def count_files_read(scan_df: DataFrame) -> int:
    """Return the number of files read by a filtered scan that has already been collected."""
    leaf = scan_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().apply("numFiles").value()


def count_rows_read(scan_df: DataFrame) -> int:
    """Run a filtered scan and return the number of rows read after Parquet predicate pushdown."""
    scan_df.collect()
    leaf = scan_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


@contextmanager
def jobs_reading(folder: str) -> Iterator[list[str | None]]:
    """Record the output path of each job in the block that reads from ``folder``.

    Calls to ``collect`` are recorded as ``None``.
    """
    output_paths = []
    original_write = DataFrameWriter.parquet
    original_collect = ClassicFrame.collect

    def record_job(df: DataFrame, output_path: str | None) -> None:
        if any(folder in file for file in df.inputFiles()):
            output_paths.append(output_path)

    def spy_write(writer, path, **options):
        record_job(writer._df, path)
        original_write(writer, path, **options)

    def spy_collect(df):
        record_job(df, None)
        return original_collect(df)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        with patch.object(ClassicFrame, "collect", spy_collect):
            yield output_paths


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest output partition of ``df``."""
    partition_ids = [
        row["task"] for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)
