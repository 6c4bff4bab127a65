"""A directory of tables and the catalog views that expose them to analysts."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ordermill.paths import qualify_path, to_sql_literal
from ordermill.session import new_scratch_dir
from ordermill.storage.commits import CommitLog
from ordermill.storage.layouts import Layout
from ordermill.storage.table import Table

NAMESPACE = "ordermill"
# These tables share a commit log so that a release updates all of them atomically.
_PUBLISHED_PREFIX = "marts.mart_"


class Warehouse:
    """Tables under ``root``, named ``<layer>.<table>``.

    Each layer maps to a directory and, once it has views, to the catalog schema
    ``<namespace>_<layer>``. This allows access to be granted per layer: marts for analysts,
    staging for the data team.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = NAMESPACE):
        self.spark = spark
        self.root = qualify_path(spark, str(root))
        self.namespace = namespace
        self.releases = CommitLog(spark, self.path("marts.releases"))

    @classmethod
    def at(cls, spark: SparkSession, root: "Warehouse | str | None") -> "Warehouse":
        """Return the warehouse at ``root`` or, if None, a new one in shared scratch storage."""
        if isinstance(root, Warehouse):
            return root
        if root is not None:
            return cls(spark, root)
        return cls(spark, new_scratch_dir(spark), f"scratch_{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        """Return the directory of a layer or table."""
        return f"{self.root}/{name.replace('.', '/')}"

    def table(
        self, name: str, description: str = "", partition_by: Layout | None = None
    ) -> Table:
        """Return a handle to a table that may not exist yet. Readers only need to pass ``name``."""
        log = (
            CommitLog(self.spark, self.releases.folder)
            if name.startswith(_PUBLISHED_PREFIX)
            else None
        )
        return Table(self.spark, self.path(name), description, partition_by, log)

    def view_name(self, name: str) -> str:
        """Return the catalog identifier of a layer or view."""
        return f"{self.namespace}_{name}"

    def view(self, name: str) -> DataFrame:
        """Read a published view from the catalog."""
        return self.spark.table(self.view_name(name))

    def publish_view(
        self, name: str, query: str, description: str, columns: Mapping[str, str]
    ) -> None:
        """Create or replace a view, with comments on the view and each of its ``columns``."""
        layer = name.partition(".")[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.view_name(layer)} "
            f"LOCATION {to_sql_literal(self.path(layer))}"
        )
        col_defs = [
            f"{col} COMMENT {to_sql_literal(comment)}"
            for col, comment in columns.items()
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view_name(name)} ({', '.join(col_defs)}) "
            f"COMMENT {to_sql_literal(description)} AS {query}"
        )

    def publish_table(
        self, name: str, table: Table, partitions: list[str] | None = None
    ) -> None:
        """Publish the table's current snapshot as a view, optionally limited to ``partitions``."""
        commit = table.current
        schema = StructType.fromJson(commit.schema)
        columns = {field.name: field.metadata.get("comment", "") for field in schema}
        self.publish_view(
            name, table.select_sql(partitions), commit.description, columns
        )


def with_descriptions(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns`` and add their comments as schema metadata, which is persisted on write."""
    fields = [
        StructField(name, df.schema[name].dataType, metadata={"comment": comment})
        for name, comment in columns.items()
    ]
    return df.to(StructType(fields))
