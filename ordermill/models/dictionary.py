"""Data dictionary of the stored tables, for data discovery by analysts and tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.models.staging import STAGING_MODELS
from ordermill.operators.joins import union_all
from ordermill.operators.profiling import count_nulls
from ordermill.quality.suite import SOURCE_FOREIGN_KEY_CHECKS
from ordermill.session import create_small_df
from ordermill.sources import Sources
from ordermill.storage import Table

_COLUMN_DESCRIPTION_SCHEMA = (
    "column_name string, position int, data_type string, description string"
)
_SOURCE_COLUMN_SCHEMA = """source string, column_name string, staged_model string, staged_column string,
    parent_source string, description string"""


def describe(model_name: str, table: Table) -> DataFrame:
    """Return one row per column of ``table`` with its data type, description and null count."""
    df = table.read()
    column_metadata = [
        (
            field.name,
            position,
            field.dataType.simpleString(),
            field.metadata.get("comment"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    dictionary_df = create_small_df(
        table.spark, column_metadata, _COLUMN_DESCRIPTION_SCHEMA
    ).join(count_nulls(df), "column_name")
    grain = F.lit(table.current.description).alias("grain")
    return dictionary_df.select(F.lit(model_name).alias("model"), grain, "*")


def describe_sources(sources: Sources) -> DataFrame:
    """List each declared source column with its description, staged name and foreign key target."""
    sources.validate()
    parent_by_column = {
        check.column: check.parent for check in SOURCE_FOREIGN_KEY_CHECKS
    }
    column_metadata, row_counts = [], []
    for model in STAGING_MODELS.values():
        source, staged_names = model.source, {
            source_column: name for name, source_column in model.columns.items()
        }
        column_metadata += [
            (
                source.table,
                name,
                model.name,
                staged_names[name],
                parent_by_column.get(name),
                source.describe(name),
            )
            for name in source.schema.names
        ]
        row_counts.append(
            sources.read(source)
            .agg(F.lit(source.table), F.count("*"))
            .toDF("source", "row_count")
        )
    dictionary_df = create_small_df(
        sources.spark, column_metadata, _SOURCE_COLUMN_SCHEMA
    ).join(union_all(row_counts), "source")
    return dictionary_df.select(
        *dictionary_df.drop("description").columns, "description"
    )
