"""A landing zone that tests write source files to."""

import os
import time
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.models.staging import Staging
from ordermill.sources import Sources
from ordermill.sources.schemas import LOAD_TIME, LOADED_SOURCES, Source


class Landing:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self._clock = time.time()

    def add(
        self, source: Source, rows: Sequence[dict], partition: str = ""
    ) -> "Landing":
        """Write ``rows`` to a new file for ``source``. Omitted columns default to null."""
        return self.add_file(source, to_arrow_table(source, rows), partition)

    def add_all(
        self, tables: Mapping[Source, Sequence[dict]], files: int = 1
    ) -> "Landing":
        for source, rows in tables.items():
            for file_index in range(files):
                self.add(source, rows[file_index::files])
        return self

    def add_file(
        self, source: Source, table: pa.Table, partition: str = ""
    ) -> "Landing":
        """Write ``table`` as is, with an increasing mtime so streams read files in write order."""
        folder = Path(self.folder, f"{source.table}.parquet", partition)
        folder.mkdir(parents=True, exist_ok=True)
        file = folder / f"part-{len(os.listdir(folder)):03d}.parquet"
        pq.write_table(table, file)
        self._clock += 1
        os.utime(file, (self._clock, self._clock))
        return self

    def sources(self) -> Sources:
        """Return a ``Sources`` reader for the files written so far."""
        return Sources(self.spark, self.folder)

    def staging(self) -> Staging:
        return Staging(self.sources())


def to_arrow_table(source: Source, rows: Sequence[dict]) -> pa.Table:
    schema = to_arrow_schema(source.schema)
    if source in LOADED_SOURCES:
        schema = schema.append(pa.field(LOAD_TIME, pa.timestamp("us")))
    if unknown_columns := {name for row in rows for name in row} - set(schema.names):
        raise KeyError(f"{source.table} has no column {', '.join(unknown_columns)}")
    return pa.Table.from_pylist(list(rows), schema)
