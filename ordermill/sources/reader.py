"""Batch and streaming readers for the raw source tables."""

import copy
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from ordermill.errors import SourceContractError
from ordermill.functions.times import timestamp
from ordermill.paths import is_file, qualify_path
from ordermill.session import run_concurrently
from ordermill.sources.contract import (
    find_contract_violations,
    compare_schemas,
    raise_on_violations,
)
from ordermill.sources.files import find_differing_schemas, compute_folder_signature
from ordermill.sources.schemas import (
    LINEITEMS,
    LOAD_DATE,
    LOAD_TIME,
    ORDERS,
    STAGED_SOURCES,
    Source,
)

CATALOG_PREFIX = "catalog:"
_MISSING_SOURCE_ERRORS = (
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
)
_LOAD_TIME_FIELD = StructField(LOAD_TIME, TimestampNTZType())


class Sources:
    """Reader for the raw tables and feeds at ``location``.

    ``location`` is either a directory with a Parquet file or directory ``<table>.parquet`` per
    table, or ``catalog:<schema>`` for catalog tables in any format that Spark reads. Each table is
    opened once, so all steps of a run see the same snapshot.
    """

    has_load_times: ClassVar[bool] = True
    has_extracts: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._delivered: dict[Source, DataFrame] = {}
        self._file_schemas: dict[Source, list[StructType]] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: "Sources | str") -> "Sources":
        """Create a reader for ``location``, or return it as is if it is a :class:`Sources`."""
        return location if isinstance(location, Sources) else cls(spark, location)

    def fetch(self) -> None:
        """Ingest newly arrived files. A hook for subclasses whose data does not land as tables."""

    def reopened(self) -> "Sources":
        """Return a copy that reopens each table on next use, picking up newly landed data."""
        reader = copy.copy(self)
        reader._delivered, reader._file_schemas = {}, {}
        return reader

    def table_name(self, source: Source) -> str:
        """Return the table name for ``source`` in this source system."""
        return source.table

    def relation(self, source: Source) -> str:
        """Return the table identifier to use in a SQL FROM clause."""
        if path := self._folder(source):
            return f"parquet.`{qualify_path(self.spark, path)}`"
        return f"{self.location.removeprefix(CATALOG_PREFIX)}.{self.table_name(source)}"

    def delivered(self, source: Source) -> DataFrame:
        """Return the raw table with all its columns, without schema validation."""
        if source not in self._delivered:
            try:
                self._delivered.setdefault(source, self._open(source))
            except AnalysisException as error:
                if error.getCondition() in _MISSING_SOURCE_ERRORS:
                    raise SourceContractError(
                        f"{self.table_name(source)} is missing"
                    ) from error
                raise
        return self._delivered[source]

    def file_schemas(self, source: Source) -> list[StructType]:
        """Return the distinct schemas of the table's files without reading any rows."""
        df = self.delivered(source)
        return self._file_schemas.get(source) or [df.schema]

    def schemas(
        self, sources: Sequence[Source] = STAGED_SOURCES
    ) -> dict[Source, list[StructType]]:
        """Return the :meth:`file_schemas` of each source, opening the sources concurrently."""
        results = run_concurrently(
            self.spark, *[partial(self.file_schemas, source) for source in sources]
        )
        return dict(zip(sources, results))

    def signature(self, source: Source) -> str:
        """Return a checksum for detecting table changes. Only catalog tables require a scan."""
        if path := self._folder(source):
            return compute_folder_signature(self.spark, path)
        return str(
            tuple(
                self.read(source).agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
            )
        )

    def validate(self, sources: Sequence[Source] = STAGED_SOURCES) -> None:
        """Raise a single error listing every missing or retyped column in ``sources``."""
        raise_on_violations(
            [
                violation
                for source, file_schemas in self.schemas(sources).items()
                for violation in find_contract_violations(
                    source.table, source.schema, file_schemas
                )
            ]
        )

    def read(self, source: Source) -> DataFrame:
        """Read the table and conform it to its declared schema."""
        return self._conform(source, source.schema)

    def column_sql(self, source: Source) -> list[str]:
        """Return the SQL select expressions equivalent to :meth:`read`."""
        return [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in source.schema
        ]

    def read_with_load_time(self, source: Source) -> DataFrame:
        """Like :meth:`read`, but include the load time column."""
        return self._conform(source, StructType([*source.schema, _LOAD_TIME_FIELD]))

    def read_with_load_day(self, source: Source) -> DataFrame:
        """Like :meth:`read_with_load_time`, but include the load date, deriving it if absent."""
        if LOAD_DATE not in self.delivered(source).columns:
            return self.read_with_load_time(source).withColumn(
                LOAD_DATE, F.to_date(LOAD_TIME)
            )
        date_field = StructField(LOAD_DATE, DateType())
        return self._conform(
            source, StructType([*source.schema, _LOAD_TIME_FIELD, date_field])
        )

    def stream(self, source: Source, files_per_batch: int) -> DataFrame:
        """Read the table as a stream that picks up new files as they land."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        path = self._folder(source)
        if path is None:
            return reader.table(self.relation(source)).to(source.schema)
        if is_file(self.spark, path):
            # The streaming file source accepts a single file only as a glob pattern.
            path = f"{self.location}/{{{self.table_name(source)}.parquet}}"
        return reader.schema(source.schema).parquet(path).select(*source.schema.names)

    def _folder(self, source: Source) -> str | None:
        """Return the table's Parquet directory or file path, or ``None`` for a catalog table."""
        if self.location.startswith(CATALOG_PREFIX):
            return None
        return f"{self.location}/{self.table_name(source)}.parquet"

    def _open(self, source: Source) -> DataFrame:
        path = self._folder(source)
        if path is None:
            return self.spark.table(self.relation(source))
        df = self.spark.read.parquet(path)
        if is_file(self.spark, path) or not (
            schemas := find_differing_schemas(self.spark, path)
        ):
            return df
        self._file_schemas[source] = schemas
        # If a column's type width varies across files, the declared type is wide enough for all.
        statuses = compare_schemas(source.schema, schemas)
        fields = {field.name.lower(): field for schema in schemas for field in schema}
        fields |= {
            field.name: field for field in source.schema if statuses[field.name] == "ok"
        }
        return self.spark.read.schema(StructType(list(fields.values()))).parquet(path)

    def _conform(self, source: Source, expected: StructType) -> DataFrame:
        raise_on_violations(
            find_contract_violations(source.table, expected, self.file_schemas(source))
        )
        return self.delivered(source).to(expected)


class Load(Sources):
    """Reader that filters orders and line items to load times in ``[start, end)``.

    Other tables are read in full, and a bound of ``None`` is open-ended. Spark cannot skip Parquet
    files on a TIMESTAMP_NTZ filter, so only tables partitioned by ``load_date`` avoid a full scan.
    """

    def __init__(self, whole: Sources, start: datetime | None, end: datetime | None):
        super().__init__(whole.spark, whole.location)
        self.whole = whole
        self.start = start
        self.end = end

    def file_schemas(self, source: Source) -> list[StructType]:
        return self.whole.file_schemas(source)

    def delivered(self, source: Source) -> DataFrame:
        df = self.whole.delivered(source)
        if source not in (ORDERS, LINEITEMS):
            return df
        if self.start:
            df = df.filter(F.col(LOAD_TIME) >= timestamp(self.start))
        if self.end:
            df = df.filter(F.col(LOAD_TIME) < timestamp(self.end))
        if LOAD_DATE in df.columns:
            start_date = (self.start or datetime.min).date()
            end_date = (self.end or datetime.max).date()
            df = df.filter(
                F.col(LOAD_DATE).between(start_date.isoformat(), end_date.isoformat())
            )
        return df
