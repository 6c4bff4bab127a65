"""Adapter for a second source system, so that the marts run on it unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.sources.contract import compare_schemas, raise_on_violations
from ordermill.sources.reader import Sources
from ordermill.sources.schemas import STAGED_SOURCES, Source

# Columns that the second system does not provide. They are staged as nulls.
MISSING_COLUMNS = frozenset("""o_clerk o_shippriority o_comment
    l_commitdate l_receiptdate l_shipinstruct l_shipmode l_comment
    c_address c_phone c_comment p_mfgr p_container p_comment
    s_address s_phone s_comment n_comment r_comment""".split())


class SecondSource(Sources):
    """Reader for a system whose tables use the sources' business names.

    Amounts may be stored as floating-point numbers and dates as timestamps.
    """

    has_load_times = False
    has_extracts = False

    def table_name(self, source: Source) -> str:
        return source.name

    def validate(self, sources: Sequence[Source] = STAGED_SOURCES) -> None:
        """Raise a single error listing all missing required columns. Types are cast on read."""
        raise_on_violations(
            [
                f"{source.name}.{name} is missing"
                for source, file_schemas in self.schemas(sources).items()
                for name, status in compare_schemas(source.schema, file_schemas).items()
                if status == "missing" and name not in MISSING_COLUMNS
            ]
        )

    def read(self, source: Source) -> DataFrame:
        self.validate([source])
        return self.delivered(source).selectExpr(*self.column_sql(source))

    def column_sql(self, source: Source) -> list[str]:
        """Return casts to the declared types. Amounts round to cents; failed casts yield null."""
        statuses = compare_schemas(source.schema, self.file_schemas(source))
        exprs = {
            name: "NULL" if statuses[name] == "missing" else name for name in statuses
        }
        return [
            f"try_cast({exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in source.schema
        ]
