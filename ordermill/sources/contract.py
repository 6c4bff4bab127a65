"""Validation of actual source schemas against their declared contracts."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ordermill.errors import SourceContractError

VIOLATION_STATUSES = ("missing", "retyped")

# Types in the same family are compatible; any unlisted type forms its own family.
_TYPE_FAMILIES = {
    "integer": IntegralType,
    "decimal": DecimalType,
    "floating point": (FloatType, DoubleType),
    "timestamp": (TimestampType, TimestampNTZType),
}


def _get_type_family(data_type: DataType) -> str:
    matches = (
        family
        for family, types in _TYPE_FAMILIES.items()
        if isinstance(data_type, types)
    )
    return next(matches, data_type.typeName())


def compare_schemas(
    expected: StructType, actual: Sequence[StructType]
) -> dict[str, str]:
    """Map each lowercase column name to its status: ok, missing, retyped or added.

    ``actual`` holds the schemas of a table's files. A column is ok only if it matches in all.
    """
    expected_types = {
        field.name.lower(): _get_type_family(field.dataType) for field in expected
    }
    actual_types = [
        {field.name.lower(): _get_type_family(field.dataType) for field in schema}
        for schema in actual
    ]
    statuses = {}
    for name, family in expected_types.items():
        families = {columns.get(name) for columns in actual_types}
        statuses[name] = (
            "missing"
            if None in families
            else "ok" if families == {family} else "retyped"
        )
    return statuses | {
        name: "added"
        for columns in actual_types
        for name in columns
        if name not in expected_types
    }


def find_contract_violations(
    table: str, expected: StructType, actual: Sequence[StructType]
) -> list[str]:
    """Return one message per missing or retyped column. Added columns are not violations."""
    return [
        f"{table}.{name} is {status}"
        for name, status in compare_schemas(expected, actual).items()
        if status in VIOLATION_STATUSES
    ]


def raise_on_violations(violations: list[str]) -> None:
    """Raise a single error listing all contract violations, if there are any."""
    if violations:
        raise SourceContractError("; ".join(violations))
