"""The five data quality check types and a runner that evaluates checks in a batch."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.errors import FailedChecksError
from ordermill.operators.joins import union_all

CHECK_KEY = ("model", "column_name", "check_type")

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A validation rule for one column of a model. Nulls fail only :class:`NotNull`."""

    check_type: ClassVar[str]
    model: str
    column: str

    @property
    def column_name(self) -> str:
        """The column name reported in check results."""
        return self.column

    @property
    def reads(self) -> tuple[str, ...]:
        """The models that the check depends on."""
        return (self.model,)


class RowCheck(Check):
    """A check evaluated independently for each row."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def counted_value(self) -> Column:
        """Return the value to deduplicate failures by. If it is null, every failing row counts."""
        return F.lit(None)


class KeyCheck(Check):
    """A check on the distinct values of a key. Counts are pre-aggregated before the shuffle."""

    @abstractmethod
    def offending_keys(self, models: Models, group_by: Sequence[str] = ()) -> DataFrame:
        """Return the keys that violate the rule, with their ``row_count``."""

    @abstractmethod
    def failures_per_key(self) -> Column:
        """Return the number of failures to report for each violating key."""


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Checks that the column has no nulls. Blank strings pass."""

    check_type = "not_null"

    def offends(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Checks that the column is between ``low`` and ``high``, inclusive."""

    check_type = "accepted_range"
    low: float
    high: float

    def offends(self) -> Column:
        return ~F.col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Checks that the column exactly matches one of ``values``.

    Each distinct unexpected value counts as one failure.
    """

    check_type = "accepted_values"
    values: tuple

    def offends(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def counted_value(self) -> Column:
        return F.col(self.column)


@dataclass(frozen=True)
class Unique(KeyCheck):
    """Checks that the column, or the composite key it forms with ``together_with``, is unique."""

    check_type = "unique"
    together_with: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        return [self.column, *self.together_with]

    @property
    def column_name(self) -> str:
        return ",".join(self.key)

    def offending_keys(self, models: Models, group_by: Sequence[str] = ()) -> DataFrame:
        return _count_rows_per_key(models[self.model], self.key, group_by).filter(
            F.col("row_count") > 1
        )

    def failures_per_key(self) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Relationship(KeyCheck):
    """Checks referential integrity: every value must exist in ``parent_column`` of ``parent``."""

    check_type = "relationships"
    parent: str
    parent_column: str

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.model, self.parent)

    def offending_keys(self, models: Models, group_by: Sequence[str] = ()) -> DataFrame:
        # Use the same aggregation as the parent's unique check so that Spark reuses the shuffle.
        parent_counts = _count_rows_per_key(
            models[self.parent], [self.parent_column], ()
        )
        parent_keys = parent_counts.toDF("_parent", "_rows")
        # Avoid an anti join: Spark may push it below the aggregation and shuffle every child row.
        return (
            _count_rows_per_key(models[self.model], [self.column], group_by)
            .join(parent_keys, F.col(self.column) == F.col("_parent"), "left")
            .filter(F.col("_rows").isNull())
            .drop("_parent", "_rows")
        )

    def failures_per_key(self) -> Column:
        return F.col("row_count")


def run_checks(
    checks: Sequence[Check], models: Models, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status``, even if other checks fail.

    All row checks on a model share one scan, which outputs only failing rows. With ``group_by``,
    the checks are evaluated separately for each group of the checked models, such as each run.
    """
    checks_by_id = dict(enumerate(checks))
    failure_counts = [
        check.offending_keys(models, group_by).select(
            *group_by,
            F.lit(check_id).alias("check"),
            check.failures_per_key().alias("failures"),
        )
        for check_id, check in checks_by_id.items()
        if isinstance(check, KeyCheck)
    ]
    if row_checks := {
        i: check for i, check in checks_by_id.items() if isinstance(check, RowCheck)
    }:
        failure_counts.append(_count_row_failures(row_checks, models, group_by))

    check_id = F.col("check")
    failures = F.col("failures")
    key_columns = [
        F.lit([getattr(c, name) for c in checks])[check_id].alias(name)
        for name in CHECK_KEY
    ]
    status = F.when(failures > 0, "fail").otherwise("pass")
    return (
        union_all([_build_zero_counts(checks, models, group_by), *failure_counts])
        .groupBy(*group_by, check_id)
        .agg(F.sum(failures).alias("failures"))
        .select(*group_by, *key_columns, failures, status.alias("status"))
    )


def get_required_models(checks: Sequence[Check]) -> set[str]:
    """Return the models that ``checks`` depend on, including those referenced by foreign keys."""
    return {model for check in checks for model in check.reads}


def failed_checks(results: DataFrame) -> list[str]:
    """Return the names of the failed checks. The collect is bounded by the number of checks."""
    failed = results.filter(F.col("status") == "fail").select(*CHECK_KEY).collect()
    return sorted(
        f"{check_type}({model}.{column})" for model, column, check_type in failed
    )


def raise_on_failure(results: DataFrame) -> None:
    """Raise :class:`FailedChecksError` listing the failed checks, if any."""
    if failed := failed_checks(results):
        raise FailedChecksError(failed)


def _count_rows_per_key(
    df: DataFrame, key: list[str], group_by: Sequence[str]
) -> DataFrame:
    key_not_null = reduce(and_, [F.col(name).isNotNull() for name in key])
    return (
        df.filter(key_not_null)
        .groupBy(*group_by, *key)
        .agg(F.count("*").alias("row_count"))
    )


def _build_zero_counts(
    checks: Sequence[Check], models: Models, group_by: Sequence[str]
) -> DataFrame:
    """Build a zero-failure row per check and group so that passing checks are also reported."""
    model_dfs = [
        models[name] for name in dict.fromkeys(check.model for check in checks)
    ]
    if group_by:
        groups = union_all([df.select(*group_by) for df in model_dfs]).distinct()
    else:
        groups = model_dfs[0].sparkSession.range(1, numPartitions=1)
    check_ids = F.sequence(F.lit(0), F.lit(len(checks) - 1))
    return groups.select(
        *group_by, F.explode(check_ids).alias("check"), F.lit(0).alias("failures")
    )


def _count_row_failures(
    checks: Mapping[int, RowCheck], models: Models, group_by: Sequence[str]
) -> DataFrame:
    def find_violations(model: str) -> DataFrame:
        predicates = {
            i: check.offends() for i, check in checks.items() if check.model == model
        }
        violations = [
            F.when(predicate, _violation_struct(i, checks[i]))
            for i, predicate in predicates.items()
        ]
        invalid_df = models[model].filter(reduce(or_, predicates.values()))
        return invalid_df.select(*group_by, F.inline(F.array(*violations))).filter(
            F.col("check").isNotNull()
        )

    model_names = dict.fromkeys(check.model for check in checks.values())
    return (
        union_all([find_violations(model) for model in model_names])
        .groupBy(*group_by, "check", "value")
        .agg(
            F.when(F.col("value").isNull(), F.count("*")).otherwise(1).alias("failures")
        )
        .drop("value")
    )


def _violation_struct(check_id: int, check: RowCheck) -> Column:
    value = check.counted_value().cast("string")
    return F.struct(F.lit(check_id).alias("check"), value.alias("value"))
