"""Exact money and ratio arithmetic. Ties round away from zero (HALF_UP)."""

from decimal import Decimal
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(9,4)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Round ``amount`` to cents."""
    return as_column(amount).cast(MONEY_TYPE)


def to_money_or_zero(amount: Column | str) -> Column:
    """Round ``amount`` to cents, treating null as 0."""
    return to_money(F.coalesce(amount, F.lit(0)))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return _to_scaled_long(amount, places=2)


def product_in_cents(*factors: Column) -> Column:
    """Multiply ``decimal(12,2)`` values exactly and round to integer cents; null on money overflow.

    Decimal multiplication is slow, so it is only a fallback when 64-bit integers would overflow.
    """
    scaled_factors = [
        F.rint(factor.cast("double") * 100).cast("long") for factor in factors
    ]
    product = reduce(F.try_multiply, scaled_factors)
    divisor = 100 ** (len(factors) - 1)
    # Both divisions truncate toward zero, so their difference is the quotient rounded HALF_UP.
    rounded = integer_divide(product, divisor // 2) - integer_divide(product, divisor)
    return F.coalesce(rounded, to_cents(reduce(mul, factors).try_cast(MONEY_TYPE)))


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return to_money(cents * Decimal("0.01"))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts with two decimal places, or null if there are no values.

    Sums integer cents because Spark's decimal aggregation buffer exceeds 64 bits, which is slow.
    """
    return from_cents(F.sum(to_cents(amount)))


def _to_scaled_long(value: Column | str, places: int) -> Column:
    return (as_column(value) * 10**places).cast("long")


def _exact_sum(value: Column | str, places: int) -> Column:
    return F.sum(_to_scaled_long(value, places)) * Decimal(1).scaleb(-places)


def mean(value: Column | str, places: int = 0) -> Column:
    """Return the unrounded mean of values with scale ``places``, independent of row order."""
    return F.try_divide(_exact_sum(value, places).cast("double"), F.count(value))


def rounded_mean(value: Column | str, result_type: str, places: int = 0) -> Column:
    """Like :func:`mean`, rounded once to ``result_type``; ``avg`` would round a decimal twice."""
    # These types give the quotient a scale of 18, enough to avoid false rounding ties.
    total = _exact_sum(value, places).cast("decimal(24,4)")
    return F.try_divide(total, F.count(value).cast("decimal(18,0)")).cast(result_type)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0
) -> Column:
    """Divide, returning ``default`` if the denominator is zero or null.

    A null numerator with a valid denominator returns null.
    """
    denominator = as_column(denominator)
    return F.when(denominator != 0, as_column(numerator) / denominator).otherwise(
        F.lit(default)
    )


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", numerator, F.lit(denominator))


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts to four decimal places. Return 0 if ``denominator`` is zero or null."""
    numerator = as_column(numerator).cast("long")
    denominator = as_column(denominator).cast("long")
    basis_points = integer_divide(numerator * 20_000 + denominator, denominator * 2)
    return (
        F.when(denominator != 0, basis_points).otherwise(0) * Decimal("0.0001")
    ).cast(RATE_TYPE)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or 0 if ``denominator`` is zero or null."""
    return safe_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
