"""Column expressions for text processing. All treat null text as an empty string."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )


def matches(text: Column | str, pattern: str = WORD) -> Column:
    """Extract all matches of ``pattern``, which defaults to whitespace-delimited words."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it."""
    return F.transform(F.array(value), func)[0]


def assign_fold(doc_id: str, n_folds: int) -> Column:
    """Assign a holdout fold from the CRC32 of the document id, so other tools can reproduce it."""
    return F.crc32(F.col(doc_id).cast("string")) % n_folds
