"""Strict parsing of JSON payloads using Spark's variant type."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import as_column

_END_SENTINEL = uuid.uuid4().hex
# Limits of Spark's JSON parser. It also rejects strings longer than 20 million characters.
_MAX_DIGITS = 1000
_MAX_DEPTH = 999
_MAX_KEY_LENGTH = 50_000


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` as a single JSON object with unique keys into the variant ``output_col``.

    Any other input yields null. Spark's parser ignores trailing content after the first value.
    To detect it, the text is wrapped in an array whose second element must parse as a random
    sentinel that producers cannot know.
    """
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), F.col(input_col), F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = (
        F.try_variant_get(F.col(output_col), "$[1]", "string") == _END_SENTINEL
    )
    is_object = F.ltrim(F.col(input_col), F.lit(" \t\r\n")).startswith("{")
    document = F.when(
        is_object & is_single_value, F.variant_get(F.col(output_col), "$[0]", "variant")
    )
    return df.withColumn(output_col, parsed_array).withColumn(output_col, document)


def may_exceed_parser_limits(text: Column | str) -> Column:
    """Check whether rejected text could be valid JSON that exceeds Spark's parser limits."""
    text = as_column(text)
    return (F.length(text) > _MAX_DIGITS) & (
        (F.length(text) > _MAX_KEY_LENGTH)
        | (F.regexp_count(text, F.lit(r"[\[{]")) > _MAX_DEPTH)
        | text.rlike(rf"(?<![\d.eE+-])[\d.eE+-]{{{_MAX_DIGITS + 1}}}")
    )


def get_json_field(document: Column | str, key: str, data_type: str) -> Column:
    """Extract the top-level ``key`` if it has ``data_type`` (``string`` or ``bigint``), else null.

    Types are not coerced: ``"4"`` and ``4.0`` are not integers, and ``4`` is not a string.
    """
    field = _get_variant_field(document, key)
    return F.when(
        F.schema_of_variant(field) == data_type.upper(), field.try_cast(data_type)
    )


def is_json_null(document: Column | str, key: str) -> Column:
    """Check whether the top-level ``key`` is present with the value ``null``."""
    return F.is_variant_null(_get_variant_field(document, key))


def _get_variant_field(document: Column | str, key: str) -> Column:
    return F.try_variant_get(as_column(document), f"$.{key}", "variant")
