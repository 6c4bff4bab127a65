"""Strict parsing of CSV text stored in a column.

Spark's CSV reader needs one header for all files and silently repairs unclosed quotes. Each upload
has its own header and malformed records must be reported, so uploads are parsed with regexes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.numbers import as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def split_csv_lines(content: Column | str) -> Column:
    """Split text on LF or CRLF, even inside quotes, keeping empty lines."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def parse_csv_fields(line: Column | str) -> Column:
    """Parse a line into unquoted fields. Return null if a quoted field is not properly closed."""
    line = as_column(line)
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)*+\z"), F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
