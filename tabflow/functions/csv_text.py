"""Column expressions for splitting a CSV line into fields.

``from_csv`` needs the schema up front and silently repairs stray quotes. Each uploaded file has
its own header and malformed records must be reported, so lines are split with a regex instead.
The quantifiers are possessive, which keeps matching linear on lines of any length.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf',"?+((?<="){_QUOTED_CONTENT}|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, stripping enclosing quotes; null if a quote is stray or unclosed.

    Embedded quotes stay escaped (doubled); call :func:`unescape` on the fields that are used.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), quoted_fields
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line is a valid start of a record but ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z')


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, or null if its quoting is malformed."""
    return F.transform(split_fields(line), unescape)


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def replace_null_tokens(
    field: Column, null_tokens: Collection[str] = NULL_TOKENS
) -> Column:
    """Replace values that exactly match one of ``null_tokens`` with null."""
    return F.when(~field.isin(*null_tokens), field)
