"""Read CSV files into a single DataFrame, failing on any malformed record.

To quarantine malformed records instead, see ``sources.uploads``.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.errors import InputError
from tabflow.functions.csv_text import (
    NULL_TOKENS,
    replace_null_tokens,
    split_fields,
    unescape,
)
from tabflow.functions.numbers import (
    is_decimal_number,
    is_long,
    parse_double,
    parse_integer,
)
from tabflow.operators.columns import compute_once, named
from tabflow.sources.csv_lines import CsvFiles

_INFINITY_PATTERN = r"(?i)\A[+-]?inf(?:inity)?\z"

# Column types from narrowest to widest.
INFERRED_TYPES = ("long", "double", "string")


def infer_type_rank(value: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent ``value``.

    Nulls rank as ``double``, matching how pandas treats integer columns with missing values.
    """
    trimmed = F.trim(value)
    return (
        F.when(value.isNull(), 1)
        .when(is_long(trimmed), 0)
        .when(is_decimal_number(trimmed), 1)
        .otherwise(2)
    )


def _infer_column_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each string column, treating infinity as a double."""

    def max_type_rank(value: Column) -> Column:
        return F.max(
            F.when(value.rlike(_INFINITY_PATTERN), 1).otherwise(infer_type_rank(value))
        )

    ranks = df.agg(*(max_type_rank(named(name)) for name in df.columns)).first()
    return {
        name: INFERRED_TYPES[-1 if rank is None else rank]
        for name, rank in zip(df.columns, ranks)
    }


def _parse_value(text: Column, data_type: str) -> Column:
    if data_type == "double":
        return F.when(text.rlike(_INFINITY_PATTERN), text.try_cast("double")).otherwise(
            parse_double(text)
        )
    if data_type in ("int", "bigint", "long"):
        return parse_integer(text, data_type)
    return text.try_cast(data_type)


def _cast_column(name: str, data_type: str) -> Column:
    text = named(name)
    if data_type == "string":
        return text
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} is not a valid {data_type}: "), text)
    )
    value = F.coalesce(_parse_value(F.trim(text), data_type), cast_error)
    return F.when(text.isNotNull(), value).alias(name)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    null_words: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Read a file or a directory of files with the same columns, treating ``null_words`` as null.

    Columns not in ``column_types`` remain strings. If it is omitted, types are inferred from all
    values, which costs an extra pass. Large files are split across tasks even if quoted fields
    contain line breaks. A malformed record or an invalid cast fails the job, regardless of ANSI
    mode.
    """
    files = CsvFiles.scan(spark, path)
    header_summary = files.headers.select(
        F.min("header"), F.count_distinct(F.sort_array("header"))
    )
    header, num_distinct_headers = header_summary.first()
    if num_distinct_headers != 1:
        raise InputError(
            f"cannot load {path}: its files must all have the same columns"
        )
    records = compute_once(
        files.lines.where("line != ''"), fields=split_fields(F.col("line"))
    )
    error_message = F.format_string(
        "malformed record in line %d of %s", "line_number", "file_name"
    )
    is_valid = F.array_size("fields") <= F.array_size("header")
    validated_fields = F.when(is_valid, F.col("fields")).otherwise(
        F.raise_error(error_message)
    )

    def extract_field(name: str) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return unescape(replace_null_tokens(field, null_words)).alias(name)

    text_df = records.withColumn("fields", validated_fields).select(
        *map(extract_field, dict.fromkeys(header))
    )
    column_types = (
        _infer_column_types(text_df) if column_types is None else column_types
    )
    return text_df.select(
        *(
            _cast_column(name, column_types.get(name, "string"))
            for name in text_df.columns
        )
    )
