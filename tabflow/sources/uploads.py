"""Parse uploaded CSV files, each according to its own header.

The input is either one row per file in the ``csv_files`` schema, or lines read from disk by
``csv_lines``, which also supports multiline quoted fields. Lines end in LF or CRLF; empty lines
and a leading byte-order mark are ignored. The first line is the header, and duplicate column names
resolve to the first occurrence. A record is malformed if it has a stray or unclosed quote or more
fields than the header. Fields are never trimmed, and missing trailing fields are null.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabflow.errors import InputError
from tabflow.functions.csv_text import NULL_TOKENS, parse_header, split_fields, unescape
from tabflow.functions.numbers import parse_double, parse_integer
from tabflow.operators.columns import compute_once
from tabflow.operators.screening import (
    REASON_COLUMN,
    SOURCE_COLUMN,
    reject_rows,
    start_screening,
    finish_screening,
)
from tabflow.sources.csv_lines import CsvFiles, is_csv
from tabflow.sources.releases import Release
from tabflow.sources.tables import CSV_FILES, Table

# Regional feeds, which also use a dash as a null token.
FEED_FOLDERS = ("cases", "testing", "vaccination")
FEED_DASH = "-"
FEED_NULL_WORDS = (*NULL_TOKENS, FEED_DASH)

_LINES_PER_BLOCK = 2_000
# Uploads up to about one block are parsed without a shuffle; larger ones are split across tasks.
_BLOCK_SIZE_BYTES = 200_000
# Marker columns for inputs with only small or only large uploads, to skip scanning for the other.
_ALL_SMALL, _ALL_LARGE = "all_small", "all_large"


def load_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Load a ``.parquet`` uploads table, or lines from ``<path>/<dataset>/*.csv`` of any size."""
    if path.rstrip("/").endswith(".parquet"):
        return CSV_FILES.load(spark, path)
    return CsvFiles.scan(spark, path).lines


def _is_large_upload() -> Column:
    return F.coalesce(F.octet_length("csv_text"), F.lit(0)) > _BLOCK_SIZE_BYTES


def _split_into_line_blocks(files_df: DataFrame) -> DataFrame:
    """Split the lines after each file's header into blocks of at most ``_LINES_PER_BLOCK``.

    A null sentinel follows the last line so that a file with no records still produces a block.
    """
    text = F.col("csv_text")
    text_without_bom = F.when(
        text.startswith("\ufeff"), F.substr(text, F.lit(2))
    ).otherwise(text)
    lines = F.split(F.replace(text_without_bom, F.lit("\r\n"), F.lit("\n")), "\n")
    header_line = F.get(F.array_remove("lines", ""), 0)
    split_df = files_df.withColumn("lines", lines).withColumn(
        "header_line", header_line
    )

    header_pos = F.coalesce(F.array_position("lines", F.col("header_line")), F.lit(0))
    sentinel_pos = F.coalesce(F.array_size("lines"), F.lit(0)) + 1
    block_starts = F.sequence(
        header_pos.cast("int") + 1, sentinel_pos, F.lit(_LINES_PER_BLOCK)
    )

    def build_block(start: Column) -> Column:
        # Inside a lambda, ``slice`` would copy all of the file's lines for every block.
        line_numbers = F.sequence(
            start, F.least(start + _LINES_PER_BLOCK - 1, sentinel_pos)
        )
        block = F.transform(
            line_numbers, lambda line_number: F.get("lines", line_number - 1)
        )
        return F.struct(start.alias("first_line"), block.alias("block"))

    file_columns = ["file_id", "dataset", "file_name", "received_at", "header"]
    with_header_df = compute_once(split_df, header=parse_header(F.col("header_line")))
    return with_header_df.select(
        *file_columns, F.inline_outer(F.transform(block_starts, build_block))
    )


def _explode_lines(
    files_df: DataFrame, file_columns: Mapping[str, Column]
) -> DataFrame:
    """Return one row per ``line`` with its ``line_number``. Only large uploads are shuffled."""
    if "line" in files_df.columns:
        return files_df.withColumns(file_columns)
    if _ALL_SMALL in files_df.columns:
        blocks_df = _split_into_line_blocks(files_df)
    else:
        large_blocks_df = _split_into_line_blocks(
            files_df.filter(_is_large_upload())
        ).repartition("file_id", "first_line")
        all_large = _ALL_LARGE in files_df.columns
        blocks_df = (
            large_blocks_df
            if all_large
            else large_blocks_df.union(
                _split_into_line_blocks(files_df.filter(~_is_large_upload()))
            )
        )
    return (
        blocks_df.withColumns(file_columns)
        .select("*", F.posexplode_outer("block").alias("line_offset", "line"))
        .withColumn("line_number", F.col("first_line") + F.col("line_offset"))
        .drop("block", "first_line", "line_offset")
    )


def split_records(
    files_df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per data line with ``header``, ``line_number``, ``record`` and ``fields``.

    ``fault`` holds the parse error, or null for a valid record. ``record`` is null for empty lines
    and files with no records, so every file appears in the output. ``extra_columns`` adds columns
    that depend only on the file and its header. Large files are parsed in parallel.
    """
    file_columns = {
        "null_words": F.lit(list(NULL_TOKENS)),
        "is_feed": F.col("dataset").isin(*FEED_FOLDERS),
        "column_count": F.coalesce(F.array_size("header"), F.lit(0)),
        **(extra_columns or {}),
    }
    record = F.when(F.col("line") != "", F.col("line"))
    lines_df = (
        _explode_lines(files_df, file_columns).withColumn("record", record).drop("line")
    )
    parse_error = (
        F.when(F.col("record").isNull(), None)
        .when(F.col("column_count") == 0, "badly quoted header")
        .when(F.col("fields").isNull(), "stray or unclosed quote")
        .when(
            F.array_size("fields") > F.col("column_count"),
            "more fields than the header",
        )
    )
    return compute_once(lines_df, fields=split_fields(F.col("record"))).withColumn(
        "fault", parse_error
    )


def is_given(field: Column) -> Column:
    """Check that a :func:`split_records` field is not a null token; null if the field is absent."""
    return ~(
        F.array_contains("null_words", field)
        | (F.col("is_feed") & (field == FEED_DASH))
    )


def has_header(name: str) -> Column:
    """Check whether a file's header contains this exact name; for use in ``extra_columns``."""
    return F.array_contains("header", name)


def read_fields(
    files_df: DataFrame,
    headers: Mapping[str, str | Column],
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return screened records with one string column per entry in ``headers``.

    ``headers`` maps output columns to CSV header names. A missing field or header yields null.
    Malformed records are rejected with their source file, line number and raw text.
    """
    field_indexes = {
        name: F.array_position("header", header).cast("int") - 1
        for name, header in headers.items()
    }
    records_df = split_records(
        files_df, {**field_indexes, **(extra_columns or {})}
    ).filter("record IS NOT NULL")
    fields = {name: F.get("fields", name) for name in headers}
    values = {
        name: F.when(is_given(field), unescape(field)) for name, field in fields.items()
    }
    source_columns = ["file_id", "dataset", "file_name", "line_number", "record"]
    return start_screening(
        compute_once(records_df, **values), source_columns, F.col("fault")
    )


def read_typed(
    files_df: DataFrame,
    headers: Mapping[str, str],
    types: Mapping[str, str],
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Cast the output of :func:`read_fields` to ``types``, rejecting records that fail to cast."""
    typed_names = {name: f"typed_{name}" for name in headers if types[name] != "string"}
    cast_exprs, cast_errors = {}, []
    for name, typed_name in typed_names.items():
        text, dtype = F.col(name), types[name]
        cast_exprs[typed_name] = (
            parse_double(text) if dtype == "double" else parse_integer(text, dtype)
        )
        cast_failed = text.isNotNull() & F.col(typed_name).isNull()
        cast_errors.append(
            F.when(cast_failed, f"{headers[name]} is not a valid {dtype}")
        )
    records_df = reject_rows(
        compute_once(read_fields(files_df, headers, extra_columns), **cast_exprs),
        *cast_errors,
    )
    return records_df.drop(*typed_names).withColumnsRenamed(
        {typed_name: n for n, typed_name in typed_names.items()}
    )


def write_records(
    release: Release,
    name: str,
    files_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    *partition_by: str,
) -> DataFrame:
    """Parse uploads once, write the ``name`` and ``rejected`` tables, and return the valid rows.

    ``parse`` converts files to screened records. Small uploads need one scan and no shuffle. A
    second scan handles large uploads, and runs only if the first scan finds any.
    """

    def parse_and_write(input_df: DataFrame) -> DataFrame:
        screened_df = parse(input_df)
        data_columns = screened_df.drop(REASON_COLUMN, SOURCE_COLUMN).columns
        source_columns = screened_df.schema[SOURCE_COLUMN].dataType.names
        is_valid = F.col(REASON_COLUMN).isNull()
        column_exprs = {
            column: F.col(SOURCE_COLUMN)[column] for column in source_columns
        }
        column_exprs |= {
            c: F.when(is_valid, F.col(c)).otherwise(column_exprs[c])
            for c in source_columns
            if c in data_columns
        }
        routed_df = screened_df.withColumns(
            {**column_exprs, "table": F.when(is_valid, name).otherwise("rejected")}
        )
        columns_by_table = {
            name: data_columns,
            "rejected": [*source_columns, REASON_COLUMN],
        }
        return release.write_split(
            routed_df.drop(SOURCE_COLUMN), columns_by_table, *partition_by
        )[0]

    if "line" in files_df.columns:
        return parse_and_write(files_df)
    observation = Observation()
    observed_df = files_df.observe(
        observation, F.count_if(_is_large_upload()).alias("large")
    )
    written_df = parse_and_write(
        observed_df.filter(~_is_large_upload()).withColumn(_ALL_SMALL, F.lit(True))
    )
    if observation.get.get("large"):
        return parse_and_write(
            files_df.filter(_is_large_upload()).withColumn(_ALL_LARGE, F.lit(True))
        )
    return written_df


def load_validated_table(release: Release, table: Table, path: str) -> DataFrame:
    """Load an input table. CSV is parsed once and staged in the release with its ``rejected`` rows.

    Column order may vary between files, and columns may use their declared names or their
    ``headers`` aliases. Raises :class:`InputError` if a file is missing a column.
    """
    if not is_csv(release.spark, path):
        return table.load(release.spark, path)
    csv_files = CsvFiles.scan(release.spark, path)

    def match_common_header(header: str) -> Column:
        return F.when(F.every(has_header(header).eqNullSafe(True)), header)

    header_exprs = (
        F.coalesce(match_common_header(h), match_common_header(n))
        for n, h in table.headers.items()
    )
    headers = dict(zip(table.headers, csv_files.headers.agg(*header_exprs).first()))
    if missing := [
        table.headers[name] for name, header in headers.items() if header is None
    ]:
        raise InputError(
            f"cannot load {table.name}: a header in {path} lacks {', '.join(missing)}"
        )

    def parse(df: DataFrame) -> DataFrame:
        return finish_screening(read_typed(df, headers, table.types), *headers)

    lines_df = csv_files.lines.withColumn("dataset", F.lit(table.name))
    return write_records(release, table.name, lines_df, parse)
