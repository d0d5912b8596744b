"""Read CSV files of any size in parallel as line-numbered records.

Spark's CSV source reads each file in a single task if quoted fields may contain line breaks. This
module reads the files as splittable text instead. A first pass records each split's line count,
each file's header, and the few lines with an odd quote count, which are the only ones that can open
or close a multiline field. These identify the lines to merge, so no other lines are shuffled.
"""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.errors import InputError
from tabflow.functions.csv_text import ends_inside_quotes, parse_header, split_fields
from tabflow.operators.lookup import Lookup
from tabflow.operators.ranking import add_row_numbers
from tabflow.session import checkpoint
from tabflow.sources.storage import StoragePath, escape_glob

# A quote still open after this many lines is treated as unclosed, and its line as malformed.
MAX_RECORD_LINES = 100_000

_FILE_METADATA_COLUMNS = ("file_id", "dataset", "file_name", "received_at", "header")


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a ``.csv`` file or a directory containing any."""
    csv_glob = StoragePath(spark, f"{escape_glob(path)}/*.csv")
    return path.endswith(".csv") or any(csv_glob.matches_descending())


@dataclass(frozen=True)
class CsvFiles:
    """The distinct ``headers`` and the ``lines`` of a set of CSV files.

    Each line carries its file's ``file_id``, ``dataset`` (parent directory name), ``file_name``,
    ``received_at`` and ``header``. A multiline record is merged into one ``line`` with its starting
    ``line_number``. ``line`` is null for the header and any lines before it.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def scan(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Scan a single file, or all ``.csv`` files under a directory recursively."""
        raw_lines = _read_raw_lines(spark, path)
        markers = checkpoint(_build_line_markers(raw_lines))
        split_lookup = Lookup.of_many(_build_split_metadata(markers))
        odd_quote_lines = _add_line_numbers(
            markers.filter("odd_place IS NOT NULL"), split_lookup
        )
        numbered_lines = _add_line_numbers(raw_lines, split_lookup)
        data_line = F.when(F.col("line_number") > F.col("header_number"), F.col("line"))
        path_segments = F.split("path", "/")
        lines = numbered_lines.select(
            F.xxhash64("path").alias("file_id"),
            _decode_path_segment(F.element_at(path_segments, -2)).alias("dataset"),
            _decode_path_segment(F.element_at(path_segments, -1)).alias("file_name"),
            "received_at",
            "header",
            "line_number",
            data_line.alias("line"),
        )
        if not markers.filter("odd_place IS NOT NULL").isEmpty():
            lines = _merge_multiline_records(
                lines,
                _find_multiline_spans(
                    odd_quote_lines.filter("line_number > header_number")
                ),
            )
        headers = split_lookup.table.select("split.header").distinct()
        return cls(
            headers, lines.withColumn("line", _strip_carriage_return(F.col("line")))
        )


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its input split metadata. ``place`` is consecutive within a split."""
    try:
        text_df = spark.read.text(
            path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        )
    except (PySparkException, Py4JJavaError) as exc:
        raise InputError(f"cannot load {path}: it is absent or unreadable") from exc
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def _decode_path_segment(segment: Column) -> Column:
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _build_line_markers(raw_lines: DataFrame) -> DataFrame:
    """Return one row per line with an odd quote count, plus summary rows for the other lines.

    Each split has up to two summary rows: one for empty lines and one for non-empty lines.
    """
    has_odd_quotes = F.when(
        F.col("line").contains('"'), F.regexp_count("line", F.lit('"')) % 2 == 1
    )
    odd_quote_line_id = F.when(has_odd_quotes, F.col("place")).alias("odd_place")
    return raw_lines.groupBy(
        "path", "start", odd_quote_line_id, F.col("line").isin("", "\r").alias("empty")
    ).agg(
        F.count("*").alias("lines"),
        F.min("place").alias("place"),
        F.min_by("line", "place").alias("line"),
    )


def _split_key() -> Column:
    return F.concat_ws(" ", "start", "path")


def _build_split_metadata(markers: DataFrame) -> DataFrame:
    """Return each split's file header and the offset that converts ``place`` to a line number."""
    splits = markers.groupBy("path", "start").agg(
        F.sum("lines").alias("lines"),
        F.min("place").alias("place"),
        F.min(F.when(~F.col("empty"), F.struct("place", "line"))).alias("first"),
    )
    cumulative_window = Window.partitionBy("path").orderBy("start")
    offset = (
        F.sum("lines").over(cumulative_window) - F.col("lines") - F.col("place") + 1
    )
    first_line = F.struct(
        (F.col("first.place") + F.col("shift")).alias("number"), "first.line"
    )
    header = F.min(F.when(F.col("first").isNotNull(), first_line)).over(
        Window.partitionBy("path")
    )
    metadata = F.struct(
        "shift",
        parse_header(_strip_carriage_return(F.col("header.line"))).alias("header"),
        F.col("header.number").alias("header_number"),
    )
    splits_with_header = splits.withColumn("shift", offset).withColumn("header", header)
    return splits_with_header.select(_split_key().alias("key"), metadata.alias("split"))


def _add_line_numbers(lines: DataFrame, split_lookup: Lookup) -> DataFrame:
    enriched = split_lookup.attach(lines, _split_key(), "split").select("*", "split.*")
    return enriched.withColumn("line_number", F.col("place") + F.col("shift"))


def _find_multiline_spans(odd_quote_lines: DataFrame) -> DataFrame:
    """Find the ``first`` and ``last`` line number of each multiline record.

    A candidate line opens a quoted field unless it closes the previous one, so consecutive
    candidates alternate between opening and closing. Runs are found from the difference of two row
    numbers (gaps and islands), which avoids sorting a whole file in one task.
    """
    can_open_field = ends_inside_quotes(F.col("line")).alias("opens")
    events = odd_quote_lines.select(
        F.xxhash64("path").alias("file_id"), "line_number", can_open_field
    )
    events = add_row_numbers(events, ["file_id", "line_number"], name="number")
    runs = add_row_numbers(
        events.filter("opens"), ["number"], name="among_opening"
    ).withColumn("run", F.col("number") - F.col("among_opening"))
    run_starts = runs.groupBy("file_id", "run").agg(F.min("number").alias("run_start"))
    opening_lines = runs.join(run_starts, ["file_id", "run"]).filter(
        "(number - run_start) % 2 = 0"
    )
    return (
        opening_lines.selectExpr(
            "file_id", "number + 1 AS number", "line_number AS first"
        )
        .join(events.withColumnRenamed("line_number", "last"), ["file_id", "number"])
        .filter(F.col("last") - F.col("first") < MAX_RECORD_LINES)
    )


def _merge_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each span's lines into one record, or keep them separate if it would be malformed."""
    join_key = F.concat_ws(" ", "file_id", "line_number")
    span_lines = spans.withColumn("line_number", F.explode(F.sequence("first", "last")))
    tagged_lines = Lookup.of_many(
        span_lines.select(join_key.alias("key"), "first")
    ).attach(lines, join_key, "first")
    parts = F.sort_array(F.collect_list(F.struct("line_number", "line"))).alias("parts")
    merged_text = F.array_join("parts.line", "\n")
    merged_record = F.array(
        F.struct(F.col("first").alias("line_number"), merged_text.alias("line"))
    )
    span_records = F.when(
        split_fields(_strip_carriage_return(merged_text)).isNotNull(), merged_record
    ).otherwise(F.col("parts"))
    grouped = (
        tagged_lines.filter("first IS NOT NULL")
        .groupBy(*_FILE_METADATA_COLUMNS, "first")
        .agg(parts)
    )
    records = grouped.select(*_FILE_METADATA_COLUMNS, F.inline(span_records))
    return tagged_lines.filter("first IS NULL").drop("first").union(records)
