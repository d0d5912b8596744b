"""Record counts and schema inference for uploaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import checkpoint
from tabflow.sources.csv_tables import INFERRED_TYPES, infer_type_rank
from tabflow.sources.releases import publish
from tabflow.sources.uploads import is_given, split_records

_FILE_COLUMNS = ("file_id", "dataset", "column_count")
_COUNT_COLUMNS = ("good_records", "short_records", "bad_records", "missing_fields")
_IS_VALID_RECORD = "record IS NOT NULL AND fault IS NULL"


def _count_records(files_df: DataFrame) -> DataFrame:
    """Return one row of counts for each file's valid records, plus one row per invalid record."""
    is_valid = F.expr(_IS_VALID_RECORD)
    is_invalid = F.col("fault").isNotNull()
    column_count = F.col("column_count")
    missing_count = column_count - F.array_size(F.filter("fields", is_given))
    reject_details = F.struct(
        "file_name", "line_number", "record", F.col("fault").alias("reason")
    )
    return (
        split_records(files_df)
        .withColumn("missing", F.when(is_valid, missing_count).otherwise(0))
        .groupBy(*_FILE_COLUMNS, F.when(is_invalid, reject_details).alias("bad"))
        .agg(
            F.count_if(is_valid).alias("good_records"),
            F.count_if(is_valid & (F.array_size("fields") < column_count)).alias(
                "short_records"
            ),
            F.count_if(is_invalid & (column_count > 0)).alias("bad_records"),
            F.sum("missing").alias("missing_fields"),
        )
    )


def audit_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish per-file counts of valid, short and invalid records and of missing fields.

    Invalid records are published unchanged to the ``rejected`` table. A file without a usable
    header has zero counts, and all of its lines are rejected.
    """
    counts_df = checkpoint(_count_records(files_df))
    audit_df = counts_df.groupBy(*_FILE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    rejected_df = counts_df.filter("bad IS NOT NULL").select(
        "file_id", "dataset", "bad.*"
    )
    with publish(files_df.sparkSession, output_dir) as release:
        published_df, _ = release.write_all(audit=audit_df, rejected=rejected_df)
    return published_df


def infer_file_schemas(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (long, double or string) per file and column from valid records.

    All columns default to string for a file with no valid records.
    """
    cells_df = split_records(files_df).select(
        "*", F.posexplode("header").alias("place", "column_name")
    )
    field = F.get("fields", "place")
    is_valid = F.expr(_IS_VALID_RECORD)
    value = F.when(is_given(field), field)
    max_type_rank = F.coalesce(
        F.max(F.when(is_valid, infer_type_rank(value))), F.lit(len(INFERRED_TYPES) - 1)
    )
    column_position = (F.col("place") + 1).alias("column_position")
    return cells_df.groupBy("file_id", column_position, "column_name").agg(
        F.get(F.lit(list(INFERRED_TYPES)), max_type_rank).alias("inferred_type"),
        F.count_if(is_valid & value.isNull()).alias("missing_fields"),
    )
