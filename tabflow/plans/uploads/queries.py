"""Upload profiling queries over a data directory. Output goes to the session's shared directory."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.plans.uploads import profiles
from tabflow.session import make_scratch_path
from tabflow.sources.tables import CSV_FILES


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, short and malformed records and the missing values in each uploaded file."""
    return profiles.audit_files(
        CSV_FILES.read(spark, data_dir), make_scratch_path(spark, "file-audit")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from all values, without sampling."""
    return profiles.infer_file_schemas(CSV_FILES.read(spark, data_dir))
