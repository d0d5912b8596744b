"""CSV exports that round-trip without data loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabflow.operators.columns import named

# Multiline CSV files are not splittable (one task reads each), so cap the size of exported files.
_MAX_RECORDS_PER_FILE = 5_000_000

_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new directory as lossless CSV and return the data read back from it.

    Nulls are written as empty fields and empty strings as ``""``. Leading and trailing whitespace,
    quotes and line breaks are preserved.
    """
    if partition_by is not None:
        df = df.hint("rebalance", partition_by)
    writer = df.write.options(
        **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=_MAX_RECORDS_PER_FILE
    )
    writer.save(path, format="csv", partitionBy=partition_by)
    return read_export(df.sparkSession, path, df.schema)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`export_csv` using an explicit schema."""
    # Spark reads "" as null unless nullValue is set to something else. An unquoted empty field
    # is null regardless of nullValue.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_LOSSLESS_CSV_OPTIONS, nullValue=null_sentinel
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST").select(
        *map(named, schema.names)
    )
