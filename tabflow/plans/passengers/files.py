"""Parsing and validation of uploaded passenger files, labelled or unlabelled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.screening import finish_screening
from tabflow.sources.tables import PASSENGERS
from tabflow.sources.uploads import has_header, read_typed

HEADERS = PASSENGERS.headers


def filter_passenger_files(files: DataFrame) -> DataFrame:
    """Filter uploads to the passengers dataset."""
    return files.filter(F.col("dataset") == "passengers")


def screen_passenger_files(
    files: DataFrame, only_unlabelled: bool = False
) -> DataFrame:
    """Parse and validate typed records from all passenger files, or only the unlabelled files."""
    file_flags = {"unlabelled": ~has_header(HEADERS["survived"]).eqNullSafe(True)}
    records = read_typed(
        filter_passenger_files(files), HEADERS, PASSENGERS.types, file_flags
    )
    selected = records.filter("unlabelled") if only_unlabelled else records
    return finish_screening(selected, "file_id", *HEADERS)
