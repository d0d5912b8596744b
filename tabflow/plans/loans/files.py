"""Parse and validate uploaded loan files containing new loans and updates to existing ones."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.latest import last_row_per_key
from tabflow.operators.screening import kept, reject_rows, finish_screening
from tabflow.plans.loans.features import NUMERIC_FEATURES
from tabflow.sources.tables import LOAN_HISTORY
from tabflow.sources.uploads import has_header, read_typed

HEADERS = LOAN_HISTORY.headers

# Sort order for deduplicating changes to the same loan; the latest takes precedence.
CHANGE_ORDER = ("received_at", "file_id", "line_number")

_MISSING_HEADERS_PREFIX = "header lacks "


def filter_loan_files(files: DataFrame) -> DataFrame:
    """Return the uploads that belong to the loans dataset."""
    return files.filter(F.col("dataset") == "loans")


def _list_missing_headers(columns: Iterable[str]) -> Column:
    """Return the headers for ``columns`` that are missing from a file, comma-separated."""
    headers = [HEADERS[column] for column in columns]
    return F.concat_ws(
        ",", *(F.when(has_header(header), None).otherwise(header) for header in headers)
    )


def screen_loan_files(files: DataFrame) -> DataFrame:
    """Parse all loan files into typed records and validate them. Missing columns are null."""
    records = read_typed(filter_loan_files(files), HEADERS, LOAN_HISTORY.types)
    return finish_screening(records, "file_id", *HEADERS)


def align_numeric_columns(files: DataFrame) -> DataFrame:
    """Select numeric features in model order. Missing columns are 0; missing values stay null."""
    file_columns = {
        f"has_{name}": has_header(HEADERS[name]) for name in NUMERIC_FEATURES
    }
    file_columns["added_columns"] = _list_missing_headers(NUMERIC_FEATURES)
    records = kept(
        read_typed(filter_loan_files(files), HEADERS, LOAN_HISTORY.types, file_columns)
    )
    numeric_columns = [
        F.when(F.col(f"has_{name}"), F.col(name)).otherwise(0).alias(name)
        for name in NUMERIC_FEATURES
    ]
    return records.select("file_id", "loan_id", *numeric_columns, "added_columns")


def _file_rejection_reason() -> Column:
    """Return the rejection reason for a file whose missing columns would erase existing values."""
    return F.concat(
        F.lit(_MISSING_HEADERS_PREFIX),
        F.nullif(_list_missing_headers(HEADERS), F.lit("")),
    )


def refused_files(rejected: DataFrame) -> DataFrame:
    """Return the files that :func:`screen_changes` rejected for missing history columns."""
    header_errors = rejected.filter(F.col("reason").startswith(_MISSING_HEADERS_PREFIX))
    return header_errors.select("file_id", "file_name", "reason").distinct()


def screen_changes(files: DataFrame) -> DataFrame:
    """Parse and validate change records for the history, retaining the ``CHANGE_ORDER`` columns."""
    records = read_typed(
        filter_loan_files(files),
        HEADERS,
        LOAN_HISTORY.types,
        {"refusal": _file_rejection_reason()},
    )
    validated = reject_rows(
        records, F.col("refusal"), F.when(F.isnull("loan_id"), "Id is missing")
    )
    return finish_screening(validated, *HEADERS, *CHANGE_ORDER)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each loan."""
    return last_row_per_key(changes, ["loan_id"], CHANGE_ORDER)
