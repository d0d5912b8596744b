"""Parse and validate regional feeds uploaded as CSV files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.csv_text import unescape
from tabflow.functions.numbers import coerce_text_to_long
from tabflow.operators.latest import latest_non_null, recency_rank
from tabflow.operators.lookup import Lookup
from tabflow.operators.ranking import add_row_numbers
from tabflow.operators.screening import REASON_COLUMN, SOURCE_COLUMN, finish_screening
from tabflow.plans.regional.feeds import (
    TESTING,
    VACCINATION,
    DateRule,
    parse_report_dates,
    normalise_state_names,
)
from tabflow.plans.regional.reports import METRICS, rank_by_samples
from tabflow.sources.uploads import FEED_FOLDERS, has_header, read_fields

# Maps each counter column to its CSV header.
COUNTER_HEADERS = {
    "confirmed": "Confirmed",
    "cured": "Cured",
    "deaths": "Deaths",
    "total_samples": "TotalSamples",
    "total_doses": "Total Doses Administered",
    "total_individuals": "Total Individuals Vaccinated",
}
_LONG_STATE_HEADER = "State/UnionTerritory"


def _infer_date_rule() -> Column:
    """Infer the date rule from the first matching header layout. Unmatched files have no dates."""
    return (
        F.when(has_header("Date") & has_header("Time"), DateRule.LENIENT.name)
        .when(has_header("Updated On"), DateRule.LENIENT_REQUIRED.name)
        .when(has_header("Date"), DateRule.STRICT.name)
        .otherwise(DateRule.LENIENT.name)
    )


def _read_feed_fields(
    files: DataFrame,
    counter_headers: Mapping[str, str],
    file_columns: Mapping[str, Column],
) -> DataFrame:
    rule = _infer_date_rule()
    headers = {
        "date_text": F.when(
            rule == DateRule.LENIENT_REQUIRED.name, "Updated On"
        ).otherwise("Date"),
        "state_name": F.when(
            has_header(_LONG_STATE_HEADER), _LONG_STATE_HEADER
        ).otherwise("State"),
        **counter_headers,
    }
    feed_files = files.filter(F.col("dataset").isin(*FEED_FOLDERS))
    return read_fields(feed_files, headers, {**file_columns, "rule": rule})


def screen_feed_files(
    files: DataFrame, aliases: Lookup, fill_missing: bool = True
) -> DataFrame:
    """Parse and validate all feed files, using the date rule inferred from each file's header.

    Counters absent from the header are null. Missing values are 0 if ``fill_missing``, else null.
    """
    file_columns = {
        f"has_{name}": has_header(header) for name, header in COUNTER_HEADERS.items()
    }
    records = parse_report_dates(
        _read_feed_fields(files, COUNTER_HEADERS, file_columns), F.col("rule")
    )

    def parse_counter(name: str) -> Column:
        fill_value = F.when(F.col(f"has_{name}") & fill_missing, 0)
        return F.coalesce(coerce_text_to_long(F.col(name)), fill_value).alias(name)

    metadata_columns = [
        "file_id",
        "line_number",
        "dataset",
        "report_date",
        "state_name",
    ]
    return finish_screening(
        normalise_state_names(records, aliases),
        *metadata_columns,
        *map(parse_counter, COUNTER_HEADERS),
    )


def screen_all_counters(files: DataFrame, aliases: Lookup) -> DataFrame:
    """Validate files like :func:`screen_feed_files`, returning a ``counters`` map keyed by header.

    All columns are counters except date and state, plus time and serial number in files with
    both Date and Time. ``record_number`` counts all records in a file, including invalid ones.
    """
    metadata_headers = F.lit(["Date", "Updated On", "State", _LONG_STATE_HEADER])
    timed_layout_headers = F.when(
        has_header("Date") & has_header("Time"), F.lit(["Time", "Sno"])
    )
    counter_names = F.array_except(
        "header",
        F.concat(metadata_headers, F.coalesce(timed_layout_headers, F.array())),
    )

    def parse_counter(name: Column) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return F.coalesce(coerce_text_to_long(unescape(field)), F.lit(0))

    counters = F.map_from_arrays("names", F.transform("names", parse_counter)).alias(
        "counters"
    )
    metadata_columns = [
        "file_id",
        "line_number",
        "dataset",
        "date_text",
        "state_name",
        "rule",
        REASON_COLUMN,
        SOURCE_COLUMN,
    ]
    records = _read_feed_fields(files, {}, {"names": counter_names}).select(
        *metadata_columns, counters
    )
    numbered = add_row_numbers(
        records, ["line_number"], within="file_id", name="record_number"
    )
    cleaned = normalise_state_names(
        parse_report_dates(numbered, F.col("rule")), aliases
    )
    output_columns = [
        "file_id",
        "record_number",
        "dataset",
        "report_date",
        "state_name",
        "counters",
    ]
    return finish_screening(cleaned, *output_columns)


def unpivot_counters(records: DataFrame) -> DataFrame:
    """Unpivot valid :func:`screen_all_counters` rows to ``counter_name`` and ``counter_value``."""
    exploded = records.select(
        "*", F.explode("counters").alias("counter_name", "counter_value")
    )
    key_columns = ["file_id", "record_number", "counter_name"]
    return exploded.select(
        *key_columns, "dataset", "report_date", "state_name", "counter_value"
    )


def summarise_records(records: DataFrame) -> DataFrame:
    """Return each state's latest samples, doses and individuals. Missing counters must be null.

    Files have no serial numbers, so ties on date are broken by the largest value. This makes the
    result independent of duplicate files and file order.
    """
    dataset = F.col("dataset")
    date = F.col("report_date")
    metrics = records.dropna(subset=["state_name"]).withColumns(
        {
            "samples": F.when(dataset == TESTING.name, F.col("total_samples")),
            "doses": F.when(dataset == VACCINATION.name, F.col("total_doses")),
            "individuals": F.when(
                dataset == VACCINATION.name, F.col("total_individuals")
            ),
        }
    )
    latest_values = [
        latest_non_null(name, recency_rank(date, F.bitwise_not(name)))
        for name in METRICS
    ]
    return rank_by_samples(metrics.groupBy("state_name").agg(*latest_values))
