"""Tests for the regional jobs, using synthetic reports and hand-calculated expected results."""

from datetime import date
from math import nan
from pathlib import Path

import pytest

from tabflow.errors import FeedValidationError, InputError
from tabflow.plans.regional import jobs, queries
from tabflow.plans.regional.feeds import TESTING
from tabflow.sources.releases import get_current_release, find_latest_release
from tests.support import made_up
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopped_before_publishing

JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)

INPUT_TABLES = dict(
    state_aliases=[
        dict(alias_name="Nroth", canonical_name="North"),
        dict(alias_name="Nation", canonical_name="All States/UTs"),
    ],
    case_reports=[
        dict(
            state_name="Nroth",
            report_date="1/2/2024",
            confirmed=1200,
            cured=100,
            deaths=None,
        ),
        dict(state_name="North", report_date="soon", confirmed=1, cured=2, deaths=3),
        dict(
            state_name="North",
            report_date="31/1/2024",
            confirmed=900,
            cured=50,
            deaths=5,
        ),
        dict(
            state_name="South", report_date="2024-1-31", confirmed=70, cured=0, deaths=7
        ),
        dict(state_name="Nation", report_date="9/9/2024", confirmed=9999),
    ],
    testing_reports=[
        dict(state_name="North", report_date="31-1-2024", total_samples=10.0),
        dict(state_name="North", report_date="1-2-2024", total_samples=nan),
        dict(state_name="Nation", report_date="2/2/2024", total_samples=30.0),
        dict(state_name="Nroth", report_date="3-2-2024", total_samples=40.5),
        dict(state_name="Nation", report_date="3-2-2024", total_samples=50.5),
        dict(state_name="North", report_date=" ", total_samples=60.5),
    ],
    vaccination_reports=[
        dict(state_name="West", updated_on="31/1/2024", total_doses=8.0)
    ],
    csv_files=[
        dict(
            dataset="cases",
            csv_text="Date,Time,State,Confirmed,Cured,Deaths\n1/2/2024,,Nroth,1200,100,-\n"
            "soon,,North,1,2,3\n31/1/2024,,North,900,50,5\n2024-1-31,,South,70,0,7\n",
        ),
        dict(
            dataset="testing",
            csv_text="Date,State,TotalSamples\n31-1-2024,North,10\n1-2-2024,North,\n",
        ),
        dict(
            dataset="vaccination",
            csv_text="Updated On,State,Total Doses Administered\n31/1/2024,West,8\n",
        ),
    ],
)
EXPECTED_REPORT = [
    ("national", 1, "confirmed", None, FEB_1, 1200),
    ("national", 1, "deaths", None, FEB_1, 0),
    ("national", 1, "doses", None, JAN_31, 8),
    ("series", 1, "confirmed", "North", JAN_31, 900),
    ("series", 1, "cured", "North", JAN_31, 50),
    ("series", 1, "active", "North", JAN_31, 845),
    ("series", 2, "confirmed", "North", FEB_1, 1200),
    ("series", 2, "cured", "North", FEB_1, 100),
    ("series", 2, "active", "North", FEB_1, 1100),
    ("series", 3, "confirmed", "North", None, 1),
    ("series", 3, "cured", "North", None, 2),
    ("series", 3, "active", "North", None, -4),
    ("latest", 1, "samples", "North", None, 10),
    ("latest", 1, "doses", "North", None, 0),
    ("latest", 1, "individuals", "North", None, 0),
    ("latest", 2, "samples", "West", None, 0),
    ("latest", 2, "doses", "West", None, 8),
    ("latest", 2, "individuals", "West", None, 0),
]


@pytest.fixture(scope="module")
def feeds_dir(tmp_path_factory):
    return made_up.create_data_dir(tmp_path_factory.mktemp("feeds"), **INPUT_TABLES)


def create_data_dir_without_columns(data_dir, **dropped_columns):
    for name, rows in INPUT_TABLES.items():
        table = made_up.make_arrow_table(name, rows)
        made_up.append_table_file(
            data_dir, name, table.drop_columns(dropped_columns.get(name, []))
        )
    return str(data_dir)


def test_rerun_after_interruption_publishes_complete_report(spark, feeds_dir, output):
    with stopped_before_publishing():
        jobs.run_report(spark, feeds_dir, output)
    assert find_latest_release(spark, output) is None
    assert_rows_equal(jobs.run_report(spark, feeds_dir, output), EXPECTED_REPORT)
    release = get_current_release(spark, output)
    assert_rows_equal(release.read("states"), [("North", 1, True), ("South", 2, False)])
    assert release.read("rejected_testing").count() == 2


def test_selected_state_is_configurable(spark, feeds_dir, output):
    series_df = jobs.run_report(spark, feeds_dir, output, "South").filter(
        "metric = 'active'"
    )
    assert_rows_equal(series_df, [("series", 1, "active", "South", JAN_31, 63)])


def test_report_from_files_matches_report_from_tables(spark, feeds_dir):
    assert_rows_equal(
        queries.regional_report_from_files(spark, feeds_dir), EXPECTED_REPORT
    )


def test_rejected_rows_are_quarantined_unchanged(spark, feeds_dir, output):
    jobs.clean_feed(spark, feeds_dir, output, TESTING)
    rejected_df = get_current_release(spark, output).read("rejected")
    assert rejected_df.columns == [*TESTING.table.types, "reason"]
    assert_rows_equal(
        rejected_df.select("report_date", "state_name", "total_samples", "reason"),
        [
            ("2/2/2024", "Nation", 30.0, "date is not a real d-m-yyyy date"),
            ("3-2-2024", "Nroth", 40.5, "total_samples is not a whole number"),
        ],
    )


def test_strict_mode_raises_and_reports_first_invalid_row(spark, feeds_dir, output):
    with pytest.raises(
        FeedValidationError, match="testing .* report_date .* first in row 3"
    ):
        jobs.run_report(spark, feeds_dir, output, strict=True)
    assert not Path(output).exists()


def test_feed_load_failure_publishes_nothing(spark, tmp_path, output):
    data_dir = create_data_dir_without_columns(
        tmp_path, vaccination_reports=["site_count"]
    )
    with pytest.raises(
        InputError, match="vaccination_reports: column site_count is missing"
    ):
        jobs.run_report(spark, data_dir, output)
    assert not Path(output).exists()


@pytest.mark.parametrize("absent", ["updated_on", "total_doses"])
def test_national_totals_tolerate_missing_columns(spark, tmp_path, absent):
    data_dir = create_data_dir_without_columns(
        tmp_path, case_reports=["deaths"], vaccination_reports=[absent]
    )
    totals_df = queries.national_summary(spark, data_dir)
    assert_rows_equal(totals_df, [(FEB_1, 1200, 0, None, None, "1,200", "0", "N/A")])


def test_second_export_replaces_first(spark, feeds_dir, output):
    series_df = queries.state_case_series(spark, feeds_dir)
    jobs.export_series(series_df, output)
    jobs.export_series(series_df.filter("report_date IS NULL"), output)
    (file,) = Path(get_current_release(spark, output).path("series")).glob("*/*.csv")
    assert file.parent.name == "report_month=undated"
    assert (
        file.read_text()
        == "State,Position,Date,Confirmed,Cured,Active\nNorth,3,,1,2,-4\n"
    )
