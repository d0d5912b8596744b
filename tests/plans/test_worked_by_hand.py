"""Tests for analytical queries, using synthetic rows and hand-calculated expected results."""

from datetime import date
from math import nan

import pytest

from tabflow.plans.loans import queries as loans
from tabflow.plans.passengers import queries as passengers
from tabflow.plans.regional import queries as regional
from tabflow.plans.uploads import queries as uploads
from tests.support import made_up
from tests.support.compare import assert_rows_equal
from tests.support.made_up import DEFAULT_APPLICANT, START_TIME, DEFAULT_PASSENGER

ALIASES = {"Nord": "North", "Nation": "All States/UTs"}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        aliases = [dict(alias_name=a, canonical_name=c) for a, c in ALIASES.items()]
        groups = [dict(profession="Baker", profession_group="Creative_Hospitality")]
        tables.update(state_aliases=aliases, profession_groups=groups)
        return query(spark, made_up.create_data_dir(tmp_path, **tables))

    return run_query


def march_date(day):
    return date(2024, 3, day)


def make_report_row(state, day, month=3, **metrics):
    date_str = day and f"{day}-{month}-2024"
    return dict(state_name=state, report_date=date_str, updated_on=date_str, **metrics)


def test_daily_totals_include_duplicates_and_null_states_and_forward_fill_gaps(run):
    cases = [
        *(
            make_report_row("North", 1, confirmed=amount, deaths=1)
            for amount in (10, 5)
        ),
        make_report_row(None, 1, confirmed=100),
        make_report_row("South", 2, confirmed=7),
        make_report_row("Nord", 9, confirmed=None, deaths=3),
        make_report_row("South", None, confirmed=999),
    ]
    expected = [(march_date(1), 115, 2, 1, 0, 115), (march_date(2), 7, 0, 1, 1, 22)]
    expected.append((march_date(9), 0, 3, 1, 1, 7))
    assert_rows_equal(run(regional.national_daily_totals, case_reports=cases), expected)


def test_growth_uses_daily_max_and_seven_calendar_day_window(run):
    totals = [(1, 10), (2, 24), (2, 20), (3, None), (8, 17), (9, 31)]
    cases = [make_report_row("North", day, confirmed=total) for day, total in totals]
    assert_rows_equal(
        run(regional.state_daily_growth, case_reports=cases).drop("state_name"),
        [
            (march_date(1), 10, None, None, None),
            (march_date(2), 24, 14, 1, 2.0),
            (march_date(8), 17, -7, 6, 1.0),
            (march_date(9), 31, 14, 1, 1.0),
        ],
    )


def test_positivity_uses_backward_asof_join_and_avoids_division_by_zero(run):
    cases = [make_report_row("North", day, confirmed=30) for day in (1, 2, 9)]
    samples = [(2, 0.0), (4, 10.0), (4, 20.0), (8, nan), (10, 99.0)]
    testing = [
        make_report_row("Nord", day, total_samples=total) for day, total in samples
    ]
    assert_rows_equal(
        run(
            regional.state_positivity_asof, case_reports=cases, testing_reports=testing
        ),
        [
            ("North", march_date(1), 30, None, None, None),
            ("North", march_date(2), 30, march_date(2), 0, None),
            ("North", march_date(9), 30, march_date(4), 20, 1.5),
        ],
    )


def test_month_end_snapshots_forward_fill_and_break_ties_by_lowest_row_id(run):
    testing = [
        make_report_row("North", 5, month=1, total_samples=total)
        for total in (4.0, 9.0)
    ]
    vaccination = [
        make_report_row("North", 1, total_doses=6.0),
        make_report_row("South", 2, total_individuals=2.0),
    ]
    tables = dict(testing_reports=testing, vaccination_reports=vaccination)
    assert_rows_equal(
        run(regional.state_summary_month_ends, **tables),
        [
            ("North", date(2024, 1, 31), 4, 0, 0),
            ("North", date(2024, 2, 29), 4, 0, 0),
            ("North", march_date(31), 4, 6, 0),
            ("South", march_date(31), 0, 0, 2),
        ],
    )


def test_top_ten_breaks_ties_by_name_and_allows_negative_counts(run):
    cases = [make_report_row(name, 1, confirmed=5) for name in "aBCDEFGHIJKK"] + [
        make_report_row("B", 2, cured=3)
    ]
    tied = [(march_date(1), rank, name, 5) for rank, name in enumerate("BCDEFGHIJ", 2)]
    expected = [(march_date(1), 1, "K", 10), *tied, (march_date(2), 1, "B", -3)]
    assert_rows_equal(
        run(regional.top_active_states_by_day, case_reports=cases), expected
    )


def test_reporting_gaps_and_lag_are_computed_per_feed(run):
    cases = [
        *(make_report_row("North", day) for day in (1, 1, 2, 6)),
        make_report_row("South", 9),
        make_report_row(None, 20),
    ]
    tables = dict(case_reports=cases, testing_reports=[make_report_row("North", 3)])
    assert_rows_equal(
        run(regional.feed_reporting_gaps, **tables),
        [
            ("cases", "North", march_date(1), march_date(6), 3, 1, 3, 3),
            ("cases", "South", march_date(9), march_date(9), 1, 0, 0, 0),
            ("testing", "North", march_date(3), march_date(3), 1, 0, 0, 0),
        ],
    )


def test_name_audit_suggests_canonical_name_of_most_frequent_variant(run):
    names = ["Nord", "Nord", " nord*", "Isle", "isle", "Nation", None]
    assert_rows_equal(
        run(
            regional.state_name_audit,
            case_reports=[make_report_row(name, None) for name in names],
        ),
        [
            ("Nord", 2, "North", "renamed", None),
            (" nord*", 1, " nord*", "kept", "North"),
            ("Isle", 1, "Isle", "kept", None),
            ("isle", 1, "isle", "kept", "Isle"),
            ("Nation", 1, "All States/UTs", "removed", None),
        ],
    )


def test_rollups_are_reconciled_only_when_national_and_state_doses_exist(run):
    doses = [("Nation", 1, 10.0), ("North", 1, 7.0), (None, 1, 8.0), ("South", 1, None)]
    doses += [("Nation", 2, 0.0), ("North", 2, 3.0), ("Nation", 3, 5.0)]
    vaccination = [
        make_report_row(state, day, total_doses=total) for state, day, total in doses
    ]
    assert_rows_equal(
        run(
            regional.vaccination_rollup_reconciliation, vaccination_reports=vaccination
        ),
        [
            (march_date(1), 10, 15, 3, 5, 0.5),
            (march_date(2), 0, 3, 1, 3, None),
            (march_date(3), 5, None, 0, None, None),
        ],
    )


def test_scoreboard_selects_metrics_independently_and_leaves_missing_values_null(run):
    cases = [
        make_report_row("North", None, confirmed=1, cured=30),
        make_report_row("North", 2, confirmed=20),
        make_report_row("North", 2, confirmed=99, deaths=5),
        make_report_row("South", 1, confirmed=0, deaths=1),
    ]
    tables = dict(
        testing_reports=[make_report_row("North", 1, total_samples=40.0)],
        vaccination_reports=[make_report_row("Isle", 1, total_doses=3.0)],
    )
    assert_rows_equal(
        run(regional.state_scoreboard, case_reports=cases, **tables),
        [
            ("North", 20, 30, 5, 40, None, -15, 0.25, 0.5),
            ("South", 0, None, 1, None, None, None, None, None),
            ("Isle", None, None, None, None, 3, None, None, None),
        ],
    )


def test_cleaning_ledger_accounts_for_every_raw_row(run):
    testing = [
        make_report_row("North", 1),
        make_report_row("North", None),
        make_report_row("Nation", 1),
        make_report_row("North", 32),
    ]
    testing.append(make_report_row("North", 1, total_samples=2.5))
    assert_rows_equal(
        run(
            regional.feed_cleaning_ledger,
            testing_reports=testing,
            case_reports=testing[:2],
        ),
        [
            ("cases", "kept", 2),
            ("testing", "kept", 1),
            ("testing", "dropped", 2),
            ("testing", "date is not a real d-m-yyyy date", 1),
            ("testing", "total_samples is not a whole number", 1),
        ],
    )


def test_schema_inference_widens_type_for_nulls_and_ignores_malformed_records(run):
    csv_texts = ["a,b,c,d\n 1,2,3.0,x\n-2,NA,4,\nx,x,x,x,x", "only", None]
    files = [dict(dataset="loans", csv_text=text) for text in csv_texts]
    assert_rows_equal(
        run(uploads.csv_schema_inference, csv_files=files),
        [
            (1, 1, "a", "long", 0),
            (1, 2, "b", "double", 1),
            (1, 3, "c", "double", 0),
            (1, 4, "d", "string", 1),
            (2, 1, "only", "string", 0),
        ],
    )


def test_segment_default_rates_fill_null_dimensions_and_include_subtotals(run):
    history = [
        dict(DEFAULT_APPLICANT, risk_flag=label, income=10 + label)
        for label in (0, 1, 9)
    ]
    rates_df = run(
        loans.loan_segment_default_rates, loan_history=[*history, dict(risk_flag=1)]
    )
    assert rates_df.count() == 15
    assert_rows_equal(
        rates_df.filter("(profession_group = '(all)') = (housing = '(all)')"),
        [
            ("Creative_Hospitality", "rented", "high risk zone", 2, 1, 0.5, 10.5),
            ("Creative_Hospitality", "rented", "(all)", 2, 1, 0.5, 10.5),
            ("Analyst_Consulting", "norent_noown", "unknown", 1, 1, 1.0, None),
            ("Analyst_Consulting", "norent_noown", "(all)", 1, 1, 1.0, None),
            ("(all)", "(all)", "high risk zone", 2, 1, 0.5, 10.5),
            ("(all)", "(all)", "unknown", 1, 1, 1.0, None),
            ("(all)", "(all)", "(all)", 3, 2, 2 / 3, 10.5),
        ],
    )


def test_drift_deduplicates_valid_requests_and_is_null_for_zero_stddev(run):
    history = [dict(DEFAULT_APPLICANT, age=age, risk_flag=0) for age in (30, 50, None)]
    ages = [(1, 70), (1, 70), (2, 50), (3, 9)]
    requests = [
        dict(DEFAULT_APPLICANT, request_id=request_id, age=age)
        for request_id, age in ages
    ]
    drift_df = run(
        loans.loan_request_drift, loan_history=history, loan_requests=requests
    )
    assert drift_df.count() == 19
    expected = [("age", 40.0, 10.0, 60.0, 2.0), ("house_rented", 1.0, 0.0, 1.0, None)]
    assert_rows_equal(drift_df.filter("feature IN ('age', 'house_rented')"), expected)


def test_income_quantiles_preserve_values_beyond_double_precision(run):
    incomes = {"North": [2**53 + 1], "South": [-(2**62) - 1, 5, 2**63 - 2]}
    history = [
        dict(state_name=s, income=n, risk_flag=0) for s in incomes for n in incomes[s]
    ]
    expected = [
        ("North", 0, 1, *incomes["North"] * 3),
        ("South", 0, 3, *incomes["South"]),
    ]
    assert_rows_equal(
        run(loans.approx_income_quantiles, loan_history=history), expected
    )


def test_cohort_age_imputation_includes_unlabelled_passengers(run):
    passenger_rows = [
        dict(DEFAULT_PASSENGER, survived=1, age=20.0),
        dict(DEFAULT_PASSENGER, survived=0, age=nan, fare=20.0),
        dict(DEFAULT_PASSENGER, survived=None, age=60.0),
        dict(DEFAULT_PASSENGER, survived=1, sex=None, age=None, sibsp=-1),
        dict(DEFAULT_PASSENGER, survived=1, pclass=None),
    ]
    expected = [
        (2, 0, 1, 2, 1, 0.5, 1, 30.0, 15.0),
        (2, -1, 0, 1, 1, 1.0, 0, None, None),
    ]
    assert_rows_equal(
        run(passengers.survival_cohort_rates, passengers=passenger_rows), expected
    )


def test_label_join_uses_latest_request_and_breaks_ties_by_highest_request_id(run):
    request_values = [
        (1, 1, 1),
        (2, 1, 3),
        (2, 1, 3),
        (3, 7, 2),
        (4, 0, 1),
        (5, -1, 1),
        (6, None, 1),
    ]
    requests = [
        dict(
            request_id=request_id,
            passenger_id=passenger_id,
            pclass=pclass,
            submitted_at=START_TIME,
        )
        for request_id, passenger_id, pclass in request_values
    ]
    tables = dict(
        passengers=[dict(survived=1), dict(survived=0)], passenger_requests=requests
    )
    assert_rows_equal(
        run(passengers.attach_request_labels, **tables).drop("sex", "embarked"),
        [
            (1, "both", 2, 2, 3, 1),
            (2, "passengers", 0, None, None, 0),
            (7, "requests", 1, 3, 2, None),
        ],
    )


def test_title_counts_include_every_passenger(run):
    names = [
        *(f"Roe, {title}. A" for title in ("Mr", "Mr", "Mlle", "Ms", "mr")),
        "Mr. Roe",
        None,
    ]
    labels = [1, 0, 1, None, 0, 1, 7]
    passenger_rows = [
        dict(full_name=name, survived=label) for name, label in zip(names, labels)
    ]
    assert_rows_equal(
        run(passengers.passenger_title_census, passengers=passenger_rows),
        [
            ("Mr", "Mr", 2, 2, 0.5),
            ("Mlle", "Rare", 1, 1, 1.0),
            ("Ms", "Miss", 1, 0, None),
            ("mr", "mr", 1, 1, 0.0),
            ("(none)", "(none)", 2, 1, 1.0),
        ],
    )
