"""Compare every SQL-expressible query with DuckDB on the sample tables plus edge-case rows."""

import pytest

from tabflow.plans.loans import duckdb_sql as loans_sql
from tabflow.plans.loans import queries as loans
from tabflow.plans.passengers import duckdb_sql as passengers_sql
from tabflow.plans.passengers import queries as passengers
from tabflow.plans.regional import duckdb_sql as regional_sql
from tabflow.plans.regional import queries as regional
from tabflow.plans.uploads import duckdb_sql as uploads_sql
from tabflow.plans.uploads import queries as uploads
from tabflow.recipes import cleaning, encoding, modelling, shaping
from tabflow.recipes import duckdb_sql as recipes_sql
from tabflow.streaming import duckdb_sql as streams_sql
from tabflow.streaming import queries as streams
from tests.support.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    regional.regional_report_job: regional_sql.REGIONAL_REPORT,
    regional.state_summary_from_files: regional_sql.STATE_SUMMARY_FROM_FILES,
    regional.clean_feed_file_counters: regional_sql.FEED_FILE_COUNTERS,
    regional.ingest_feed_files: regional_sql.FEED_FILE_RECORDS,
    regional.clean_case_reports: regional_sql.CLEAN_CASE_REPORTS,
    regional.clean_testing_reports: regional_sql.CLEAN_TESTING_REPORTS,
    regional.clean_vaccination_reports: regional_sql.CLEAN_VACCINATION_REPORTS,
    regional.clean_reports: regional_sql.CLEAN_REPORTS,
    regional.national_summary: regional_sql.NATIONAL_SUMMARY,
    regional.latest_case_snapshot: regional_sql.LATEST_CASE_SNAPSHOT,
    regional.state_case_series: regional_sql.STATE_CASE_SERIES,
    regional.state_series: regional_sql.STATE_SERIES,
    regional.state_choices: regional_sql.STATE_CHOICES,
    regional.latest_state_summary: regional_sql.LATEST_STATE_SUMMARY,
    regional.state_scoreboard: regional_sql.STATE_SCOREBOARD,
    regional.report_csv_export: regional_sql.SERIES_BY_MONTH,
    regional.testing_corrections_upsert: regional_sql.CURRENT_TESTING,
    regional.latest_state_summary_merge: regional_sql.LATEST_FIGURES_WITH_DATES,
    regional.national_daily_totals: regional_sql.NATIONAL_DAILY_TOTALS,
    regional.state_daily_growth: regional_sql.STATE_DAILY_GROWTH,
    regional.state_positivity_asof: regional_sql.STATE_POSITIVITY_ASOF,
    regional.state_summary_month_ends: regional_sql.STATE_SUMMARY_MONTH_ENDS,
    regional.top_active_states_by_day: regional_sql.TOP_ACTIVE_STATES_BY_DAY,
    regional.feed_cleaning_ledger: regional_sql.FEED_CLEANING_LEDGER,
    regional.strict_feed_check: regional_sql.STRICT_FEED_CHECK,
    regional.vaccination_rollup_reconciliation: regional_sql.VACCINATION_ROLLUP_RECONCILIATION,
    regional.feed_reporting_gaps: regional_sql.FEED_REPORTING_GAPS,
    regional.state_name_audit: regional_sql.STATE_NAME_AUDIT,
    streams.stream_feed_file_ingest: streams_sql.LOADED_DAYS,
    streams.stream_latest_state_summary: streams_sql.CURRENT_METRICS,
    streams.stream_national_totals: streams_sql.REPORTED_DAILY_TOTALS,
    streams.stream_cases_with_testing: streams_sql.SAME_DAY_POSITIVITY,
    uploads.csv_load_audit: uploads_sql.CSV_LOAD_AUDIT,
    uploads.csv_schema_inference: uploads_sql.CSV_SCHEMA_INFERENCE,
    loans.ingest_loan_files: loans_sql.LOAN_FILE_RECORDS,
    loans.align_loan_file_columns: loans_sql.ALIGNED_FILE_NUMBERS,
    loans.validate_loan_requests: loans_sql.REQUEST_VIOLATIONS,
    loans.loan_location_risk: loans_sql.LOCATION_RISK,
    loans.loan_form_choices: loans_sql.FORM_CHOICES,
    loans.loan_target_encoding: loans_sql.TARGET_ENCODING,
    loans.loan_features: loans_sql.LOAN_FEATURES,
    loans.loan_request_features: loans_sql.REQUEST_FEATURES,
    loans.score_with_given_weights: loans_sql.SCORECARD_SCORES,
    loans.loan_history_upsert: loans_sql.MERGED_HISTORY,
    loans.loan_location_risk_refresh: loans_sql.REFRESHED_LOCATION_RISK,
    loans.loan_segment_default_rates: loans_sql.SEGMENT_DEFAULT_RATES,
    loans.loan_mode_imputation: loans_sql.LOANS_FILLED_WITH_MODES,
    loans.loan_request_drift: loans_sql.REQUEST_DRIFT,
    streams.stream_request_rejections: streams_sql.HOURLY_REJECTIONS,
    streams.stream_location_risk: streams_sql.CURRENT_LOCATION_RISK,
    passengers.ingest_passenger_files: passengers_sql.PASSENGER_FILE_RECORDS,
    passengers.validate_passenger_requests: passengers_sql.REQUEST_VIOLATIONS,
    passengers.passenger_encoder_state: passengers_sql.ENCODER_STATE,
    passengers.fitted_one_hot_tables: passengers_sql.SET_FLAG_COLUMNS,
    passengers.passenger_features: passengers_sql.PASSENGER_FEATURES,
    passengers.passenger_request_features: passengers_sql.REQUEST_FEATURES,
    passengers.survival_cohort_rates: passengers_sql.COHORT_RATES,
    passengers.passenger_title_census: passengers_sql.TITLE_CENSUS,
    passengers.attach_request_labels: passengers_sql.REQUESTS_WITH_OUTCOMES,
    cleaning.impute_group_median: recipes_sql.IMPUTED_AGES,
    shaping.request_table: recipes_sql.DISTINCT_APPLICATIONS,
    shaping.write_report: recipes_sql.LATEST_CASE_METRICS,
    shaping.select_columns: recipes_sql.LOAN_NUMERIC_FEATURES,
    shaping.drop_columns: recipes_sql.PASSENGERS_WITHOUT_TEXT,
    shaping.rename_columns: recipes_sql.RENAMED_VACCINATION,
    shaping.filter_equals: recipes_sql.PREFERRED_STATE_LOANS,
    shaping.exclude_values: recipes_sql.VACCINATION_STATE_ROWS,
    shaping.drop_null_rows: recipes_sql.DATED_VACCINATION_ROWS,
    shaping.align_columns: recipes_sql.ALIGNED_APPLICATIONS,
    shaping.full_outer_join: recipes_sql.POSITIVES_AND_SITES,
    shaping.lookup_join: recipes_sql.APPLICATION_CITY_RATES,
    shaping.append_columns: recipes_sql.OUTCOMES_AND_REQUEST_COUNTS,
    shaping.latest_snapshot: recipes_sql.LATEST_VACCINATION_DAY,
    shaping.global_max: recipes_sql.LATEST_TESTING_DATE,
    shaping.global_sum: recipes_sql.CASE_CONTROL_TOTALS,
    shaping.group_target_mean: recipes_sql.CITY_RATES,
    shaping.latest_non_null_per_key: recipes_sql.LATEST_VACCINATION_METRICS,
    shaping.distinct_sorted: recipes_sql.SORTED_PROFESSIONS,
    shaping.sort_rows: recipes_sql.LOANS_BY_INCOME,
    cleaning.validate_rows: recipes_sql.PASSENGER_VIOLATIONS,
    cleaning.canonicalize_values: recipes_sql.CANONICAL_STATE_NAMES,
    cleaning.coerce_text_to_int: recipes_sql.RESIDENT_CASE_COUNTS,
    cleaning.fill_zero_as_int: recipes_sql.INTEGER_SAMPLE_COUNTS,
    cleaning.impute_mode: recipes_sql.IMPUTED_PORTS,
    cleaning.parse_date_dayfirst: recipes_sql.CASE_DATES,
    cleaning.parse_date_strict: recipes_sql.TESTING_DATES,
    cleaning.extract_title: recipes_sql.PASSENGER_TITLES,
    cleaning.derive_arithmetic: recipes_sql.ACTIVE_CASES,
    cleaning.derive_ratio: recipes_sql.FARES_PER_PERSON,
    cleaning.format_thousands: recipes_sql.FORMATTED_CONFIRMED_COUNTS,
    cleaning.format_percent: recipes_sql.FORMATTED_STATE_RATES,
    encoding.indicator_flag: recipes_sql.HOUSING_FLAGS,
    encoding.encode_codes: recipes_sql.CATEGORY_CODES,
    encoding.group_categories: recipes_sql.BORROWER_GROUPS,
    encoding.collapse_rare: recipes_sql.COLLAPSED_TITLES,
    encoding.one_hot_declared_levels: recipes_sql.CITY_ZONE_FLAGS,
    encoding.target_encode_train: recipes_sql.LOAN_CITY_SCORES,
    encoding.target_encode_apply: recipes_sql.APPLICATION_CITY_SCORES,
    encoding.bin_right_closed: recipes_sql.CITY_ZONES,
    modelling.predict_probability: recipes_sql.SCORECARD_PROBABILITIES,
    modelling.predict_class: recipes_sql.SCORECARD_CLASSES,
    modelling.label_outcome: recipes_sql.SCORECARD_LABELS,
    modelling.accuracy: recipes_sql.SCORECARD_ACCURACY,
}

# Queries that compute statistics from their input, or return rows, even when the input is empty.
EMPTY_INPUT_QUERIES = [
    regional.regional_report_job,
    regional.latest_case_snapshot,
    regional.report_csv_export,
    regional.testing_corrections_upsert,
    regional.state_summary_month_ends,
    regional.feed_reporting_gaps,
    regional.strict_feed_check,
    loans.loan_location_risk_refresh,
    loans.loan_request_drift,
    passengers.passenger_features,
    streams.stream_cases_with_testing,
]


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir), empty_dir, REFERENCE_SQL_BY_QUERY[query]
    )
