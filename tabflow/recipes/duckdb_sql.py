"""DuckDB SQL equivalents of the recipes that do not require a fitted model."""

from tabflow.plans.loans import duckdb_sql as loans
from tabflow.plans.passengers import duckdb_sql as passengers
from tabflow.plans.regional import duckdb_sql as regional
from tabflow.plans.regional.duckdb_sql import FEED_CTES, latest_value_sql

_NUMERIC_COLUMNS = "income, age, experience, job_years, house_years"


def _build_latest_per_state_sql(feed: str, *metrics: str) -> str:
    columns = ", ".join(f"{latest_value_sql(name)} AS {name}" for name in metrics)
    return f"SELECT state_name, {columns} FROM {feed} WHERE state_name NOT NULL GROUP BY ALL"


DISTINCT_APPLICATIONS = "SELECT DISTINCT * EXCLUDE (submitted_at) FROM loan_requests"

LATEST_CASE_METRICS = f"WITH {FEED_CTES} {_build_latest_per_state_sql('cases', 'confirmed', 'cured', 'deaths')}"

LOAN_NUMERIC_FEATURES = (
    f"SELECT loan_id, {_NUMERIC_COLUMNS}, risk_flag FROM loan_history"
)

PASSENGERS_WITHOUT_TEXT = "SELECT * EXCLUDE (full_name, ticket, cabin) FROM passengers"

RENAMED_VACCINATION = """
SELECT row_id, state_name, updated_on AS report_date,
       if(isnan(total_doses), NULL, total_doses) AS doses,
       if(isnan(total_individuals), NULL, total_individuals) AS individuals
FROM vaccination_reports
"""

PREFERRED_STATE_LOANS = "SELECT * FROM loan_history WHERE state_name = 'Kestrany'"

VACCINATION_STATE_ROWS = """
SELECT row_id, coalesce(canonical_name, state_name) AS state_name
FROM vaccination_reports LEFT JOIN state_aliases ON state_name = alias_name
WHERE coalesce(canonical_name, state_name, '') NOT IN ('Unassigned', 'All States/UTs')
"""

DATED_VACCINATION_ROWS = f"""
SELECT row_id, {regional.lenient_date_sql("updated_on")} AS report_date, state_name
FROM vaccination_reports WHERE report_date NOT NULL
"""

ALIGNED_APPLICATIONS = f"""
SELECT DISTINCT request_id, 0::BIGINT AS risk_flag, {_NUMERIC_COLUMNS} FROM loan_requests
"""

POSITIVES_AND_SITES = f"""
WITH {FEED_CTES}
SELECT * FROM ({_build_latest_per_state_sql("testing", "positive_samples")})
FULL JOIN ({_build_latest_per_state_sql("vaccination", "site_count")}) USING (state_name)
"""

CITY_RATES = """
SELECT city_name, sum(risk_flag) / count(*) AS rate FROM loan_history
WHERE risk_flag IN (0, 1) AND city_name NOT NULL GROUP BY ALL
"""

APPLICATION_CITY_RATES = f"""
SELECT DISTINCT request_id, city_name, rate
FROM loan_requests LEFT JOIN ({CITY_RATES}) USING (city_name)
"""

OUTCOMES_AND_REQUEST_COUNTS = """
SELECT passenger_id, survived, requests
FROM passengers FULL JOIN (
    SELECT passenger_id, count(DISTINCT request_id) AS requests FROM passenger_requests
    WHERE passenger_id > 0 GROUP BY ALL) USING (passenger_id)
"""

LATEST_VACCINATION_DAY = f"""
SELECT * FROM ({regional.CLEAN_VACCINATION_REPORTS}) QUALIFY report_date = max(report_date) OVER ()
"""

LATEST_TESTING_DATE = f"WITH {FEED_CTES} SELECT max(report_date) AS latest FROM testing"

CASE_CONTROL_TOTALS = f"""
SELECT coalesce(sum(COLUMNS(* EXCLUDE (row_id, report_date, state_name))), 0)::BIGINT
FROM ({regional.CLEAN_CASE_REPORTS})
"""

LATEST_VACCINATION_METRICS = f"""
WITH {FEED_CTES} {_build_latest_per_state_sql("vaccination", "total_doses", "site_count", "total_individuals")}
"""

SORTED_PROFESSIONS = """
SELECT profession, row_number() OVER (ORDER BY profession) AS sort_position
FROM loan_history WHERE profession NOT NULL GROUP BY profession
"""

LOANS_BY_INCOME = """
SELECT loan_id, income,
       row_number() OVER (ORDER BY income DESC NULLS LAST, loan_id) AS sort_position
FROM loan_history
"""

PASSENGER_VIOLATIONS = f"""
SELECT passenger_id, {passengers.VIOLATIONS} AS violations, violations = '' AS is_valid
FROM passengers
"""

CANONICAL_STATE_NAMES = """
SELECT row_id, state_name AS raw_name, coalesce(canonical_name, state_name) AS state_name
FROM case_reports LEFT JOIN state_aliases ON state_name = alias_name
"""

RESIDENT_CASE_COUNTS = f"""
SELECT row_id, resident_cases, {regional.parse_counter_sql("resident_cases")} AS cases FROM case_reports
"""

INTEGER_SAMPLE_COUNTS = f"""
SELECT row_id, if(broken, NULL, coalesce(try(total_samples::BIGINT), 0)) AS samples, broken
FROM (SELECT *, {regional.is_invalid_integer_sql("total_samples")} AS broken FROM testing_reports)
"""

IMPUTED_AGES = f"""
SELECT passenger_id, age, filled FROM ({passengers.features("passengers", "passenger_id, filled")})
"""

IMPUTED_PORTS = """
SELECT passenger_id,
       coalesce(embarked, (SELECT embarked FROM passengers WHERE embarked NOT NULL
                           GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked
FROM passengers
"""

CASE_DATES = f"""
SELECT row_id, report_date, {regional.lenient_date_sql("report_date")} AS parsed FROM case_reports
"""

TESTING_DATES = f"""
SELECT row_id, report_date, {regional.strict_date_sql("report_date")} AS parsed,
       parsed IS NULL AND coalesce(trim(report_date, ' '), '') <> '' AS malformed
FROM testing_reports
"""

PASSENGER_TITLES = (
    f"SELECT passenger_id, {passengers.RAW_TITLE} AS title FROM passengers"
)

ACTIVE_CASES = "SELECT row_id, confirmed - cured - deaths AS active FROM case_reports"

FARES_PER_PERSON = f"""
SELECT passenger_id, family_size, fare_per_person FROM ({passengers.PASSENGER_FEATURES})
"""

FORMATTED_CONFIRMED_COUNTS = """
SELECT row_id, coalesce(format('{:,}', confirmed), 'N/A') AS confirmed_text FROM case_reports
"""

FORMATTED_STATE_RATES = f"""
SELECT place_name AS state_name, printf('%.2f%%', 100 * risk_rate) AS rate_text
FROM ({loans.LOCATION_RISK}) WHERE place_kind = 'state'
"""

HOUSING_FLAGS = """
SELECT loan_id, if(house = 'owned', 1, 0) AS owned, if(house = 'rented', 1, 0) AS rented
FROM loan_history
"""

CATEGORY_CODES = """
SELECT loan_id, if(marital = 'married', 1, 0) AS marital,
       CASE house WHEN 'rented' THEN 1 WHEN 'owned' THEN 2 ELSE 0 END AS house,
       if(car = 'yes', 1, 0) AS car
FROM loan_history
"""

BORROWER_GROUPS = """
SELECT loan_id, coalesce(profession_group, 'Analyst_Consulting') AS profession_group
FROM loan_history LEFT JOIN profession_groups USING (profession)
"""

COLLAPSED_TITLES = f"""
SELECT passenger_id, if(title IN {passengers.RARE_TITLES}, 'Rare', title) AS title
FROM ({PASSENGER_TITLES})
"""

CITY_ZONES = f"SELECT *, {loans.risk_zone_sql('rate')} AS risk_zone FROM ({CITY_RATES})"

CITY_ZONE_FLAGS = f"""
SELECT city_name, (rate > 0.10 AND rate <= 0.15)::INT AS risk, (rate > 0.15)::INT AS high_risk
FROM ({CITY_RATES})
"""

LOAN_CITY_SCORES = f"""
SELECT row_key AS loan_id, city_score FROM ({loans.TARGET_ENCODING}) WHERE row_source = 'history'
"""

APPLICATION_CITY_SCORES = f"""
SELECT row_key AS request_id, city_score FROM ({loans.TARGET_ENCODING}) WHERE row_source = 'request'
"""

_SCORED_HISTORY = (
    f"(SELECT loan_id, risk_flag, {loans.SCORECARD_COLUMNS} FROM loan_history)"
)

SCORECARD_PROBABILITIES = f"SELECT loan_id, p_default, p_safe FROM {_SCORED_HISTORY}"

SCORECARD_CLASSES = f"SELECT loan_id, margin, predicted FROM {_SCORED_HISTORY}"

SCORECARD_LABELS = f"SELECT loan_id, risk_label FROM {_SCORED_HISTORY}"

SCORECARD_ACCURACY = f"""
SELECT count_if(predicted = risk_flag) / count(predicted) AS accuracy
FROM {_SCORED_HISTORY} WHERE risk_flag IN (0, 1)
"""
