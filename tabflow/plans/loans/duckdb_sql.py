"""DuckDB SQL equivalents of the loan queries that do not require a fitted model."""

from tabflow.plans.loans.files import HEADERS
from tabflow.plans.uploads.duckdb_sql import ALL_RECORD_CTES, build_typed_records_sql
from tabflow.sources.tables import LOAN_HISTORY

_COLUMNS = ", ".join(HEADERS)


def risk_zone_sql(rate: str) -> str:
    """Return a CASE expression that maps a default rate to its risk zone."""
    return (
        f"CASE WHEN {rate} <= 0.10 THEN 'stable zone' WHEN {rate} <= 0.15 THEN 'risk zone' "
        f"WHEN {rate} > 0.15 THEN 'high risk zone' END"
    )


def _location_risk_sql(history: str) -> str:
    return f"""
    SELECT place_kind, place_name, count(*) AS loans, sum(risk_flag)::BIGINT AS defaults,
           defaults / loans AS risk_rate, {risk_zone_sql("risk_rate")} AS risk_zone
    FROM (SELECT unnest(['state', 'city']) AS place_kind,
                 unnest([state_name, city_name]) AS place_name, risk_flag
          FROM {history} WHERE risk_flag IN (0, 1))
    WHERE place_name NOT NULL GROUP BY place_kind, place_name"""


LOCATION_RISK = _location_risk_sql("loan_history")

FORM_CHOICES = f"""
SELECT place_kind, place_name,
       row_number() OVER (PARTITION BY place_kind ORDER BY place_name) AS sort_position
FROM ({LOCATION_RISK})
"""

_LOOKUP_JOINS = """
    LEFT JOIN states USING (state_name) LEFT JOIN cities USING (city_name)
    LEFT JOIN profession_groups USING (profession)"""

# Defines the loans and applications CTEs, each with location rates, scores and profession group.
SCORED_CTES = f"""
labelled AS (FROM loan_history WHERE risk_flag IN (0, 1)),
states AS (
    SELECT state_name, sum(risk_flag) / count(*) AS state_rate FROM labelled
    WHERE state_name NOT NULL GROUP BY ALL),
cities AS (
    SELECT city_name, sum(risk_flag) / count(*) AS city_rate FROM labelled
    WHERE city_name NOT NULL GROUP BY ALL),
loans AS (
    SELECT *,
           coalesce(state_rate, avg(risk_flag) FILTER (state_name NOT NULL) OVER ()) AS state_score,
           coalesce(city_rate, avg(risk_flag) FILTER (city_name NOT NULL) OVER ()) AS city_score
    FROM labelled {_LOOKUP_JOINS}),
applications AS (
    SELECT *, coalesce(state_rate, (SELECT favg(state_rate) FROM states), 0.125) AS state_score,
           coalesce(city_rate, (SELECT favg(city_rate) FROM cities), 0.125) AS city_score
    FROM (SELECT DISTINCT * FROM loan_requests) {_LOOKUP_JOINS})"""

_FLAG_CONDITIONS = {
    "married": "marital = 'married'",
    "has_car": "car = 'yes'",
    "house_owned": "house = 'owned'",
    "house_rented": "house = 'rented'",
    "prof_aviation_operations": "lower(profession_group) = 'aviation_operations'",
    "prof_creative_hospitality": "lower(profession_group) = 'creative_hospitality'",
    "prof_government_civil": "lower(profession_group) = 'government_civil'",
    "prof_high_income_specialized": "lower(profession_group) = 'high_income_specialized'",
    "prof_stem_technical": "lower(profession_group) = 'stem_technical'",
    "prof_service_mid_range": "lower(profession_group) = 'service_mid_range'",
    "state_risk": "state_score > 0.10 AND state_score <= 0.15",
    "state_high_risk": "state_score > 0.15",
    "city_risk": "city_score > 0.10 AND city_score <= 0.15",
    "city_high_risk": "city_score > 0.15",
}
_NUMERIC_FEATURES = "income, age, experience, job_years, house_years"
_FEATURES = ", ".join(
    [
        _NUMERIC_FEATURES,
        *(
            f"if({condition}, 1, 0) AS {name}"
            for name, condition in _FLAG_CONDITIONS.items()
        ),
    ]
)

VIOLATIONS = """concat_ws(',',
    if(income >= 100000, NULL, 'income'),
    if(age BETWEEN 18 AND 85, NULL, 'age'),
    if(experience BETWEEN 0 AND 60, NULL, 'experience'),
    if(job_years BETWEEN 0 AND 15, NULL, 'job_years'),
    if(house_years BETWEEN 0 AND 20, NULL, 'house_years'),
    if(marital IN ('single', 'married'), NULL, 'marital'),
    if(house IN ('rented', 'owned', 'norent_noown'), NULL, 'house'),
    if(car IN ('no', 'yes'), NULL, 'car'),
    if(profession_group NOT NULL, NULL, 'profession'),
    if(state_rate NOT NULL, NULL, 'state_name'),
    if(city_rate NOT NULL, NULL, 'city_name'))"""

LOAN_FEATURES = f"WITH {SCORED_CTES} SELECT loan_id, risk_flag, {_FEATURES} FROM loans"

REQUEST_FEATURES = (
    f"WITH {SCORED_CTES} SELECT request_id, {_FEATURES} FROM applications"
)

REQUEST_VIOLATIONS = f"""
WITH {SCORED_CTES}
SELECT request_id, {VIOLATIONS} AS violations, violations = '' AS is_valid FROM applications
"""

TARGET_ENCODING = f"""
WITH {SCORED_CTES}
SELECT 'history' AS row_source, loan_id AS row_key, state_score,
       state_rate IS NULL AS state_fallback, city_score, city_rate IS NULL AS city_fallback
FROM loans
UNION ALL
SELECT 'request', request_id, state_score, state_rate IS NULL, city_score, city_rate IS NULL
FROM applications
"""

REQUEST_DRIFT = f"""
WITH {SCORED_CTES},
past AS (
    SELECT feature, avg(amount) AS history_mean, stddev_pop(amount) AS history_sd
    FROM (SELECT {_FEATURES} FROM loans UNION ALL BY NAME SELECT NULL AS income)
        UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(*)))
    GROUP BY ALL),
present AS (
    SELECT feature, avg(amount) AS request_mean
    FROM (SELECT {_FEATURES} FROM applications WHERE {VIOLATIONS} = '')
        UNPIVOT (amount FOR feature IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT *, (request_mean - history_mean) / nullif(history_sd, 0) AS drift
FROM past LEFT JOIN present USING (feature)
"""

SEGMENT_DEFAULT_RATES = f"""
WITH {SCORED_CTES},
traits AS (
    SELECT coalesce(profession_group, 'Analyst_Consulting') AS trade,
           if(house IN ('owned', 'rented'), house, 'norent_noown') AS home,
           coalesce({risk_zone_sql("state_rate")}, 'unknown') AS area, risk_flag, income
    FROM loans)
SELECT coalesce(trade, '(all)') AS profession_group, coalesce(home, '(all)') AS housing,
       coalesce(area, '(all)') AS state_zone, count(*) AS loans, sum(risk_flag)::BIGINT AS defaults,
       defaults / loans AS default_rate, sum(income) / count(income) AS mean_income
FROM traits GROUP BY CUBE (trade, home, area) HAVING loans > 0
"""

# Output columns of the fixed-weight scorecard for a loan or an application.
SCORECARD_COLUMNS = """
    0.75 - age / 32 - experience / 16 - job_years / 8 + house_years / 64 AS margin,
    1 / (1 + exp(-margin)) AS p_default, 1 - p_default AS p_safe, (margin > 0)::INT AS predicted,
    ['LOW RISK (Predicted Safe)', 'HIGH RISK (Predicted Default)'][predicted + 1] AS risk_label,
    printf('%.2f%%', 100 * p_default) AS default_text"""

SCORECARD_SCORES = f"""
SELECT request_id, {SCORECARD_COLUMNS} FROM (SELECT DISTINCT * FROM loan_requests)
"""

_ACCEPTED_CTES = f"{ALL_RECORD_CTES}, accepted AS ({build_typed_records_sql('loans', HEADERS, LOAN_HISTORY.types)})"

LOAN_FILE_RECORDS = f"WITH {_ACCEPTED_CTES} SELECT file_id, {_COLUMNS} FROM accepted"

ALIGNED_FILE_NUMBERS = f"""
WITH {_ACCEPTED_CTES}
SELECT file_id, loan_id, if('Income' IN header, income, 0) AS income,
       if('Age' IN header, age, 0) AS age, if('Experience' IN header, experience, 0) AS experience,
       if('CURRENT_JOB_YRS' IN header, job_years, 0) AS job_years,
       if('CURRENT_HOUSE_YRS' IN header, house_years, 0) AS house_years,
       coalesce(array_to_string(
           list_filter(['Income', 'Age', 'Experience', 'CURRENT_JOB_YRS', 'CURRENT_HOUSE_YRS'],
                       lambda wanted: wanted NOT IN header), ','), '') AS added_columns
FROM accepted
"""

MERGED_HISTORY = f"""
WITH {_ACCEPTED_CTES},
changes AS (
    SELECT DISTINCT ON (loan_id) {_COLUMNS} FROM accepted
    WHERE loan_id NOT NULL AND list_has_all(header, {list(HEADERS.values())})
    ORDER BY received_at DESC, file_id DESC, place DESC),
merged AS (FROM changes UNION ALL FROM loan_history ANTI JOIN changes USING (loan_id))
SELECT *, CASE WHEN loan_id NOT IN (SELECT loan_id FROM loan_history) THEN 'inserted'
               WHEN loan_id IN (SELECT loan_id FROM (FROM changes EXCEPT FROM loan_history))
               THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM merged
"""

REFRESHED_LOCATION_RISK = f"""
SELECT place_kind, place_name, coalesce(later.loans, 0) AS loans,
       coalesce(later.defaults, 0) AS defaults, later.risk_rate, later.risk_zone,
       earlier.risk_zone AS old_zone,
       later.risk_zone IS DISTINCT FROM earlier.risk_zone AS zone_changed
FROM ({_location_risk_sql(f"({MERGED_HISTORY})")}) later
FULL JOIN ({LOCATION_RISK}) earlier USING (place_kind, place_name)
"""

_IMPUTED_COLUMNS = (
    "marital house car profession city_name state_name job_years house_years".split()
)
_IMPUTE_MODE_TEMPLATE = """coalesce({0}, (SELECT {0} FROM loan_history WHERE {0} NOT NULL
                       GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)) AS {0}"""
_NAME_IF_NULL_TEMPLATE = "if({0} IS NULL, '{0}', NULL)"

LOANS_FILLED_WITH_MODES = f"""
SELECT loan_id, {", ".join(map(_IMPUTE_MODE_TEMPLATE.format, _IMPUTED_COLUMNS))},
       concat_ws(',', {", ".join(map(_NAME_IF_NULL_TEMPLATE.format, _IMPUTED_COLUMNS))}) AS filled_columns
FROM loan_history
"""
