"""DuckDB SQL equivalents of the passenger queries that do not need a fitted model."""

from tabflow.plans.passengers.files import HEADERS
from tabflow.plans.uploads.duckdb_sql import ALL_RECORD_CTES, build_typed_records_sql
from tabflow.sources.tables import PASSENGERS

RAW_TITLE = r"nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '')"

# Titles grouped into the Rare category.
RARE_TITLES = """
    ('Don', 'Rev', 'Dr', 'Major', 'Lady', 'Sir', 'Mlle', 'Col', 'Capt', 'Countess', 'Jonkheer')"""

_TITLE = f"""
    CASE WHEN raw_title IN {RARE_TITLES} THEN 'Rare' WHEN raw_title = 'Mme' THEN 'Mrs'
         WHEN raw_title = 'Ms' THEN 'Miss' ELSE raw_title END"""

VIOLATIONS = """concat_ws(',',
    if(passenger_id < 0, 'passenger_id', NULL),
    if(pclass IN (1, 2, 3), NULL, 'pclass'),
    if(sex IN ('male', 'female'), NULL, 'sex'),
    if(NOT isnan(age) AND age > 0 AND age <= 100, NULL, 'age'),
    if(sibsp BETWEEN 0 AND 10, NULL, 'sibsp'),
    if(parch BETWEEN 0 AND 10, NULL, 'parch'),
    if(NOT isnan(fare) AND fare BETWEEN 0 AND 600, NULL, 'fare'),
    if(embarked IN ('C', 'Q', 'S'), NULL, 'embarked'))"""

_REQUESTS = "(SELECT DISTINCT * FROM passenger_requests)"


def _derived_columns_sql(relation: str) -> str:
    return f"""
    SELECT * REPLACE (if(isfinite(age), age, NULL) AS age, if(isfinite(fare), fare, NULL) AS fare),
           {RAW_TITLE} AS raw_title, {_TITLE} AS title
    FROM {relation}"""


_ENCODER_CTES = f"""
listed AS ({_derived_columns_sql("passengers")}),
medians AS (
    SELECT sex, pclass, median(age) AS median_age FROM listed
    WHERE sex NOT NULL AND pclass NOT NULL GROUP BY ALL),
ports AS (SELECT embarked, count(*) AS holders FROM listed WHERE embarked NOT NULL GROUP BY ALL),
usual AS (FROM ports ORDER BY holders DESC, embarked LIMIT 1),
titles AS (SELECT DISTINCT title FROM listed WHERE title NOT NULL)"""


def features(relation: str, passthrough_columns: str) -> str:
    """Build SQL selecting ``passthrough_columns`` and features, with encodings fitted on passengers."""
    return f"""
    WITH {_ENCODER_CTES},
    prepared AS (
        SELECT *, coalesce(embarked, (SELECT embarked FROM usual)) AS port,
               (SELECT coalesce(list(embarked ORDER BY embarked), []) FROM ports) AS port_levels,
               (SELECT coalesce(list(title ORDER BY title), []) FROM titles) AS title_levels,
               age IS NULL AND median_age NOT NULL AS filled
        FROM ({_derived_columns_sql(relation)}) LEFT JOIN medians USING (sex, pclass))
    SELECT {passthrough_columns}, pclass,
           CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 ELSE -1 END AS sex_code,
           coalesce(age, median_age) AS age, sibsp, parch, fare,
           list_transform(port_levels[2:], lambda known: if(port = known, 1, 0)) AS port_flags,
           sibsp + parch + 1 AS family_size, if(family_size = 1, 1, 0) AS is_alone,
           list_transform(title_levels[2:], lambda known: if(title = known, 1, 0)) AS title_flags,
           fare / nullif(family_size, 0) AS fare_per_person
    FROM prepared"""


ENCODER_STATE = f"""
WITH {_ENCODER_CTES}
SELECT 'age_median' AS kind, sex || '/' || pclass AS entry, median_age AS amount FROM medians
UNION ALL SELECT 'port_mode', embarked, holders FROM usual
UNION ALL SELECT 'port_level', embarked, row_number() OVER (ORDER BY embarked) - 1 FROM ports
UNION ALL SELECT 'title_level', title, row_number() OVER (ORDER BY title) - 1 FROM titles
"""

PASSENGER_FEATURES = features("passengers", "passenger_id, survived")

REQUEST_FEATURES = features(_REQUESTS, "request_id")

REQUEST_VIOLATIONS = f"""
SELECT request_id, {VIOLATIONS} AS violations, violations = '' AS is_valid FROM {_REQUESTS}
"""

TITLE_CENSUS = f"""
SELECT raw_title, {_TITLE} AS title, count(*) AS holders, count(outcome) AS labelled,
       sum(outcome) / labelled AS survival_rate
FROM (SELECT coalesce({RAW_TITLE}, '(none)') AS raw_title,
             if(survived IN (0, 1), survived, NULL) AS outcome
      FROM passengers)
GROUP BY raw_title
"""

COHORT_RATES = f"""
SELECT pclass, sex_code, is_alone, count(*) AS members, sum(survived)::BIGINT AS survivors,
       survivors / members AS survival_rate, count(*) FILTER (filled) AS filled_ages,
       median(age) AS median_age, avg(fare_per_person) AS mean_fare_per_person
FROM ({features("passengers", "survived, filled")})
WHERE survived IN (0, 1) AND pclass NOT NULL GROUP BY pclass, sex_code, is_alone
"""

REQUESTS_WITH_OUTCOMES = f"""
WITH asked AS (
    SELECT *, count(*) OVER (PARTITION BY passenger_id) AS requests
    FROM {_REQUESTS} WHERE passenger_id > 0
    QUALIFY row_number()
        OVER (PARTITION BY passenger_id ORDER BY submitted_at DESC, request_id DESC) = 1)
SELECT passenger_id,
       CASE WHEN asked.passenger_id IS NULL THEN 'passengers'
            WHEN passengers.passenger_id IS NULL THEN 'requests' ELSE 'both' END AS found_in,
       coalesce(requests, 0) AS requests, request_id, asked.pclass, asked.sex, asked.embarked,
       survived
FROM passengers FULL JOIN asked USING (passenger_id)
"""

PASSENGER_FILE_RECORDS = f"""
WITH {ALL_RECORD_CTES}
SELECT file_id, {", ".join(HEADERS)} FROM ({build_typed_records_sql("passengers", HEADERS, PASSENGERS.types)})
"""

SET_FLAG_COLUMNS = f"""
WITH flagged AS (SELECT * FROM ({ENCODER_STATE}) WHERE kind LIKE '%_level' AND amount > 0),
encoded AS (
    SELECT 'history' AS row_source, passenger_id AS row_key, port_flags, title_flags
    FROM ({PASSENGER_FEATURES})
    UNION ALL SELECT 'request', request_id, port_flags, title_flags FROM ({REQUEST_FEATURES}))
SELECT row_source, row_key, (SELECT count(*) FROM flagged)::INT AS flag_columns,
       'Embarked_' || port.entry AS port_column, 'Title_' || title.entry AS title_column
FROM encoded
LEFT JOIN (FROM flagged WHERE kind = 'port_level') port
       ON port.amount = list_position(port_flags, 1)
LEFT JOIN (FROM flagged WHERE kind = 'title_level') title
       ON title.amount = list_position(title_flags, 1)
"""
