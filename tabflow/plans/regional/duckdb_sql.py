"""DuckDB SQL equivalents of the regional queries, over views named after the source tables."""

from tabflow.plans.uploads.duckdb_sql import ALL_RECORD_CTES, DECIMAL_PATTERN, field


def _parse_date_sql(expr: str, *formats: str) -> str:
    branches = []
    for fmt in formats:
        pattern = (
            fmt.replace("%Y", r"\d{4}").replace("%d", r"\d\d?").replace("%m", r"\d\d?")
        )
        branches.append(
            f"WHEN regexp_full_match({expr}, ' *{pattern} *') "
            f"THEN try_strptime(trim({expr}), '{fmt}')::DATE"
        )
    return f"CASE WHEN {expr} LIKE '%0000%' THEN NULL {' '.join(branches)} END"


def lenient_date_sql(expr: str) -> str:
    """Return SQL that parses a date in any supported format."""
    return _parse_date_sql(expr, "%d/%m/%Y", "%d-%m-%Y", "%Y-%m-%d")


def strict_date_sql(expr: str) -> str:
    """Return SQL that parses a date in d-m-yyyy format."""
    return _parse_date_sql(expr, "%d-%m-%Y")


def parse_counter_sql(expr: str) -> str:
    """Return SQL that parses a string as a count, defaulting to 0 for invalid or null input."""
    return (
        f"coalesce(CASE WHEN regexp_full_match(trim({expr}, ' '), {DECIMAL_PATTERN}) "
        f"THEN try_cast(trunc(try_cast({expr} AS DOUBLE)) AS BIGINT) END, 0)"
    )


def is_invalid_integer_sql(expr: str) -> str:
    """Return a SQL predicate matching non-missing values that are not 64-bit integers."""
    changed_by_cast = f"try({expr}::BIGINT) IS DISTINCT FROM {expr}"
    return f"coalesce(NOT isnan({expr}) AND {changed_by_cast}, false)"


_CANONICAL_STATE = "coalesce(canonical_name, state_name)"
_IS_REAL_STATE = (
    f"coalesce({_CANONICAL_STATE}, '') NOT IN ('Unassigned', 'All States/UTs')"
)
_ALIAS_JOIN = "LEFT JOIN state_aliases ON state_name = alias_name"

# Defines cases, testing and vaccination with null for missing counters, and cases_filled.
FEED_CTES = f"""
cases AS (
    SELECT row_id, {lenient_date_sql("report_date")} AS report_date, {_CANONICAL_STATE} AS state_name,
           {parse_counter_sql("resident_cases")} AS resident_cases,
           {parse_counter_sql("visitor_cases")} AS visitor_cases,
           cured, deaths, confirmed, received_at
    FROM case_reports {_ALIAS_JOIN} WHERE {_IS_REAL_STATE}),
cases_filled AS (
    SELECT * REPLACE (coalesce(cured, 0) AS cured, coalesce(deaths, 0) AS deaths,
                      coalesce(confirmed, 0) AS confirmed)
    FROM cases),
testing AS (
    SELECT row_id, {strict_date_sql("report_date")} AS report_date, {_CANONICAL_STATE} AS state_name,
           try(total_samples::BIGINT) AS total_samples,
           {parse_counter_sql("negative_samples")} AS negative_samples,
           try(positive_samples::BIGINT) AS positive_samples, received_at
    FROM testing_reports {_ALIAS_JOIN}
    WHERE {_IS_REAL_STATE} AND {strict_date_sql("report_date")} NOT NULL
      AND NOT {is_invalid_integer_sql("total_samples")} AND NOT {is_invalid_integer_sql("positive_samples")}),
vaccination_and_rollups AS (
    SELECT row_id, {lenient_date_sql("updated_on")} AS report_date, {_CANONICAL_STATE} AS state_name,
           try(total_doses::BIGINT) AS total_doses, try(site_count::BIGINT) AS site_count,
           try(total_individuals::BIGINT) AS total_individuals
    FROM vaccination_reports {_ALIAS_JOIN}
    WHERE {_CANONICAL_STATE} IS DISTINCT FROM 'Unassigned' AND report_date NOT NULL
      AND NOT {is_invalid_integer_sql("total_doses")} AND NOT {is_invalid_integer_sql("site_count")}
      AND NOT {is_invalid_integer_sql("total_individuals")}),
vaccination AS (FROM vaccination_and_rollups WHERE state_name IS DISTINCT FROM 'All States/UTs')"""


def latest_value_sql(expr: str, tiebreak: str = "row_id") -> str:
    """Return a SQL aggregate that selects the latest non-null value by report date."""
    order_by = f"report_date DESC NULLS LAST, {tiebreak}"
    return f"first({expr} ORDER BY {order_by}) FILTER ({expr} NOT NULL)"


CLEAN_CASE_REPORTS = (
    f"WITH {FEED_CTES} SELECT * EXCLUDE (received_at) FROM cases_filled"
)

CLEAN_TESTING_REPORTS = f"""
WITH {FEED_CTES}
SELECT row_id, report_date, state_name, coalesce(total_samples, 0) AS total_samples,
       negative_samples, coalesce(positive_samples, 0) AS positive_samples
FROM testing
"""

CLEAN_VACCINATION_REPORTS = f"""
WITH {FEED_CTES}
SELECT row_id, report_date, state_name, coalesce(total_doses, 0) AS total_doses,
       coalesce(site_count, 0) AS site_count, coalesce(total_individuals, 0) AS total_individuals
FROM vaccination
"""

CLEAN_REPORTS = f"""
SELECT 'cases' AS feed, * FROM ({CLEAN_CASE_REPORTS})
UNION ALL BY NAME SELECT 'testing' AS feed, * FROM ({CLEAN_TESTING_REPORTS})
UNION ALL BY NAME SELECT 'vaccination' AS feed, * FROM ({CLEAN_VACCINATION_REPORTS})
"""

NATIONAL_SUMMARY = f"""
WITH {FEED_CTES},
case_day AS (
    SELECT max(report_date) AS cases_date, sum(confirmed)::BIGINT AS confirmed,
           sum(deaths)::BIGINT AS deaths
    FROM cases_filled WHERE report_date = (SELECT max(report_date) FROM cases)),
dose_day AS (
    SELECT max(report_date) AS vaccination_date, sum(coalesce(total_doses, 0))::BIGINT AS doses
    FROM vaccination WHERE report_date = (SELECT max(report_date) FROM vaccination))
SELECT *, coalesce(format('{{:,}}', confirmed), 'N/A') AS confirmed_text,
       coalesce(format('{{:,}}', deaths), 'N/A') AS deaths_text,
       coalesce(format('{{:,}}', doses), 'N/A') AS doses_text
FROM case_day POSITIONAL JOIN dose_day
"""

LATEST_CASE_SNAPSHOT = f"""
WITH {FEED_CTES}
SELECT row_id, report_date, state_name, confirmed, cured, deaths,
       confirmed / nullif(sum(confirmed) OVER (), 0) AS confirmed_share
FROM cases_filled WHERE report_date = (SELECT max(report_date) FROM cases)
"""

STATE_CASE_SERIES = f"""
WITH {FEED_CTES}
SELECT row_id, state_name,
       row_number() OVER (PARTITION BY state_name ORDER BY report_date NULLS LAST, row_id)
           AS sort_position,
       report_date, confirmed, cured, confirmed - cured - deaths AS active
FROM cases_filled WHERE state_name NOT NULL
"""

STATE_CHOICES = f"""
WITH {FEED_CTES}
SELECT state_name, row_number() OVER (ORDER BY state_name) AS sort_position,
       row_number() OVER (ORDER BY state_name <> 'Kestrany', state_name) = 1 AS is_default
FROM cases WHERE state_name NOT NULL GROUP BY state_name
"""

STATE_SERIES = f"""
SELECT * FROM ({STATE_CASE_SERIES})
WHERE state_name = (SELECT state_name FROM ({STATE_CHOICES}) WHERE is_default)
"""

LATEST_FIGURES_WITH_DATES = f"""
WITH {FEED_CTES},
tested AS (
    SELECT state_name, {latest_value_sql("total_samples")} AS samples,
           max(report_date) FILTER (total_samples NOT NULL) AS samples_date
    FROM testing WHERE state_name NOT NULL GROUP BY ALL),
vaccinated AS (
    SELECT state_name, {latest_value_sql("total_doses")} AS doses,
           max(report_date) FILTER (total_doses NOT NULL) AS doses_date,
           {latest_value_sql("total_individuals")} AS individuals,
           max(report_date) FILTER (total_individuals NOT NULL) AS individuals_date
    FROM vaccination WHERE state_name NOT NULL GROUP BY ALL)
SELECT state_name, coalesce(samples, 0) AS samples, samples_date, coalesce(doses, 0) AS doses,
       doses_date, coalesce(individuals, 0) AS individuals, individuals_date
FROM tested FULL JOIN vaccinated USING (state_name)
"""

LATEST_FIGURES = f"""
SELECT state_name, samples, doses, individuals FROM ({LATEST_FIGURES_WITH_DATES})
"""

_RANK_BY_SAMPLES = (
    "row_number() OVER (ORDER BY samples DESC, state_name) AS sort_position"
)

LATEST_STATE_SUMMARY = f"SELECT *, {_RANK_BY_SAMPLES} FROM ({LATEST_FIGURES})"

REGIONAL_REPORT = f"""
SELECT 'national' AS report_section, 1::BIGINT AS sort_position,
       unnest(['confirmed', 'deaths', 'doses']) AS metric, NULL::VARCHAR AS state_name,
       unnest([cases_date, cases_date, vaccination_date]) AS report_date,
       unnest([confirmed, deaths, doses]) AS figure
FROM ({NATIONAL_SUMMARY})
UNION ALL
SELECT 'series', sort_position, unnest(['confirmed', 'cured', 'active']), state_name, report_date,
       unnest([confirmed, cured, active])
FROM ({STATE_SERIES})
UNION ALL
SELECT 'latest', sort_position, unnest(['samples', 'doses', 'individuals']), state_name, NULL,
       unnest([samples, doses, individuals])
FROM ({LATEST_STATE_SUMMARY})
"""

STATE_SCOREBOARD = f"""
WITH {FEED_CTES},
counted AS (
    SELECT state_name, {latest_value_sql("confirmed")} AS confirmed, {latest_value_sql("cured")} AS cured,
           {latest_value_sql("deaths")} AS deaths
    FROM cases GROUP BY ALL),
tested AS (SELECT state_name, {latest_value_sql("total_samples")} AS samples FROM testing GROUP BY ALL),
vaccinated AS (SELECT state_name, {latest_value_sql("total_doses")} AS doses FROM vaccination GROUP BY ALL)
SELECT *, confirmed - cured - deaths AS active, deaths / nullif(confirmed, 0) AS fatality_rate,
       confirmed / nullif(samples, 0) AS positivity
FROM counted FULL JOIN tested USING (state_name) FULL JOIN vaccinated USING (state_name)
WHERE state_name NOT NULL
"""

SERIES_BY_MONTH = f"""
SELECT state_name, sort_position,
       coalesce(strftime(report_date, '%Y-%m'), 'undated') AS report_month,
       report_date, confirmed, cured, active
FROM ({STATE_CASE_SERIES})
"""

CURRENT_TESTING = f"""
WITH {FEED_CTES}
SELECT state_name, report_date,
       {latest_value_sql("total_samples", "received_at DESC, row_id DESC")} AS total_samples,
       {latest_value_sql("positive_samples", "received_at DESC, row_id DESC")} AS positive_samples,
       count(*) AS versions
FROM testing WHERE state_name NOT NULL GROUP BY ALL
"""

NATIONAL_DAILY_TOTALS = f"""
WITH {FEED_CTES},
days AS (
    SELECT report_date, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
           count(DISTINCT state_name) AS states_reporting
    FROM cases_filled WHERE report_date NOT NULL GROUP BY ALL),
spells AS (
    SELECT sum(confirmed) AS carried, report_date AS since,
           lead(report_date, 1, DATE 'infinity')
               OVER (PARTITION BY state_name ORDER BY report_date) AS till
    FROM cases_filled WHERE report_date NOT NULL AND state_name NOT NULL
    GROUP BY state_name, report_date)
SELECT days.*, count(carried) AS states_silent,
       (confirmed + coalesce(sum(carried), 0))::BIGINT AS carried_confirmed
FROM days LEFT JOIN spells ON since < report_date AND report_date < till
GROUP BY report_date, confirmed, deaths, states_reporting
"""

# Also defines case_days and test_days, with each state's maximum total per day.
STATE_DAY_CTES = f"""{FEED_CTES},
case_days AS (
    SELECT state_name, report_date, max(confirmed) AS confirmed FROM cases
    WHERE state_name NOT NULL AND report_date NOT NULL AND cases.confirmed NOT NULL GROUP BY ALL),
test_days AS (
    SELECT state_name, report_date, max(total_samples) AS samples FROM testing
    WHERE total_samples NOT NULL GROUP BY ALL)"""

STATE_DAILY_GROWTH = f"""
WITH {STATE_DAY_CTES},
steps AS (
    SELECT *, confirmed - lag(confirmed) OVER dates AS new_cases,
           (report_date - lag(report_date) OVER dates)::INT AS gap_days
    FROM case_days WINDOW dates AS (PARTITION BY state_name ORDER BY report_date))
SELECT *, sum(new_cases) OVER (PARTITION BY state_name ORDER BY report_date
                               RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS new_cases_7d
FROM steps
"""

STATE_POSITIVITY_ASOF = f"""
WITH {STATE_DAY_CTES}
SELECT c.*, t.report_date AS samples_date, samples, confirmed / nullif(samples, 0) AS positivity
FROM case_days c
ASOF LEFT JOIN test_days t ON c.state_name = t.state_name AND c.report_date >= t.report_date
"""

STATE_SUMMARY_MONTH_ENDS = f"""
WITH {FEED_CTES},
both_feeds AS (FROM (FROM testing UNION ALL BY NAME FROM vaccination) WHERE state_name NOT NULL),
state_months AS (
    SELECT state_name,
           last_day(unnest(generate_series(date_trunc('month', min(report_date)),
                                           (SELECT max(report_date) FROM both_feeds),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM both_feeds GROUP BY state_name)
SELECT state_name, month_end, coalesce({latest_value_sql("total_samples")}, 0) AS samples,
       coalesce({latest_value_sql("total_doses")}, 0) AS doses,
       coalesce({latest_value_sql("total_individuals")}, 0) AS individuals
FROM state_months JOIN both_feeds USING (state_name) WHERE report_date <= month_end GROUP BY ALL
"""

TOP_ACTIVE_STATES_BY_DAY = f"""
WITH {FEED_CTES},
daily AS (
    SELECT report_date, state_name, sum(confirmed - cured - deaths)::BIGINT AS active
    FROM cases_filled WHERE state_name NOT NULL AND report_date NOT NULL GROUP BY ALL)
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY active DESC, state_name)::INT
           AS day_rank,
       state_name, active
FROM daily QUALIFY day_rank <= 10
"""

VACCINATION_ROLLUP_RECONCILIATION = f"""
WITH {FEED_CTES},
days AS (
    SELECT report_date, sum(total_doses) FILTER (is_rollup)::BIGINT AS rollup_doses,
           sum(total_doses) FILTER (NOT is_rollup)::BIGINT AS state_doses,
           count(*) FILTER (NOT is_rollup) AS state_rows
    FROM (SELECT *, state_name IS NOT DISTINCT FROM 'All States/UTs' AS is_rollup
          FROM vaccination_and_rollups)
    GROUP BY ALL)
SELECT *, state_doses - rollup_doses AS difference,
       difference / nullif(rollup_doses, 0) AS relative_difference
FROM days
"""

FEED_REPORTING_GAPS = f"""
WITH days AS (
    SELECT feed, state_name, report_date, count(*) AS reports,
           report_date - 1 - lag(report_date)
               OVER (PARTITION BY feed, state_name ORDER BY report_date) AS gap
    FROM ({CLEAN_REPORTS}) WHERE state_name NOT NULL AND report_date NOT NULL
    GROUP BY feed, state_name, report_date),
states AS (
    SELECT feed, state_name, min(report_date) AS first_date, max(report_date) AS last_date,
           count(*) AS days_reported, count(*) FILTER (reports > 1) AS repeated_days,
           coalesce(max(gap), 0)::INT AS longest_gap
    FROM days GROUP BY ALL)
SELECT *, (max(last_date) OVER (PARTITION BY feed) - last_date)::INT AS days_behind FROM states
"""

STATE_NAME_AUDIT = f"""
WITH spellings AS (
    SELECT state_name AS raw_name, count(*) AS reports, {_CANONICAL_STATE} AS clean_name
    FROM (SELECT state_name FROM case_reports
          UNION ALL SELECT state_name FROM testing_reports
          UNION ALL SELECT state_name FROM vaccination_reports) {_ALIAS_JOIN}
    WHERE state_name NOT NULL GROUP BY ALL),
treated AS (
    SELECT *, CASE WHEN clean_name IN ('Unassigned', 'All States/UTs') THEN 'removed'
                   WHEN clean_name <> raw_name THEN 'renamed' ELSE 'kept' END AS treatment,
           first(clean_name) OVER (PARTITION BY lower(trim(raw_name, ' *'))
                                   ORDER BY reports DESC, raw_name) AS leader
    FROM spellings)
SELECT * EXCLUDE (leader),
       if(treatment = 'kept', nullif(leader, clean_name), NULL) AS suggested_name
FROM treated
"""

FEED_CLEANING_LEDGER = f"""
WITH outcomes AS (
    SELECT 'cases' AS feed, if({_IS_REAL_STATE}, 'kept', 'dropped') AS outcome
    FROM case_reports {_ALIAS_JOIN}
    UNION ALL
    SELECT 'testing', CASE
        WHEN coalesce(trim(report_date, ' '), '') = '' THEN 'dropped'
        WHEN {strict_date_sql("report_date")} IS NULL THEN 'date is not a real d-m-yyyy date'
        WHEN NOT {_IS_REAL_STATE} THEN 'dropped'
        WHEN {is_invalid_integer_sql("total_samples")} THEN 'total_samples is not a whole number'
        WHEN {is_invalid_integer_sql("positive_samples")} THEN 'positive_samples is not a whole number'
        ELSE 'kept' END
    FROM testing_reports {_ALIAS_JOIN}
    UNION ALL
    SELECT 'vaccination', CASE
        WHEN {lenient_date_sql("updated_on")} IS NULL OR NOT {_IS_REAL_STATE} THEN 'dropped'
        WHEN {is_invalid_integer_sql("total_doses")} THEN 'total_doses is not a whole number'
        WHEN {is_invalid_integer_sql("site_count")} THEN 'site_count is not a whole number'
        WHEN {is_invalid_integer_sql("total_individuals")} THEN 'total_individuals is not a whole number'
        ELSE 'kept' END
    FROM vaccination_reports {_ALIAS_JOIN})
SELECT feed, outcome, count(*) AS reports FROM outcomes GROUP BY ALL
"""

STRICT_FEED_CHECK = f"""
WITH numbers AS (
    SELECT 'testing' AS feed, unnest(['total_samples', 'positive_samples']) AS column_name,
           row_id, unnest([total_samples, positive_samples]) AS amount
    FROM testing_reports
    UNION ALL
    SELECT 'vaccination', unnest(['total_doses', 'site_count', 'total_individuals']),
           row_id, unnest([total_doses, site_count, total_individuals])
    FROM vaccination_reports),
cells AS (
    SELECT feed, column_name, row_id, coalesce(isnan(amount), true) AS missing,
           {is_invalid_integer_sql("amount")} AS violates
    FROM numbers
    UNION ALL
    SELECT 'testing', 'report_date', row_id, coalesce(trim(report_date, ' '), '') = '' AS blank,
           NOT blank AND {strict_date_sql("report_date")} IS NULL
    FROM testing_reports),
checked (feed, column_name) AS (
    VALUES ('testing', 'report_date'), ('testing', 'total_samples'),
           ('testing', 'positive_samples'), ('vaccination', 'total_doses'),
           ('vaccination', 'site_count'), ('vaccination', 'total_individuals'))
SELECT feed, column_name, count(*) FILTER (missing) AS missing_values,
       count(*) FILTER (violates) AS violations, min(row_id) FILTER (violates) AS first_row_id,
       sum(violations) OVER (PARTITION BY feed) = 0 AS feed_passes
FROM checked LEFT JOIN cells USING (feed, column_name) GROUP BY feed, column_name
"""


def file_records_sql(fill_value: str) -> str:
    """Return CTEs building ``feed_records`` from ``good``. Missing counters get ``fill_value``."""
    headers = {
        "confirmed": "Confirmed",
        "cured": "Cured",
        "deaths": "Deaths",
        "total_samples": "TotalSamples",
        "total_doses": "Total Doses Administered",
        "total_individuals": "Total Individuals Vaccinated",
    }
    counters = ", ".join(
        f"CASE WHEN {field(header)} NOT NULL THEN {parse_counter_sql(field(header))} "
        f"WHEN '{header}' IN header THEN {fill_value} END AS {name}"
        for name, header in headers.items()
    )
    return f"""
    ruled AS (
        SELECT *, CASE WHEN 'Date' IN header AND 'Time' IN header THEN 'timed'
                       WHEN 'Updated On' IN header THEN 'updated'
                       WHEN 'Date' IN header THEN 'strict' ELSE 'none' END AS layout,
               if('State/UnionTerritory' IN header, {field("State/UnionTerritory")},
                  {field("State")}) AS state_name
        FROM good WHERE dataset IN ('cases', 'testing', 'vaccination')),
    feed_records AS (
        SELECT file_id, place, header, fields, layout, dataset,
               CASE layout WHEN 'timed' THEN {lenient_date_sql(field("Date"))}
                           WHEN 'updated' THEN {lenient_date_sql(field("Updated On"))}
                           WHEN 'strict' THEN {strict_date_sql(field("Date"))} END AS report_date,
               {_CANONICAL_STATE} AS state_name, {counters}
        FROM ruled {_ALIAS_JOIN}
        WHERE {_IS_REAL_STATE} AND (layout IN ('timed', 'none') OR report_date NOT NULL))"""


FEED_FILE_RECORDS = f"""
WITH {ALL_RECORD_CTES}, {file_records_sql("0")}
SELECT * EXCLUDE (place, header, fields, layout) FROM feed_records
"""

FEED_FILE_COUNTERS = f"""
WITH {ALL_RECORD_CTES}, {file_records_sql("0")},
named AS (SELECT *, unnest(list_distinct(header)) AS counter_name FROM feed_records)
SELECT file_id, place - 1 AS record_number, counter_name, dataset, report_date, state_name,
       coalesce({parse_counter_sql("fields[list_position(header, counter_name)]")}, 0) AS counter_value
FROM named
WHERE counter_name NOT IN ('Date', 'Updated On', 'State', 'State/UnionTerritory')
  AND NOT (layout = 'timed' AND counter_name IN ('Time', 'Sno'))
"""

STATE_SUMMARY_FROM_FILES = f"""
WITH {ALL_RECORD_CTES}, {file_records_sql("NULL")},
figures AS (
    SELECT state_name, report_date, total_samples FROM feed_records WHERE dataset = 'testing'
    UNION ALL BY NAME
    SELECT state_name, report_date, total_doses, total_individuals FROM feed_records
    WHERE dataset = 'vaccination'),
states AS (
    SELECT state_name, coalesce({latest_value_sql("total_samples", "total_samples DESC")}, 0) AS samples,
           coalesce({latest_value_sql("total_doses", "total_doses DESC")}, 0) AS doses,
           coalesce({latest_value_sql("total_individuals", "total_individuals DESC")}, 0) AS individuals
    FROM figures WHERE state_name NOT NULL GROUP BY ALL)
SELECT *, {_RANK_BY_SAMPLES} FROM states
"""
