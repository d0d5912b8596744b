"""DuckDB SQL equivalents of each stream's output after it has processed all available input."""

from tabflow.plans.loans.duckdb_sql import LOCATION_RISK, SCORED_CTES, VIOLATIONS
from tabflow.plans.regional.duckdb_sql import (
    FEED_CTES,
    LATEST_FIGURES,
    STATE_DAY_CTES,
    file_records_sql,
)
from tabflow.plans.uploads.duckdb_sql import RECORD_CTES

CURRENT_METRICS = LATEST_FIGURES

CURRENT_LOCATION_RISK = LOCATION_RISK

LOADED_DAYS = f"""
WITH uploads AS (
    SELECT DISTINCT ON (dataset, file_name, csv_text) * FROM csv_files ORDER BY file_id),
{RECORD_CTES}, {file_records_sql("0")}
SELECT dataset, report_date, count(DISTINCT file_id) AS uploads, count(*) AS reports,
       count(DISTINCT state_name) AS states
FROM feed_records WHERE report_date NOT NULL GROUP BY ALL
"""

REPORTED_DAILY_TOTALS = f"""
WITH {FEED_CTES}
SELECT report_date, count(*) AS reports, sum(confirmed)::BIGINT AS confirmed,
       sum(deaths)::BIGINT AS deaths, report_date = max(report_date) OVER () AS is_latest
FROM cases_filled WHERE report_date NOT NULL GROUP BY report_date
"""

SAME_DAY_POSITIVITY = f"""
WITH {STATE_DAY_CTES}
SELECT *, confirmed / nullif(samples, 0) AS positivity
FROM case_days JOIN test_days USING (state_name, report_date)
"""

HOURLY_REJECTIONS = f"""
WITH {SCORED_CTES},
checked AS (
    SELECT submitted_at::DATE AS submit_date, hour(submitted_at)::INT AS submit_hour,
           count(*) OVER (PARTITION BY date_trunc('hour', submitted_at)) AS requests,
           {VIOLATIONS} AS violations
    FROM applications)
SELECT submit_date, submit_hour, column_name, count(*) AS rejected, requests,
       rejected / requests AS rejected_share
FROM (SELECT *, unnest(string_split(violations, ',')) AS column_name FROM checked)
WHERE column_name <> '' GROUP BY submit_date, submit_hour, column_name, requests
"""
