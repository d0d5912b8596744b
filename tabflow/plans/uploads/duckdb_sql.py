"""DuckDB SQL equivalents of the upload profiles, over views named after the source tables."""

DECIMAL_PATTERN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Defines the CTEs ``headers``, ``records`` and ``good`` (valid records, missing fields as null).
RECORD_CTES = r"""
file_lines AS (
    SELECT * EXCLUDE (csv_text),
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM uploads),
split_lines AS (
    SELECT * EXCLUDE (line),
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN
               list_transform(
                   regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
                   lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM file_lines)),
headers AS (SELECT file_id, fields AS header FROM split_lines WHERE place = 1 AND fields NOT NULL),
records AS (
    SELECT *, coalesce(len(fields) <= len(header), false) AS is_good
    FROM split_lines JOIN headers USING (file_id) WHERE place > 1),
good AS (
    SELECT * REPLACE (list_transform(fields, lambda f: CASE
               WHEN f IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL
               WHEN f = '-' AND dataset IN ('cases', 'testing', 'vaccination') THEN NULL
               ELSE f END) AS fields)
    FROM records WHERE is_good)"""

ALL_RECORD_CTES = f"uploads AS (FROM csv_files), {RECORD_CTES}"


def field(header: str) -> str:
    """Return a SQL expression that looks up a field by header name in the ``good`` CTE."""
    return f"fields[list_position(header, '{header}')]"


def build_typed_records_sql(
    dataset: str, headers: dict[str, str], column_types: dict[str, str]
) -> str:
    """Build SQL that casts one dataset's ``good`` rows, excluding rows where any cast fails."""
    select_exprs = []
    predicates = [f"dataset = '{dataset}'"]
    for name, header in headers.items():
        raw_expr = typed_expr = field(header)
        if column_types[name] == "double":
            typed_expr = f"if(regexp_full_match({raw_expr}, {DECIMAL_PATTERN}), try({raw_expr}::DOUBLE), NULL)"
        elif column_types[name] != "string":
            digits_expr = rf"regexp_extract({raw_expr}, '^([+-]?[0-9]+)(\.0)?$', 1)"
            typed_expr = f"try_cast({digits_expr} AS {column_types[name]})"
        select_exprs.append(f"{typed_expr} AS {name}")
        predicates.append(f"({raw_expr} IS NULL OR {name} IS NOT NULL)")
    return f"SELECT *, {', '.join(select_exprs)} FROM good WHERE {' AND '.join(predicates)}"


CSV_LOAD_AUDIT = f"""
WITH {ALL_RECORD_CTES},
counts AS (
    SELECT file_id, count(*) AS good, count_if(len(fields) < len(header)) AS short,
           sum(len(header) - list_count(fields)) AS missing
    FROM good GROUP BY ALL),
faults AS (SELECT file_id, count(*) AS bad FROM records WHERE NOT is_good GROUP BY ALL)
SELECT file_id, dataset, coalesce(len(header), 0)::INT AS column_count,
       coalesce(good, 0) AS good_records, coalesce(short, 0)::BIGINT AS short_records,
       coalesce(bad, 0) AS bad_records, coalesce(missing, 0)::BIGINT AS missing_fields
FROM csv_files
LEFT JOIN headers USING (file_id) LEFT JOIN counts USING (file_id) LEFT JOIN faults USING (file_id)
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {ALL_RECORD_CTES},
file_columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_position,
           unnest(header) AS column_name
    FROM headers),
cells AS (
    SELECT file_columns.*, is_good, trim(fields[column_position], ' ') AS cell
    FROM file_columns LEFT JOIN good USING (file_id))
SELECT file_id, column_position, column_name,
       CASE WHEN count(is_good) = 0 THEN 'string'
            WHEN count(*) = count_if(regexp_full_match(cell, '[+-]?[0-9]+')
                                     AND try_cast(cell AS BIGINT) NOT NULL) THEN 'long'
            WHEN bool_and(cell IS NULL OR regexp_full_match(cell, {DECIMAL_PATTERN})) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(is_good) - count(cell) AS missing_fields
FROM cells GROUP BY file_id, column_position, column_name
"""
