"""DuckDB SQL for the file ingestion queries, written for clarity rather than speed."""


def _is_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    is_finite = f"coalesce(isfinite(try_cast({expr} AS DOUBLE)), false)"
    return f"(regexp_full_match({expr}, '{pattern}') AND {is_finite})"


def _parse_numbers(fields: str) -> str:
    """Build SQL that casts the fields to doubles, or yields null unless all are finite numbers."""
    return f"""CASE WHEN list_bool_and([{_is_number("f")} FOR f IN {fields}])
                    THEN [try_cast(f AS DOUBLE) FOR f IN {fields}] END"""


DETECTION_LINES = f"""
WITH split AS (
    SELECT batch_id, line_no, string_split(line_text, ' ') AS fields
    FROM file_lines WHERE kind = 'blips'
), parsed AS (
    SELECT *, CASE WHEN len(fields) = 4 THEN {_parse_numbers("fields")} END AS numbers FROM split
)
SELECT batch_id, line_no,
       CASE WHEN len(fields) != 4 THEN 'field_count'
            WHEN numbers IS NULL THEN 'bad_number' ELSE 'ok' END AS status,
       numbers[1] AS ascension, numbers[2] AS declination,
       numbers[3] AS obs_time, numbers[4] AS frequency
FROM parsed
"""

DETECTION_FILE_COUNTS = f"""
SELECT batch_id, count(*) FILTER (status = 'ok') AS n_good,
       count(*) FILTER (status != 'ok') AS n_bad,
       min(obs_time) AS first_time, max(obs_time) AS last_time
FROM ({DETECTION_LINES})
GROUP BY batch_id
"""

DETECTION_COLUMN_TYPES = f"""
WITH fields AS (
    SELECT batch_id, column_name, nullif(string_split(line_text, ' ')[place], '') AS field
    FROM file_lines, (VALUES (1, 'ascension'), (2, 'declination'), (3, 'obs_time'),
                             (4, 'frequency')) names(place, column_name)
    WHERE kind = 'blips' AND line_text != ''
), counts AS (
    SELECT batch_id, column_name, count(field) AS n_values, count(*) - count(field) AS n_missing,
           count(field) FILTER (NOT {_is_number("field")}) AS n_not_numeric,
           count(try_cast(field AS BIGINT))
               FILTER (regexp_full_match(field, '[+-]?[0-9]+')) AS n_integers
    FROM fields
    GROUP BY ALL
)
SELECT * EXCLUDE n_integers,
       CASE WHEN n_values = 0 OR n_not_numeric > 0 THEN 'string'
            WHEN n_integers = n_values THEN 'bigint' ELSE 'double' END AS inferred_type
FROM counts
"""

ACCEPTED_POINTS = f"""
WITH split AS (
    SELECT batch_id, line_no, [trim(f, ' ') FOR f IN string_split(line_text, ',')] AS fields
    FROM file_lines WHERE kind = 'points'
), parsed AS (
    SELECT batch_id, line_no, CASE WHEN len(fields) = 6 THEN {_parse_numbers("fields")} END AS features
    FROM split
)
SELECT * FROM parsed WHERE batch_id NOT IN (SELECT batch_id FROM parsed WHERE features IS NULL)
"""

_TABLE_ROWS_CTE = f"""
WITH split AS (
    SELECT batch_id, kind, string_split(line_text, ',') AS fields,
           row_number() OVER file - 1 AS row_no,
           first_value(len(string_split(line_text, ','))) OVER file AS width
    FROM file_lines
    WHERE kind IN ('train_x', 'train_y') AND line_text != ''
    WINDOW file AS (PARTITION BY batch_id, kind ORDER BY line_no)
), parsed AS (
    SELECT *, CASE WHEN len(fields) = width THEN {_parse_numbers("fields")} END AS numbers FROM split
), shapes AS (
    SELECT batch_id, kind, width::INT AS width, max(row_no) AS n_rows,
           count(*) FILTER (row_no > 0 AND numbers IS NULL) AS n_bad
    FROM parsed
    GROUP BY ALL
)"""

FEATURE_ROWS = f"""{_TABLE_ROWS_CTE}
SELECT batch_id, row_no, numbers AS features FROM parsed WHERE kind = 'train_x' AND row_no > 0
"""

PAIRED_SAMPLES = f"""{_TABLE_ROWS_CTE}
SELECT batch_id, row_no, row_number() OVER (ORDER BY batch_id, row_no) - 1 AS row_id,
       x.numbers AS features, y.numbers AS targets
FROM parsed x JOIN parsed y USING (batch_id, row_no)
WHERE x.kind = 'train_x' AND y.kind = 'train_y' AND row_no > 0
  AND x.numbers IS NOT NULL AND y.numbers IS NOT NULL
  AND batch_id IN (SELECT batch_id FROM shapes GROUP BY batch_id HAVING min(n_rows) = max(n_rows))
"""

TRAINING_FILE_AUDIT = f"""{_TABLE_ROWS_CTE}
SELECT batch_id, x.width AS x_width, x.n_rows AS x_rows, x.n_bad AS x_bad_rows,
       y.width AS y_width, y.n_rows AS y_rows, y.n_bad AS y_bad_rows,
       CASE WHEN x.width IS NULL OR y.width IS NULL THEN 'missing_file'
            WHEN x.n_rows != y.n_rows THEN 'row_mismatch'
            WHEN x.n_bad > 0 OR y.n_bad > 0 THEN 'bad_rows' ELSE 'ok' END AS status
FROM (SELECT DISTINCT batch_id FROM file_lines WHERE kind IN ('train_x', 'train_y'))
LEFT JOIN (SELECT * FROM shapes WHERE kind = 'train_x') x USING (batch_id)
LEFT JOIN (SELECT * FROM shapes WHERE kind = 'train_y') y USING (batch_id)
"""

MERGED_CELL_STATISTICS = f"""
WITH together AS (
    SELECT *, false AS is_new FROM detections
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ({DETECTION_LINES})
)
SELECT round_even(frequency, 0) + 0e0 AS frequency, round_even(ascension, 0) + 0e0 AS ascension,
       round_even(declination, 0) + 0e0 AS declination,
       count(*) AS n_blips, count(*) FILTER (is_new) AS n_new,
       min(obs_time) AS first_time, max(obs_time) AS last_time,
       (max(obs_time) - min(obs_time)) / nullif(count(*) - 1, 0) AS mean_gap
FROM together
WHERE isfinite(frequency) AND isfinite(ascension) AND isfinite(declination) AND isfinite(obs_time)
GROUP BY 1, 2, 3
"""
