"""The signal queries in DuckDB SQL, written for clarity rather than speed.

In the `blips` CTE, (frequency, ascension, declination) is the cell key, and (f, a, d) is the fine
cell key, stored as integers in units of 0.00001.
"""

from fathomark.plans.ingest_sql import DETECTION_LINES

_CELL_KEYS = "frequency, ascension, declination"
_FINE_CELL_COLUMNS = (
    "f / 1e5 AS frequency, a / 1e5 AS ascension, d / 1e5 AS declination"
)
_CELL_SORT_ORDER = f"n_blips DESC, {_CELL_KEYS}"
_MEAN_GAP = "(max(obs_time) - min(obs_time)) / nullif(count(obs_time) - 1, 0)"
_MEDIANS = "median(f) AS mf, median(a) AS ma, median(d) AS md"
_ROUNDED_MEDIANS = ", ".join(
    f"round_even(median({axis}), 0) AS m{axis}" for axis in "fad"
)
_MEDIAN_COLUMNS = "mf / 1e5 AS median_frequency, ma / 1e5 AS median_ascension, md / 1e5 AS median_declination"


def _to_decimal(value: str) -> str:
    return f"{value}::VARCHAR::DECIMAL(30, 18)"


def _scale_and_round(decimal: str, scale: int = 100000) -> str:
    """Return SQL that multiplies a decimal by `scale` and rounds half-to-even."""
    scaled = f"({decimal} * {scale})"
    return f"""(CASE WHEN {scaled} - floor({scaled}) = 0.5 THEN 2 * floor(({scaled} + 1) * 0.5)
                     ELSE round({scaled}) END)::BIGINT"""


def _is_within_box(f: str, a: str, d: str, half_width: int | str) -> str:
    axis_centers = zip("fad", (f, a, d))
    return " AND ".join(
        f"{axis} BETWEEN {center} - {half_width} AND {center} + {half_width}"
        for axis, center in axis_centers
    )


def _detections_cte(source: str) -> str:
    return f"""
WITH RECURSIVE blips AS MATERIALIZED (
    SELECT round_even(s.frequency, 0) + 0e0 AS frequency,
           round_even(s.ascension, 0) + 0e0 AS ascension,
           round_even(s.declination, 0) + 0e0 AS declination, obs_time,
           {_scale_and_round(_to_decimal("s.frequency"))} AS f, {_scale_and_round(_to_decimal("s.ascension"))} AS a,
           {_scale_and_round(_to_decimal("s.declination"))} AS d
    FROM {source} s
    WHERE isfinite(s.frequency) AND isfinite(s.ascension) AND isfinite(s.declination)
      AND isfinite(obs_time)
), cells AS (
    SELECT {_CELL_KEYS}, count(*) AS n_blips, min(obs_time) AS first_time, max(obs_time) AS last_time,
           {_MEAN_GAP} AS mean_gap
    FROM blips
    GROUP BY ALL
)"""


_DETECTIONS_CTE = _detections_cte("detections")
_IN_WIDE_BOX_A = _is_within_box("444800000", "8600000", "6800000", 100000)
_IN_WIDE_BOX_B = _is_within_box("303100000", "10400000", "11100000", 100000)
_ADJACENCY_CONDITION = " AND ".join(
    f"y.{c} BETWEEN x.{c} - 1 AND x.{c} + 1" for c in _CELL_KEYS.split(", ")
)

_BOX_DETECTIONS_CTE = f"""{_DETECTIONS_CTE}, boxes AS (
    SELECT * FROM search_boxes
    WHERE isfinite(freq_lo) AND isfinite(freq_hi) AND freq_lo <= freq_hi
      AND isfinite(asc_lo) AND isfinite(asc_hi) AND asc_lo <= asc_hi
      AND isfinite(dec_lo) AND isfinite(dec_hi) AND dec_lo <= dec_hi
), boxed AS MATERIALIZED (
    SELECT box_id, f, a, d, obs_time
    FROM blips JOIN boxes ON f / 1e5 BETWEEN freq_lo AND freq_hi
     AND a / 1e5 BETWEEN asc_lo AND asc_hi AND d / 1e5 BETWEEN dec_lo AND dec_hi
)"""

FINE_DETECTIONS = f"{_DETECTIONS_CTE} SELECT {_FINE_CELL_COLUMNS}, obs_time FROM blips"

FIRST_CANDIDATE_BOX = f"{FINE_DETECTIONS} WHERE {_IN_WIDE_BOX_A}"

SECOND_CANDIDATE_TIMELINE = (
    f"{FINE_DETECTIONS} WHERE {_IN_WIDE_BOX_B} ORDER BY obs_time, f, a, d"
)

FIRST_CANDIDATE_TIMES = f"""{_DETECTIONS_CTE}
SELECT obs_time FROM blips WHERE frequency = 4448 AND ascension = 86 AND declination = 68
"""

CELL_COUNTS = f"{_DETECTIONS_CTE} SELECT {_CELL_KEYS}, n_blips FROM cells"

BUSIEST_CELL = f"{CELL_COUNTS} ORDER BY {_CELL_SORT_ORDER} LIMIT 1"

RANKED_CELLS = f"""
SELECT *, row_number() OVER (ORDER BY {_CELL_SORT_ORDER}) AS cell_rank FROM ({CELL_COUNTS})
"""

CELL_PERIODS = f"{_DETECTIONS_CTE} SELECT * FROM cells"

REPEATING_CELLS = f"{CELL_PERIODS} WHERE n_blips >= 2"

FINE_CELL_GAPS = f"""{_DETECTIONS_CTE}
SELECT {_FINE_CELL_COLUMNS}, {_MEAN_GAP} AS mean_gap FROM blips GROUP BY f, a, d
"""

FINE_CELL_TIMES = f"""{_DETECTIONS_CTE}
SELECT {_FINE_CELL_COLUMNS}, count(*) AS n_blips, list(obs_time ORDER BY obs_time) AS times
FROM blips
GROUP BY f, a, d
"""

CELL_TIME_PAGES = f"""{_DETECTIONS_CTE}, paged AS (
    SELECT *, (row_number() OVER (PARTITION BY {_CELL_KEYS} ORDER BY obs_time) + 999) // 1000 AS page_no
    FROM blips
)
SELECT {_CELL_KEYS}, page_no, list(obs_time ORDER BY obs_time) AS times FROM paged GROUP BY ALL
"""

ARRIVAL_GAPS = f"""{_DETECTIONS_CTE}
SELECT {_CELL_KEYS}, row_number() OVER cell AS gap_no, obs_time AS start_time,
       lead(obs_time) OVER cell - obs_time AS gap
FROM blips
WINDOW cell AS (PARTITION BY {_CELL_KEYS} ORDER BY obs_time)
QUALIFY gap IS NOT NULL
"""

BUSIEST_CELL_PULSES = f"""{_DETECTIONS_CTE}
SELECT row_number() OVER (ORDER BY obs_time) AS seq_no, {_CELL_KEYS}, obs_time,
       obs_time - lag(obs_time) OVER (ORDER BY obs_time) AS gap, n_blips, mean_gap
FROM blips JOIN (SELECT * FROM cells ORDER BY {_CELL_SORT_ORDER} LIMIT 1) USING ({_CELL_KEYS})
"""

CELL_BURSTS = f"""{_DETECTIONS_CTE}, gaps AS (
    SELECT *, obs_time - lag(obs_time) OVER (PARTITION BY {_CELL_KEYS} ORDER BY obs_time) AS gap
    FROM blips
), bursts AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY {_CELL_KEYS} ORDER BY obs_time) AS burst
    FROM gaps
)
SELECT {_CELL_KEYS}, min(obs_time) AS start_time, max(obs_time) AS end_time, count(*) AS n_blips,
       {_MEAN_GAP} AS mean_gap
FROM bursts
GROUP BY {_CELL_KEYS}, burst
HAVING count(*) >= 3
"""


def _format_double(value: str) -> str:
    """Return SQL that formats a double, avoiding DuckDB's scientific notation below 0.0001."""
    return f"""CASE WHEN {value} != 0 AND abs({value}) < 1e-4
                    THEN rtrim(({value})::VARCHAR::DECIMAL(38, 30)::VARCHAR, '0')
                    ELSE ({value})::VARCHAR END"""


_FINE_LABEL = (
    "'(' || "
    + " || ', ' || ".join(_format_double(f"{c} / 1e5") for c in "fad")
    + " || '): '"
)

FINE_CELL_LINES = f"""{_DETECTIONS_CTE}
SELECT {_FINE_LABEL} || count(*) AS line_text FROM blips GROUP BY f, a, d
"""

CELL_COUNT_REPORT = f"""{_DETECTIONS_CTE}
SELECT row_number() OVER (ORDER BY {_CELL_SORT_ORDER}) AS line_no,
       printf('(%.1f, %.1f, %.1f): %d', {_CELL_KEYS}, n_blips) AS line_text
FROM cells
"""

BOX_REPORTS = f"""{_DETECTIONS_CTE}
SELECT CASE WHEN {_IN_WIDE_BOX_A} THEN 'a' ELSE 'b' END AS report,
       {_FINE_LABEL} || 'Count = ' || count(*) || ', Times = ['
           || string_agg({_format_double("obs_time")}, ', ' ORDER BY obs_time) || ']' AS line_text,
       sum(count(*)) OVER (PARTITION BY {_IN_WIDE_BOX_A})::BIGINT AS box_total
FROM blips
WHERE ({_IN_WIDE_BOX_A}) OR ({_IN_WIDE_BOX_B})
GROUP BY f, a, d
"""

SIGNAL_SUMMARY = f"""{_detections_cte(f"({DETECTION_LINES})")}
SELECT {_CELL_KEYS}, n_blips, mean_gap, counts.*
FROM (SELECT * FROM cells ORDER BY {_CELL_SORT_ORDER} LIMIT 1), (
    SELECT count(*) FILTER ({_IN_WIDE_BOX_A}) AS wide_a, count(*) FILTER ({_IN_WIDE_BOX_B}) AS wide_b,
           count(*) FILTER ({_is_within_box("444804260", "8649724", "6812535", 30000)}) AS three_sigma_a,
           count(*) FILTER ({_is_within_box("303068861", "10450624", "11142846", 30000)}) AS three_sigma_b,
           count(*) FILTER ({_is_within_box("444804260", "8649724", "6812535", 10000)}) AS one_sigma_a,
           count(*) FILTER ({_is_within_box("303068861", "10450624", "11142846", 10000)}) AS one_sigma_b
    FROM blips
) counts
"""

DISCOVERED_SOURCES = f"""{_detections_cte(f"({DETECTION_LINES})")}, busiest AS (
    SELECT * FROM cells ORDER BY {_CELL_SORT_ORDER} LIMIT 1
), runner_up AS (
    SELECT * FROM cells x WHERE NOT EXISTS (FROM busiest y WHERE {_ADJACENCY_CONDITION})
    ORDER BY {_CELL_SORT_ORDER} LIMIT 1
), candidates AS (
    SELECT candidate_no, frequency * 1e5 AS cf, ascension * 1e5 AS ca, declination * 1e5 AS cd
    FROM (SELECT 1 AS candidate_no, * FROM busiest UNION ALL SELECT 2, * FROM runner_up)
), medians AS (
    SELECT candidate_no, {_ROUNDED_MEDIANS}
    FROM candidates JOIN blips ON {_is_within_box("cf", "ca", "cd", 100000)}
    GROUP BY candidate_no
), boxes AS (
    SELECT *, 'wide' AS box_name, 100000 AS reach FROM candidates
    UNION ALL SELECT *, 'three_sigma', 30000 FROM medians
    UNION ALL SELECT *, 'one_sigma', 10000 FROM medians
), figures AS (
    SELECT candidate_no, box_name, cf / 1e5 + 0e0 AS frequency, ca / 1e5 + 0e0 AS ascension,
           cd / 1e5 + 0e0 AS declination, count(f) AS n_blips,
           count(DISTINCT (f, a, d)) FILTER (f IS NOT NULL) AS n_fine_cells, {_MEAN_GAP} AS mean_gap
    FROM boxes LEFT JOIN blips ON {_is_within_box("cf", "ca", "cd", "reach")}
    GROUP BY candidate_no, box_name, cf, ca, cd
)
SELECT *, candidate_no = (
    SELECT candidate_no FROM figures WHERE box_name = 'three_sigma'
    ORDER BY n_blips DESC, candidate_no LIMIT 1
) AS is_strongest
FROM figures
"""

_REFINED = f"""points AS (SELECT f, a, d, obs_time FROM blips), centred AS (
    SELECT {_CELL_KEYS}, n_blips, count(*) AS n_wide, {_ROUNDED_MEDIANS}
    FROM candidates JOIN points
      ON {_is_within_box("frequency * 1e5", "ascension * 1e5", "declination * 1e5", 100000)}
    GROUP BY ALL
), refined AS (
    SELECT {_CELL_KEYS}, n_blips, n_wide, {_MEDIAN_COLUMNS},
           count(f) FILTER ({_is_within_box("mf", "ma", "md", 10000)}) AS n_one_sigma,
           count(f) AS n_three_sigma, {_MEAN_GAP} AS mean_gap
    FROM centred LEFT JOIN points ON {_is_within_box("mf", "ma", "md", 30000)}
    GROUP BY {_CELL_KEYS}, n_blips, n_wide, mf, ma, md
)"""

REFINED_CANDIDATES = f"""{_DETECTIONS_CTE}, candidates AS (
    SELECT * FROM cells ORDER BY {_CELL_SORT_ORDER} LIMIT 2
), {_REFINED}
SELECT row_number() OVER (ORDER BY {_CELL_SORT_ORDER})::INT AS candidate_no, * EXCLUDE mean_gap
FROM refined
"""

SOURCE_CATALOG = f"""{_DETECTIONS_CTE}, busy AS (
    SELECT *, row_number() OVER (ORDER BY {_CELL_SORT_ORDER}) AS place FROM cells WHERE n_blips >= 10
), candidates AS (
    SELECT * FROM busy x WHERE NOT EXISTS (FROM busy y WHERE {_ADJACENCY_CONDITION} AND y.place < x.place)
), {_REFINED}
SELECT * EXCLUDE (n_wide, n_one_sigma) FROM refined
"""

NEAREST_KNOWN_SOURCES = f"""
WITH sources AS (
    SELECT frequency AS source_frequency, ascension AS source_ascension,
           declination AS source_declination, round(median_frequency * 1e5) AS mf,
           round(median_ascension * 1e5) AS ma, round(median_declination * 1e5) AS md
    FROM ({SOURCE_CATALOG})
), delivered AS (
    SELECT batch_id, line_no, {_scale_and_round(_to_decimal("frequency"))} AS f,
           {_scale_and_round(_to_decimal("ascension"))} AS a, {_scale_and_round(_to_decimal("declination"))} AS d
    FROM ({DETECTION_LINES}) WHERE status = 'ok'
)
SELECT batch_id, line_no, source_frequency, source_ascension, source_declination
FROM delivered LEFT JOIN sources ON {_is_within_box("mf", "ma", "md", 30000)}
QUALIFY 1 = row_number() OVER (
    PARTITION BY batch_id, line_no
    ORDER BY (f - mf) ** 2 + (a - ma) ** 2 + (d - md) ** 2,
             source_frequency, source_ascension, source_declination
)
"""

MERGED_SOURCES = f"""{_DETECTIONS_CTE}, dense AS MATERIALIZED (
    SELECT {_CELL_KEYS}, n_blips, row_number() OVER (ORDER BY {_CELL_KEYS}) AS id
    FROM cells WHERE n_blips >= 3
), touching AS MATERIALIZED (
    SELECT x.id AS here, y.id AS there FROM dense x JOIN dense y ON {_ADJACENCY_CONDITION}
), linked(id, here) AS (
    SELECT id, id FROM dense UNION SELECT id, there FROM linked JOIN touching USING (here)
)
SELECT x.frequency, x.ascension, x.declination, x.n_blips,
       min_by(y.frequency, y.id) AS source_frequency, min_by(y.ascension, y.id) AS source_ascension,
       min_by(y.declination, y.id) AS source_declination,
       count(*) AS source_cells, sum(y.n_blips)::BIGINT AS source_blips
FROM linked JOIN dense x ON x.id = linked.id JOIN dense y ON y.id = linked.here
GROUP BY ALL
"""

CANDIDATES_OUTSIDE_BOXES = f"""{_BOX_DETECTIONS_CTE}, kept AS (
    SELECT {_CELL_KEYS}, count(*) AS n_blips FROM blips ANTI JOIN boxed USING (f, a, d) GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY {_CELL_SORT_ORDER}) AS candidate_no FROM kept WHERE n_blips >= 5
"""

BOX_TOTALS = f"""{_BOX_DETECTIONS_CTE}
SELECT box_id, count(f) AS n_blips FROM search_boxes LEFT JOIN boxed USING (box_id) GROUP BY box_id
"""

BOX_TIMELINES = f"""{_BOX_DETECTIONS_CTE}
SELECT box_id, row_number() OVER (PARTITION BY box_id ORDER BY obs_time, f, a, d) AS seq_no,
       obs_time, {_FINE_CELL_COLUMNS}
FROM boxed
"""

BOX_ACTIVITY = f"""{_BOX_DETECTIONS_CTE}
SELECT box_id, floor(obs_time / 3600) * 3600 AS window_start, count(*) AS n_blips,
       min(obs_time) AS first_time, max(obs_time) AS last_time
FROM boxed
GROUP BY ALL
"""

BOX_MEDIANS = f"""{_BOX_DETECTIONS_CTE}, medians AS (SELECT box_id, {_MEDIANS} FROM boxed GROUP BY box_id)
SELECT box_id, count(f) AS n_blips, {_MEDIAN_COLUMNS},
       median(abs(f - mf)) / 1e5 AS spread_frequency, median(abs(a - ma)) / 1e5 AS spread_ascension,
       median(abs(d - md)) / 1e5 AS spread_declination
FROM search_boxes LEFT JOIN medians USING (box_id) LEFT JOIN boxed USING (box_id)
GROUP BY box_id, mf, ma, md
"""


def _midpoint(axis: str) -> str:
    return _scale_and_round(
        f"({_to_decimal(f'{axis}_lo')} + {_to_decimal(f'{axis}_hi')})", 50000
    )


SIGMA_BOX_COUNTS = f"""{_BOX_DETECTIONS_CTE}, centres AS (
    SELECT box_id, {_midpoint("freq")} AS mf, {_midpoint("asc")} AS ma, {_midpoint("dec")} AS md
    FROM boxes
), wanted AS (
    SELECT box_id, mf, ma, md, unnest([1, 3]) AS sigma_multiple
    FROM search_boxes LEFT JOIN centres USING (box_id)
)
SELECT box_id, sigma_multiple, count(f) AS n_blips
FROM wanted LEFT JOIN blips ON {_is_within_box("mf", "ma", "md", "10000 * sigma_multiple")}
GROUP BY ALL
"""

RECENTRED_BOXES = f"""{_BOX_DETECTIONS_CTE}, walk(box_id, n_moves, cf, ca, cd) AS (
    SELECT box_id, 0, {_ROUNDED_MEDIANS} FROM boxed GROUP BY box_id
    UNION ALL
    SELECT box_id, n_moves + 1, {_ROUNDED_MEDIANS}
    FROM walk JOIN blips ON {_is_within_box("cf", "ca", "cd", 30000)}
    WHERE n_moves < 10
    GROUP BY box_id, n_moves, cf, ca, cd
    HAVING mf != cf OR ma != ca OR md != cd
), ends AS (
    SELECT * FROM walk QUALIFY n_moves = max(n_moves) OVER (PARTITION BY box_id)
)
SELECT box_id, cf / 1e5 AS centre_frequency, ca / 1e5 AS centre_ascension,
       cd / 1e5 AS centre_declination, n_moves, count(f) AS n_blips
FROM ends LEFT JOIN blips ON {_is_within_box("cf", "ca", "cd", 30000)}
GROUP BY ALL
"""

ROBUST_BOX_PERIODS = f"""{_BOX_DETECTIONS_CTE}, gaps AS (
    SELECT *, obs_time - lag(obs_time) OVER (PARTITION BY box_id ORDER BY obs_time) AS gap
    FROM (SELECT DISTINCT box_id, obs_time FROM boxed)
), medians AS (
    SELECT box_id, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap
    FROM gaps WHERE gap IS NOT NULL GROUP BY box_id
)
SELECT box_id, count(obs_time) AS n_times, avg(gap) AS mean_gap, median_gap,
       count(*) FILTER (abs(gap - median_gap) <= 0.05 * median_gap) AS n_regular
FROM search_boxes LEFT JOIN gaps USING (box_id) LEFT JOIN medians USING (box_id)
GROUP BY box_id, median_gap
"""
