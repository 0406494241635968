"""DuckDB SQL for the plate scan queries, written for clarity rather than speed."""

_CELLS_CTE = """
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT plate_id, scan_no, i, j, avg(temperature) FILTER (isfinite(temperature)) AS reading,
           row_number() OVER (ORDER BY plate_id, scan_no, i, j) AS id
    FROM plate_readings
    GROUP BY plate_id, scan_no, i, j
), beside AS MATERIALIZED (
    SELECT c.id, n.id AS other
    FROM (
        SELECT id, plate_id, scan_no,
               i::BIGINT + unnest([-1, 1, 0, 0]) AS i, j::BIGINT + unnest([0, 0, -1, 1]) AS j
        FROM cells
    ) c JOIN cells n USING (plate_id, scan_no, i, j)
), means AS (
    SELECT c.*, count(n.reading)::INT AS n_neighbors, avg(n.reading) AS neighbor_mean
    FROM cells c LEFT JOIN beside b ON b.id = c.id LEFT JOIN cells n ON n.id = b.other
    GROUP BY ALL
)"""

NEIGHBOR_MEANS = f"{_CELLS_CTE} SELECT * EXCLUDE id FROM means"

SPIKES = f"""{_CELLS_CTE}, deviations AS (
    SELECT *, round(abs(reading - neighbor_mean), 9) AS deviation FROM means
)
SELECT * EXCLUDE (id, n_neighbors) FROM deviations c
WHERE deviation > 10 AND NOT EXISTS (
    FROM beside b JOIN deviations n ON n.id = b.other
    WHERE b.id = c.id AND n.deviation > c.deviation
)
"""

SCAN_CHANGES = f"""{_CELLS_CTE}, scans AS (
    SELECT *, lag(scan_no) OVER (PARTITION BY plate_id ORDER BY scan_no) AS previous_scan_no
    FROM (SELECT DISTINCT plate_id, scan_no FROM cells)
)
SELECT c.plate_id, c.scan_no, previous_scan_no, count(c.reading - p.reading) AS n_compared,
       round(max(abs(c.reading - p.reading)), 9) AS max_change, max_change <= 0.01 AS settled
FROM cells c
JOIN scans s ON s.plate_id = c.plate_id AND s.scan_no = c.scan_no
LEFT JOIN cells p
  ON p.plate_id = c.plate_id AND p.scan_no = previous_scan_no AND p.i = c.i AND p.j = c.j
WHERE previous_scan_no IS NOT NULL
GROUP BY c.plate_id, c.scan_no, previous_scan_no
"""

FILLED_GRIDS = f"""{_CELLS_CTE}, grids AS (
    SELECT plate_id, scan_no, avg(reading) AS start, count(reading) = count(*) AS is_whole
    FROM cells GROUP BY ALL
), passes(pass_no, id, value, change) AS (
    SELECT 0, id, start, NULL::DOUBLE
    FROM cells JOIN grids USING (plate_id, scan_no)
    WHERE reading IS NULL AND start IS NOT NULL
    UNION ALL
    SELECT g.pass_no + 1, g.id, coalesce(avg(coalesce(n.reading, p.value)), g.value) AS next_value,
           abs(next_value - g.value)
    FROM passes g LEFT JOIN beside b ON b.id = g.id
    LEFT JOIN cells n ON n.id = b.other LEFT JOIN passes p ON p.id = b.other
    WHERE g.pass_no < 20
    GROUP BY g.pass_no, g.id, g.value
), changes AS (
    SELECT plate_id, scan_no, pass_no, max(change) <= 0.01 AS settled
    FROM passes JOIN cells USING (id) GROUP BY ALL
), stops AS (
    SELECT plate_id, scan_no, coalesce(min(pass_no) FILTER (settled), 20) AS pass_no,
           bool_or(settled) AS settled
    FROM changes GROUP BY plate_id, scan_no
)
SELECT plate_id, scan_no, i, j, coalesce(reading, value) AS temperature, reading IS NULL AS was_gap,
       coalesce(pass_no, 0) AS n_passes, coalesce(settled, is_whole) AS converged
FROM cells JOIN grids USING (plate_id, scan_no)
LEFT JOIN stops USING (plate_id, scan_no) LEFT JOIN passes USING (id, pass_no)
"""

LATEST_READINGS = """
SELECT plate_id, i, j, scan_no, count(*) AS n_readings, avg(temperature) AS temperature
FROM plate_readings
WHERE isfinite(plate_readings.temperature)
GROUP BY plate_id, i, j, scan_no
QUALIFY scan_no = max(scan_no) OVER (PARTITION BY plate_id, i, j)
"""
