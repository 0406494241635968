"""DuckDB SQL for the point cloud queries that don't require model fitting."""

_POINTS_CTE = """
WITH points AS (
    SELECT *, [x1, x2, x3, x4, x5, x6] AS features FROM space_points
    WHERE isfinite(x1) AND isfinite(x2) AND isfinite(x3)
      AND isfinite(x4) AND isfinite(x5) AND isfinite(x6)
), labelled AS MATERIALIZED (
    SELECT points.*, unit_no AS cluster_no, list_distance(features, weights) AS distance
    FROM points, (SELECT * FROM saved_models WHERE model_name = 'centres')
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, unit_no) = 1
), coordinates AS (
    SELECT cloud_id, cluster_no, unnest([1, 2, 3, 4, 5, 6]) AS dim_no, unnest(features) AS x
    FROM labelled
)"""

_BOX_AGGREGATES = "count(*) AS n_points, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value"

FEATURE_VECTORS = f"{_POINTS_CTE} SELECT point_id, features FROM points"

CLUSTER_MEMBERS = (
    f"{_POINTS_CTE} SELECT point_id, cluster_no, x1, x2, x3, x4, x5, x6 FROM labelled"
)

NEAREST_CENTRES = f"""{_POINTS_CTE}
SELECT point_id, cluster_no, distance FROM space_points LEFT JOIN labelled USING (point_id)
"""

CLOUD_EXTENTS = f"""{_POINTS_CTE}
SELECT cloud_id, dim_no, {_BOX_AGGREGATES}, max(x) - min(x) AS extent
FROM coordinates
WHERE cloud_id IS NOT NULL
GROUP BY ALL
"""

CLUSTER_BOXES = f"{_POINTS_CTE} SELECT cluster_no, dim_no, {_BOX_AGGREGATES} FROM coordinates GROUP BY ALL"

_SQUARED_DISTANCE = " + ".join(
    f"(p.x{n} - q.x{n}) * (p.x{n} - q.x{n})" for n in range(1, 7)
)

SILHOUETTES = f"""{_POINTS_CTE}, apart AS (
    SELECT p.point_id, p.cluster_no, q.cluster_no AS other, avg({_SQUARED_DISTANCE}) AS mean_square
    FROM labelled p JOIN labelled q ON p.point_id != q.point_id
    GROUP BY ALL
), sides AS (
    SELECT point_id, cluster_no, min(mean_square) FILTER (other = cluster_no) AS a,
           min(mean_square) FILTER (other != cluster_no) AS b
    FROM labelled LEFT JOIN apart USING (point_id, cluster_no)
    GROUP BY ALL
), scores AS (
    SELECT cluster_no, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL THEN 0
                            ELSE (b - a) / greatest(a, b) END AS score
    FROM sides
)
SELECT cluster_no, count(*) AS n_points, avg(score) AS cluster_silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores
GROUP BY cluster_no
"""
