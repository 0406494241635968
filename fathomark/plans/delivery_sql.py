"""DuckDB SQL for the delivery queries, written for clarity rather than speed."""


def _haversine_distance(lng1: str, lat1: str, lng2: str, lat2: str) -> str:
    return f"""2 * 6370986 * asin(least(1, sqrt(
        pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
          * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))))"""


_PAIR_DISTANCE = _haversine_distance("a.lng", "a.lat", "b.lng", "b.lat")
_SITE_SORT_ORDER = "total_quantity DESC NULLS LAST, min_distance, zip"

_INPUTS_CTE = f"""
WITH located AS (
    SELECT zip, lng, lat, {_haversine_distance("lng", "lat", "-71.10253e0", "42.36224e0")} AS distance
    FROM zip_points
    WHERE isfinite(lng) AND isfinite(lat) AND abs(lng) <= 180 AND abs(lat) <= 90
), lines AS (
    SELECT * FROM order_details JOIN order_headers USING (order_id) JOIN buyers USING (customer_id)
)"""

_REACH_CTE = f"""reach AS MATERIALIZED (
    SELECT DISTINCT a.zip, b.zip AS other
    FROM located a JOIN located b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
    WHERE {_PAIR_DISTANCE} < 100000
)"""

CUSTOMER_DISTANCES = f"""{_INPUTS_CTE}
SELECT customer_id, lng, lat, zip, distance FROM buyers JOIN located ON postal_code = zip
"""

CUSTOMER_LOCATIONS = f"SELECT customer_id, zip, lng, lat FROM ({CUSTOMER_DISTANCES})"

NEARBY_CUSTOMERS = f"SELECT * FROM ({CUSTOMER_DISTANCES}) WHERE distance < 100000"

CUSTOMER_ORDER_LINES = f"""{_INPUTS_CTE}
SELECT customer_id, postal_code, order_id, product_id, quantity FROM lines
"""

NEARBY_DEMAND = f"""{_INPUTS_CTE}
SELECT zip, min(distance) AS min_distance, sum(quantity)::BIGINT AS total_quantity
FROM lines JOIN located ON postal_code = zip
WHERE distance < 100000
GROUP BY zip
"""

BEST_NEARBY_SITES = f"""
SELECT zip, row_number() OVER (ORDER BY {_SITE_SORT_ORDER})::INT AS site_rank,
       min_distance, total_quantity
FROM ({NEARBY_DEMAND})
QUALIFY site_rank <= 3
"""

RANKED_DEMAND = f"""{_INPUTS_CTE}, demand AS (
    SELECT zip, min(distance) AS min_distance, sum(quantity)::BIGINT AS total_quantity
    FROM lines JOIN located ON postal_code = zip
    GROUP BY zip
)
SELECT *, row_number() OVER (ORDER BY {_SITE_SORT_ORDER})::INT AS site_rank FROM demand
"""

BEST_SITES = f"SELECT * FROM ({RANKED_DEMAND}) WHERE site_rank <= 3"

DEMAND_AUDIT = f"""{_INPUTS_CTE}
SELECT CASE WHEN h.order_id IS NULL THEN 'no_order'
            WHEN b.customer_id IS NULL THEN 'no_customer'
            WHEN postal_code IS NULL THEN 'no_code'
            WHEN postal_code NOT IN (SELECT zip FROM zip_points) THEN 'unknown_code'
            WHEN postal_code NOT IN (SELECT zip FROM located) THEN 'no_location'
            WHEN postal_code NOT IN (SELECT zip FROM located WHERE distance < 100000) THEN 'too_far'
            ELSE 'served' END AS outcome,
       count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM order_details d
LEFT JOIN order_headers h ON d.order_id = h.order_id
LEFT JOIN buyers b ON h.customer_id = b.customer_id
GROUP BY outcome
"""

DEMAND_BY_RING = f"""{_INPUTS_CTE}, customers AS (
    SELECT customer_id, floor(min(distance) / 10000)::INT AS ring_no
    FROM buyers JOIN located ON postal_code = zip
    GROUP BY customer_id
), rings AS (
    SELECT ring_no, count(DISTINCT customer_id) AS n_customers,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM customers LEFT JOIN lines USING (customer_id)
    GROUP BY ring_no
)
SELECT *, sum(total_quantity) OVER (ORDER BY ring_no)::BIGINT AS cumulative_quantity FROM rings
"""

MONTHLY_BEST_SITES = f"""{_INPUTS_CTE}, nearby AS (
    SELECT zip, min(distance) AS min_distance FROM located WHERE distance < 100000 GROUP BY zip
), demand AS (
    SELECT strftime(ordered_at, '%Y-%m') AS order_month, zip, min_distance,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM lines JOIN nearby ON postal_code = zip
    WHERE ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY {_SITE_SORT_ORDER})::INT AS site_rank
FROM demand
QUALIFY site_rank <= 3
"""

CATCHMENT_DEMAND = f"""{_INPUTS_CTE}, {_REACH_CTE}, demand AS (
    SELECT postal_code AS other, sum(quantity) AS quantity FROM lines GROUP BY ALL
)
SELECT zip, count(*) AS n_codes, coalesce(sum(quantity), 0)::BIGINT AS catchment_quantity
FROM reach LEFT JOIN demand USING (other)
GROUP BY zip
"""

NEAREST_SITES = f"""{_INPUTS_CTE}, sites AS (
    SELECT postal_code AS zip FROM lines
    WHERE postal_code IN (SELECT zip FROM located WHERE distance < 100000)
    GROUP BY postal_code
    ORDER BY coalesce(sum(quantity), 0) DESC, postal_code
    LIMIT 3
), trips AS (
    SELECT a.zip AS postal_code, b.zip AS site_zip, {_PAIR_DISTANCE} AS length
    FROM located a JOIN located b ON b.zip IN (SELECT zip FROM sites)
    QUALIFY row_number() OVER (PARTITION BY a.zip ORDER BY length, b.zip) = 1
)
SELECT customer_id, site_zip, length AS distance FROM buyers LEFT JOIN trips USING (postal_code)
"""


def _depot_selection_cte(round_no: int) -> str:
    return f"""pick{round_no} AS MATERIALIZED (
    SELECT {round_no} AS round_no, zip, sum(quantity)::BIGINT AS gained_quantity
    FROM reach JOIN open{round_no - 1} USING (other)
    GROUP BY zip
    ORDER BY gained_quantity DESC, zip
    LIMIT 1
), open{round_no} AS MATERIALIZED (
    SELECT * FROM open{round_no - 1} WHERE other NOT IN (SELECT other FROM reach JOIN pick{round_no} USING (zip))
)"""


GREEDY_DEPOTS = f"""{_INPUTS_CTE}, {_REACH_CTE}, open0 AS (
    SELECT postal_code AS other, sum(quantity) AS quantity
    FROM lines WHERE quantity > 0 GROUP BY ALL
), {", ".join(_depot_selection_cte(n) for n in range(1, 11))}
SELECT *, sum(gained_quantity) OVER (ORDER BY round_no)::BIGINT AS covered_quantity
FROM ({" UNION ALL ".join(f"SELECT * FROM pick{n}" for n in range(1, 11))})
"""

EXACT_ZIP_REACH = f"""{_INPUTS_CTE}
SELECT postal_code, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT product_id) AS n_products
FROM lines
WHERE postal_code IS NOT NULL
GROUP BY postal_code
"""
