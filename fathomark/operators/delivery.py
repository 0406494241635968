"""Compute demand and distance from a depot for each postal code.

Quantities are pre-aggregated at each level, from order line to order to customer to postal code.
Each join therefore sees one row per key, regardless of the number of underlying order lines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    row_number,
    when,
)

from fathomark.functions.geo import (
    EARTH_RADIUS_M,
    is_valid_coordinate,
    haversine_distance,
)
from fathomark.operators.ordering import rank_rows
from fathomark.operators.relational import top_k_per_group
from fathomark.operators.skew import spread_join

Coordinates = tuple[float, float]

# Default depot location (longitude, latitude) and delivery radius.
DEPOT: Coordinates = (-71.10253, 42.36224)
RADIUS_M = 100_000.0

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_valid_locations(zips: DataFrame) -> DataFrame:
    """Return (zip, lng, lat) rows with valid coordinates. A postal code may have several."""
    return zips.filter(is_valid_coordinate("lng", "lat"))


def with_distance(df: DataFrame, origin: Coordinates = DEPOT) -> DataFrame:
    """Add the `distance` in metres from `origin` to (lng, lat); null for invalid coordinates."""
    distance = when(
        is_valid_coordinate("lng", "lat"), haversine_distance("lng", "lat", *origin)
    )
    return df.withColumn("distance", distance)


def filter_within_radius(
    df: DataFrame, origin: Coordinates = DEPOT, radius_m: float = RADIUS_M
) -> DataFrame:
    """Add `distance` and keep the rows strictly inside the radius.

    The latitude prefilter is pushed down to the scan and is correct at the poles and the date line.
    """
    lat_delta = math.degrees(radius_m / EARTH_RADIUS_M) + 1e-9
    candidates = df.filter(
        col("lat").between(origin[1] - lat_delta, origin[1] + lat_delta)
    )
    return with_distance(candidates, origin).filter(col("distance") < radius_m)


def geocode(customers: DataFrame, zips: DataFrame) -> DataFrame:
    """Join customers to their postal code's valid locations, one row per customer and location."""
    customer_zips = customers.select("customer_id", col("postal_code").alias("zip"))
    return spread_join(customer_zips, filter_valid_locations(zips), ["zip"]).select(
        "customer_id", *zips.columns
    )


def find_nearby_customers(
    customers: DataFrame,
    zips: DataFrame,
    origin: Coordinates = DEPOT,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Build the distance table, with one row per customer and location inside the radius."""
    geocoded = geocode(customers, filter_within_radius(zips, origin, radius_m))
    return geocoded.select("customer_id", "lng", "lat", "zip", "distance")


def join_customer_order_lines(
    customers: DataFrame, orders: DataFrame, details: DataFrame
) -> DataFrame:
    """Inner join order lines to orders and customers, adding the customer ID and postal code."""
    customer_orders = spread_join(
        orders.select("order_id", "customer_id"), customers, ["customer_id"]
    )
    lines = spread_join(
        details, customer_orders, ["order_id"], lookup_rows=orders.count()
    )
    return lines.select(
        "customer_id", "postal_code", "order_id", "product_id", "quantity"
    )


def _sum_quantity() -> Column:
    return F.sum("quantity").alias("quantity")


def filter_orders_by_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Semi-join orders to `customers` to avoid shuffling other orders in the order line join."""
    return spread_join(orders, customers.select("customer_id"), ["customer_id"], "semi")


def sum_quantity_by_customer(
    orders: DataFrame, details: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum `quantity` per customer with order lines, also grouping by the order columns in `by`."""
    per_order = details.groupBy("order_id").agg(_sum_quantity())
    return (
        per_order.join(orders, "order_id")
        .groupBy("customer_id", *by)
        .agg(_sum_quantity())
    )


def sum_quantity_by_zip(
    customers: DataFrame, orders: DataFrame, details: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum `quantity` per `zip` with order lines; null if all of its quantities are null."""
    customer_zips = customers.select(
        "customer_id", col("postal_code").alias("zip")
    ).dropna()
    per_customer = sum_quantity_by_customer(orders, details, by)
    return (
        per_customer.join(customer_zips, "customer_id")
        .groupBy("zip", *by)
        .agg(_sum_quantity())
    )


def aggregate_zip_distances(locations: DataFrame) -> DataFrame:
    """Aggregate locations with a `distance` column into (zip, min_distance, n_locations)."""
    return locations.groupBy("zip").agg(
        F.min("distance").alias("min_distance"), count("distance").alias("n_locations")
    )


def compute_demand_by_zip(quantities: DataFrame, distances: DataFrame) -> DataFrame:
    """Return (zip, min_distance, total_quantity) for postal codes with a valid location.

    Each order line is counted once per location of its postal code.
    """
    geocoded = quantities.join(distances.filter("n_locations > 0"), "zip")
    return geocoded.selectExpr(
        "zip", "min_distance", "quantity * n_locations AS total_quantity"
    )


def compute_nearby_demand(
    distance_table: DataFrame, orders: DataFrame, details: DataFrame
) -> DataFrame:
    """Compute the `compute_demand_by_zip` metrics for the customers in a stored distance table."""
    orders = filter_orders_by_customers(distance_table, orders)
    customer_demand = distance_table.join(
        sum_quantity_by_customer(orders, details), "customer_id"
    )
    return customer_demand.groupBy("zip").agg(
        F.min("distance").alias("min_distance"),
        F.sum("quantity").alias("total_quantity"),
    )


def _site_sort_order() -> list[Column]:
    return [desc_nulls_last("total_quantity"), asc("min_distance"), asc("zip")]


def get_top_sites(demand: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` postal codes with `site_rank`, by highest quantity then lowest distance."""
    top_sites = demand.orderBy(*_site_sort_order()).limit(k)
    return top_sites.withColumn(
        "site_rank", row_number().over(Window.orderBy(*_site_sort_order()))
    )


def rank_sites(demand: DataFrame) -> DataFrame:
    """Add `site_rank` to all postal codes, using the same ordering as `get_top_sites`."""
    ranked = rank_rows(demand, _site_sort_order(), "site_rank")
    return ranked.withColumn("site_rank", col("site_rank").cast("int"))


def get_monthly_top_sites(
    customers: DataFrame,
    zips: DataFrame,
    orders: DataFrame,
    details: DataFrame,
    origin: Coordinates = DEPOT,
    radius_m: float = RADIUS_M,
    k: int = 3,
) -> DataFrame:
    """Return the top `k` postal codes inside the radius per month, counting each order line once."""
    nearby = filter_within_radius(zips, origin, radius_m)
    nearby_codes = nearby.selectExpr("zip AS postal_code")
    customers = spread_join(customers, nearby_codes, ["postal_code"], "semi")
    month = expr("format_string('%04d-%02d', year(ordered_at), month(ordered_at))")
    dated_orders = orders.filter("ordered_at IS NOT NULL").withColumn(
        "order_month", month
    )
    demand = (
        sum_quantity_by_zip(
            customers,
            filter_orders_by_customers(customers, dated_orders),
            details,
            by=["order_month"],
        )
        .join(aggregate_zip_distances(nearby), "zip")
        .withColumn("total_quantity", coalesce("quantity", lit(0)))
    )
    top_sites = top_k_per_group(
        demand, ["order_month"], _site_sort_order(), k, "site_rank"
    )
    return top_sites.select(
        "order_month", "site_rank", "zip", "min_distance", "total_quantity"
    )


def compute_demand_by_distance_ring(
    customers: DataFrame,
    zips: DataFrame,
    orders: DataFrame,
    details: DataFrame,
    origin: Coordinates = DEPOT,
    ring_width_m: float = 10_000.0,
) -> DataFrame:
    """Return customer count, quantity and cumulative quantity per distance ring around `origin`."""
    per_code = (
        customers.join(sum_quantity_by_customer(orders, details), "customer_id", "left")
        .groupBy(col("postal_code").alias("zip"))
        .agg(count("*").alias("n_customers"), _sum_quantity())
    )
    rings = (
        per_code.join(
            aggregate_zip_distances(
                with_distance(filter_valid_locations(zips), origin)
            ),
            "zip",
        )
        .groupBy(floor(col("min_distance") / ring_width_m).cast("int").alias("ring_no"))
        .agg(
            F.sum("n_customers").alias("n_customers"),
            coalesce(F.sum("quantity"), lit(0)).alias("total_quantity"),
        )
    )
    # The size of the Earth bounds this unpartitioned window: at most 2,002 rows for 10 km rings.
    running_total = F.sum("total_quantity").over(Window.orderBy("ring_no"))
    return rings.withColumn("cumulative_quantity", running_total)


def audit_demand(
    customers: DataFrame,
    zips: DataFrame,
    orders: DataFrame,
    details: DataFrame,
    origin: Coordinates = DEPOT,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Return order line count and quantity per `outcome`: 'served' or the first failed check."""
    sums = [F.sum("n_lines").alias("n_lines"), _sum_quantity()]

    def join_and_flag_unmatched(
        lines: DataFrame, lookup: DataFrame, join_key: str, unmatched_reason: str
    ) -> DataFrame:
        joined = lines.join(lookup.withColumn("_found", lit(True)), join_key, "left")
        outcome = coalesce("outcome", when(isnull("_found"), unmatched_reason))
        return joined.withColumn("outcome", outcome)

    lines = details.groupBy("order_id").agg(
        count("*").alias("n_lines"), _sum_quantity()
    )
    lines = lines.withColumn("outcome", lit(None).cast("string"))
    lines = join_and_flag_unmatched(lines, orders, "order_id", "no_order")
    lines = lines.groupBy("outcome", "customer_id").agg(*sums)
    lines = join_and_flag_unmatched(lines, customers, "customer_id", "no_customer")
    lines = lines.groupBy(
        coalesce("outcome", when(isnull("postal_code"), "no_code")).alias("outcome"),
        col("postal_code").alias("zip"),
    ).agg(*sums)
    lines = join_and_flag_unmatched(
        lines,
        aggregate_zip_distances(with_distance(zips, origin)),
        "zip",
        "unknown_code",
    )
    distance_outcome = (
        when(isnull("min_distance"), "no_location")
        .when(col("min_distance") < radius_m, "served")
        .otherwise("too_far")
    )
    totals = lines.groupBy(coalesce("outcome", distance_outcome).alias("outcome")).agg(
        *sums
    )
    return totals.selectExpr(
        "outcome", "n_lines", "coalesce(quantity, 0) AS total_quantity"
    )


def estimate_distinct_counts_by_zip(lines: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct customers, orders and products per postal code."""
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(f"{entity}_id", _SKETCH_BITS)).alias(
            f"est_{entity}s"
        )
        for entity in ("customer", "order", "product")
    ]
    lines_with_zip = lines.filter("postal_code IS NOT NULL")
    return lines_with_zip.groupBy("postal_code").agg(
        count("*").alias("n_lines"), *estimates
    )
