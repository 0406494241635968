"""Jobs for selecting delivery sites around a depot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomark.operators import delivery
from fathomark.operators.delivery import DEPOT, RADIUS_M, Coordinates
from fathomark.sources.catalog import create_table_as
from fathomark.sources.tables import read_tables


def store_distance_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    table_path: str | None = None,
    depot: Coordinates = DEPOT,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Save the customers within `radius_m` of the depot as a new catalog table."""
    customers, zips = read_tables(spark, data_dir, "buyers", "zip_points")
    nearby_customers = delivery.find_nearby_customers(customers, zips, depot, radius_m)
    return create_table_as(nearby_customers, table_name, table_path)


def rank_sites(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    table_path: str | None = None,
    depot: Coordinates = DEPOT,
    radius_m: float = RADIUS_M,
    n_sites: int = 3,
) -> DataFrame:
    """Save the distance table and rank its postal codes by total quantity ordered."""
    nearby_customers = store_distance_table(
        spark, data_dir, table_name, table_path, depot, radius_m
    )
    orders, details = read_tables(spark, data_dir, "order_headers", "order_details")
    top_sites = delivery.get_top_sites(
        delivery.compute_nearby_demand(nearby_customers, orders, details), n_sites
    )
    return top_sites.select("zip", "site_rank", "min_distance", "total_quantity")
