"""Queries on customers, orders and postal codes, using the default depot and delivery radius."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fathomark.jobs import delivery as jobs
from fathomark.operators import coverage, delivery
from fathomark.sources.tables import read_table, read_tables
from fathomark.sources.workspace import make_scratch_path


def _read_all_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "buyers", "zip_points", "order_headers", "order_details"
    )


def _read_order_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "buyers", "order_headers", "order_details")


def _new_table_name_and_path(spark: SparkSession) -> tuple[str, str]:
    return f"distance_{uuid.uuid4().hex}", make_scratch_path(spark, "distance")


def rank_delivery_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three postal codes near the depot by demand, using a stored distance table."""
    return jobs.rank_sites(spark, data_dir, *_new_table_name_and_path(spark))


def create_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the customers near the depot as a named table and read it back."""
    return jobs.store_distance_table(spark, data_dir, *_new_table_name_and_path(spark))


def geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer to every location for their postal code."""
    return delivery.geocode(*read_tables(spark, data_dir, "buyers", "zip_points"))


def sphere_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each customer location's great-circle distance from the depot, with no radius filter."""
    return delivery.with_distance(geocode(spark, data_dir))


def within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer locations within the delivery radius, without writing a table."""
    return delivery.find_nearby_customers(
        *read_tables(spark, data_dir, "buyers", "zip_points")
    )


def customer_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their customer and postal code."""
    return delivery.join_customer_order_lines(*_read_order_tables(spark, data_dir))


def _compute_unfiltered_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    quantities = delivery.sum_quantity_by_zip(*_read_order_tables(spark, data_dir))
    zip_distances = delivery.with_distance(read_table(spark, data_dir, "zip_points"))
    return delivery.compute_demand_by_zip(
        quantities, delivery.aggregate_zip_distances(zip_distances)
    )


def demand_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity, distance and rank of each geocoded postal code with an order line."""
    return delivery.rank_sites(_compute_unfiltered_demand(spark, data_dir))


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three postal codes by demand at any distance, to show what the radius omits."""
    return delivery.get_top_sites(_compute_unfiltered_demand(spark, data_dir))


def unserved_demand_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines the depot serves and break down unserved lines by reason."""
    return delivery.audit_demand(*_read_all_tables(spark, data_dir))


def demand_by_distance_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and demand by 10 km distance ring to help choose a delivery radius."""
    return delivery.compute_demand_by_distance_ring(*_read_all_tables(spark, data_dir))


def monthly_top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sites per month, to show whether the ranking is stable."""
    return delivery.get_monthly_top_sites(*_read_all_tables(spark, data_dir))


def site_catchment_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand that a depot could serve from each postal code."""
    customers, zips, orders, details = _read_all_tables(spark, data_dir)
    return coverage.catchment_demand(
        zips, delivery.sum_quantity_by_zip(customers, orders, details)
    )


def assign_customers_to_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to the closest of the three highest-demand postal codes near the depot."""
    customers, zips, orders, details = _read_all_tables(spark, data_dir)
    demand = delivery.sum_quantity_by_zip(customers, orders, details).fillna(
        0, ["quantity"]
    )
    nearby_demand = demand.join(delivery.filter_within_radius(zips), "zip", "semi")
    sites = nearby_demand.orderBy(desc("quantity"), "zip").limit(3)
    return coverage.assign_to_sites(customers, zips, sites)


def greedy_depot_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten depots by uncovered demand, ignoring product returns."""
    customers, zips, orders, details = _read_all_tables(spark, data_dir)
    demand = delivery.sum_quantity_by_zip(
        customers, orders, details.filter("quantity > 0")
    )
    return coverage.greedy_cover(zips, demand)


def approx_zip_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, order and product counts per postal code."""
    return delivery.estimate_distinct_counts_by_zip(
        customer_order_lines(spark, data_dir)
    )
