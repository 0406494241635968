"""Queries on thermal scans of plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomark.jobs.grids import impute_missing_cells
from fathomark.operators import grids
from fathomark.sources.tables import read_table
from fathomark.sources.workspace import make_scratch_path


def neighbor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's reading and the mean of its neighbors' readings."""
    return grids.compute_neighbor_means(read_table(spark, data_dir, "plate_readings"))


def max_abs_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plate's max absolute change between consecutive scans and flag convergence."""
    return grids.compute_scan_changes(read_table(spark, data_dir, "plate_readings"))


def find_grid_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faulty readings that are outliers relative to their neighbors."""
    return grids.find_spikes(read_table(spark, data_dir, "plate_readings"))


def fill_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each scan's missing readings from neighboring cells."""
    return impute_missing_cells(
        read_table(spark, data_dir, "plate_readings"),
        make_scratch_path(spark, "filling"),
    )
