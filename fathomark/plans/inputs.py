"""Shared helpers for loading query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomark.operators.network import Network
from fathomark.sources.models import load_centres, load_network
from fathomark.sources.sinks import write_deliveries
from fathomark.sources.tables import filter_lines_by_kind, read_table
from fathomark.sources.workspace import make_scratch_path


def read_archived_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the archived lines for the given kind of input file."""
    return filter_lines_by_kind(read_table(spark, data_dir, "file_lines"), kind)


def restore_files(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Restore the archived files of the given kind, line for line, and return their directory."""
    output_dir = make_scratch_path(spark, kind)
    write_deliveries(read_archived_lines(spark, data_dir, kind), output_dir)
    return output_dir


def load_stored_centers(spark: SparkSession, data_dir: str) -> list[list[float]]:
    """Load the centers of the stored clustering model."""
    return load_centres(read_table(spark, data_dir, "saved_models"), "centres")


def load_stored_network(spark: SparkSession, data_dir: str, model_name: str) -> Network:
    """Load a stored network by name."""
    return load_network(read_table(spark, data_dir, "saved_models"), model_name)
