"""Ingestion queries for raw text files, whose lines are archived in the `file_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomark.jobs import ingest
from fathomark.operators import parsing
from fathomark.plans.inputs import read_archived_lines, restore_files
from fathomark.sources import text
from fathomark.sources.tables import read_table
from fathomark.sources.workspace import make_scratch_path


def ingest_detection_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all detection file lines, parsing valid ones and quarantining the rest."""
    input_dir = restore_files(spark, data_dir, "blips")
    return ingest.load_detections(
        spark, input_dir, make_scratch_path(spark, "detections")
    )


def infer_detection_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each detection file's column types to identify files that won't load as numeric."""
    return parsing.infer_detection_types(read_archived_lines(spark, data_dir, "blips"))


def ingest_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feature vectors from the point files, rejecting any file with a malformed line."""
    input_dir = restore_files(spark, data_dir, "points")
    return ingest.load_points(spark, input_dir, make_scratch_path(spark, "points"))


def read_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each row of the feature files as an array, whether or not it has targets."""
    return text.read_feature_csv(spark, restore_files(spark, data_dir, "train_x"))


def ingest_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feature and target files by row position and assign sequential sample IDs."""
    input_dirs = [
        restore_files(spark, data_dir, kind) for kind in ("train_x", "train_y")
    ]
    return ingest.load_training_samples(
        spark, *input_dirs, make_scratch_path(spark, "samples")
    )


def audit_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each batch's feature and target rows can be joined one-to-one."""
    lines = [
        read_archived_lines(spark, data_dir, kind) for kind in ("train_x", "train_y")
    ]
    return parsing.audit_training_files(*map(parsing.parse_table_lines, lines))


def merge_new_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new detection files into the archive's stored cell statistics and return the result."""
    archive = read_table(spark, data_dir, "detections")
    stats_table = ingest.open_cell_statistics(
        archive, make_scratch_path(spark, "cell_statistics")
    )
    ingest.merge_detection_files(
        stats_table, read_archived_lines(spark, data_dir, "blips")
    )
    return stats_table.read()
