"""Streaming jobs that read the tables in a data directory as streams.

Each job returns its result after processing all available data. If `output_dir` is set, output
tables and checkpoints are stored there, and the next call processes only new data. If `interval`
is set, the job runs indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomark.operators.delivery import find_nearby_customers
from fathomark.plans.inputs import load_stored_centers, load_stored_network
from fathomark.sources.tables import (
    filter_lines_by_kind,
    read_table,
    read_tables,
    stream_table,
)
from fathomark.sources.workspace import make_scratch_path
from fathomark.streaming import clusters, delivery, grids, regression, signals


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or make_scratch_path(spark, "stream")


def stream_detection_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest detection files and count each file's valid and invalid lines in the output."""
    lines = filter_lines_by_kind(stream_table(spark, data_dir, "file_lines"), "blips")
    return signals.ingest_detections(lines, _folder(spark, output_dir), interval).wait()


def stream_zip_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track demand per ZIP code near the depot from the order and order line streams."""
    orders = stream_table(spark, data_dir, "order_headers")
    order_lines = stream_table(spark, data_dir, "order_details")
    nearby_customers = find_nearby_customers(
        *read_tables(spark, data_dir, "buyers", "zip_points")
    )
    return delivery.track_demand(
        orders, order_lines, nearby_customers, _folder(spark, output_dir), interval
    ).wait()


def stream_cell_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the count and period of each cell with repeated detections."""
    detections = stream_table(spark, data_dir, "detections")
    return signals.track_cell_periods(
        detections, _folder(spark, output_dir), interval
    ).wait()


def stream_cell_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track bursts of at least three pulses, with periods that exclude the gaps between bursts."""
    detections = stream_table(spark, data_dir, "detections")
    return signals.track_bursts(detections, _folder(spark, output_dir), interval).wait()


def stream_box_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track hourly detection counts for each search box."""
    detections = stream_table(spark, data_dir, "detections")
    boxes = read_table(spark, data_dir, "search_boxes")
    job = signals.track_box_activity(
        detections, boxes, _folder(spark, output_dir), interval
    )
    return job.wait()


def stream_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Fit six cluster centers to the stream of points."""
    points = stream_table(spark, data_dir, "space_points")
    return clusters.learn_centres(points, _folder(spark, output_dir), interval).wait()


def stream_cluster_extents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the count, mean and bounding box of the points assigned to each stored center."""
    points = stream_table(spark, data_dir, "space_points")
    centers = load_stored_centers(spark, data_dir)
    return clusters.track_extents(
        points, centers, _folder(spark, output_dir), interval
    ).wait()


def stream_score_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write the stored deep network's predictions and return their error by elapsed time."""
    samples = stream_table(spark, data_dir, "training_samples")
    network = load_stored_network(spark, data_dir, "deep")
    return regression.score_samples(
        samples, network, _folder(spark, output_dir), interval
    ).wait()


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the state of each training run from its log."""
    logs = stream_table(spark, data_dir, "learning_curves")
    return regression.track_training_runs(
        logs, _folder(spark, output_dir), interval
    ).wait()


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the latest grid readings for each plate."""
    readings = stream_table(spark, data_dir, "plate_readings")
    return grids.track_latest_readings(
        readings, _folder(spark, output_dir), interval
    ).wait()
