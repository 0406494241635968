"""Input tables, each stored as a `NAME.parquet` file or directory under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fathomark.sources import files

SCHEMAS = {
    "zip_points": "zip bigint, lng double, lat double",
    "buyers": "customer_id bigint, postal_code bigint",
    "order_headers": "order_id bigint, customer_id bigint, ordered_at timestamp_ntz",
    "order_details": "order_id bigint, product_id bigint, quantity bigint",
    "detections": "ascension double, declination double, obs_time double, frequency double",
    "search_boxes": (
        "box_id bigint, freq_lo double, freq_hi double, asc_lo double, asc_hi double, "
        "dec_lo double, dec_hi double"
    ),
    "space_points": (
        "point_id bigint, cloud_id bigint, "
        "x1 double, x2 double, x3 double, x4 double, x5 double, x6 double"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "training_samples": "row_id bigint, features array<double>, targets array<double>",
    "saved_models": (
        "model_name string, layer_no int, unit_no int, weights array<double>, bias double"
    ),
    "learning_curves": "run_id bigint, metric string, epoch_no int, metric_value double",
    "plate_readings": "plate_id bigint, scan_no int, i int, j int, temperature double",
    "file_lines": "batch_id bigint, kind string, line_no bigint, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = f"{data_dir}/{name}.parquet"
    # The file stream source requires a directory or a glob, so pass a single file as a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}}}.parquet" if files.is_file(spark, path) else path
    )


def filter_lines_by_kind(file_lines: DataFrame, kind: str) -> DataFrame:
    """Return the (batch_id, line_no, line_text) rows for one kind of input file."""
    return file_lines.filter(col("kind") == kind).drop("kind")
