"""Streaming jobs for gridded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by

from fathomark.functions.numbers import is_finite
from fathomark.sources.keyed_table import KeyedTable
from fathomark.sources.workspace import materialize
from fathomark.streaming.runner import StreamJob, apply_batches

_CELL_KEYS = ["plate_id", "i", "j"]
_LATEST_READINGS_SCHEMA = (
    "plate_id bigint, i int, j int, scan_no int, n_readings bigint, temperature double"
)


def track_latest_readings(
    readings: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain each cell's mean temperature from its latest scan with a finite reading.

    The table is the only state and has one row per cell, regardless of the number of scans.
    Late-arriving rows from older scans have no effect.
    """
    path = f"{output_dir}/latest_readings"
    table = KeyedTable(
        readings.sparkSession,
        path,
        _LATEST_READINGS_SCHEMA,
        _CELL_KEYS,
        "plate_id DIV 32",
    )

    def upsert(batch: DataFrame, batch_no: int) -> None:
        scans = _mean_per_scan(batch.withColumn("n_readings", lit(1)))
        if table.exists():
            scans = materialize(scans)
            scans = _mean_per_scan(
                table.read(only=scans.select(*_CELL_KEYS)).unionByName(scans)
            )
        latest_aggs = [
            max_by(name, "scan_no").alias(name)
            for name in scans.drop(*_CELL_KEYS).columns
        ]
        table.upsert(scans.groupBy(*_CELL_KEYS).agg(*latest_aggs), batch_no=batch_no)

    return apply_batches(
        readings.filter(is_finite("temperature")), table, upsert, interval
    )


def _mean_per_scan(partial_means: DataFrame) -> DataFrame:
    return partial_means.groupBy(*_CELL_KEYS, "scan_no").agg(
        F.sum("n_readings").alias("n_readings"),
        expr("sum(n_readings * temperature) / sum(n_readings)").alias("temperature"),
    )
