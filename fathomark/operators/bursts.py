"""Sessionize each cell's detections into bursts separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint, when

from fathomark.operators.cells import AXES, TIME_COL, round_to_cells
from fathomark.operators.ordering import with_running_aggregates
from fathomark.sources.workspace import materialize

MAX_GAP = 60.0


def _span_aggs() -> list[Column]:
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_blips").alias("n_blips"),
    ]


def find_bursts(
    detections: DataFrame,
    existing_bursts: DataFrame | None = None,
    max_gap: float = MAX_GAP,
) -> DataFrame:
    """Return `start_time`, `end_time` and `n_blips` for each burst in each cell.

    A gap greater than `max_gap` ends a burst, and single-detection bursts are included. New
    detections may extend or merge `existing_bursts`, even if they arrive out of order.
    """
    events = round_to_cells(detections).selectExpr(
        *AXES,
        f"{TIME_COL} + 0D AS start_time",
        f"{TIME_COL} AS end_time",
        "1L AS n_blips",
    )
    # Pre-aggregate to shrink hot cells before the shuffle. This is safe because a time bucket of
    # half `max_gap` cannot span two bursts.
    time_bucket = rint(col("start_time") / (max_gap / 2)).alias("_slot")
    intervals = events.groupBy(*AXES, time_bucket).agg(*_span_aggs()).drop("_slot")
    intervals = materialize(
        intervals if existing_bursts is None else intervals.unionByName(existing_bursts)
    )

    order_by = ["start_time", "end_time"]
    intervals = with_running_aggregates(
        intervals, AXES, order_by, highest_before={"_reached": "end_time"}
    )
    continues_burst = col("start_time") - col("_reached") <= max_gap
    intervals = intervals.withColumn(
        "_opens", when(continues_burst, None).otherwise(col("start_time"))
    )
    # Among identical intervals, the one starting a burst has the lowest `_reached` and sorts first.
    intervals = with_running_aggregates(
        intervals, AXES, [*order_by, "_reached"], highest_before={"_opened": "_opens"}
    )
    burst_start = coalesce("_opens", "_opened").alias("_burst")
    return intervals.groupBy(*AXES, burst_start).agg(*_span_aggs()).drop("_burst")
