"""Streaming jobs for radio detections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fathomark.operators import parsing
from fathomark.operators.boxes import box_activity
from fathomark.operators.bursts import MAX_GAP, find_bursts
from fathomark.operators.cells import (
    AXES,
    FREQUENCY_BAND,
    TIME_COL,
    cell_periods,
    mean_gap,
    merge_time_span_aggs,
)
from fathomark.operators.skew import spread_join
from fathomark.sources.keyed_table import KeyedTable
from fathomark.sources.workspace import materialize
from fathomark.streaming.runner import (
    StreamJob,
    append_rows,
    apply_batches,
    upsert_aggregate,
)

_BOX_ACTIVITY_SCHEMA = "box_id bigint, window_start double, n_blips bigint, first_time double, last_time double"
_WEEK_EXPR = "floor(window_start / (7 * 24 * 3600))"
_BURSTS_SCHEMA = (
    "frequency double, ascension double, declination double, "
    "start_time double, end_time double, n_blips bigint"
)


def ingest_detections(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Append valid lines to `detections` and the rest to `quarantine`; the result counts both."""
    parsed = parsing.parse_detections(lines)
    valid_job = append_rows(
        parsing.filter_valid_detections(parsed), output_dir, "detections", interval
    )
    quarantine_job = append_rows(
        parsing.filter_invalid_detections(parsed), output_dir, "quarantine", interval
    )

    def summarize_batches() -> DataFrame:
        ingested = valid_job.result().unionByName(
            quarantine_job.result(), allowMissingColumns=True
        )
        return ingested.groupBy("batch_id").agg(
            count(TIME_COL).alias("n_good"),
            count("status").alias("n_bad"),
            F.min(TIME_COL).alias("first_time"),
            F.max(TIME_COL).alias("last_time"),
        )

    return StreamJob([*valid_job.queries, *quarantine_job.queries], summarize_batches)


def track_cell_periods(
    detections: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain the detection count and period of each cell with at least two detections.

    Cells with a single detection are held only in the state store.
    """
    repeating_cells = cell_periods(detections).filter("n_blips >= 2")
    return upsert_aggregate(
        repeating_cells, AXES, f"{output_dir}/cell_periods", interval
    )


def track_box_activity(
    detections: DataFrame,
    boxes: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain hourly detection counts for each search box.

    Each micro-batch uses a batch join against the boxes, so skewed keys can be detected and split.
    It reads only the table's weekly partitions that its detections fall in.
    """
    path = f"{output_dir}/box_activity"
    keys = ["box_id", "window_start"]
    table = KeyedTable(
        detections.sparkSession, path, _BOX_ACTIVITY_SCHEMA, keys, _WEEK_EXPR
    )

    def upsert(batch: DataFrame, batch_no: int) -> None:
        table.accumulate(
            box_activity(batch, boxes), merge_time_span_aggs(), batch_no=batch_no
        )

    return apply_batches(detections, table, upsert, interval)


def track_bursts(
    detections: DataFrame,
    output_dir: str,
    interval: str | None = None,
    max_gap: float = MAX_GAP,
    min_detections: int = 3,
) -> StreamJob:
    """Maintain each cell's bursts; the result has those with at least `min_detections` detections.

    A late detection may merge two existing bursts, so bursts are never finalized and the table
    itself is the state. Each micro-batch recomputes only the bursts near its time range in each
    cell, and writes those that changed.
    """
    path = f"{output_dir}/bursts"
    keys = [*AXES, "start_time"]
    table = KeyedTable(
        detections.sparkSession, path, _BURSTS_SCHEMA, keys, FREQUENCY_BAND
    )

    def upsert(batch: DataFrame, batch_no: int) -> None:
        if not table.exists():
            table.upsert(find_bursts(batch, None, max_gap), batch_no=batch_no)
            return
        stored_bursts = materialize(find_nearby_bursts(table, batch, max_gap))
        bursts = materialize(find_bursts(batch, stored_bursts, max_gap))
        changed = bursts.join(stored_bursts, [*keys, "n_blips"], "anti")
        table.upsert(
            changed, delete=stored_bursts.join(bursts, keys, "anti"), batch_no=batch_no
        )

    def read_qualifying_bursts() -> DataFrame:
        bursts = table.read().filter(col("n_blips") >= min_detections)
        return bursts.select("*", mean_gap("start_time", "end_time"))

    return StreamJob(
        apply_batches(detections, table, upsert, interval).queries,
        read_qualifying_bursts,
    )


def find_nearby_bursts(
    table: KeyedTable, detections: DataFrame, max_gap: float
) -> DataFrame:
    """Return stored bursts that overlap the padded time range of new detections in their cell."""
    # Pad by twice the gap to allow for rounding error.
    margin = 2 * max_gap
    time_bounds = {
        "since": col("first_time") - margin,
        "until": col("last_time") + margin,
    }
    spans = materialize(
        cell_periods(detections).withColumns(time_bounds).select(*AXES, *time_bounds)
    )
    since, until, n_cells = spans.agg(
        F.min("since"), F.max("until"), count("*")
    ).first()
    overlaps_batch_span = (col("end_time") >= lit(since)) & (
        col("start_time") <= lit(until)
    )
    candidates = table.read(only=spans.select(*AXES), where=overlaps_batch_span)
    overlaps_cell_span = "end_time >= since AND start_time <= until"
    return spread_join(
        candidates,
        spans,
        AXES,
        "semi",
        condition=overlaps_cell_span,
        lookup_rows=n_cells,
    )
