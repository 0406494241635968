"""Queries over the radio detections archive and the search boxes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fathomark.functions import text
from fathomark.jobs import signals as jobs
from fathomark.jobs.signals import CANDIDATES
from fathomark.operators import (
    box_join,
    boxes,
    cells,
    neighbours,
    parsing,
    pulses,
    refinement,
    relational,
)
from fathomark.operators.cells import AXES, FINE_DECIMALS
from fathomark.plans.inputs import read_archived_lines, restore_files
from fathomark.sources import catalog
from fathomark.sources.tables import read_table, read_tables
from fathomark.sources.text import read_text_report
from fathomark.sources.workspace import materialize, make_scratch_path


def _read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def _read_detections_and_boxes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "detections", "search_boxes")


def mine_radio_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end signal search on the raw detection files and return a one-row summary."""
    input_dir = restore_files(spark, data_dir, "blips")
    return jobs.mine_signals(spark, input_dir, make_scratch_path(spark, "signals"))


def discover_radio_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two candidates in the raw files without known positions, and flag the stronger one."""
    input_dir = restore_files(spark, data_dir, "blips")
    return jobs.discover_sources(spark, input_dir, make_scratch_path(spark, "sources"))


def crossmatch_new_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new detection to the nearest source in the archive, or null if unmatched."""
    parsed = parsing.parse_detections(read_archived_lines(spark, data_dir, "blips"))
    valid_df = materialize(parsing.filter_valid_detections(parsed))
    return refinement.crossmatch(
        valid_df, _read_detections(spark, data_dir), ["batch_id", "line_no"]
    )


def quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the coordinates of each valid detection to its fine cell."""
    return cells.round_to_cells(_read_detections(spark, data_dir), FINE_DECIMALS)


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections in each cell."""
    return cells.cell_counts(_read_detections(spark, data_dir))


def rank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by descending detection count."""
    return cells.rank_cells(cell_counts(spark, data_dir))


def top_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell with the most detections."""
    return cells.top_cell(cell_counts(spark, data_dir))


def select_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection times in the first known candidate's cell."""
    cell = CANDIDATES["a"].cell
    nearby = cells.round_to_cells(
        cells.filter_near_cell(_read_detections(spark, data_dir), cell)
    )
    return relational.select_group(nearby, dict(zip(AXES, cell)), [cells.TIME_COL])


def cell_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection count, time span and mean gap for each cell."""
    return cells.cell_periods(_read_detections(spark, data_dir))


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cell periods as a catalog table for later SQL queries, and read it back."""
    name = f"cell_periods_{uuid.uuid4().hex}"
    path = make_scratch_path(spark, "cell_periods")
    return catalog.create_table_as(cell_periods(spark, data_dir), name, path)


def mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gap per fine cell, to identify sources that repeat at an exact position."""
    return cells.cell_periods(_read_detections(spark, data_dir), FINE_DECIMALS).select(
        *AXES, "mean_gap"
    )


def cell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each fine cell's detection times into an ascending array."""
    return cells.cell_times(_read_detections(spark, data_dir))


def cell_time_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each cell's ascending detection times into pages of 1,000 to bound row size."""
    return cells.cell_time_pages(_read_detections(spark, data_dir))


def explode_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fine cell's pages of times back into one row per detection."""
    return cells.explode_times(
        cells.cell_time_pages(_read_detections(spark, data_dir), FINE_DECIMALS)
    )


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps between consecutive detections in each cell."""
    return cells.arrival_gaps(_read_detections(spark, data_dir))


def find_repeating_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pulses, gaps and period of the cell with the most detections."""
    return cells.find_repeating_source(_read_detections(spark, data_dir))


def format_cell_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fine cell and its detection count as a report line."""
    counts = cells.cell_counts(_read_detections(spark, data_dir), FINE_DECIMALS)
    return counts.select(text.format_cell_line(AXES, "n_blips").alias("line_text"))


def write_cell_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of all cell counts in descending order, and return its numbered lines."""
    report_dir = make_scratch_path(spark, "cell_counts")
    jobs.write_cell_count_report(cell_counts(spark, data_dir), report_dir)
    return read_text_report(spark, report_dir)


def write_box_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the fine cells around each known candidate, and return the lines."""
    wide_boxes = {name: candidate.wide_box for name, candidate in CANDIDATES.items()}
    report_dir = make_scratch_path(spark, "box_reports")
    return jobs.write_box_reports(
        _read_detections(spark, data_dir), wide_boxes, report_dir
    )


def box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detections in the first known candidate's wide box."""
    return box_join.filter_by_box(
        _read_detections(spark, data_dir), CANDIDATES["a"].wide_box
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detections in the second known candidate's wide box, sorted by time."""
    box_detections = box_join.filter_by_box(
        _read_detections(spark, data_dir), CANDIDATES["b"].wide_box
    )
    return cells.sort_by_time(box_detections)


def refine_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recenter the top two cells on their median positions and recount their detections."""
    return refinement.refine_candidates(_read_detections(spark, data_dir))


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, count and period of each cell whose count is a local maximum."""
    return refinement.build_source_catalog(_read_detections(spark, data_dir))


def merge_split_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent cells with at least three detections each into sources."""
    return neighbours.merge_adjacent_cells(
        cell_counts(spark, data_dir).filter("n_blips >= 3")
    )


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells with at least 0.2% of all detections, with approximate counts."""
    return cells.approx_frequent_cells(_read_detections(spark, data_dir))


def approx_occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections and estimate distinct cells per 100 MHz band.

    A low ratio of cells to detections indicates repeating sources.
    """
    return cells.approx_occupied_cells(_read_detections(spark, data_dir))


def unboxed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-count cells that are not covered by any search box."""
    return boxes.unboxed_candidates(*_read_detections_and_boxes(spark, data_dir))


def box_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections in each search box."""
    return boxes.box_totals(*_read_detections_and_boxes(spark, data_dir))


def box_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search box's detections in time order."""
    return boxes.box_timelines(*_read_detections_and_boxes(spark, data_dir))


def box_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median position and median absolute deviation for each search box."""
    return boxes.box_medians(*_read_detections_and_boxes(spark, data_dir))


def approx_box_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median position for each search box."""
    return boxes.approx_box_medians(*_read_detections_and_boxes(spark, data_dir))


def sigma_box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections within one and three sigma of each search box's center."""
    detections, search_boxes = _read_detections_and_boxes(spark, data_dir)
    return refinement.count_in_sigma_boxes(
        detections, refinement.compute_box_centers(search_boxes)
    )


def recentre_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search box's final center after iterative median refinement."""
    return refinement.recenter_boxes(*_read_detections_and_boxes(spark, data_dir))


def robust_box_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each search box's period as its median gap, which is robust to missed pulses."""
    return boxes.robust_box_periods(*_read_detections_and_boxes(spark, data_dir))


def fit_pulse_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a precise period and phase for each periodic source in each search box."""
    return pulses.fit_pulse_periods(*_read_detections_and_boxes(spark, data_dir))
