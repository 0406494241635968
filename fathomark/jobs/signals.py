"""Detect repeating radio sources and write the related text reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    sort_array,
)

from fathomark.functions.text import format_cell_line, plain_decimal
from fathomark.jobs.ingest import load_detections
from fathomark.operators import cells
from fathomark.operators.box_join import Box, filter_by_box, join_named_boxes
from fathomark.operators.cells import AXES, TIME_COL
from fathomark.operators.ordering import with_running_aggregates
from fathomark.operators.refinement import SIGMA, compute_median_positions
from fathomark.operators.relational import union_all
from fathomark.sources.files import require_absent
from fathomark.sources.sinks import write_text_report
from fathomark.sources.workspace import (
    literal_table,
    materialize,
    materialize_small_result,
)

Position = tuple[float, float, float]

TIMES_PER_LINE = 100_000


class Candidate(NamedTuple):
    """A candidate source: its grid cell and the median position of the nearby detections."""

    cell: Position
    centre: Position

    @property
    def wide_box(self) -> Box:
        """The bounding box centred on the cell, with a half-width of 1 on every axis."""
        return Box.around(*self.reaches["wide"])

    @property
    def reaches(self) -> dict[str, tuple[Position, float]]:
        """The (centre, half-width) of each of the three bounding boxes, keyed by box type."""
        return {
            "wide": (self.cell, 1.0),
            "three_sigma": (self.centre, 3 * SIGMA),
            "one_sigma": (self.centre, SIGMA),
        }


# The two known candidates, as (frequency, ascension, declination).
CANDIDATES = {
    "a": Candidate(cell=(4448, 86, 68), centre=(4448.0426, 86.49724, 68.12535)),
    "b": Candidate(cell=(3031, 104, 111), centre=(3030.68861, 104.50624, 111.42846)),
}


def write_cell_count_report(counts: DataFrame, path: str) -> None:
    """Write one line per cell to a new directory, ordered by descending detection count."""
    write_text_report(
        counts, format_cell_line(AXES, "n_blips"), path, cells.count_desc_order()
    )


def write_box_reports(
    detections: DataFrame, boxes: Mapping[str, Box], output_dir: str
) -> DataFrame:
    """Write each box's fine cells, with counts and timestamps, to a new `box_NAME` directory.

    Returns the report lines as (report, line_text, box_total).
    """
    paths = {name: f"{output_dir}/box_{name}" for name in boxes}
    require_absent(detections.sparkSession, *paths.values())
    line_text = format_cell_line(AXES, "n_blips", "times").alias("line_text")
    fine_cells = union_all(
        cells.cell_times(filter_by_box(detections, box)).withColumn("report", lit(name))
        for name, box in boxes.items()
    )
    lines = materialize(fine_cells.select("report", line_text, "n_blips"))
    for name, path in paths.items():
        write_text_report(lines.filter(col("report") == name), "line_text", path)
    # Safe to broadcast: there is only one row per box.
    totals = broadcast(lines.groupBy("report").agg(F.sum("n_blips").alias("box_total")))
    return lines.join(totals, "report").drop("n_blips")


def write_paged_reports(
    df: DataFrame,
    box_names: Sequence[str],
    output_dir: str,
    times_per_line: int = TIMES_PER_LINE,
) -> None:
    """Write paginated reports in the same line format as `write_box_reports`.

    `df` holds detections with a `box` column from `join_named_boxes`. To bound the line length, a
    fine cell with more than `times_per_line` timestamps is split across lines, each with its own
    count. Lines are ordered by cell and time.
    """
    keys = ["box", *AXES]
    numbered = with_running_aggregates(df, keys, [TIME_COL], number="nth")
    pages = numbered.groupBy(
        *keys, expr(f"(nth - 1) DIV {times_per_line} AS page_no")
    ).agg(
        F.count("*").alias("n_blips"), sort_array(collect_list(TIME_COL)).alias("times")
    )
    line_text = format_cell_line(AXES, "n_blips", "times").alias("line_text")
    lines = materialize(pages.select(*keys, "page_no", line_text))
    for name in box_names:
        box_lines = lines.filter(col("box") == name)
        write_text_report(
            box_lines, "line_text", f"{output_dir}/box_{name}", [*AXES, "page_no"]
        )


def count_near_candidates(
    detections: DataFrame, candidates: Mapping[str, Candidate]
) -> DataFrame:
    """Return one row of detection counts for each candidate's wide, 3-sigma and 1-sigma boxes."""
    boxes = {
        f"{box_type}_{name}": Box.around(*candidate.reaches[box_type])
        for box_type in ("wide", "three_sigma", "one_sigma")
        for name, candidate in candidates.items()
    }
    count_cols = [count_if(col("box") == name).alias(name) for name in boxes]
    return join_named_boxes(detections, boxes, "box").agg(*count_cols)


def select_non_adjacent_cells(counts: DataFrame, n: int = 2) -> list[Position]:
    """Select the top `n` cells by count, skipping any adjacent to one already selected.

    `counts` is scanned repeatedly, so it should be materialized.
    """
    selected = []
    while len(selected) < n and (
        top_cell := cells.top_cell(counts).select(*AXES).first()
    ):
        selected.append(tuple(top_cell))
        counts = counts.filter(~Box.around(top_cell, 1.0).holds())
    return selected


def locate_candidates(
    detections: DataFrame, seed_cells: Sequence[Position]
) -> list[Candidate]:
    """Build a candidate per seed cell, centred on the median position within its wide box.

    Falls back to the cell's own position if the box is empty. Intended for a small number of cells.
    """
    boxes = {
        str(i): Candidate(cell, cell).wide_box for i, cell in enumerate(seed_cells)
    }
    medians = compute_median_positions(
        join_named_boxes(detections, boxes, "box"), ["box"]
    ).collect()
    centres = {int(name): tuple(centre) for name, *centre in medians}
    return [Candidate(cell, centres.get(i, cell)) for i, cell in enumerate(seed_cells)]


def _load_and_count(
    spark: SparkSession, input_path: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load raw files, write cell counts, and return (detections, materialized cell periods)."""
    require_absent(spark, output_dir)
    records = load_detections(spark, input_path, output_dir)
    detections = cells.filter_valid_detections(records).select(*AXES, TIME_COL)
    periods = materialize(cells.cell_periods(detections))
    write_cell_count_report(periods, f"{output_dir}/cell_counts")
    return detections, periods


def mine_signals(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    candidates: Mapping[str, Candidate] | Sequence[Position] | None = CANDIDATES,
) -> DataFrame:
    """Summarize raw detection files in one row: the top cell, its period and the candidate counts.

    `candidates` may also be a sequence of cells, or None to use the top two non-adjacent cells by
    detection count. These are centred on their median positions and named a, b, and so on.

    Writes the typed `detections`, the `quarantine`, the `cell_counts` and `busiest_cell_gaps` text
    reports, and a paginated `box_NAME` report per candidate to `output_dir`, which must not exist.
    """
    detections, periods = _load_and_count(spark, input_path, output_dir)
    if not isinstance(candidates, Mapping):
        located = locate_candidates(
            detections, candidates or select_non_adjacent_cells(periods)
        )
        candidates = dict(zip(ascii_lowercase[: len(located)], located, strict=True))
    top_cell = materialize_small_result(cells.top_cell(periods))
    gaps = cells.pulse_train(detections, top_cell).filter("gap IS NOT NULL")
    write_text_report(
        gaps, plain_decimal("gap"), f"{output_dir}/busiest_cell_gaps", ["seq_no"]
    )
    boxes = {name: candidate.wide_box for name, candidate in candidates.items()}
    write_paged_reports(
        join_named_boxes(detections, boxes, "box"), list(boxes), output_dir
    )

    counts = (
        count_near_candidates(detections, candidates).first().asDict()
        if candidates
        else {}
    )
    counts = [lit(count).cast("bigint").alias(name) for name, count in counts.items()]
    return top_cell.select(*AXES, "n_blips", "mean_gap", *counts)


def discover_sources(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    seed_cells: Sequence[Position] = (),
) -> DataFrame:
    """Find the strongest source in raw detection files, without relying on known candidates.

    Candidates come from `seed_cells`, defaulting to the top two non-adjacent cells by count.
    Returns a row per candidate and box ('wide', 'three_sigma', 'one_sigma') with the box centre,
    `n_blips`, `n_fine_cells` and `mean_gap`. `is_strongest` flags the candidate with the most
    detections within three sigma, with ties broken by candidate order.

    Writes the typed `detections`, the `quarantine`, the `cell_counts` text report, and a paginated
    report per box (e.g. `box_1_wide`) to `output_dir`, which must not exist.
    """
    detections, periods = _load_and_count(spark, input_path, output_dir)
    candidates = locate_candidates(
        detections, seed_cells or select_non_adjacent_cells(periods)
    )
    boxes, rows = {}, []
    for candidate_no, candidate in enumerate(candidates, 1):
        for box_type, (centre, half_width) in candidate.reaches.items():
            boxes[f"{candidate_no}_{box_type}"] = Box.around(centre, half_width)
            rows.append((f"{candidate_no}_{box_type}", candidate_no, box_type, *centre))
    box_detections = materialize(join_named_boxes(detections, boxes, "box"))
    write_paged_reports(box_detections, list(boxes), output_dir)

    fine_cells = (
        box_detections.groupBy("box", *AXES).agg(*cells.time_span_aggs()).groupBy("box")
    )
    stats = fine_cells.agg(
        *cells.merge_time_span_aggs(), F.count("*").alias("n_fine_cells")
    )
    schema = f"box string, candidate_no int, box_name string, {' double, '.join(AXES)} double"
    stats = literal_table(spark, rows, schema).join(stats, "box", "left")
    stats = materialize_small_result(stats.fillna(0, ["n_blips", "n_fine_cells"]))
    ranking = stats.filter("box_name = 'three_sigma'").orderBy(
        desc("n_blips"), "candidate_no"
    )
    is_strongest = col("candidate_no").isin(
        [row.candidate_no for row in ranking.take(1)]
    )
    return stats.select(
        *("candidate_no", "box_name", *AXES, "n_blips", "n_fine_cells"),
        cells.mean_gap(),
        is_strongest.alias("is_strongest"),
    )
