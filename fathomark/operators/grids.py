"""Neighborhood operators on gridded readings (plate_id, scan_no, i, j, temperature).

A grid is one scan of one plate. Grids are partitioned into square tiles, each padded with a halo
of cells from adjacent tiles. After that single shuffle, all computation is local to a tile, so a
large grid is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from fathomark.functions.numbers import is_finite
from fathomark.operators.arrays import map_groups_batched, to_lists
from fathomark.operators.ordering import with_running_aggregates
from fathomark.operators.relational import union_all
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import materialize

GRID_KEYS = ["plate_id", "scan_no"]
CELL_KEYS = [*GRID_KEYS, "i", "j"]
# A grid has converged when no cell changes by more than this.
TOLERANCE = 0.01

_TILE_KEYS = [*GRID_KEYS, "_tile_i", "_tile_j"]
_TILE_SIDE = 256
# A halo of n cells lets a tile run n passes without exchanging data with adjacent tiles.
_PASSES_PER_SHUFFLE = 20


class GridFillResult(NamedTuple):
    """The filled `cells`, and the `max_change` per grid and `pass_no`."""

    cells: DataFrame
    passes: DataFrame


def aggregate_cell_readings(readings: DataFrame) -> DataFrame:
    """Average each cell's finite temperatures into `reading`, which is null if there are none."""
    finite_temperature = when(is_finite("temperature"), col("temperature"))
    return readings.groupBy(*CELL_KEYS).agg(avg(finite_temperature).alias("reading"))


def _replicate_to_tiles(cells: DataFrame, margin: int) -> DataFrame:
    """Replicate each cell to every tile within `margin`; `_own` is false for halo copies."""

    def tile_index_sql(axis: str, offset: int = 0) -> str:
        # Tiles start before 0, so a small grid starting at 0 needs no halo copies.
        return f"floor((bigint({axis}) + {margin + offset}) / {_TILE_SIDE})"

    for axis in "ij":
        tile_range = (
            f"sequence({tile_index_sql(axis, -margin)}, {tile_index_sql(axis, margin)})"
        )
        cells = cells.withColumn(f"_tile_{axis}", expr(f"explode({tile_range})"))
    return cells.withColumn(
        "_own",
        expr(f"_tile_i = {tile_index_sql('i')} AND _tile_j = {tile_index_sql('j')}"),
    )


def _neighbor_values(column: str) -> Column:
    """Return an array of `column` from a tiled cell's four edge neighbors, null where missing."""
    values = []
    for order_axis, partition_axis in ("ij", "ji"):
        partition_by = ", ".join(
            [f"_hash_{partition_axis}", *_TILE_KEYS, partition_axis]
        )
        window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_axis})"
        for window_fn, offset in (("lag", -1), ("lead", 1)):
            is_adjacent = (
                f"{window_fn}({order_axis}) {window} = bigint({order_axis}) + {offset}"
            )
            values.append(f"IF({is_adjacent}, {window_fn}({column}) {window}, NULL)")
    return expr(f"array({', '.join(values)})")


def _with_neighbor_mean(tiled: DataFrame) -> DataFrame:
    # Each window sorts first by a hash of the grid row or column, which resolves most comparisons.
    hashes = {f"_hash_{axis}": xxhash64(*_TILE_KEYS, axis) for axis in "ij"}
    tiled = tiled.repartition(*_TILE_KEYS).withColumns(hashes)
    count = " + ".join(f"int(_around[{n}] IS NOT NULL)" for n in range(4))
    total = " + ".join(f"coalesce(_around[{n}], 0)" for n in range(4))
    return tiled.withColumn("_around", _neighbor_values("reading")).selectExpr(
        *tiled.columns,
        f"{count} AS n_neighbors",
        f"try_divide({total}, {count}) AS neighbor_mean",
    )


def compute_neighbor_means(readings: DataFrame) -> DataFrame:
    """Return each cell's `reading` with the count and mean of its four neighbors' readings."""
    cells = _with_neighbor_mean(
        _replicate_to_tiles(aggregate_cell_readings(readings), margin=1)
    )
    return cells.filter("_own").select(
        *CELL_KEYS, "reading", "n_neighbors", "neighbor_mean"
    )


def find_spikes(readings: DataFrame, min_deviation: float = 10.0) -> DataFrame:
    """Return the cells that differ from their neighbor mean by more than `min_deviation`.

    A spike also distorts the neighbor means of adjacent cells, so a cell is flagged only if no
    neighbor has a larger deviation.
    """
    cells = _with_neighbor_mean(
        _replicate_to_tiles(aggregate_cell_readings(readings), margin=2)
    )
    cells = cells.withColumn("deviation", expr("abs(reading - neighbor_mean)"))
    # A cell below the threshold can't suppress one above it, so skip rounding and comparing it.
    candidates = cells.filter(col("deviation") > min_deviation - 1e-9)
    candidates = candidates.withColumn("deviation", F.round("deviation", 9))
    candidates = candidates.withColumn(
        "_rival", array_max(_neighbor_values("deviation"))
    )
    spikes = candidates.filter(col("deviation") > min_deviation)
    spikes = spikes.filter("_own AND (_rival IS NULL OR deviation >= _rival)")
    return spikes.select(*CELL_KEYS, "reading", "neighbor_mean", "deviation")


def compute_max_abs_change(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    value_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_compared` and `max_change` between two table versions, per `group_by` key."""
    joined = before.select(*keys, col(value_col).alias("_before")).join(
        after, list(keys)
    )
    change = F.abs(col(value_col) - col("_before"))
    aggregates = [
        F.count(change).alias("n_compared"),
        F.max(change).alias("max_change"),
    ]
    return joined.groupBy(*group_by).agg(*aggregates)


def compute_scan_changes(
    readings: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the maximum change since each plate's previous scan, and whether it has `settled`."""
    prev_scan_col = "previous_scan_no"
    scans = materialize(readings.select(*GRID_KEYS).distinct())
    pairs = with_running_aggregates(
        scans, ["plate_id"], ["scan_no"], highest_before={prev_scan_col: "scan_no"}
    )
    pairs = pairs.filter(isnotnull(prev_scan_col))
    cells = aggregate_cell_readings(readings.filter(is_finite("temperature")))
    prev_cells = cells.withColumnRenamed("scan_no", prev_scan_col)
    prev_cells = spread_join(
        prev_cells, pairs, ["plate_id", prev_scan_col], lookup_rows=scans.count()
    )
    changes = pairs.join(
        compute_max_abs_change(prev_cells, cells, CELL_KEYS, "reading", GRID_KEYS),
        GRID_KEYS,
        "left",
    )
    changes = changes.fillna(0, ["n_compared"]).withColumn(
        "max_change", F.round("max_change", 9)
    )
    return changes.withColumn("settled", col("max_change") <= tolerance)


def fill_grid_gaps(
    readings: DataFrame, tolerance: float = TOLERANCE, max_passes: int = 20
) -> GridFillResult:
    """Impute missing readings by Jacobi iteration (neighbor averaging), keeping known ones fixed.

    Gaps are initialized to their grid's mean reading. Each grid stops independently after the first
    pass that changes no cell by more than `tolerance`, or after `max_passes`. Each output cell has
    its final `temperature`, `was_gap`, and its grid's `n_passes` and `converged`.
    """
    if max_passes < 1:
        raise ValueError("at least one pass is needed")
    cells = materialize(aggregate_cell_readings(readings))
    aggregates = [
        expr("avg(reading) AS start"),
        expr("bool_or(reading IS NULL) AS has_gaps"),
    ]
    grid_stats = materialize(cells.groupBy(*GRID_KEYS).agg(*aggregates))
    join_on_grid = partial(spread_join, keys=GRID_KEYS, lookup_rows=grid_stats.count())
    cells = join_on_grid(cells, grid_stats).selectExpr(
        "*", "coalesce(reading, start) AS temperature", "reading IS NULL AS was_gap"
    )
    columns = [*CELL_KEYS, "temperature", "was_gap"]
    needs_passes = expr("has_gaps AND start IS NOT NULL")
    skipped = cells.filter(~needs_passes)
    finished = [
        skipped.selectExpr(*columns, "0 AS n_passes", "NOT has_gaps AS converged")
    ]
    active = cells.filter(needs_passes).select(*columns)
    pass_metrics = []

    for completed_passes in range(0, max_passes, _PASSES_PER_SHUFFLE):
        last_pass = min(completed_passes + _PASSES_PER_SHUFFLE, max_passes)
        traced_cells = materialize(
            _run_fill_passes(active, last_pass - completed_passes)
        )
        changes = materialize(_compute_pass_changes(traced_cells, completed_passes))
        first_converged_pass = F.min(
            when(col("max_change") <= tolerance, col("pass_no"))
        )
        grid_status = changes.groupBy(*GRID_KEYS).agg(
            coalesce(first_converged_pass, lit(last_pass)).alias("n_passes"),
            first_converged_pass.isNotNull().alias("converged"),
        )
        passes_run = changes.join(grid_status, GRID_KEYS).filter("pass_no <= n_passes")
        pass_metrics.append(passes_run.select(*changes.columns))
        filled_temperature = expr(
            f"IF(was_gap, trace[n_passes - {completed_passes}], temperature)"
        )
        cells = (
            join_on_grid(traced_cells, grid_status)
            .withColumn("temperature", filled_temperature)
            .drop("trace")
        )
        if last_pass == max_passes or grid_status.filter("NOT converged").isEmpty():
            finished.append(cells)
            break
        finished.append(cells.filter("converged"))
        active = cells.filter("NOT converged").select(*columns)
    return GridFillResult(union_all(finished), union_all(pass_metrics))


def _run_fill_passes(cells: DataFrame, n_passes: int) -> DataFrame:
    """Add a `trace` array with each gap's current value followed by its value after each pass.

    Convergence depends on all tiles of a grid, so every pass is kept and one is selected later.
    """

    def compute_tile_traces(table: pa.Table, tile_ids: np.ndarray) -> pa.Table:
        is_gap = table["was_gap"].to_numpy()
        values = table["temperature"].to_numpy().copy()
        neighbor_indices, neighbor_mask = _find_neighbors(table, tile_ids, is_gap)
        n_neighbors = neighbor_mask.sum(axis=0)
        trace = [values[is_gap]]
        for _ in range(n_passes):
            totals = (values[neighbor_indices] * neighbor_mask).sum(axis=0)
            trace.append(
                np.divide(totals, n_neighbors, trace[0].copy(), where=n_neighbors > 0)
            )
            values[is_gap] = trace[-1]
        traces = to_lists(np.column_stack(trace)).take(
            pa.array(is_gap.cumsum() - 1, mask=~is_gap)
        )
        return (
            table.select(columns).append_column("trace", traces).filter(table["_own"])
        )

    columns = cells.columns
    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in cells.dtypes)
        + ", trace array<double>"
    )
    return map_groups_batched(
        _replicate_to_tiles(cells, margin=n_passes),
        _TILE_KEYS,
        ["i", "j"],
        compute_tile_traces,
        schema,
    )


def _find_neighbors(
    table: pa.Table, tile_ids: np.ndarray, is_selected: np.ndarray
) -> tuple:
    """Return four neighbor row indices and a validity mask per selected cell of sorted tiles."""
    i, j = (
        table[axis].to_numpy() - _TILE_SIDE * table[f"_tile_{axis}"].to_numpy()
        for axis in "ij"
    )
    stride = 2 * _TILE_SIDE
    linear_keys = (tile_ids * stride + i) * stride + j
    neighbor_keys = linear_keys[is_selected] + np.array(
        [[-stride], [stride], [-1], [1]]
    )
    indices = np.searchsorted(linear_keys, neighbor_keys).clip(max=len(linear_keys) - 1)
    return indices, linear_keys[indices] == neighbor_keys


def _compute_pass_changes(traced_cells: DataFrame, completed_passes: int) -> DataFrame:
    exploded = traced_cells.filter("was_gap").selectExpr(
        "*", "explode(sequence(1, size(trace) - 1)) AS n"
    )
    by_pass = exploded.groupBy(*GRID_KEYS, expr(f"n + {completed_passes} AS pass_no"))
    return by_pass.agg(expr("max(abs(trace[n] - trace[n - 1])) AS max_change"))
