"""Adjacency operators on cell counts. Cells are adjacent if within 1 on all three axes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from fathomark.operators.cells import AXES
from fathomark.operators.components import connected_components
from fathomark.operators.relational import with_columns_no_pushdown
from fathomark.operators.skew import spread_join
from fathomark.sources.workspace import materialize

SOURCE_COLS = [f"source_{axis}" for axis in AXES]

_ALL_OFFSETS = list(product((-1, 0, 1), repeat=3))
_FORWARD_OFFSETS = [offset for offset in _ALL_OFFSETS if offset > (0, 0, 0)]
# A block with 16 cells per side contains at most 53,248 adjacent pairs.
_BLOCK_SIDE = 16


def replicate_to_neighbors(
    cells: DataFrame, offsets: Sequence[tuple] = tuple(_ALL_OFFSETS)
) -> DataFrame:
    """Replicate each row under the key of its own cell and of every adjacent cell.

    Spark estimates the result to be no larger than `cells`, so a plain join may broadcast all of
    it. Pass it to `spread_join` as the left (non-lookup) side instead.
    """
    offsets_sql = ", ".join(f"struct{offset}" for offset in offsets)
    replicated = cells.withColumn("_step", expr(f"explode(array({offsets_sql}))"))
    shifted_coords = {
        axis: expr(f"{axis} + _step.col{n}") for n, axis in enumerate(AXES, 1)
    }
    return with_columns_no_pushdown(replicated, shifted_coords).drop("_step")


def find_peak_cells(counts: DataFrame) -> DataFrame:
    """Return cells whose detection count is a local maximum; ties go to the lowest coordinates."""
    sort_keys = counts.select(
        *AXES, struct(expr("-n_blips AS rank"), *AXES).alias("claim")
    )
    neighbors = replicate_to_neighbors(sort_keys.withColumnRenamed("claim", "rival"))
    non_peaks = spread_join(neighbors, sort_keys, AXES).filter("rival < claim")
    return counts.join(non_peaks, list(AXES), "anti")


def label_connected_cells(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a `label` column identifying each cell's connected component, whatever its diameter.

    Cells are adjacent only if they also match on the `within` columns.
    """
    keys = [*within, *AXES]
    block_id = xxhash64(*within, *(floor(col(axis) / _BLOCK_SIDE) for axis in AXES))
    id_columns = {"node": monotonically_increasing_id(), "block": block_id}
    nodes = materialize(counts.withColumns(id_columns))
    endpoints = [
        nodes.selectExpr(*keys, f"node AS {side}", f"block AS block_{side}")
        for side in "ab"
    ]
    pairs = spread_join(
        replicate_to_neighbors(endpoints[0], _FORWARD_OFFSETS), endpoints[1], keys
    )
    edges = pairs.selectExpr("a", "b", "IF(block_a = block_b, block_a, NULL) AS block")
    return connected_components(nodes, edges).select(*counts.columns, "label")


def merge_adjacent_cells(counts: DataFrame) -> DataFrame:
    """Add each cell's source (connected component): its minimum cell, cell count and blip count."""
    labeled = materialize(label_connected_cells(counts))
    sources = labeled.groupBy("label").agg(
        F.min(struct(*map(col, AXES))).alias("_first"),
        count("*").alias("source_cells"),
        F.sum("n_blips").alias("source_blips"),
    )
    source_exprs = [f"_first.{axis} AS {name}" for axis, name in zip(AXES, SOURCE_COLS)]
    merged = spread_join(labeled, sources, ["label"], lookup_rows=labeled.count())
    return merged.selectExpr(
        *counts.columns, *source_exprs, "source_cells", "source_blips"
    )
