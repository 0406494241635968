"""Find near-duplicate embeddings within k-means cells (based on Abbas et al., "SemDeDup", 2023).

Identical vectors are deduplicated first. Each distinct vector is assigned to its home cell as a
"resident" (the index side). It is also replicated as a "guest" (the probe side) to that cell and to
any neighbouring cell close enough to contain a match. Within a cell, resident-guest similarities
are computed by blocked matrix multiplication. Tasks emit only link counts and a spanning forest of
the linked vectors, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from fathomark.llm.batches import sizes_to_offsets, broadcast_factory
from fathomark.llm.groups import find_duplicate_groups
from fathomark.llm.sphere_cells import VoronoiCells, resize, normalize_rows
from fathomark.operators.arrays import from_lists
from fathomark.operators.components import union_roots
from fathomark.operators.skew import repartition_groups, spread_join
from fathomark.sources.workspace import materialize

# Blocking keys: vectors are compared only if they match on these columns.
_CELL_KEYS = ["label", "width", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "resident_part", "guest_part"]
_ROWS_PER_BLOCK = 256
_IS_VALID_VECTOR = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


@dataclass(frozen=True)
class SearchConfig:
    """Candidate search settings. With `reach=1`, they affect only performance, not results.

    The search uses one cell per `cell_rows` vectors of the largest label, clamped between
    `min_cells` and `max_cells`. K-means runs for `n_rounds` iterations on `samples_per_cell`
    vectors per cell, capped at `sample_rows` in total. Large cells are split into tiles of about
    `tile_rows` residents by `tile_rows` guests.

    `reach` is the margin for probing neighbouring cells, as a fraction of the distance that
    guarantees full recall. Unclustered high-dimensional vectors lie near many cell boundaries; a
    lower `reach` makes them much cheaper to search, but may miss pairs close to the threshold.
    """

    cell_rows: int = 1024
    min_cells: int = 4
    max_cells: int = 4096
    samples_per_cell: int = 256
    sample_rows: int = 50_000
    n_rounds: int = 10
    tile_rows: int = 4096
    reach: float = 1.0


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Two rows are linked if they have the same label and dimension, and their double-precision cosine
    similarity is at least `threshold`. A row has no links if its label is null, or if its vector is
    null, empty, all zeros or has a null or non-finite element.

    `n_links` counts the other rows linked to a row, including exact duplicates. `component_id` is
    the smallest id in its connected component, and `kept` flags the rows with that id: one per
    component, unless ids are duplicated. A null id is kept only if all its component's ids are null.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    # Use two independent hashes to keep digest collisions negligible at any scale.
    digest = struct(*(xxhash64(lit(seed), "label", "embedding") for seed in (1, 2)))
    digest = when(expr(_IS_VALID_VECTOR), digest).alias("digest")
    hashed = vectors.select("vec_id", "label", "embedding", digest)
    distinct = hashed.dropna(subset="digest").groupBy("digest", "label", "embedding")
    distinct = distinct.agg(count("*").alias("n_rows"), F.min("vec_id").alias("first"))
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    margin = search.reach * math.sqrt(2 - 2 * threshold) / 2
    assigned = materialize(_assign_cells(nodes, _fit_cells(nodes, search), margin))
    tiles = repartition_groups(
        _build_tiles(assigned, search.tile_rows), _TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    schema = "node bigint, root bigint, n_linked bigint"
    matches = materialize(
        tiles.applyInArrow(lambda tile: compare_tile(tile, threshold), schema)
    )

    links = matches.filter("node != root").selectExpr("node AS a", "root AS b")
    link_counts = matches.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    node_stats = nodes.select("node", "digest", "n_rows", "first").join(
        link_counts, "node", "left"
    )
    groups = find_duplicate_groups(node_stats, links)
    return spread_join(
        hashed.select("vec_id", "digest"), groups, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_rows - 1, 0) + coalesce(n_linked, 0) AS n_links",
        "coalesce(first, vec_id) AS component_id",
        "vec_id <=> coalesce(first, vec_id) AS kept",
    )


def compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return (node, root, n_linked) for a tile's linked vectors; connected nodes share a `root`."""
    tile = tile.sort_by([("is_resident", "descending")])
    n_residents = pc.sum(tile["is_resident"]).as_py()
    normalized = normalize_rows(from_lists(tile["embedding"], tile["width"][0].as_py()))
    nodes, n_rows, home_cells = (
        tile[name].to_numpy() for name in ("node", "n_rows", "home")
    )
    guest_slice = slice(n_residents, None)
    cell = tile["cell"][0].as_py()
    n_linked = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for start in range(0, n_residents, _ROWS_PER_BLOCK):
        block = slice(start, min(start + _ROWS_PER_BLOCK, n_residents))
        left_idx, right_idx = np.nonzero(
            normalized[block] @ normalized[guest_slice].T >= threshold
        )
        right_idx += n_residents
        right_cell = home_cells[right_idx]
        # A pair is found twice if the resident also probes the guest's home cell. Count it once.
        probes = tile["visits"][block].combine_chunks()
        probe_rows = pc.list_parent_indices(probes).to_numpy()
        is_duplicate = np.isin(
            left_idx << 32 | right_cell, probe_rows << 32 | probes.flatten()
        )
        left_idx += start
        is_first = np.where(
            right_cell == cell, nodes[left_idx] < nodes[right_idx], cell < right_cell
        )
        edges = np.array([left_idx, right_idx])[:, is_first | ~is_duplicate]
        np.add.at(n_linked, edges, n_rows[edges[::-1]])
        root = union_roots(root, edges)
    return pa.table({"node": nodes, "root": nodes[root], "n_linked": n_linked}).filter(
        n_linked > 0
    )


def _iter_normalized_blocks(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, unit vectors) for blocks of vectors with the same dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for block in np.split(
            indices, range(_ROWS_PER_BLOCK, len(indices), _ROWS_PER_BLOCK)
        ):
            yield block, normalize_rows(from_lists(vectors.take(block), dim))


def _fit_cells(nodes: DataFrame, search: SearchConfig) -> VoronoiCells:
    total, max_count = (
        nodes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total:
        return VoronoiCells(np.ones((1, 1)))
    n_cells = min(
        max(math.ceil(max_count / search.cell_rows), search.min_cells), search.max_cells
    )
    n_samples = min(n_cells * search.samples_per_cell, search.sample_rows)
    # Prefilter by hash so that each task doesn't send `n_samples` rows to the global limit.
    filtered = nodes.filter(pmod(xxhash64("digest"), lit(total)) < 2 * n_samples + 50)
    sample = filtered.orderBy("digest").limit(n_samples).select("embedding").toArrow()
    blocks = [
        block
        for _, block in _iter_normalized_blocks(sample["embedding"].combine_chunks())
    ]
    dim = max(blocks, key=len).shape[1]
    normalized = np.vstack([resize(block, dim) for block in blocks])
    return VoronoiCells.fit(normalized, n_cells, search.n_rounds)


def _assign_cells(nodes: DataFrame, cells: VoronoiCells, margin: float) -> DataFrame:
    """Add each vector's `home` cell and `visits`, the cells it probes (including its home)."""
    get_cells = broadcast_factory(nodes.sparkSession, lambda: cells)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, normalized in _iter_normalized_blocks(batch["embedding"]):
                home_cells, is_near = get_cells().locate(normalized, margin)
                cell_ids = is_near.nonzero()[1].astype(np.int32)
                probes = pa.ListArray.from_arrays(
                    sizes_to_offsets(is_near.sum(axis=1)), cell_ids
                )
                result = batch.take(indices).append_column(
                    "home", pa.array(home_cells, pa.int32())
                )
                yield result.append_column("visits", probes)

    input_df = nodes.selectExpr(
        "node", "n_rows", "label", "embedding", "size(embedding) AS width"
    )
    schema = input_df.selectExpr(
        "*", "int(NULL) home", "CAST(NULL AS array<int>) visits"
    ).schema
    return input_df.mapInArrow(assign_batches, schema)


def _build_tiles(assigned: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each cell's residents and guests, with one tile per pair of partitions."""
    probes = assigned.withColumn("cell", explode("visits"))
    part_counts = probes.groupBy(*_CELL_KEYS).agg(
        ceil(count_if(expr("cell = home")) / tile_rows).alias("n_resident_parts"),
        ceil(count("*") / tile_rows).alias("n_guest_parts"),
    )
    probes = spread_join(
        probes, materialize(part_counts.filter("n_resident_parts > 0")), _CELL_KEYS
    )
    resident_flags = explode(expr("IF(cell = home, array(true, false), array(false))"))
    is_resident = col("is_resident")

    def explode_part_ids(is_own_side: Column, count_col: str) -> Column:
        ids = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(is_own_side, ids).otherwise(expr(f"sequence(0, {count_col} - 1)"))
        )

    return (
        probes.withColumn("is_resident", resident_flags)
        .withColumn("visits", when(is_resident, col("visits")))
        .withColumn("resident_part", explode_part_ids(is_resident, "n_resident_parts"))
        .withColumn("guest_part", explode_part_ids(~is_resident, "n_guest_parts"))
        .drop("n_resident_parts", "n_guest_parts")
    )
