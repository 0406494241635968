"""Cached NumPy blocks for iterative model fitting that makes multiple passes over a DataFrame."""

from __future__ import annotations

import copy
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from fathomark.operators.arrays import stack_columns
from fathomark.operators.relational import union_all

KeyedItems = Iterable[tuple[Hashable, Any]]
PackFn = Callable[[Iterator[pa.RecordBatch]], KeyedItems]
MapFn = Callable[[Hashable, Any], Any]
MergeFn = Callable[[Any, Any], Any]

# Maximum number of partial results that any task or the driver receives.
FAN_IN = 32
_POINTS_PER_BLOCK = 5000


class CachedBlocks:
    """Context manager that caches a DataFrame as packed blocks of arrays.

    `pack_fn` converts a partition into (group, block) pairs of bounded size. If an executor is
    lost, Spark recomputes its blocks from the source DataFrame.
    """

    def __init__(self, df: DataFrame, pack_fn: PackFn):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keyed_block in pack_fn(batches):
                yield pa.record_batch({"block": [pickle.dumps(keyed_block)]})

        self._packed = df.mapInArrow(serialize_blocks, "block binary")

    @staticmethod
    def joined(
        sources: Sequence[CachedBlocks], n_partitions: int, n_tasks: int
    ) -> CachedBlocks:
        """Union `sources`, which have `n_partitions` in total, so that each pass runs as one job.

        With many partitions, every pass would shuffle its partial results. To avoid that, the
        blocks are repartitioned once into `n_tasks` partitions.
        """
        packed = union_all(source._packed for source in sources)
        if n_partitions > max(n_tasks, FAN_IN):
            position_cols = {
                "_part": spark_partition_id(),
                "_id": monotonically_increasing_id(),
            }
            repartitioned = packed.withColumns(position_cols).repartitionById(
                n_tasks, col("_part") % n_tasks
            )
            packed = repartitioned.sortWithinPartitions("_id").select("block")
        combined = copy.copy(sources[0])
        combined._packed = packed
        return combined

    def __enter__(self) -> CachedBlocks:
        self.n_partitions = self._packed.persist().rdd.getNumPartitions()
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()

    def fold(self, map_fn: MapFn, merge: MergeFn) -> dict[Hashable, Any]:
        """Run `fold_blocks` on every partition and combine the results with a tree reduction.

        Results are collected to the driver, so there must be few groups, with fixed-size results.
        """

        def fold_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers = (
                payload.as_buffer() for batch in batches for payload in batch["block"]
            )
            results = pickle.dumps(
                fold_blocks(map(pickle.loads, buffers), map_fn, merge)
            )
            yield pa.record_batch(
                {"part": [TaskContext.get().partitionId()], "results": [results]}
            )

        def fold_branch(partials: pa.Table) -> pa.Table:
            results = pickle.dumps(_merge_partitions(partials, merge))
            return pa.table({"part": partials["branch"][:1], "results": [results]})

        schema = "part bigint, results binary"
        partials, n_partials = (
            self._packed.mapInArrow(fold_partition, schema),
            self.n_partitions,
        )
        while n_partials > FAN_IN:
            branches = partials.withColumn(
                "branch", expr(f"part DIV {FAN_IN}")
            ).groupBy("branch")
            partials = branches.applyInArrow(fold_branch, schema)
            n_partials = math.ceil(n_partials / FAN_IN)
        return _merge_partitions(partials.toArrow(), merge)


def fold_blocks(
    blocks: KeyedItems, map_fn: MapFn, merge: MergeFn
) -> dict[Hashable, Any]:
    """Apply `map_fn(group, block)` to each block and `merge` the non-None results by group."""
    results: dict[Hashable, Any] = {}
    for group, block in blocks:
        if (result := map_fn(group, block)) is not None:
            results[group] = (
                merge(results[group], result) if group in results else result
            )
    return results


def _merge_partitions(partials: pa.Table, merge: MergeFn) -> dict[Hashable, Any]:
    """Merge partial results in partition order so that reruns are deterministic."""
    payloads = partials.sort_by("part")["results"]
    results = (
        item
        for payload in payloads
        for item in pickle.loads(payload.as_buffer()).items()
    )
    return fold_blocks(results, lambda _, result: result, merge)


def point_blocks(
    points: DataFrame,
    cols: Sequence[str],
    id_col: str | None = None,
    group: str | None = None,
) -> CachedBlocks:
    """Pack points into per-group (ids, coordinates) blocks. Without `group`, all use group 0."""

    def pack(batches: Iterator[pa.RecordBatch]) -> KeyedItems:
        for batch in batches:
            groups, ids = batch["_group"].to_numpy(), batch["_id"].to_numpy()
            matrix = stack_columns(batch, cols)
            for key in np.unique(groups).tolist():
                mask = groups == key
                yield from (
                    (key, block) for block in split_into_blocks(ids[mask], matrix[mask])
                )

    key_exprs = [f"{group or '0L'} AS _group", f"{id_col or '0L'} AS _id"]
    return CachedBlocks(
        points.selectExpr(*key_exprs, *(f"double(`{c}`) AS `{c}`" for c in cols)), pack
    )


def split_into_blocks(
    ids: np.ndarray, matrix: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ids and their coordinates into blocks of at most `_POINTS_PER_BLOCK` rows."""
    for start in range(0, len(ids), _POINTS_PER_BLOCK):
        rows = slice(start, start + _POINTS_PER_BLOCK)
        yield ids[rows], matrix[rows]
