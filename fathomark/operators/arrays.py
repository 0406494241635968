"""Executor-side helpers for converting between Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fathomark.operators.skew import repartition_groups


def map_groups_batched(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to bounded-size groups like `applyInArrow`, batching many small groups per call.

    `func(rows, group_ids)` receives complete groups, each sorted by `order_by`, and a group id per
    row, numbered consecutively from 0. The keys must not be null.
    """

    def compute_group_ids(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        columns = [rows[key].to_numpy(zero_copy_only=False) for key in keys]
        return np.append(0, np.any([c[1:] != c[:-1] for c in columns], axis=0).cumsum())

    def flush(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        return func(rows, compute_group_ids(rows)).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            # Buffer the last group, since it may continue in the next batch.
            if last_group_start := compute_group_ids(batch).argmax():
                yield from flush([*buffer, batch[:last_group_start]])
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield from flush(buffer)

    return (
        repartition_groups(df, keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def group_starts(group_ids: np.ndarray) -> np.ndarray:
    """Return the index of each group's first row, given the group ids from `map_groups_batched`."""
    return np.flatnonzero(np.diff(group_ids, prepend=-1))


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Yield the input as tables of `batch_size` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def stack_columns(rows: pa.RecordBatch | pa.Table, cols: Iterable[str]) -> np.ndarray:
    """Stack numeric columns into a matrix. The columns must not contain nulls."""
    return np.column_stack([rows[name].to_numpy() for name in cols])


def from_lists(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of `width` numbers each to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)


def to_lists(array: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow, with one list level for each dimension after the first."""
    if array.ndim == 1:
        return pa.array(array)
    n_rows, width, *inner_dims = array.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, to_lists(array.reshape(n_rows * width, *inner_dims))
    )
