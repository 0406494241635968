"""Apply Python functions to a text column in size-bounded Arrow slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

T = TypeVar("T")

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 18
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def broadcast_factory(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast `factory` and return a getter that caches its result per Python worker.

    Any model captured by `factory` must be small enough to broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
            del cache["build"]
        return cache["built"]

    return get_or_create


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 7 MB, unless the session already sets a limit.

    Spark's default suits short rows. Several copies of each document batch are held off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "7m")


def map_texts(
    spark: SparkSession,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: DataType | str,
    column: str = "text",
    slice_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Map each text to one value with an Arrow UDF. `factory` builds the mapper once per worker.

    Only the text column is serialized to Python; the other columns stay in the JVM.
    """
    limit_arrow_batch_size(spark)
    get_mapper = broadcast_factory(spark, factory)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield get_mapper()(texts[row_slice])

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into each filter on its result.
    return arrow_udf(map_batches, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add its fields as columns, replacing any with the same names."""
    nested = df.select(F.struct("*").alias("row"), struct.alias("added"))
    passthrough_cols = df.drop(*nested.schema["added"].dataType.names).columns
    return nested.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "added.*"
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size up to `max_size`, or a single oversized row."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values`, delimited by `offsets`, into one binary value."""
    offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment delimited by `offsets` along the last axis. Empty segments yield 0."""
    non_empty = offsets[:-1] < offsets[1:]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty], axis=-1)
    result = np.zeros((*values.shape[:-1], len(non_empty)), reduced.dtype)
    result[..., non_empty] = reduced
    return result


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
