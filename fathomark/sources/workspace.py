"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fathomark import session
from fathomark.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not session.is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in shared storage.

    Data written there is retained until the enclosing `scratch_scope` or the application ends.
    """
    folder = _scoped_folder.get()
    if folder is None:
        key = spark.sparkContext.applicationId, get_checkpoint_root(spark)
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, key[1])
        folder = _application_folders[key]
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results created within this context on exit.

    Long-running applications should wrap each unit of work, including its final write.
    """
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove_now()


def materialize(
    df: DataFrame, path: str | None = None, *, codec: str | None = None
) -> DataFrame:
    """Write `df` as Parquet, to `path` or a scratch path, and return a scan of the result.

    This truncates the lineage and freezes non-deterministic columns, and the result survives
    executor loss. `codec` overrides the session's Parquet compression, for large results.
    """
    spark = df.sparkSession
    # Dictionary encoding costs more time than it saves on files that are read only a few times.
    writer = df.write if path else df.write.option("parquet.enable.dictionary", False)
    path = path or make_scratch_path(spark, "step")
    writer.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def materialize_small_result(df: DataFrame) -> DataFrame:
    """Collect a result known to be small into a local DataFrame, so it is computed only once."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that needs no Python worker to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
