"""Helpers for starting streaming queries and applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fathomark import session
from fathomark.sources.keyed_table import KeyedTable
from fathomark.sources.workspace import scratch_scope

# State is never evicted, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A job's running `queries` and a function that reads their current `result`."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job terminates and return its result. Stop all queries if one fails."""
        running = list(self.queries)
        try:
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop the job. It can be restarted with the same output directory."""
        for query in self.queries:
            query.stop()


def _start_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    conf = stream.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config on start, so the defaults only need to be set temporarily.
    # User-set values take precedence.
    n_partitions = session.get_shuffle_partitions(stream.sparkSession)
    defaults = {**_ROCKSDB_STATE_SETTINGS, session.SHUFFLE_PARTITIONS: n_partitions}
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, defaults[key])
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


def append_rows(
    stream: DataFrame, output_dir: str, name: str, interval: str | None
) -> StreamJob:
    """Append rows to the Parquet table `name`. Its metadata log hides uncommitted micro-batches."""
    path = f"{output_dir}/{name}"
    writer = stream.writeStream.format("parquet").option("path", path)
    query = _start_query(stream, writer, f"{output_dir}/{name}_checkpoint", interval)
    return StreamJob(
        [query], lambda: stream.sparkSession.read.schema(stream.schema).parquet(path)
    )


def apply_batches(
    stream: DataFrame,
    table: KeyedTable,
    upsert: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamJob:
    """Call `upsert(batch, batch_no)` for each micro-batch not yet committed to `table`."""

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        if table.has_batch(batch_no):
            # The job stopped after the table's commit but before Spark's. Consume the replayed
            # batch so that Spark's state store catches up.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(table.spark):
            upsert(batch, batch_no)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return StreamJob(
        [_start_query(stream, writer, f"{table.path}/checkpoint", interval)], table.read
    )


def upsert_aggregate(
    aggregate: DataFrame, keys: Sequence[str], path: str, interval: str | None
) -> StreamJob:
    """Upsert the rows of a streaming aggregate into the table at `path` as they change."""
    table = KeyedTable(
        aggregate.sparkSession, path, aggregate.schema.toNullable().toDDL(), keys
    )
    return apply_batches(
        aggregate,
        table,
        lambda batch, batch_no: table.upsert(batch, batch_no=batch_no),
        interval,
        "update",
    )
