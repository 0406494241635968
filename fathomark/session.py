"""SparkSession setup and the size limits that operators read from the session config."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_ROWS = "spark.fathomark.broadcastRows"
SLICE_ROWS = "spark.fathomark.sliceRows"
TASK_ROWS = "spark.fathomark.taskRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fathomark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast; larger join inputs are shuffled."""
    return int(spark.conf.get(BROADCAST_ROWS, "1000000"))


def get_slice_row_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as skewed and split across tasks."""
    return int(spark.conf.get(SLICE_ROWS, "50000"))


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows a task holds in Python memory per unit of work."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution doesn't resize.

    Uses the session setting, or one partition per core if it is unset in local mode.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently, based on the default parallelism."""
    cores_per_task = int(spark.conf.get("spark.task.cpus", "1"))
    return max(1, spark.sparkContext.defaultParallelism // cores_per_task)


def get_cores_per_task(spark: SparkSession, n_tasks: int) -> int:
    """Return the cores per task: `spark.task.cpus`, or an even share of all cores in local mode."""
    if is_local(spark):
        return max(1, spark.sparkContext.defaultParallelism // n_tasks)
    return int(spark.conf.get("spark.task.cpus", "1"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
