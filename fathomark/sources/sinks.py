"""Writers for text reports and Parquet results. Existing directories are never overwritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from fathomark import session
from fathomark.operators.skew import repartition_groups
from fathomark.sources import files

_BYTE_ORDER_MARK = "\ufeff"


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Atomically write `df` as Parquet unless `path` exists, and return a scan of `path`.

    The write is idempotent, for use in jobs that may be interrupted and rerun.
    """
    spark = df.sparkSession
    if not files.exists(spark, path):
        staging_path = files.make_staging_path(path)
        df.write.parquet(staging_path)
        files.publish(spark, staging_path, path)
    return spark.read.schema(df.schema).parquet(path)


def write_text_report(
    df: DataFrame,
    line_col: Column | str,
    path: str,
    order_by: Sequence[Column | str] = (),
) -> None:
    """Write one line per row. With `order_by`, rows are sorted across part files in name order."""
    sorted_df = df.orderBy(*order_by) if order_by else df
    sorted_df.select(line_col).write.text(path)


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> DataFrame:
    """Write Parquet partitioned by `partition_col`, and return a scan of all partitions.

    Rows are not shuffled first, so many tasks can write a large partition in parallel.
    """
    df.write.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_deliveries(lines: DataFrame, path: str) -> None:
    """Write (batch_id, line_no, line_text) rows as text, one `batch_id=N` directory per batch.

    Lines must be numbered from 1 without gaps. Large batches are split into consecutive parts.
    The output round-trips exactly through `read_lines`.
    """
    lines_per_part = session.get_slice_row_limit(lines.sparkSession)
    text = col("line_text")
    # Readers strip one byte-order mark from the start of a file, so double it there to preserve it.
    needs_extra_bom = expr(f"(line_no - 1) % {lines_per_part} = 0") & text.startswith(
        _BYTE_ORDER_MARK
    )
    text = when(needs_extra_bom, concat(lit(_BYTE_ORDER_MARK), text)).otherwise(text)
    parts = lines.withColumn(
        "part", expr(f"lpad((line_no - 1) DIV {lines_per_part}, 12, '0')")
    )
    partition_cols = ["batch_id", "part"]
    sorted_df = repartition_groups(parts, partition_cols).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    sorted_df.select(*partition_cols, text).write.partitionBy(*partition_cols).text(
        path
    )
