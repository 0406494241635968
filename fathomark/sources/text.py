"""Readers for delimited text files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    url_decode,
)

from fathomark.functions.numbers import is_finite, parse_numbers
from fathomark.operators.parsing import parse_table_lines, extract_data_rows
from fathomark.operators.relational import with_columns_no_pushdown
from fathomark.operators.skew import spread_join, repartition_small_scan
from fathomark.sources import files
from fathomark.sources.workspace import materialize


def read_delimited(
    spark: SparkSession, path: str, sep: str = " ", schema: str | None = None
) -> DataFrame:
    """Read headerless delimited text.

    With a `schema`, the job fails on a malformed line, an empty field or a non-finite number.
    Without one, types are inferred in an extra pass and columns are named by position. Empty
    lines are skipped.
    """
    reader = spark.read.options(sep=sep, header=False, recursiveFileLookup=True)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    df = reader.csv(path, schema=schema, mode="FAILFAST")
    validity_checks = [
        is_finite(name) if dtype in ("double", "float") else isnotnull(name)
        for name, dtype in df.dtypes
    ]
    row_json = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    error_msg = format_string(
        "empty or non-finite field in %s: %s", "_metadata.file_path", row_json
    )
    return df.filter(assert_true(reduce(and_, validity_checks), error_msg).isNull())


def read_numeric_lines(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ","
) -> DataFrame:
    """Read lines with one finite number per column. Fail on any other line and report it."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        "value", "_metadata.file_path"
    )
    parsed = with_columns_no_pushdown(
        lines, {"_numbers": parse_numbers("value", sep, padded=sep != " ")}
    )
    error_msg = format_string(
        f"not {len(columns)} numbers in %s: '%s'", "file_path", "value"
    )
    validated = parsed.filter(
        assert_true(size("_numbers") == len(columns), error_msg).isNull()
    )
    return validated.select(
        *(col("_numbers")[i].alias(name) for i, name in enumerate(columns))
    )


def read_feature_csv(
    spark: SparkSession, path: str, out_col: str = "features"
) -> DataFrame:
    """Read CSV files with headers into `batch_id`, `row_no` and an array column `out_col`.

    The array has one element per header column, or is null if the row doesn't parse as exactly
    that many numbers.
    """
    rows = extract_data_rows(read_lines(spark, path, parse_table_lines))
    return rows.withColumnRenamed("values", out_col).drop("line_no")


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read text as (batch_id, line_no, line_text), numbering lines from 1 within each batch.

    If `path` has `batch_id=N` subdirectories, each is one batch made of its part files in order; a
    file outside them fails the job with an error naming it. Otherwise each file is a batch whose
    `batch_id` is its path relative to `path`. As usual in Spark, names starting with `_` or `.`
    are ignored, and a file's leading byte-order mark is stripped.

    Large files are still split across tasks: a line's number is its position in its split plus the
    line count of the preceding splits. Lines are materialized after `parse` is applied.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return _number_lines(text_df, _extract_batch_id(text_df, path), parse)


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as (line_no, line_text), numbered from 1 across its part files in order."""
    return _number_lines(spark.read.text(path), lit(0), None).drop("batch_id")


def _number_lines(
    text_df: DataFrame, batch_id: Column, parse: Callable[[DataFrame], DataFrame] | None
) -> DataFrame:
    lines = repartition_small_scan(
        text_df.select(
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_start"),
            monotonically_increasing_id().alias("_id"),
            col("value").alias("line_text"),
        )
    )
    # Materialize to keep the ids stable: a second scan might split the files differently.
    lines = materialize(parse(lines) if parse else lines)
    split_keys = ["_file", "_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("_lines"), F.max("_id").alias("_last_id")
    )
    split_stats = split_stats.withColumn("batch_id", batch_id)
    parent_dir = regexp_replace("_file", "[^/]*$", "")
    window = Window.partitionBy("batch_id").orderBy(
        parent_dir, length("_file"), "_file", "_start"
    )
    offset = F.sum("_lines").over(window) - col("_last_id")
    offsets = materialize(
        split_stats.select(*split_keys, "batch_id", offset.alias("_shift"))
    )
    data_cols = lines.drop(*split_keys, "_id").columns
    joined = spread_join(lines, offsets, split_keys)
    return joined.select("batch_id", expr("_id + _shift AS line_no"), *data_cols)


def _extract_batch_id(text_df: DataFrame, path: str) -> Column:
    """Derive the batch id from `_file`, a source file of `text_df` under `path`."""
    spark = text_df.sparkSession
    relative_path = _relative_file_path(files.depth(spark, path))
    if files.find_last_matching_path(spark, f"{path}/batch_id=*") is None:
        return lit(None).cast("bigint") if text_df.isEmpty() else relative_path
    batch_id = regexp_extract(relative_path, "^batch_id=([^/]*)/", 1).try_cast("bigint")
    error_msg = format_string(
        "%s lies beside the folders batch_id=N; move it into one", "_file"
    )
    return coalesce(batch_id, raise_error(error_msg))


def _relative_file_path(depth: int) -> Column:
    """Strip the scheme, host and first `depth` directories from `_file`, and URL-decode it."""
    encoded_path = regexp_replace(
        "_file", f"^[^/]*(//[^/]*)?(/[^/]+){{0,{depth}}}/", ""
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
