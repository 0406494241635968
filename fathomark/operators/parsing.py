"""Parse raw input lines (batch_id, line_no, line_text) into typed rows.

A `batch_id` identifies one file. A line is either parsed in full or rejected, so fields are never
misaligned. The `parse_*` functions work row by row and support streaming; the other functions
consume their output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, size, struct, when

from fathomark.functions.numbers import (
    parse_integer,
    parse_number,
    parse_numbers,
    split_fields,
)
from fathomark.operators.ordering import with_running_aggregates
from fathomark.operators.relational import join_one_to_one, with_columns_no_pushdown
from fathomark.operators.skew import spread_join

# The fields of a detection file, in file order.
DETECTION_FIELDS = ("ascension", "declination", "obs_time", "frequency")


def parse_detections(lines_df: DataFrame) -> DataFrame:
    """Add a `status` of 'ok', 'field_count' or 'bad_number', and the parsed fields of 'ok' lines.

    Fields are delimited by single spaces and are not trimmed. Only invalid lines keep their text.
    """
    has_expected_fields = size(split_fields("line_text", " ")) == len(DETECTION_FIELDS)
    parsed_df = lines_df.withColumn("_numbers", parse_numbers("line_text", " "))
    is_valid = size("_numbers") == len(DETECTION_FIELDS)
    status = (
        when(is_valid, "ok")
        .when(has_expected_fields, "bad_number")
        .otherwise("field_count")
    )
    fields = {
        c: when(is_valid, expr(f"_numbers[{i}]"))
        for i, c in enumerate(DETECTION_FIELDS)
    }
    output_cols = {"line_text": _text_if_invalid(is_valid), "status": status, **fields}
    return with_columns_no_pushdown(parsed_df, output_cols).drop("_numbers")


def _text_if_invalid(is_valid: Column) -> Column:
    return when(is_valid, None).otherwise(col("line_text"))


def filter_valid_detections(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed detection lines as typed rows."""
    return parsed_df.filter("status = 'ok'").drop("line_text", "status")


def filter_invalid_detections(parsed_df: DataFrame) -> DataFrame:
    """Return the detection lines to quarantine, with their raw text and status."""
    return parsed_df.filter("status != 'ok'").drop(*DETECTION_FIELDS)


def infer_detection_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each detection file from its raw lines."""
    stack_args = ", ".join(
        f"'{name}', nullif(get(_fields, {i}), '')"
        for i, name in enumerate(DETECTION_FIELDS)
    )
    fields_df = (
        lines_df.filter("line_text != ''")
        .withColumn("_fields", split_fields("line_text", " "))
        .selectExpr(
            "batch_id",
            f"stack({len(DETECTION_FIELDS)}, {stack_args}) AS (column_name, text)",
        )
    )
    counts_df = fields_df.groupBy("batch_id", "column_name").agg(
        count("*").alias("n_lines"),
        count("text").alias("n_values"),
        count(parse_number("text")).alias("n_numbers"),
        count(parse_integer("text")).alias("n_integers"),
    )
    return counts_df.selectExpr(
        "batch_id",
        "column_name",
        """CASE WHEN n_values = 0 OR n_numbers < n_values THEN 'string'
                WHEN n_integers = n_values THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
        "n_values",
        "n_lines - n_values AS n_missing",
        "n_values - n_numbers AS n_not_numeric",
    )


def parse_points(lines_df: DataFrame, n_features: int = 6) -> DataFrame:
    """Parse `n_features` comma-separated numbers into `features`. Invalid lines keep their text."""
    parsed_df = lines_df.withColumn(
        "_numbers", parse_numbers("line_text", ",", padded=True)
    )
    is_valid = size("_numbers") == n_features
    output_cols = {
        "line_text": _text_if_invalid(is_valid),
        "features": when(is_valid, col("_numbers")),
    }
    return with_columns_no_pushdown(parsed_df, output_cols).drop("_numbers")


def find_rejected_point_files(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid line count and first invalid line of each point file that has any."""
    invalid_by_file = parsed_df.filter("features IS NULL").groupBy("batch_id")
    first_invalid = F.min(struct("line_no", "line_text")).alias("first")
    rejected_df = invalid_by_file.agg(count("*").alias("n_bad_lines"), first_invalid)
    return rejected_df.select("batch_id", "n_bad_lines", "first.*")


def filter_accepted_points(parsed_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return (batch_id, line_no, features) for every line of the files not in `rejected_df`."""
    points_df = parsed_df.select("batch_id", "line_no", "features")
    return spread_join(points_df, rejected_df.select("batch_id"), ["batch_id"], "anti")


def parse_table_lines(lines_df: DataFrame) -> DataFrame:
    """Replace CSV text with its field count `width` (if non-empty) and `values` (if numeric)."""
    field_count = when(col("line_text") != "", size(split_fields("line_text", ",")))
    output_cols = {"width": field_count, "values": parse_numbers("line_text", ",")}
    return with_columns_no_pushdown(lines_df, output_cols).drop("line_text")


def extract_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows after each file's header: `batch_id`, 1-based `row_no`, `line_no`, `values`.

    Empty lines are skipped. `values` is null unless the row is numeric and has the same field count
    as the header.
    """
    # Negate the line number so that the maximum over the preceding lines selects the header.
    header_key = struct(expr("-line_no").alias("rank"), "width")
    numbered_df = with_running_aggregates(
        parsed_df.filter("width IS NOT NULL").withColumn("_line", header_key),
        ["batch_id"],
        ["line_no"],
        number="_nth",
        highest_before={"_header": "_line"},
    )
    values_sql = "IF(width = _header.width, values, NULL) AS values"
    data_df = numbered_df.filter("_nth > 1")
    return data_df.selectExpr("batch_id", "_nth - 1 AS row_no", "line_no", values_sql)


def compute_table_shapes(parsed_df: DataFrame) -> DataFrame:
    """Return each file's header `width`, `rows` and `bad_rows`; all null if every line is empty."""
    flagged_df = parsed_df.withColumn("numeric", expr("int(values IS NOT NULL)"))
    width_stats_df = flagged_df.groupBy("batch_id", "width").agg(
        count("width").alias("n_lines"),
        expr("min(IF(width IS NULL, NULL, line_no))").alias("first_line"),
        expr("sum(numeric) - min_by(numeric, line_no)").alias("later_numeric"),
    )
    return width_stats_df.groupBy("batch_id").agg(
        min_by("width", "first_line").alias("width"),
        expr("nullif(sum(n_lines), 0) - 1").alias("rows"),
        expr("sum(n_lines) - 1 - min_by(later_numeric, first_line)").alias("bad_rows"),
    )


def audit_training_files(features_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the shapes of each batch's two files, and a `status` for whether they can be paired."""
    x_shapes_df, y_shapes_df = (
        compute_table_shapes(parsed_df).toDF(
            "batch_id", f"{prefix}_width", f"{prefix}_rows", f"{prefix}_bad_rows"
        )
        for prefix, parsed_df in (("x", features_df), ("y", targets_df))
    )
    status = """CASE WHEN x_width IS NULL OR y_width IS NULL THEN 'missing_file'
                     WHEN x_rows != y_rows THEN 'row_mismatch'
                     WHEN x_bad_rows + y_bad_rows > 0 THEN 'bad_rows'
                     ELSE 'ok' END"""
    return x_shapes_df.join(y_shapes_df, "batch_id", "full").withColumn(
        "status", expr(status)
    )


def find_rejected_batches(audit_df: DataFrame) -> DataFrame:
    """Return the audited batches whose rows can't be paired by position."""
    return audit_df.filter("status IN ('missing_file', 'row_mismatch')")


def pair_training_rows(
    features_df: DataFrame, targets_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Join feature and target rows on (batch_id, row_no), excluding the batches in `rejected_df`.

    Returns `features` and `targets`, each null for an invalid row, with their source line numbers.
    """
    join_inputs = []
    n_rejected = rejected_df.count()
    for name, parsed_df in (("features", features_df), ("targets", targets_df)):
        accepted_df = spread_join(
            parsed_df, rejected_df, ["batch_id"], "anti", lookup_rows=n_rejected
        )
        join_inputs.append(
            extract_data_rows(accepted_df).toDF(
                "batch_id", "row_no", f"{name}_line_no", name
            )
        )
    return join_one_to_one(*join_inputs, keys=["batch_id", "row_no"])
