"""Jobs for ingesting text files into typed tables and reporting rejected data.

Each loader writes its tables under an output directory and fails if any of them already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    isnotnull,
    lit,
    size,
    xxhash64,
)

from fathomark.operators import parsing
from fathomark.operators.cells import (
    AXES,
    FREQUENCY_BAND,
    cell_periods,
    mean_gap,
    merge_time_span_aggs,
)
from fathomark.operators.ordering import rank_rows
from fathomark.operators.skew import spread_join
from fathomark.sources.files import is_file, require_absent
from fathomark.sources.keyed_table import KeyedTable
from fathomark.sources.text import read_lines
from fathomark.sources.workspace import materialize

_CELL_STATISTICS_SCHEMA = (
    "frequency double, ascension double, declination double, n_blips bigint, n_new bigint, "
    "first_time double, last_time double, mean_gap double"
)


def load_detections(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write valid lines to `detections` and invalid lines to `quarantine`; return all lines."""
    table_path = f"{output_dir}/detections"
    quarantine_path = f"{output_dir}/quarantine"
    require_absent(spark, table_path, quarantine_path)
    parsed = read_lines(spark, input_path, parsing.parse_detections)
    valid_rows = materialize(
        parsing.filter_valid_detections(parsed), table_path
    ).withColumn("status", lit("ok"))
    invalid_rows = materialize(
        parsing.filter_invalid_detections(parsed), quarantine_path
    )
    lines = valid_rows.unionByName(invalid_rows, allowMissingColumns=True)
    return lines.select("batch_id", "line_no", "status", *parsing.DETECTION_FIELDS)


def load_points(
    spark: SparkSession, input_path: str, output_dir: str, width: int = 6
) -> DataFrame:
    """Load fully valid files into `points` and return it. Report the rest in `refused_files`."""
    table_path = f"{output_dir}/points"
    report_path = f"{output_dir}/refused_files"
    require_absent(spark, table_path, report_path)
    parsed = read_lines(
        spark, input_path, lambda lines: parsing.parse_points(lines, width)
    )
    rejected_files = materialize(parsing.find_rejected_point_files(parsed), report_path)
    return materialize(
        parsing.filter_accepted_points(parsed, rejected_files), table_path
    )


def load_training_samples(
    spark: SparkSession,
    features_path: str,
    targets_path: str,
    output_dir: str,
    widths: tuple[int, int] | None = None,
) -> DataFrame:
    """Join feature and target rows by position, write them to `samples`, and return that table.

    `row_id` is a zero-based index ordered by batch and position. Batches whose files can't be
    paired are reported in `refused_batches`. Pairs that have an invalid row or don't match the
    given `widths` are written to `dropped_pairs`.
    """
    table_path, rejected_path, dropped_path = (
        f"{output_dir}/{name}"
        for name in ("samples", "refused_batches", "dropped_pairs")
    )
    require_absent(spark, table_path, rejected_path, dropped_path)
    paths = features_path, targets_path
    parsed_inputs = [
        read_lines(spark, path, parsing.parse_table_lines) for path in paths
    ]
    if all(is_file(spark, path) for path in paths):
        # Treat two individual files as one batch, regardless of their names.
        parsed_inputs = [
            df.withColumn("batch_id", lit(0).cast("bigint")) for df in parsed_inputs
        ]
    rejected_batches = materialize(
        parsing.find_rejected_batches(parsing.audit_training_files(*parsed_inputs)),
        rejected_path,
    )
    pairs = materialize(parsing.pair_training_rows(*parsed_inputs, rejected_batches))

    is_valid = isnotnull("features") & isnotnull("targets")
    if widths:
        is_valid &= (size("features") == widths[0]) & (size("targets") == widths[1])
    pairs.filter(~is_valid).write.parquet(dropped_path)
    numbered = rank_rows(
        pairs.filter(is_valid), ["batch_id", "row_no"], "row_id", start=0
    )
    samples = numbered.select("batch_id", "row_no", "row_id", "features", "targets")
    return materialize(samples, table_path)


def open_cell_statistics(archive: DataFrame, path: str) -> KeyedTable:
    """Open the cell statistics table, initialising it from `archive` only if it doesn't exist."""
    table = KeyedTable(
        archive.sparkSession, path, _CELL_STATISTICS_SCHEMA, AXES, FREQUENCY_BAND
    )
    if not table.exists():
        table.upsert(cell_periods(archive).withColumn("n_new", lit(0)))
    return table


def merge_detection_files(table: KeyedTable, lines: DataFrame) -> None:
    """Merge complete detection files into the cell statistics, rewriting only affected cells.

    The merge is idempotent: the table's receipts record each merged file's name and fingerprint,
    so resubmitted files are skipped. A file with a known name but different content is treated as
    new and merged in full.
    """
    incoming_files = lines.groupBy("batch_id").agg(
        bit_xor(xxhash64("line_no", "line_text")).alias("fingerprint")
    )
    if (merged_files := table.receipts()) is not None:
        incoming_files = materialize(
            spread_join(incoming_files, merged_files, incoming_files.columns, "anti")
        )
        lines = spread_join(lines, incoming_files, ["batch_id"], "semi")
    parsed = materialize(parsing.parse_detections(lines).drop("line_no", "line_text"))
    if parsed.isEmpty():
        return
    new_stats = cell_periods(parsed).withColumn("n_new", col("n_blips"))
    merge_aggs = [
        *merge_time_span_aggs(),
        F.sum("n_new").alias("n_new"),
        mean_gap("min(first_time)", "max(last_time)", "sum(n_blips)"),
    ]
    line_counts = parsed.groupBy("batch_id").agg(
        count("*").alias("n_lines"), expr("count_if(status = 'ok')").alias("n_good")
    )
    table.accumulate(
        new_stats, merge_aggs, receipt=line_counts.join(incoming_files, "batch_id")
    )
