from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, desc, expr, lit, raise_error

from fathomark import session
from fathomark.jobs import ingest
from fathomark.sources import files, sinks, text, workspace
from fathomark.sources.keyed_table import KeyedTable
from fathomark.sources.workspace import literal_table
from tests.support import to_sorted_rows, table

LINES_SCHEMA = "batch_id bigint, line_no bigint, line_text string"


def write_files(directory: Path, contents: dict[str, str]) -> str:
    """Write files to a directory and return its path. All contents, including corrupt lines, are synthetic."""
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_text(content)
    return str(directory)


def test_read_lines_preserves_line_numbers_across_splits(spark, set_conf, tmp_path):
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 501)]
    input_dir = write_files(
        tmp_path, {"long.txt": "\n".join(lines), "short.txt": "only\n"}
    )
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    long_file_rows = [
        ("long.txt", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert to_sorted_rows(text.read_lines(spark, input_dir)) == [
        *long_file_rows,
        ("short.txt", 1, "only"),
    ]


def test_same_file_name_in_different_subdirectories_yields_separate_batches(
    spark, tmp_path
):
    for subdir in ("day=1", "day 2+"):
        write_files(tmp_path / subdir, {"blips.dat": f"{subdir}\n"})
    assert to_sorted_rows(text.read_lines(spark, str(tmp_path))) == [
        ("day 2+/blips.dat", 1, "day 2+"),
        ("day=1/blips.dat", 1, "day=1"),
    ]


@pytest.mark.parametrize("n_partitions", [1, 8])
def test_large_batch_round_trips_through_multiple_part_files(
    spark, tmp_path, tight_limits, set_conf, n_partitions
):
    set_conf(session.SHUFFLE_PARTITIONS, n_partitions)
    rows = [(1, n, f" {n * 7919 % 1000} é") for n in range(1, 801)] + [
        (2, 1, ""),
        (2, 2, ""),
    ]
    rows += [
        (3, n, "\ufeff" * (1 + n % 3) + "1 2 3 4" * (n > 1)) for n in range(1, 130)
    ]
    sinks.write_deliveries(
        literal_table(spark, rows[::-1], LINES_SCHEMA), str(tmp_path / "out")
    )
    assert len(list((tmp_path / "out" / "batch_id=1").rglob("part-*"))) > 1
    assert to_sorted_rows(text.read_lines(spark, str(tmp_path / "out"))) == rows


def test_file_outside_batch_partitions_raises_error_with_file_name(spark, tmp_path):
    write_files(tmp_path / "batch_id=1", {"part": "1 2 3 4\n"})
    with pytest.raises(Exception, match="loose.dat lies beside"):
        text.read_lines(spark, write_files(tmp_path, {"loose.dat": "5 6 7 8\n"}))


@pytest.mark.parametrize("line", ["1.0  2.0", "1.0 NaN 2.0", "1.0 2.0 1e999"])
def test_read_delimited_rejects_empty_and_non_finite_fields(spark, tmp_path, line):
    input_dir = write_files(tmp_path, {"a": f"1 2 3\n{line}\n"})
    df = text.read_delimited(spark, input_dir, schema="a double, b double, c double")
    with pytest.raises(Exception, match="empty or non-finite field"):
        df.select("a").count()


def test_read_delimited_infers_types_or_enforces_schema(spark, tmp_path):
    valid_dir = write_files(tmp_path / "good", {"a": "1 2.5\n3 4e1\n"})
    assert text.read_delimited(spark, valid_dir).dtypes == [
        ("_c0", "int"),
        ("_c1", "double"),
    ]
    malformed_dir = write_files(tmp_path / "doubled", {"a": "1.0  2.0\n"})
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        text.read_delimited(spark, malformed_dir, schema="a double, b double").collect()


@pytest.mark.parametrize("line", ["1,x", "1,", "1", "1,2,3", "", "1,nan"])
def test_read_numeric_lines_fails_on_any_malformed_line(spark, tmp_path, line):
    valid_dir = write_files(tmp_path / "good", {"a": "1, 2e0\n"})
    assert to_sorted_rows(text.read_numeric_lines(spark, valid_dir, ["a", "b"])) == [
        (1.0, 2.0)
    ]
    malformed_dir = write_files(tmp_path / "bad", {"a": f"1,2\n{line}\n"})
    with pytest.raises(Exception, match="not 2 numbers"):
        text.read_numeric_lines(spark, malformed_dir, ["a", "b"]).count()


def test_rejected_point_files_are_reported_with_first_malformed_line(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"good": "1,2\n", "bad": "1,2\nx,y\n3\n"})
    points_df = ingest.load_points(spark, input_dir, str(tmp_path / "out"), width=2)
    assert to_sorted_rows(points_df) == [("good", 1, [1.0, 2.0])]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "refused_files"))
    assert to_sorted_rows(rejected_df) == [("bad", 2, 2, "x,y")]


def test_unmatched_batches_and_invalid_pairs_are_reported(spark, tmp_path):
    features_dir = write_files(
        tmp_path / "x", {"a": "t\n1\nbad\n3\n", "b": "t\n1\n", "c": "t\n1\n2\n"}
    )
    targets_dir = write_files(tmp_path / "y", {"a": "y\n\n4\n5\n6\n", "c": "y\n1\n"})
    output_dir = tmp_path / "out"
    samples_df = ingest.load_training_samples(
        spark, features_dir, targets_dir, str(output_dir)
    )
    assert to_sorted_rows(samples_df) == [
        ("a", 1, 0, [1.0], [4.0]),
        ("a", 3, 1, [3.0], [6.0]),
    ]
    rejected_df = spark.read.parquet(f"{output_dir}/refused_batches").select(
        "batch_id", "status"
    )
    assert to_sorted_rows(rejected_df) == [("b", "missing_file"), ("c", "row_mismatch")]
    assert to_sorted_rows(spark.read.parquet(f"{output_dir}/dropped_pairs")) == [
        ("a", 2, 3, None, 4, [5.0])
    ]


@pytest.mark.parametrize("n_lines", [0, 1000])
def test_report_line_numbers_are_consecutive_across_part_files(
    spark, tmp_path, set_conf, n_lines
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = str(tmp_path / "report")
    sinks.write_text_report(
        spark.range(n_lines), expr("string(id)"), path, [desc("id")]
    )
    expected = [(n, str(n_lines - n)) for n in range(1, n_lines + 1)]
    assert to_sorted_rows(text.read_text_report(spark, path)) == expected


def test_partitions_are_readable_individually_and_never_overwritten(spark, tmp_path):
    df = spark.range(6).withColumn("part", col("id") % 2)
    path = str(tmp_path / "out")
    assert to_sorted_rows(sinks.write_partitioned(df, "part", path)) == to_sorted_rows(
        df
    )
    assert to_sorted_rows(spark.read.parquet(f"{path}/part=1")) == [(1,), (3,), (5,)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_partitioned(df, "part", path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_text_report(df, lit("line"), path)


def test_keyed_table_keeps_latest_rows_after_compaction(spark, tmp_path):
    schema, expected = "key int, value int", {}
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], kept_versions=2)
    unrelated_file = (
        Path(write_files(tmp_path / "rows", {"notes": "not the table's own"})) / "notes"
    )
    assert keyed_table.read().isEmpty()
    for batch_no in range(10):
        updates, deleted_key = {
            batch_no % 4: batch_no,
            10 + batch_no: batch_no,
        }, 8 + batch_no
        deletes_df = literal_table(spark, [(deleted_key,)], "key int")
        keyed_table.upsert(
            literal_table(spark, updates.items(), schema),
            delete=deletes_df,
            batch_no=batch_no,
        )
        expected = {
            key: value
            for key, value in {**expected, **updates}.items()
            if key != deleted_key
        }
    assert dict(to_sorted_rows(keyed_table.read())) == expected
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 3
    assert keyed_table.has_batch(9) and not keyed_table.has_batch(10)
    assert len(list(tmp_path.glob("rows/_folder=*"))) == 3 and unrelated_file.exists()
    assert len(list(tmp_path.glob("versions/*.json"))) == 2
    tombstone_flags = [
        pq.read_table(file)["_deleted"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(sum, tombstone_flags)) == 2


def test_lookup_prunes_partitions_outside_key_range(spark, tmp_path):
    archive_df = table(
        spark, "detections", [(1.0, 1.0, 5.0, 250.0 * band) for band in range(10)]
    )
    stats_table = ingest.open_cell_statistics(archive_df, str(tmp_path))
    out_of_range_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != "_range=3"
    ]
    assert len(out_of_range_files) == 9
    for file in out_of_range_files:
        file.write_text("Ruined on purpose: reading this file would fail.")
    ingest.merge_detection_files(
        stats_table, literal_table(spark, [(1, 1, "1 1 9 750")], LINES_SCHEMA)
    )
    lookup_df = literal_table(spark, [(750.0,)], "frequency double")
    assert to_sorted_rows(
        stats_table.read(only=lookup_df), ["n_blips", "mean_gap"]
    ) == [(2, 4.0)]


def test_files_with_same_name_and_different_content_are_both_merged(spark, tmp_path):
    stats_table = ingest.open_cell_statistics(
        table(spark, "detections", []), str(tmp_path / "cells")
    )
    for day in (1, 2, 1):
        input_dir = write_files(tmp_path / f"day{day}", {"blips.dat": f"1 1 {day} 1\n"})
        ingest.merge_detection_files(stats_table, text.read_lines(spark, input_dir))
    assert to_sorted_rows(
        stats_table.read(), ["n_blips", "first_time", "last_time"]
    ) == [(2, 1.0, 2.0)]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    archive_df = table(
        spark, "detections", [(1.0, 1.0, 10.0, 1.0), (9.0, 9.0, 1.0, 9.0)]
    )
    first_batch_df = literal_table(
        spark, [(1, 1, "1 1 2 1"), (1, 2, "5 5 5 5")], LINES_SCHEMA
    )
    all_batches_df = first_batch_df.union(
        literal_table(spark, [(2, 1, "1 1 20 1"), (3, 1, "")], LINES_SCHEMA)
    )
    stats_table = ingest.open_cell_statistics(archive_df, str(tmp_path))
    ingest.merge_detection_files(stats_table, first_batch_df)
    rows_after_first_merge = to_sorted_rows(stats_table.read())

    with mock.patch.object(files, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        ingest.merge_detection_files(stats_table, all_batches_df)
    assert to_sorted_rows(stats_table.read()) == rows_after_first_merge

    unreadable_df = archive_df.filter(
        raise_error("the archive must not be read again").isNull()
    )
    stats_table = ingest.open_cell_statistics(unreadable_df, str(tmp_path))
    for _ in range(2):
        ingest.merge_detection_files(stats_table, all_batches_df)
        merged_stats = {row[0]: row[3:] for row in to_sorted_rows(stats_table.read())}
        assert merged_stats == {
            1: (3, 2, 2, 20, 9),
            5: (1, 1, 5, 5, None),
            9: (1, 0, 1, 1, None),
        }
    assert to_sorted_rows(stats_table.receipts().drop("fingerprint")) == [
        (1, 2, 2),
        (2, 1, 1),
        (3, 1, 0),
    ]


def test_materialized_results_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        materialized_df = workspace.materialize(spark.range(5))
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get(workspace.CHECKPOINT_DIR)
        )
    assert not file.exists()


def test_cluster_without_shared_checkpoint_dir_raises_error():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(mock_spark)
