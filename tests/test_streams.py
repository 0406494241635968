"""Streaming results must match the batch SQL despite random input splits, stops and restarts."""

import random
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fathomark.operators.delivery import DEPOT
from fathomark.plans import (
    clusters_sql,
    delivery_sql,
    grids_sql,
    ingest_sql,
    regression_sql,
    signals_sql,
    streams,
)
from fathomark.sources import files
from fathomark.sources.keyed_table import KeyedTable
from fathomark.sources.tables import stream_table
from fathomark.streaming import grids, signals
from tests.odd_tables import TABLES
from tests.support import (
    NAN,
    assert_results_equal,
    append_table_file,
    to_sorted_rows,
    run_sql,
)

CASES = {
    streams.stream_detection_ingest: (["file_lines"], ingest_sql.DETECTION_FILE_COUNTS),
    streams.stream_zip_demand: (
        ["order_headers", "order_details"],
        delivery_sql.NEARBY_DEMAND,
    ),
    streams.stream_cell_periods: (["detections"], signals_sql.REPEATING_CELLS),
    streams.stream_cell_bursts: (["detections"], signals_sql.CELL_BURSTS),
    streams.stream_box_activity: (["detections"], signals_sql.BOX_ACTIVITY),
    streams.stream_cluster_extents: (["space_points"], clusters_sql.CLUSTER_BOXES),
    streams.stream_score_samples: (
        ["training_samples"],
        regression_sql.ERRORS_BY_ELAPSED_TIME,
    ),
    streams.stream_run_progress: (["learning_curves"], regression_sql.RUN_PROGRESS),
    streams.stream_latest_readings: (["plate_readings"], grids_sql.LATEST_READINGS),
}


def remove_last_batch_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after the batch's output was written."""
    for commits_dir in output_dir.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        last_commit.unlink()


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_stream_matches_batch_sql_across_splits_restarts_and_replays(
    spark, tmp_path, job
):
    streamed_tables, sql = CASES[job]
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for name in TABLES.keys() - streamed_tables:
        append_table_file(input_dir, name, TABLES[name])
    for part in range(3):
        for name in streamed_tables:
            append_table_file(
                input_dir,
                name,
                random.Random(1).sample(TABLES[name], len(TABLES[name]))[part::3],
            )
        if part == 2:
            remove_last_batch_commit(output_dir)
        result_df = job(spark, str(input_dir), str(output_dir))
    assert_results_equal(result_df, run_sql(input_dir, sql))


def test_single_file_table_can_be_streamed(spark, data_dir):
    result_df = streams.stream_run_progress(spark, data_dir)
    assert_results_equal(result_df, run_sql(data_dir, regression_sql.RUN_PROGRESS))


def test_stream_static_join_handles_boxes_above_broadcast_limit(
    spark, odd_dir, tight_limits
):
    result_df = streams.stream_box_activity(spark, odd_dir)
    assert_results_equal(result_df, run_sql(odd_dir, signals_sql.BOX_ACTIVITY))


def test_late_detection_merges_two_bursts_after_failed_write(spark, tmp_path):
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    columns = ["start_time", "end_time", "n_blips"]
    append_table_file(
        input_dir,
        "detections",
        [(1.0, 1.0, time, 1.0) for time in (0, 1, 2, 122, 123, 124)],
    )
    bursts_df = streams.stream_cell_bursts(spark, input_dir, output_dir)
    assert to_sorted_rows(bursts_df, columns) == [(0, 2, 3), (122, 124, 3)]

    append_table_file(
        input_dir, "detections", [(1.0, 1.0, 62.0, 1.0), (1.0, 1.0, 184.5, 1.0)]
    )
    with mock.patch.object(files, "publish", side_effect=OSError):
        with pytest.raises(StreamingQueryException):
            streams.stream_cell_bursts(spark, input_dir, output_dir)
    assert to_sorted_rows(
        streams.stream_cell_bursts(spark, input_dir, output_dir), columns
    ) == [(0, 124, 7)]


def test_micro_batch_recomputes_only_affected_bursts(spark, tmp_path):
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    append_table_file(
        input_dir,
        "detections",
        [(ra, 1.0, 1000.0 * n, 1.0) for n in range(50) for ra in (1.0, 5.0)],
    )
    streams.stream_cell_bursts(spark, input_dir, output_dir)
    append_table_file(
        input_dir,
        "detections",
        [(1.0, 1.0, 7001.0, 1.0)] * 2 + [(5.0, 1.0, 30_001.0, 1.0)],
    )
    recomputed_bursts = []

    def spy_find_bursts(
        batch_df, existing_df, max_gap, original_find_bursts=signals.find_bursts
    ):
        recomputed_bursts.extend(
            to_sorted_rows(existing_df, ["ascension", "start_time"])
        )
        return original_find_bursts(batch_df, existing_df, max_gap)

    with mock.patch.object(signals, "find_bursts", spy_find_bursts):
        bursts_df = streams.stream_cell_bursts(spark, input_dir, output_dir)
    assert recomputed_bursts == [(1, 7000), (5, 30_000)]
    assert to_sorted_rows(bursts_df, ["start_time", "end_time", "n_blips"]) == [
        (7000, 7001, 3)
    ]


def test_superseded_scans_are_not_retained_in_state(spark, tmp_path):
    append_table_file(
        tmp_path, "plate_readings", [(1, scan, 0, 0, float(scan)) for scan in range(30)]
    )
    readings_df = stream_table(spark, str(tmp_path), "plate_readings")
    job = grids.track_latest_readings(readings_df, f"{tmp_path}/out")
    assert to_sorted_rows(job.wait()) == [(1, 0, 0, 29, 1, 29.0)]
    assert job.queries[0].lastProgress["stateOperators"] == []
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/**/*.parquet")
        )
        == 1
    )


def test_order_lines_are_buffered_until_matched_and_survive_failure_between_table_commits(
    spark, tmp_path
):
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    append_table_file(input_dir, "zip_points", [(1, *DEPOT)])
    append_table_file(input_dir, "buyers", [(7, 1)])
    append_table_file(input_dir, "order_headers", [(1, 7, None)])
    append_table_file(
        input_dir, "order_details", [(1, 0, 1), (2, 0, 10), (2, 0, 20), (3, 0, 500)]
    )
    assert to_sorted_rows(streams.stream_zip_demand(spark, input_dir, output_dir)) == [
        (1, 0.0, 1)
    ]

    def fail_orders_publish(spark, staging_path, path, original_publish=files.publish):
        if "/orders/" in path:
            raise OSError("stopped")
        original_publish(spark, staging_path, path)

    append_table_file(input_dir, "order_headers", [(2, 7, None)])
    with mock.patch.object(files, "publish", fail_orders_publish):
        with pytest.raises(StreamingQueryException):
            streams.stream_zip_demand(spark, input_dir, output_dir)
    assert to_sorted_rows(streams.stream_zip_demand(spark, input_dir, output_dir)) == [
        (1, 0.0, 31)
    ]
    orders_table = KeyedTable(
        spark, f"{output_dir}/orders", "order_id bigint, quantity bigint", ["order_id"]
    )
    assert to_sorted_rows(orders_table.read()) == [(1, None), (2, None), (3, 500)]


def test_running_job_updates_result_as_files_arrive(spark, tmp_path):
    append_table_file(tmp_path, "detections", [(1.0, 1.0, 5.0, 1.0)])
    detections_df = stream_table(spark, str(tmp_path), "detections")
    job = signals.track_cell_periods(
        detections_df, str(tmp_path / "output"), "100 milliseconds"
    )
    try:
        job.queries[0].processAllAvailable()
        assert job.result().isEmpty()
        append_table_file(tmp_path, "detections", [(1.0, 1.0, 2.0, 1.0)])
        job.queries[0].processAllAvailable()
        assert to_sorted_rows(job.result(), ["n_blips", "mean_gap"]) == [(2, 3.0)]
    finally:
        job.stop()


def test_kmeans_finds_all_centroids_when_clusters_arrive_sequentially(spark, tmp_path):
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    rng = np.random.default_rng(1)
    true_means = rng.uniform(0, 100, (6, 6))
    append_table_file(
        input_dir,
        "space_points",
        [(0, 1, *true_means[0])] * 3 + [(0, 1, *true_means[1]), (0, 1, *[NAN] * 6)],
    )
    initial_centroids = np.array(
        to_sorted_rows(streams.stream_kmeans(spark, input_dir, output_dir))
    )
    assert initial_centroids.shape == (2, 8) and set(initial_centroids[:, -1]) == {4}

    for batch_means in np.split(true_means, 3):
        points = np.repeat(batch_means, 400, axis=0) + rng.normal(size=(800, 6))
        append_table_file(
            input_dir, "space_points", [(0, 1, *point) for point in points]
        )
        remove_last_batch_commit(Path(output_dir))
        centroids = np.array(
            to_sorted_rows(streams.stream_kmeans(spark, input_dir, output_dir))
        )
    assert list(centroids[:, 0]) == list(range(6)) and set(centroids[:, -1]) == {2404}
    assert (
        np.linalg.norm(true_means[:, None] - centroids[:, 1:-1], axis=2)
        .min(axis=1)
        .max()
        < 0.3
    )
