import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from fathomark.jobs import signals as jobs
from fathomark.operators import box_join, cells, pulses, refinement
from fathomark.plans import signals, signals_sql
from tests.support import (
    NAN,
    assert_results_equal,
    append_table_file,
    get_executed_plan,
    to_sorted_rows,
    run_sql,
    table,
)


def read_report_lines(report_dir: Path) -> list[str]:
    return "".join(
        part.read_text() for part in sorted(report_dir.glob("part-*"))
    ).splitlines()


def test_arrival_gaps_keep_duplicate_times_and_match_mean_gap(spark):
    rows = [(1.0, 1.0, time, 1.0) for time in (7.0, 1.0, 3.0, 3.0)] + [
        (5.0, 5.0, 1.0, 5.0)
    ]
    detections = table(spark, "detections", rows)
    assert to_sorted_rows(cells.arrival_gaps(detections), ["gap_no", "gap"]) == [
        (1, 2),
        (2, 0),
        (3, 4),
    ]
    assert to_sorted_rows(cells.cell_periods(detections), ["n_blips", "mean_gap"]) == [
        (1, None),
        (4, 2),
    ]


def test_anti_join_boxes_uses_single_join_for_mixed_box_sizes(spark, any_limits):
    rng = random.Random(3)
    ranges = [
        [(low := float(rng.randrange(60)), low + width) for width in widths]
        for widths in product((3, 20, 300), repeat=3)
    ]
    boxes = table(
        spark, "search_boxes", [(i, *sum(box, ())) for i, box in enumerate(ranges)]
    )
    points = [tuple(float(rng.randrange(90)) for _ in range(3)) for _ in range(400)]
    points += [(-1.0, 0.0, 0.0)] * 100 + [tuple(low for low, _ in ranges[0])] * 100
    detections = table(spark, "detections", [(a, d, 1.0, f) for f, a, d in points])

    def is_in_any_box(point):
        return any(
            all(lo <= coord <= hi for coord, (lo, hi) in zip(point, box))
            for box in ranges
        )

    unmatched = box_join.anti_join_boxes(detections, boxes)
    assert get_executed_plan(unmatched).count("LeftAnti") == 1
    assert to_sorted_rows(unmatched, cells.AXES) == sorted(
        p for p in points if not is_in_any_box(p)
    )


def test_cell_times_returns_all_times_sorted_for_skewed_cell(spark, tight_limits):
    times = random.Random(1).choices(range(200), k=500)
    rows = [(1.0, 1.0, time, 1.0) for time in times] + [(2.0, 2.0, 5.0, 2.0)]
    result = cells.cell_times(table(spark, "detections", rows))
    assert to_sorted_rows(result, ["n_blips", "times"]) == [
        (1, [5]),
        (500, sorted(times)),
    ]


def test_detections_are_sorted_by_time(spark, data_dir):
    times = [row.obs_time for row in signals.sort_by_time(spark, data_dir).collect()]
    assert len(times) > 10 and times == sorted(times)


def test_mine_signals_writes_sorted_reports_and_fails_if_output_exists(spark, tmp_path):
    # Synthetic detections, with one corrupt line.
    lines = [
        "86.4 68.1 9 4448",
        "1 -2 3 1e7",
        "86.4 68.1 1 4448",
        "n/a",
        "86.1 68 3.5 4448.2",
    ]
    (tmp_path / "blips.dat").write_text("\n".join(lines))
    output_dir = tmp_path / "out"
    summary = jobs.mine_signals(
        spark, str(tmp_path / "blips.dat"), str(output_dir)
    ).first()

    assert summary[:5] == (4448, 86, 68, 3, 4.0)
    assert (summary.wide_a, summary.three_sigma_a, summary.one_sigma_a) == (3, 2, 2)
    assert summary.wide_b == 0
    assert read_report_lines(output_dir / "cell_counts") == [
        "(4448.0, 86.0, 68.0): 3",
        "(10000000.0, 1.0, -2.0): 1",
    ]
    assert read_report_lines(output_dir / "busiest_cell_gaps") == ["2.5", "5.5"]
    assert sorted(read_report_lines(output_dir / "box_a")) == [
        "(4448.0, 86.4, 68.1): Count = 2, Times = [1.0, 9.0]",
        "(4448.2, 86.1, 68.0): Count = 1, Times = [3.5]",
    ]
    quarantine = spark.read.parquet(str(output_dir / "quarantine"))
    assert to_sorted_rows(quarantine) == [("blips.dat", 4, "n/a", "field_count")]
    with pytest.raises(FileExistsError):
        jobs.mine_signals(spark, str(tmp_path / "blips.dat"), str(output_dir))


def test_discover_sources_writes_all_six_box_reports(spark, tmp_path):
    # Two synthetic sources. The first spans a cell boundary; its second cell is not a candidate.
    lines = (
        ["10.45 5 1 100"] * 4 + ["10.55 5 2 100"] * 3 + ["50 5 3 100", "50.25 5 7 100"]
    )
    (tmp_path / "blips.dat").write_text("\n".join(lines))
    paths = str(tmp_path / "blips.dat"), str(tmp_path / "out")
    candidates = jobs.discover_sources(spark, *paths).where("box_name = 'one_sigma'")
    columns = ["candidate_no", "ascension", "n_blips", "is_strongest"]
    assert to_sorted_rows(candidates, columns) == [
        (1, 10.45, 7, True),
        (2, 50.125, 0, False),
    ]
    line_counts = {
        path.name: len(read_report_lines(path)) for path in tmp_path.glob("out/box_*")
    }
    assert (
        line_counts.pop("box_2_one_sigma") == 0
        and list(line_counts.values()) == [2] * 5
    )
    with pytest.raises(FileExistsError):
        jobs.discover_sources(spark, *paths)


def test_returns_no_candidates_without_valid_detections(spark, tmp_path):
    (tmp_path / "blips.dat").write_text("n/a")
    assert jobs.discover_sources(
        spark, f"{tmp_path}/blips.dat", f"{tmp_path}/a"
    ).isEmpty()
    assert jobs.mine_signals(
        spark, f"{tmp_path}/blips.dat", f"{tmp_path}/b", None
    ).isEmpty()


def test_paged_report_for_skewed_cell_is_sorted_across_part_files(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (1.0, 1.0, float(time), 1.0) for time in random.Random(1).sample(range(99), 99)
    ]
    box_detections = table(spark, "detections", rows).selectExpr("*", "'hot' AS box")
    jobs.write_paged_reports(box_detections, ["hot"], str(tmp_path), times_per_line=2)
    assert len(list(tmp_path.glob("box_hot/part-*"))) > 1
    pages = [
        list(map(float, range(99)))[offset : offset + 2] for offset in range(0, 99, 2)
    ]
    expected = [
        f"(1.0, 1.0, 1.0): Count = {len(page)}, Times = {page}" for page in pages
    ]
    assert read_report_lines(tmp_path / "box_hot") == expected


def test_recentering_continues_beyond_prefetched_detections(
    spark, tmp_path, any_limits
):
    append_table_file(
        tmp_path,
        "detections",
        [(1.0, 1.0, 0.0, 0.29 * n) for n in range(5) for _ in range(3**n)],
    )
    append_table_file(tmp_path, "search_boxes", [(1, -0.1, 0.1, 0.0, 2.0, 0.0, 2.0)])
    recentered = signals.recentre_boxes(spark, str(tmp_path))
    assert to_sorted_rows(recentered, ["centre_frequency", "n_moves", "n_blips"]) == [
        (1.16, 4, 108)
    ]


def test_recentering_on_density_gradient_stops_after_ten_iterations(spark, tmp_path):
    append_table_file(
        tmp_path,
        "detections",
        [(1.0, 1.0, 0.0, round(n**0.25, 5)) for n in range(1, 900)],
    )
    append_table_file(tmp_path, "search_boxes", [(1, 1.5, 2.5, 0.0, 2.0, 0.0, 2.0)])
    recentered = signals.recentre_boxes(spark, str(tmp_path))
    assert recentered.first().n_moves == 10
    assert_results_equal(recentered, run_sql(tmp_path, signals_sql.RECENTRED_BOXES))


def test_refinement_merges_source_split_across_cell_boundary(spark):
    boundary_rows = [
        (ascension, 5.0, 0.0, 100.0) for ascension in (10.45, 10.55) for _ in range(6)
    ]
    interior_rows = [(50.0, 5.0, 0.0, 100.0)] * 8
    refined = refinement.refine_candidates(
        table(spark, "detections", boundary_rows + interior_rows)
    )
    columns = ["candidate_no", "n_blips", "median_ascension", "n_three_sigma"]
    assert to_sorted_rows(refined, columns) == [(1, 8, 50.0, 8), (2, 6, 10.5, 12)]


def test_period_and_phase_fits_are_robust_to_missed_pulses_gaps_and_noise(
    spark, request
):
    rng = random.Random(3)

    def make_detection(position, time):
        ascension, frequency = (rng.gauss(coord, 0.1) for coord in position)
        return ascension, rng.gauss(20, 0.1), time, frequency

    def make_pulse_train(position, period, epoch, start_cycles):
        cycles = [
            start + n
            for start in start_cycles
            for n in range(300)
            if rng.random() < 0.6
        ]
        return [
            make_detection(position, rng.gauss(epoch + cycle * period, 0.002))
            for cycle in cycles
        ]

    pos_a = (10.5, 500.0)
    pos_b = (40.0, 520.0)
    noise_pos = (80.0, 900.0)
    expected_epoch_by_period = {0.7312345: 0.25, 3.3000123: 1.0, 9.1234567: 5.0}
    rows = make_pulse_train(pos_a, 0.7312345, 0.25, [0, 3000, 100_000, 5_000_000])
    rows += make_pulse_train(pos_a, 3.3000123, 1.0, [2000, 4000])
    rows += make_pulse_train(pos_b, 9.1234567, 5.0, [0, 20_000])
    rows += [
        make_detection(pos, rng.uniform(0, 3000))
        for pos in (pos_a, noise_pos)
        for _ in range(100)
    ]
    rows += rows[:50] + [(10.5, 20.0, NAN, 500.0)]
    boxes = [
        (1, 490.0, 530.0, 0.0, 50.0, 19.0, 21.0),
        (2, 899.0, 901.0, 79.0, 81.0, 19.0, 21.0),
    ]

    tables = table(spark, "detections", rows), table(spark, "search_boxes", boxes)
    result = pulses.fit_pulse_periods(*tables)
    noise_row, *fits = result.orderBy("period").collect()
    assert (noise_row.box_id, noise_row.period, noise_row.n_unexplained) == (
        2,
        None,
        100,
    )
    assert [fit.box_id for fit in fits] == [1, 1, 1]
    for fit, (period, epoch) in zip(fits, expected_epoch_by_period.items()):
        assert abs(fit.period - period) < 5 * fit.period_error < 1e-6
        assert abs((fit.epoch - epoch + period / 2) % period - period / 2) < 0.001
        assert fit.jitter == pytest.approx(0.002, rel=0.3)
        assert 95 <= fit.n_unexplained <= 100
    assert sum(fit.n_blips for fit in fits) + fits[0].n_unexplained == len(rows) - 101

    baseline = result.toArrow()
    request.getfixturevalue("tight_limits")
    assert_results_equal(pulses.fit_pulse_periods(*tables), baseline, tolerance=1e-6)


def test_drifting_and_rarely_detected_sources_are_fully_recovered(spark):
    rng = random.Random(7)
    drifting = [
        (5.0, 5.0, 100 + 2.5 * cycle, 500 + 0.5 * cycle) for cycle in range(400)
    ]
    cycles = [cycle for cycle in range(20_000) if rng.random() < 0.04]
    sparse = [(50.0, 5.0, rng.gauss(0.8 * cycle, 0.002), 900.0) for cycle in cycles]
    boxes = [
        (1, 499.0, 701.0, 4.0, 6.0, 4.0, 6.0),
        (2, 899.0, 901.0, 49.0, 51.0, 4.0, 6.0),
    ]
    boxes.append((3, *[None] * 6))
    tables = table(spark, "detections", drifting + sparse), table(
        spark, "search_boxes", boxes
    )
    fits = pulses.fit_pulse_periods(*tables)
    assert to_sorted_rows(fits, ["box_id", "n_pulses", "period", "n_unexplained"]) == [
        (1, 400, pytest.approx(2.5), 0),
        (2, len(sparse), pytest.approx(0.8, abs=1e-7), 0),
        (3, None, None, 0),
    ]


def test_missed_pulses_and_periodic_gaps_do_not_create_spurious_sources(spark):
    rng = random.Random(5)
    cycles = [
        day * 100_000 + n
        for day in range(12)
        for n in range(900)
        if rng.random() < 0.25
    ]
    rows = [(5.0, 5.0, rng.gauss(cycle * 0.8, 0.002), 500.0) for cycle in cycles]
    boxes = table(spark, "search_boxes", [(1, 499.0, 501.0, 4.0, 6.0, 4.0, 6.0)])
    (fit,) = pulses.fit_pulse_periods(table(spark, "detections", rows), boxes).collect()
    assert fit.period == pytest.approx(0.8, abs=1e-9) and fit.n_linked_pulses == len(
        rows
    )


def test_approx_frequent_cells_are_within_tolerance(spark, larger_data_dir):
    exact = {
        row[:3]: row[3]
        for row in to_sorted_rows(run_sql(larger_data_dir, signals_sql.CELL_COUNTS))
    }
    total = sum(exact.values())
    approx = to_sorted_rows(signals.approx_busiest_cells(spark, larger_data_dir))
    assert {cell for cell, n in exact.items() if n >= 0.002 * total} <= {
        row[:3] for row in approx
    }
    for *cell, estimate, n_total in approx:
        assert n_total == total
        assert abs(estimate - exact[tuple(cell)]) <= 0.001 * total <= exact[tuple(cell)]


def test_finds_frequent_cells_when_cardinality_exceeds_sketch_capacity(spark):
    detections = spark.range(200_000).selectExpr(
        "IF(id % 500 = 0, -1D, id) AS frequency",
        "0D AS ascension",
        "-0.2D AS declination",
        "1D AS obs_time",
    )
    ((*cell, estimate, _),) = to_sorted_rows(cells.approx_frequent_cells(detections))
    assert cell == [-1, 0, 0] and abs(estimate - 400) <= 200


def test_approx_occupied_cells_are_within_tolerance(spark, larger_data_dir):
    bands_sql = f"""SELECT floor(frequency / 100) * 100 AS band, sum(n_blips)::BIGINT, count(*)
                FROM ({signals_sql.CELL_COUNTS}) GROUP BY band"""
    results = run_sql(larger_data_dir, bands_sql), signals.approx_occupied_cells(
        spark, larger_data_dir
    )
    exact, approx = (
        {row[:2]: row[2] for row in to_sorted_rows(result)} for result in results
    )
    assert approx == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_box_medians_are_within_rank_tolerance(spark, odd_dir):
    timelines = run_sql(odd_dir, signals_sql.BOX_TIMELINES).to_pandas()
    for box in signals.approx_box_medians(spark, odd_dir).collect():
        box_rows = timelines[timelines.box_id == box.box_id]
        assert box.n_blips == len(box_rows)
        for axis in cells.AXES:
            median = box[f"median_{axis}"]
            if box_rows.empty:
                assert median is None
            else:
                assert (
                    max(
                        np.mean(box_rows[axis] < median),
                        np.mean(box_rows[axis] > median),
                    )
                    <= 0.51
                )
