import numpy as np
import pytest

from fathomark.jobs.grids import impute_missing_cells
from fathomark.operators import grids
from tests.support import to_sorted_rows, table


def reference_relaxation(
    readings: np.ndarray, tolerance: float, max_passes: int
) -> tuple[np.ndarray, list]:
    missing_mask, max_changes = np.isnan(readings), []
    values = np.where(missing_mask, np.nanmean(readings), readings)
    while len(max_changes) < max_passes and not (
        max_changes and max_changes[-1] <= tolerance
    ):
        padded = np.pad(values, 1, constant_values=np.nan)
        neighbors = [
            padded[:-2, 1:-1],
            padded[2:, 1:-1],
            padded[1:-1, :-2],
            padded[1:-1, 2:],
        ]
        next_values = np.where(missing_mask, np.nanmean(neighbors, axis=0), values)
        max_changes.append(np.abs(next_values - values).max())
        values = next_values
    return values, max_changes


def test_imputes_mean_of_four_neighbors_and_reports_each_pass(spark, tmp_path):
    cells = {
        (0, 1): 1.0,
        (1, 0): 2.0,
        (1, 2): 3.0,
        (2, 1): 6.0,
        (1, 1): None,
        (2, 2): 100.0,
    }
    readings_df = table(
        spark,
        "plate_readings",
        [(1, 1, *coords, value) for coords, value in cells.items()],
    )
    imputed_df = impute_missing_cells(readings_df, str(tmp_path)).where("was_gap")
    assert to_sorted_rows(imputed_df, ["temperature", "n_passes", "converged"]) == [
        (3.0, 2, True)
    ]
    report = to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/passes"), ["pass_no", "max_change"]
    )
    assert report == [(1, pytest.approx(112 / 5 - 3)), (2, 0.0)]


@pytest.mark.parametrize("max_passes", [3, 70])
def test_imputation_matches_reference_across_tiles_and_shuffles(spark, max_passes):
    rng = np.random.default_rng(1)
    plates = {1: rng.uniform(0, 100, (70, 70)), 2: rng.uniform(0, 100, (9, 9))}
    plates[1][5:65, 5:65] = plates[2][2:6, 2:6] = np.nan
    offset = 200
    rows = [
        (plate_id, 1, offset + i, offset + j, value)
        for plate_id, readings in plates.items()
        for (i, j), value in np.ndenumerate(readings)
    ]
    result = grids.fill_grid_gaps(
        table(spark, "plate_readings", rows), 0.001, max_passes
    )
    cells = result.cells.orderBy("i", "j").toPandas()
    passes = result.passes.orderBy("pass_no").toPandas()
    for plate_id, readings in plates.items():
        expected_values, max_changes = reference_relaxation(readings, 0.001, max_passes)
        plate_cells = cells[cells.plate_id == plate_id]
        np.testing.assert_allclose(plate_cells.temperature, expected_values.ravel())
        np.testing.assert_allclose(
            passes[passes.plate_id == plate_id].max_change, max_changes
        )
        assert set(zip(plate_cells.n_passes, plate_cells.converged)) == {
            (len(max_changes), max_changes[-1] <= 0.001)
        }
