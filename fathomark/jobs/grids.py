"""Job for imputing missing values in gridded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fathomark.operators.grids import TOLERANCE, fill_grid_gaps
from fathomark.sources.files import require_absent


def impute_missing_cells(
    readings: DataFrame,
    output_dir: str,
    tolerance: float = TOLERANCE,
    max_passes: int = 20,
) -> DataFrame:
    """Return the imputed cells and write each grid's maximum change per pass to `passes`."""
    report_path = f"{output_dir}/passes"
    require_absent(readings.sparkSession, report_path)
    result = fill_grid_gaps(readings, tolerance, max_passes)
    result.passes.write.parquet(report_path)
    return result.cells
