"""Helpers that build small tables and compare results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fathomark.sources.tables import SCHEMAS
from fathomark.sources.workspace import literal_table

NAN, INF = float("nan"), float("inf")


def table(spark, name: str, rows) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the input table `name`."""
    return literal_table(spark, rows, SCHEMAS[name])


def append_table_file(data_dir: Path, name: str, rows) -> None:
    """Append `rows` to a table in `data_dir` as a new Parquet part file."""
    schema = StructType.fromDDL(SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(part_path)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_sorted_rows(result: DataFrame | pa.Table, columns=None) -> list[tuple]:
    """Return the rows as tuples, sorted so that floating-point noise doesn't affect the order."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [result[name] for name in columns or result.column_names]
    float_mask = [pa.types.is_floating(column.type) for column in columns]

    def sort_key(row: tuple) -> list:
        cells = sorted(zip(float_mask, row), key=lambda cell: cell[0])
        return [
            () if v is None else (float(f"{v:.12g}") if is_float else v,)
            for is_float, v in cells
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, (list, tuple)) and actual is not None:
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_results_equal(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring order."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    schemas = [
        {field.name: _type_name(field.type) for field in t.schema}
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected, actual.column_names)
    ):
        assert _is_close(actual_row, expected_row, tolerance), (
            actual_row,
            expected_row,
        )
