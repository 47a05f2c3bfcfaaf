"""Helpers to run the SQL definitions in DuckDB and compare tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table | pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns and rows, with floats within ``tolerance``."""
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [_sort_key(row[f.name]) for f in sort_fields],
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: got {actual_row}, wanted {expected_row}"


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def measure_shuffle_bytes(df) -> int:
    """Execute the DataFrame and return the total bytes shuffled by its physical plan."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
