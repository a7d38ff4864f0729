"""Compare results with expected rows or a DuckDB reference query, ignoring row order."""

from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from importlib import import_module
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forgepulse.sources.tables import SCHEMAS


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return a job's reference SQL, or None if it has no exact SQL equivalent."""
    module_name = f"{job.__module__}_sql"
    return getattr(import_module(module_name), job.__name__.upper(), None)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    """Return a sorted Arrow table with naive UTC timestamps.

    Floating-point columns are the last sort keys because their values are inexact.
    """
    table = result.toArrow() if isinstance(result, DataFrame) else result
    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(i, field.name, table[i].cast(pa.timestamp("us")))
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return list(
        zip(*(column.to_pylist() for column in _normalize_result(result).columns))
    )


def _assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.num_rows == expected.num_rows
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            for i, (left, right) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert (
                    left == right
                ), f"{actual.slice(i, 1).to_pylist()}: {name} != {right!r}"


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual = _normalize_result(result)
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    _assert_same_rows(
        actual, _normalize_result(pa.Table.from_pylist(records, actual.schema))
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same column names, types and rows as the query output."""
    actual = _normalize_result(result)
    expected = _normalize_result(run_sql(query, data_dir))
    actual_fields, expected_fields = (
        [(f.name, f.type.id) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_fields == expected_fields
    ), f"got {actual.schema}, expected {expected.schema}"
    _assert_same_rows(actual, expected)
