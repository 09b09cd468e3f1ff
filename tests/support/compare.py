"""Comparing results with each other and with SQL, in any row order and up to float precision."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source: str, query: str) -> pa.Table:
    """The result of ``query`` in DuckDB, which sees the tables of ``source`` as views."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows of ``result``, or their ``columns``, as sorted tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return sorted(zip(*values), key=_row_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns and rows."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert_rows_equal(to_sorted_rows(actual), to_sorted_rows(expected))


def assert_rows_equal(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that two lists hold the same rows."""
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(got, wanted, tolerance), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _row_sort_key(row: tuple) -> tuple[str, str]:
    """Floats decide last, so that their last digits cannot order equal results differently."""
    floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), repr(floats)


def _is_close(got, wanted, tolerance: float) -> bool:
    if got == wanted:
        return True
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        pairs = zip(got, wanted)
        return len(got) == len(wanted) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
