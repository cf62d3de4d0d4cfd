"""Order-insensitive row comparison, with a tolerance for floating-point summation order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("vehicle_readings", "vehicle_messages", "vehicle_csv_lines", "area_boxes")


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def to_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Convert rows to a list of dictionaries, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows if isinstance(rows, list) else rows.to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in to_records(selected)), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    # Sort by computed float columns last, so that rounding errors cannot misalign the rows.
    float_cols = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    computed_cols = {name for name in float_cols if not name.endswith("itude")}
    columns = sorted(expected[0], key=lambda name: (name in computed_cols, name))

    def sort_rows(rows):
        return sorted(([row[name] for name in columns] for row in rows), key=_sort_key)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}:\n{actual_row}\ninstead of\n{expected_row}"


def _sort_key(values):
    return [
        (0,) if value is None else (1,) if value != value else (2, value)
        for value in values
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
