"""Helpers for comparing Spark results with DuckDB or plain Python rows as multisets."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.definitions import build_definition_sql

Rows = DataFrame | pa.Table | Iterable[tuple]

# Unrounded results of long floating-point sums, compared with a tolerance. All other columns must match exactly.
INEXACT_COLUMNS = {
    "score",
    "slope",
    "intercept",
    "cumulative_share",
    "mean_days",
    "lift",
}


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(build_definition_sql(name)).to_arrow_table()


def normalize_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to hashable tuples, canonicalizing JSON documents."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    ]
    return list(zip(*columns, strict=True))


def canonical_json(text: str) -> str:
    """Reserialize JSON with sorted keys and all numbers as floats."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            normalize_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows
        )
        for rows in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"{extra.total()} unexpected: {list(extra)[:3]}; {missing.total()} missing: {list(missing)[:3]}"


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that `result` has the same columns, types and rows as the output of the named SQL definition."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(name, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    inexact_columns = sorted(INEXACT_COLUMNS & set(actual.column_names))
    actual_rows, expected_rows = (
        normalize_rows(table.drop_columns(inexact_columns))
        for table in (actual, expected)
    )
    assert_same_rows(actual_rows, expected_rows)
    for column in inexact_columns:
        expected_by_row = dict(
            zip(expected_rows, expected[column].to_pylist(), strict=True)
        )
        for row, value in zip(actual_rows, actual[column].to_pylist(), strict=True):
            assert value == expected_by_row[row] or math.isclose(
                value, expected_by_row[row], rel_tol=1e-9
            ), (row, value, expected_by_row[row])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("<")[0]) for field in table.schema]


def _normalize_value(column: str, value: object) -> object:
    if column == "raw_data" and value is not None:
        return canonical_json(value)
    return tuple(value) if isinstance(value, list) else value
