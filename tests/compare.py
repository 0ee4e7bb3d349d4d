"""Helpers for comparing a job's result with a DuckDB reference query over the same files."""

import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from retailstream.expected import expand_fragments

JSON_COLUMNS = ("record", "message")
DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def open_tables(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    with open_tables(data_dir) as connection:
        return connection.sql(expand_fragments(sql)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``result`` has the query's columns, types and rows, ignoring row order and JSON formatting."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        assert [(name, DUCKDB_TYPES.get(dtype)) for name, dtype in result.dtypes] == [
            (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
        ]
        expected_rows = _in_order(expected.fetchall(), result.columns)
    actual_rows = _in_order(result.collect(), result.columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _in_order(rows: list, columns: list[str]) -> list[tuple]:
    def parse_json_columns(row: tuple) -> tuple:
        return tuple(
            json.loads(v, parse_float=Decimal) if name in JSON_COLUMNS else v
            for name, v in zip(columns, row)
        )

    def sort_key(row: tuple) -> str:
        return repr(
            [
                f"{v:.6g}" if isinstance(v, float) else v
                for v in row
                if not isinstance(v, dict)
            ]
        )

    return sorted(map(parse_json_columns, rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11)
    return found == wanted
