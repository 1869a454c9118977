"""Helpers for comparing results and for building small feed folders."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import starmap
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema

from starmill import schemas
from starmill.statements import statement

TABLE_SCHEMAS = {
    **schemas.RAW_SCHEMAS,
    **{
        name: schemas.DELIVERY_SCHEMAS[feed]
        for feed, name in schemas.DELIVERY_TABLES.items()
    },
    schemas.EXPORT_TABLE: schemas.EXPORT_SCHEMA,
}
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def get_data_folder(name: str) -> str:
    """Return the path of the named test dataset under TEST_DATA_DIR."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def write_feeds(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write the given rows to a folder of Parquet feeds. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.pop(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each feed in the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def run_statement(name: str, folder: str, columns: str = "*") -> list[Row]:
    """Run the named SQL statement in DuckDB against the folder's feeds and return its rows."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(f"SELECT {columns} FROM ({statement(name)})")
        return list(starmap(Row(*result.columns), result.fetchall()))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_matches_statement(result: DataFrame, name: str, folder: str) -> None:
    """Assert that the result matches the SQL statement's columns, types and rows, with a small float tolerance."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement(name))
        assert result.columns == expected.columns
        assert [
            _DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in result.dtypes
        ] == list(map(str, expected.types))
        actual_rows = to_multiset(result)
        expected_rows = to_multiset(expected.fetchall())
    extra = sorted((actual_rows - expected_rows).elements(), key=_build_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_build_sort_key)
    rows_match = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows like {extra[:3]}; {len(missing)} missing rows like {missing[:3]}"


def _build_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other, strict=True)
    )
