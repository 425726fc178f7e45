"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.raw import SCHEMAS
from starmart.storage.files import Location

TOLERANCE = 1e-9

# Disable automatic broadcast joins and partition coalescing to mimic query plans for large data.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Synthetic landing files. The extracts have no version columns, and one article has no author.
SMALL_DELIVERY = {
    "dim_users.csv": "user_id,location\n1,Aston\n2,\n",
    "dim_authors.csv": "author_id,name,department,language_specialization\n1,A. Madeup,News,en\n",
    "dim_ads.csv": (
        "ad_id,ad_type,advertiser,format\n"
        "1,banner,Madeup Ltd,image\n1,banner,Madeup Ltd,image\n2,video,Madeup/2,text\n3,,,\n"
    ),
    "dim_articles.csv": (
        "article_id,author_id,title,category,publish_date,language\n"
        "1,1,First,news,2025-01-01,en\n2,1,Second,sport,2025-01-02,de\n3,,Third,,,\n"
    ),
}


class Stopped(Exception):
    """Raised by tests to simulate the process being killed."""


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    column_defs = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[type_name]) for name, type_name in column_defs]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame. ``schema`` is a DDL string or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_raw_table(table: str, rows: Iterable[tuple | dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)


def write_files(directory: Path, file_contents: Mapping[str, str]) -> None:
    for name, text in file_contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())


def local_path(location: Location) -> Path:
    return Path(location.path.removeprefix("file:"))


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, order, types and rows match the DuckDB result, ignoring row order."""
    actual = actual_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows([tuple(row) for row in actual_df.collect()], expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        rows_match = len(left) == len(right) and all(map(_values_match, left, right))
        assert rows_match, f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"{data_type.value_type}[]"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so floating-point error in a sum cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right
