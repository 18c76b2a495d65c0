"""Helpers for building small test datasets and comparing results."""

import csv
import io
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.definitions import definition_sql
from tillscope.sources.parquet import table_path
from tillscope.sources.tables import (
    BATCH_SOURCES,
    CITY_INDICATORS,
    OIL_QUOTES,
    PROMOTION_PLAN,
    SALES_FEED,
    SALES_FILES,
    Table,
)

ALL_TABLES = (
    *BATCH_SOURCES,
    SALES_FEED,
    SALES_FILES,
    OIL_QUOTES,
    PROMOTION_PLAN,
    CITY_INDICATORS,
)


def sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids needing a Python worker for every scan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_data_folder(folder: Path, tables: Mapping[Table, Iterable[Sequence]]) -> str:
    """Write each table's rows to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            arrow_table(tables.get(table, []), table.schema),
            table_path(str(folder), table),
        )
    return str(folder)


def write_raw_folder(folder: Path, tables: Mapping[Table, Iterable[Sequence]]) -> str:
    """Write the batch job's five input files with Python's CSV writer to simulate a non-Spark producer."""
    for table in BATCH_SOURCES:
        with open(folder / table.csv_file, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [table.columns, *tables[table]]
            )
    return str(folder)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Map each Parquet part file under the folder to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def _sort_canonically(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert pc.is_null(actual[name]).equals(
                pc.is_null(expected[name])
            ), f"Nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"Values differ in {name}"


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the output of the named SQL definition on the same data."""
    assert_same_table(df.toArrow(), run_sql(definition_sql(name), data_dir))


def assert_rows(
    df: DataFrame, expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that the DataFrame has exactly the expected rows, with a relative tolerance of 1e-6 for numbers."""
    actual = [tuple(row) for row in df.collect()]
    if not ordered:
        actual, expected = (
            sorted(rows, key=lambda row: [(v is None, v) for v in row])
            for rows in (actual, expected)
        )
    assert actual == [pytest.approx(row) for row in expected]
