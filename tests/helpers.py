"""Helpers for building small test tables and comparing results."""

import math
import re
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframe.sources.tables import SCHEMAS


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of the synthetic test crawls."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples; `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the query plan as text (the final adaptive plan after `collect`). Thread-safe, unlike `explain`."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


def exchanged_columns(rows: DataFrame) -> set[str]:
    """Return the names of all columns that the plan shuffles or broadcasts."""
    inputs = re.findall(r"Exchange\nInput.*", physical_plan(rows, "formatted"))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def broadcast_columns(rows: DataFrame) -> set[str]:
    """Return the names of all columns that the plan broadcasts."""
    inputs = re.findall(r"BroadcastExchange\nInput.*", physical_plan(rows, "formatted"))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def stored_bytes(folder: str | Path) -> int:
    return sum(path.stat().st_size for path in Path(folder).rglob("*.parquet"))


def stored_rows(folder: str | Path, table: str) -> int:
    """Count the rows in all of a table's files on disk, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(folder).glob(f"commit-*/{table}/**/*.parquet")
    )


def rows_scanned(rows: DataFrame) -> int:
    """Run a filtered scan and return the number of rows the reader decodes."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = (
        collect_rows(actual) if isinstance(actual, DataFrame | pa.Table) else actual
    )
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
