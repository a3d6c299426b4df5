"""Helpers to build small DataFrames and to compare results."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditcue.operators import joins
from creditcue.sources.store import MANIFEST_FILE


def create_df(spark, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return [row.asDict() for row in df.collect()]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_path = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_path}')"
            )
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a SQL query."""
    expected = run_sql(data_dir, query)
    assert result_df.columns == expected.column_names
    assert to_arrow_schema(result_df.schema).types == expected.schema.types
    assert_same_rows(result_df, expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write in the block, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def plans_of_large_tables(spark):
    """Disable broadcast joins and partition coalescing so small tables are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), patch.object(joins, "BROADCAST_BYTES", -1):
        yield


def run_in_parallel(func, names) -> dict[str, Future]:
    """Run ``func`` per name and return completed futures. Tiny jobs mostly wait, so they overlap well."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(func, name) for name in names}


def find_manifests(root_dir) -> set[Path]:
    """Return the manifest paths of all complete versions under ``root_dir``."""
    return set(Path(root_dir).rglob(MANIFEST_FILE))


def _sorted_tuples(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    row_values = (row.values() if isinstance(row, dict) else row for row in rows)
    return sorted(map(tuple, row_values), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
