"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.sources.inputs import SCHEMAS


def get_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def write_table(data_dir: Path | str, table_name: str, rows: Iterable[Mapping]) -> str:
    """Write an input table as Parquet, filling missing columns with null. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), f"{data_dir}/{table_name}.parquet"
    )
    return str(data_dir)


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Convert a DataFrame or Arrow table to a list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*[column.to_pylist(maps_as_pydicts="strict") for column in table.columns])
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over column ``v`` for each value and return the results in input order."""
    schema = to_arrow_schema(StructType.fromDDL(f"i int, v {data_type}"))
    df = spark.createDataFrame(
        pa.Table.from_pylist([{"i": i, "v": v} for i, v in enumerate(values)], schema)
    )
    return [
        result
        for _, result in sorted(
            to_tuples(df.repartition(1).select(F.col("i"), expression))
        )
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(to_tuples(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert _values_match(
            got, want
        ), f"got {got}, expected {want} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the statement's result in DuckDB."""
    expected = run_sql(statement, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, to_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def normalize_timestamp(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    def sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            f"{v:.6e}" for v in row if isinstance(v, float)
        ]

    return sorted((tuple(map(normalize_timestamp, row)) for row in rows), key=sort_key)


def _values_match(got, want) -> bool:
    if isinstance(got, tuple):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want and type(got) is type(want)
