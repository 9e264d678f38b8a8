"""Helpers for building small inputs and for comparing results."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path
from typing import Any, NoReturn

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.runlog import read_run_log
from tallymill.sources.schemas import TABLE_SCHEMAS, to_ddl
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import create_literal_df


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the named raw table's schema. Omitted columns are null."""
    return create_literal_df(spark, rows, to_ddl(TABLE_SCHEMAS[name]))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def stored(spark: SparkSession, path: Path, file_format: str = "parquet") -> DataFrame:
    """Read a table written by a job."""
    return StoredTable(spark, str(path), file_format).read()


def stages(spark: SparkSession, output_dir: Path) -> list[tuple]:
    """Return the stage and status of each run log entry in the output directory, in order."""
    entries = collect_sorted_tuples(
        read_run_log(spark, str(output_dir)), "entry_no", "stage", "status"
    )
    return [entry[1:] for entry in entries]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def fail(*_args: Any) -> NoReturn:
    """Raise an error to simulate a failing step."""
    raise RuntimeError("made-up failure")


def with_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that makes Spark tasks fail when the DataFrame is evaluated."""
    return df.filter(F.assert_true(F.rand() > 2, "made-up failure").isNull())


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in a directory and return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame's columns and values match the SQL result, ignoring row order."""
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(map(_normalise_value, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _normalise_value(value: Any) -> Any:
    if isinstance(value, dict):
        return _normalise_value(list(value.values()))
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, Row | tuple | list)
        else value
    )


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple | list):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding error cannot misalign rows."""
    return _sort_key(
        [[None if isinstance(value, float) else value for value in row], row]
    )


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int | Decimal):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
