"""Shared test helpers for building input data, running DuckDB queries and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import create_local_df
from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.sources.stored import StoredTable


def at(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, INPUT_TABLES[name])


def stream_events(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an events DataFrame from (session ID, event type, event time, arrival time in epoch seconds) tuples."""
    events = [
        (f"e{n}", "u", session_id, event_type, event_time, at(arrival_time))
        for n, (session_id, event_type, event_time, arrival_time) in enumerate(rows)
    ]
    return table(spark, "stream_events", events)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            data_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(data_dir)


@contextmanager
def stopping_at(target: object, step: str) -> Iterator[None]:
    """Simulate a job crash by patching `step` on `target` to raise, and assert that the block fails with that error."""
    error = RuntimeError("stopped midway")
    with patch.object(target, step, side_effect=error), pytest.raises(
        Exception, match=str(error)
    ):
        yield


@contextmanager
def readable_only(stored: StoredTable, *partitions: int) -> Iterator[None]:
    """Temporarily corrupt all Parquet files outside the given partitions so that reading them fails."""
    readable_dirs = {f"_part={partition}" for partition in partitions}
    files = Path(stored.folder.path).rglob("*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if file.parent.name not in readable_dirs
    }
    assert backups
    for file in backups:
        file.write_bytes(b"corrupted on purpose")
    yield
    for file, original in backups.items():
        file.write_bytes(original)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 4})
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"create view {path.stem} as select * from '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted rows, with timezone-aware timestamps in UTC regardless of the session or system time zone."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    normalized_columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type) and column.type.tz
            else column
        )
        for column in columns
    )
    return _sort_rows(zip(*(column.to_pylist() for column in normalized_columns)))


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance; other values must be equal."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else _sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _normalize_schema(actual.schema) == _normalize_schema(
        expected.schema
    ), f"{_normalize_schema(actual.schema)} != {_normalize_schema(expected.schema)}"
    assert_rows(actual, expected)


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function that reports how many times it has been scanned."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in schema
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        if math.isnan(actual) or math.isnan(expected):
            return math.isnan(actual) and math.isnan(expected)
        return math.isclose(actual, expected, rel_tol=1e-15, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.7f}" if type(value) in (float, int) else str(value)
            for value in row
        ]

    return sorted(rows, key=sort_key)
