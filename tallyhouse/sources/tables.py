"""Read input tables by name."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import INPUT_TABLES, RAW_TABLES

TableReader = Callable[[str], DataFrame]
"""A callable that reads a table by name, such as ``spark.table``, ``make_folder_reader(...)`` or ``Database.read``."""


def table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the warehouse's raw users, events and orders tables."""
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}


def make_folder_reader(spark: SparkSession, folder: str) -> TableReader:
    """Create a reader for any table in a folder. Schemas are inferred because quality checks need the actual schema."""
    return cache(lambda name: spark.read.parquet(table_path(folder, name)))


def require_allowed(name: str, allowed_tables: Collection[str]) -> None:
    """Raise ``ValueError`` if the table is not in the allowlist."""
    if name not in allowed_tables:
        raise ValueError(
            f"Table {name!r} is not among the allowed tables {sorted(allowed_tables)}"
        )


def restrict_reader(
    reader: TableReader, allowed_tables: Collection[str]
) -> TableReader:
    """Restrict a reader to an allowlist so that a config file cannot access arbitrary tables."""

    def read_allowed_table(name: str) -> DataFrame:
        require_allowed(name, allowed_tables)
        return reader(name)

    return read_allowed_table


def select(
    spark: SparkSession, reader: TableReader, sql: str, **parameters: object
) -> DataFrame:
    """Run SQL with ``{table}`` placeholders and ``:name`` parameters. Values are bound, never interpolated."""
    tables = {name: reader(name) for _, name, _, _ in Formatter().parse(sql) if name}
    return spark.sql(sql, parameters, **tables)
