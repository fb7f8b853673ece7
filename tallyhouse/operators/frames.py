"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small number of in-memory rows.

    Going through Arrow gives a relation whose size Spark knows and that needs no Python workers.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_tables(tables: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union tables by column name. With ``fill``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), tables)


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )
