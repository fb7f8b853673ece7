"""Numeric expressions that treat NaN as missing and never divide by zero."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    VarcharType,
)

TEXT_TYPES = (StringType, VarcharType, CharType)
FLOAT_TYPES = (FloatType, DoubleType)

# Stricter than a cast, which would also accept "NaN", "1d" and hexadecimal notation.
_DECIMAL_NUMBER = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def safe_divide(
    numerator: Column | str, denominator: Column | str, if_empty: float
) -> Column:
    """Divide, returning ``if_empty`` when ``denominator`` is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(if_empty))


def extract_numeric_string(text: Column) -> Column:
    """Return the trimmed string if it is a decimal number, otherwise null."""
    return F.nullif(F.regexp_extract(text, _DECIMAL_NUMBER, 1), F.lit(""))


def missing_to_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null in floating-point columns, leaving other types unchanged."""
    return nan_to_null(value) if isinstance(data_type, FLOAT_TYPES) else value


def as_number(value: Column, data_type: DataType) -> Column:
    """Cast a column of any type to double; non-numeric values become null."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return missing_to_null(value, data_type).cast("double")
    if isinstance(data_type, TEXT_TYPES):
        return extract_numeric_string(value).cast("double")
    return F.lit(None).cast("double")


def double_array_sql(values: Iterable[float]) -> str:
    """Render doubles, including infinities, as a SQL array expression with no loss of precision."""
    return "cast(array({}) as array<double>)".format(
        ", ".join(f"'{float(value)!r}'" for value in values)
    )


def bin_index(value: str, edges_sql: str, n_bins: int) -> Column:
    """Return a value's bin index: the number of edges in the SQL array that are at or below it.

    The sum is unrolled because higher-order functions do not support codegen.
    """
    return F.expr(
        " + ".join(
            [
                "0",
                *(
                    f"if(get({edges_sql}, {i}) <= {value}, 1, 0)"
                    for i in range(n_bins - 1)
                ),
            ]
        )
    )
