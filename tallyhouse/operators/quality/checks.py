"""Scored checks on one table.

A check type is a function from a ``Target`` and the check's settings to a ``Verdict`` made of
aggregate expressions. All verdicts of a table are evaluated in one aggregation, so a suite costs one
scan however many checks it has. Users add types of their own by writing such a function.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StructType,
)

from tallyhouse.functions.numbers import (
    TEXT_TYPES,
    as_number,
    safe_divide,
    missing_to_null,
)
from tallyhouse.functions.text import format_fixed_point, format_fraction, quoted
from tallyhouse.functions.times import (
    HOUR,
    MICROS,
    TIME_TYPES,
    as_instant,
    epoch_micros,
    format_utc_timestamp,
)
from tallyhouse.operators.quality import wording

Settings = Mapping[str, Any]

# The type names of an expected schema and the types that each accepts. Other names accept any type.
LOGICAL_TYPES = {
    ("int", "integer", "bigint"): (IntegralType,),
    ("float", "double", "numeric", "decimal"): (NumericType,),
    ("number",): (NumericType, BooleanType),
    ("str", "string", "text", "varchar", "object"): TEXT_TYPES,
    ("bool", "boolean"): (BooleanType,),
    ("datetime", "timestamp", "date"): TIME_TYPES,
}
MAX_AGE_HOURS = 24


class MissingColumn(LookupError):
    """A check names a column that its table lacks. That fails the check, not the run."""


@dataclass(frozen=True)
class Target:
    """The table under check, and the moment for which it is checked."""

    name: str
    schema: StructType
    now: datetime

    def require(self, name: str) -> None:
        """Fail the check unless the table has a column of exactly this name."""
        if name not in self.schema.names:
            raise MissingColumn(
                wording.COLUMN_NOT_FOUND_MSG.format(column=name, table=self.name)
            )

    def column(self, name: str) -> tuple[Column, DataType]:
        """Find a column and its type by exact name."""
        self.require(name)
        return F.col(quoted(name)), self.schema[name].dataType

    def values(self, name: str) -> Column:
        """Find a column by exact name, with NaN as null."""
        return missing_to_null(*self.column(name))


@dataclass(frozen=True)
class Verdict:
    """A check's result, as aggregate expressions or constants.

    Without ``passed``, only a score of 1 passes. Each of ``figures`` becomes a column of the results.
    """

    score: Column | float
    detail: Column | str = ""
    passed: Column | bool | None = None
    figures: Mapping[str, object] = field(default_factory=dict)


CheckType = Callable[[Target, Settings], Verdict]


def schema_check(table: Target, settings: Settings) -> Verdict:
    """Score the share of ``columns``, a list or a mapping to type names, that are present and fit."""
    expected: Mapping | Iterable = settings.get("columns") or {}
    if not isinstance(expected, Mapping):
        expected = dict.fromkeys(expected)
    actual = {column.name: column.dataType for column in table.schema}
    missing = [name for name in expected if name not in actual]
    mismatched = {
        name: wording.SCHEMA_MISMATCH_ITEM_MSG.format(
            column=name, expected=type_name, actual=actual[name].simpleString()
        )
        for name, type_name in expected.items()
        if name in actual and not matches_type(actual[name], type_name)
    }
    figures = {"missing": ",".join(missing), "mismatched": ",".join(mismatched)}
    if not expected:
        return Verdict(1.0, wording.SCHEMA_NO_COLUMNS_MSG, figures=figures)
    fitting = len(expected) - len(missing) - len(mismatched)
    detail = wording.SCHEMA_CHECK_MSG.format(fitting=fitting, expected=len(expected))
    if missing:
        detail += wording.SCHEMA_MISSING_COLUMNS_MSG.format(columns=missing)
    if mismatched:
        detail += wording.SCHEMA_MISMATCH_LIST_MSG.format(
            columns=list(mismatched.values())
        )
    return Verdict(fitting / len(expected), detail, figures=figures)


def null_check(table: Target, settings: Settings) -> Verdict:
    """Score the share of rows with a value in ``column``; pass if at most ``threshold`` (0) lack one."""
    threshold = float(settings.get("threshold", 0))
    n_rows = F.count("*")
    n_missing = F.count_if(F.isnull(table.values(settings["column"])))
    share = safe_divide(n_missing, n_rows, if_empty=0.0)
    measured = F.format_string(
        wording.NULL_CHECK_MSG.format(threshold=threshold),
        format_fraction(share),
        n_missing,
        n_rows,
    )
    detail = F.when(n_rows > 0, measured).otherwise(
        wording.NULL_NO_ROWS_MSG.format(table=table.name)
    )
    return Verdict(1 - share, detail, share <= threshold, {"n_missing": n_missing})


def range_check(table: Target, settings: Settings) -> Verdict:
    """Score the share of ``column``'s numbers from ``min`` to ``max``; pass from ``threshold`` (1) upwards."""
    column = settings["column"]
    threshold = float(settings.get("threshold", 1))
    low = _get_bound(settings, "min", -math.inf)
    high = _get_bound(settings, "max", math.inf)
    number = as_number(*table.column(column))
    n_values = F.count(number)
    n_in_range = F.count_if(number.between(low, high))
    share = safe_divide(n_in_range, n_values, if_empty=1.0)
    template = wording.RANGE_CHECK_MSG.format(low=low, high=high, threshold=threshold)
    measured = F.format_string(template, format_fraction(share), n_in_range, n_values)
    detail = F.when(n_values > 0, measured).otherwise(
        wording.RANGE_NO_VALUES_MSG.format(column=column)
    )
    return Verdict(
        share,
        detail,
        share >= threshold,
        {"n_values": n_values, "n_in_range": n_in_range},
    )


def freshness_check(table: Target, settings: Settings) -> Verdict:
    """Pass if ``column``'s newest time is at most ``max_age_hours`` (24) old; a column without times fails."""
    column = settings["column"]
    allowed = float(settings.get("max_age_hours", MAX_AGE_HOURS))
    try:
        value, data_type = table.column(column)
    except MissingColumn as missing:
        return Verdict(0.0, str(missing), figures={"sla_hours": allowed})
    if isinstance(data_type, TIME_TYPES):
        # Times keep their order when converted, so converting the greatest is enough.
        newest = as_instant(F.max(value), data_type)
    else:
        newest = F.max(as_instant(value, data_type))
    age = age_hours(newest, F.lit(epoch_micros(table.now)))
    template = wording.FRESHNESS_CHECK_MSG.format(
        now=table.now.isoformat(), allowed=allowed
    )
    measured = F.format_string(
        template, format_utc_timestamp(newest, "T"), format_fixed_point(age, 2)
    )
    detail = F.when(newest.isNotNull(), measured).otherwise(
        wording.FRESHNESS_NO_TIMESTAMPS_MSG.format(column=column)
    )
    figures = {"sla_hours": allowed, "newest": newest, "age_hours": age}
    return Verdict(freshness_score(age, allowed), detail, age <= allowed, figures)


def age_hours(newest: Column, now_micros: Column) -> Column:
    """Measure how long ago a time was, in fractional hours; negative for the future."""
    return (now_micros - F.unix_micros(newest)) / MICROS / HOUR


def freshness_score(age: Column, allowed: float) -> Column:
    """Score an age: 1 while it is allowed, falling evenly to 0 at twice that; 0 without an age."""
    decayed = F.greatest(1 - F.try_divide(age - allowed, F.lit(allowed)), F.lit(0.0))
    return F.when(age <= allowed, 1.0).otherwise(decayed)


def unique_check(table: Target, settings: Settings) -> Verdict:
    """Score the distinct values of ``column`` as a share of all its values."""
    value = table.values(settings["column"])
    return _ratio_result("distinct_fraction", F.count_distinct(value), F.count(value))


def allowed_values_check(table: Target, settings: Settings) -> Verdict:
    """Score the share of ``column``'s values that are among ``values``."""
    value = table.values(settings["column"])
    return _ratio_result(
        "allowed_fraction", F.count_if(value.isin(*settings["values"])), F.count(value)
    )


def row_count_check(table: Target, settings: Settings) -> Verdict:
    """Score the row count as a share of ``min_rows``."""
    n_rows = F.count("*")
    required = settings["min_rows"]
    detail = F.format_string(f"rows=%s min_rows={required}", n_rows)
    return Verdict(safe_divide(n_rows, F.lit(required), if_empty=1.0), detail)


BUILT_IN_CHECK_TYPES: Mapping[str, CheckType] = {
    check.__name__: check
    for check in (schema_check, null_check, range_check, freshness_check)
}


def matches_type(data_type: DataType, type_name: str | None) -> bool:
    """Tell whether a type name of an expected schema accepts a column's type."""
    demanded = (
        types
        for names, types in LOGICAL_TYPES.items()
        if str(type_name).lower() in names
    )
    return isinstance(data_type, next(demanded, DataType))


def _get_bound(settings: Settings, name: str, if_open: float) -> float:
    return if_open if settings.get(name) is None else float(settings[name])


def _ratio_result(name: str, part: Column, whole: Column) -> Verdict:
    share = safe_divide(part, whole, if_empty=1.0)
    return Verdict(
        share,
        F.format_string(f"{name}=%s (%s/%s)", format_fraction(share), part, whole),
    )
