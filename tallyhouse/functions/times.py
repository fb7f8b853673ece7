"""Timestamp, epoch and window helpers. Naive times are treated as UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.numbers import TEXT_TYPES

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

# Event times further from the epoch than this are invalid, usually milliseconds sent as seconds.
MAX_EPOCH_SECONDS = 1e10

TIME_TYPES = (TimestampType, TimestampNTZType, DateType)
EXACT_SECONDS_TYPE = "decimal(32,18)"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_NTZ_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"
_ZONE = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"
_ISO_TIME = (
    r"(?U)\A\s*+([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})"
    rf"(\.[0-9]++)?({_ZONE})?\s*+\z"
)
# Matches calendar, week and ordinal dates, with or without separators, and times to hour, minute or second precision.
_ANY_ISO_TIME = (
    r"(?U)\A\s*+([0-9]{4})-?(?:([0-9]{2})-?([0-9]{2})|W([0-9]{2})-?([1-7])|([0-9]{3}))[Tt ]"
    r"([0-9]{2})(?::?([0-5][0-9])(?::?([0-5][0-9]))?)?(?:[.,]([0-9]{1,18})[0-9]*+)?"
    r"(?:[Zz]|([+-])([01][0-9]|2[0-3])(?::?([0-5][0-9]))?)?\s*+\z"
)
_ISO_PARTS = "year month day week weekday ordinal hour minute second fraction sign zone_hour zone_minute".split()


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to a timezone-aware UTC datetime."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (utc(moment) - _EPOCH) // timedelta(microseconds=1)


def is_valid_event_time(seconds: Column | str) -> Column:
    """Return whether epoch seconds are in range, which excludes NaN, infinities and values in the wrong unit."""
    return F.abs(seconds) <= MAX_EPOCH_SECONDS


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return F.unix_micros(timestamp) / MICROS


def window_start(seconds: Column, window_seconds: float) -> Column:
    """Return the start of the epoch-aligned, half-open tumbling window that contains the given time."""
    if not window_seconds > 0:
        raise ValueError(
            f"A window must be longer than 0 seconds, not {window_seconds}"
        )
    return F.floor(seconds / window_seconds) * float(window_seconds)


def period_index(seconds_col: str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period, such as a day, that contains the time in ``seconds_col``."""
    return F.floor(F.col(seconds_col) / period_seconds)


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return F.trunc(day, "week")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / HOUR) * HOUR)


def format_utc_timestamp(timestamp: Column, separator: str = " ") -> Column:
    """Format a timestamp as ``2026-06-14 12:00:00+00:00``, including microseconds if nonzero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS))
    return F.concat(
        F.translate(_format_epoch_seconds(F.unix_seconds(timestamp)), " ", separator),
        F.when(
            micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
        ).otherwise(""),
        F.lit("+00:00"),
    )


def format_time_of_day(seconds: Column) -> Column:
    """Format epoch seconds as the UTC time of day, ``HH:mm:ss``."""
    return F.substring(
        _format_epoch_seconds(F.pmod(F.floor(seconds), F.lit(DAY))), -8, 8
    )


def iso_seconds(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, with optional fraction and offset, to exact epoch seconds; null if invalid."""
    date_time, fraction, zone = (
        F.regexp_extract(text, _ISO_TIME, group) for group in (1, 2, 3)
    )
    timestamp = F.concat(
        date_time, F.coalesce(F.nullif(zone, F.lit("")), F.lit("Z"))
    ).try_cast("timestamp")
    seconds = F.unix_seconds(timestamp).cast("decimal(12,0)") + F.concat(
        F.lit("0"), fraction
    ).cast("decimal(19,18)")
    return seconds.cast(EXACT_SECONDS_TYPE)


def any_iso_seconds(text: Column) -> Column:
    """Parse any ISO-8601 datetime, allowing a space in place of the T, to epoch seconds; null if invalid.

    A fraction, after a point or a comma, applies to the last unit given. 24:00 means the end of that day.
    """
    part = {name: f"parts[{i}]" for i, name in enumerate(_ISO_PARTS)}
    number = {name: f"int('0' || {value})" for name, value in part.items()}
    year_start = f"make_date({number['year']}, 1, 1)"
    thursday = f"date_add(trunc({year_start} + 3, 'week'), 7 * {number['week']} - 4)"

    def null_if_outside_year(day: str) -> str:
        return f"if(year({day}) = {number['year']}, {day}, null)"

    day = f"""case when {part["week"]} != '' then {null_if_outside_year(thursday)} + ({number["weekday"]} - 4)
        when {part["ordinal"]} != '' then {null_if_outside_year(f"{year_start} + ({number['ordinal']} - 1)")}
        else try_cast(concat_ws('-', slice(parts, 1, 3)) as date) end"""
    fraction_unit = f"case '' when {part['minute']} then {HOUR} when {part['second']} then {MINUTE} else 1 end"
    seconds_of_day = f"""{number["hour"]} * {HOUR} + {number["minute"]} * {MINUTE} + {number["second"]}
        + cast('0.' || {part["fraction"]} as decimal(18,18)) * {fraction_unit}"""
    utc_offset = f"if({part['sign']} = '-', -1, 1) * ({number['zone_hour']} * {HOUR} + {number['zone_minute']} * {MINUTE})"
    midnight = f"cast(unix_date({day}) * {DAY}L - {utc_offset} as decimal(12,0))"
    to_seconds = F.expr(
        f"parts -> if({seconds_of_day} <= {DAY}, double({midnight} + ({seconds_of_day})), null)"
    )
    delimited_parts = F.regexp_replace(
        text, _ANY_ISO_TIME, ";".join(f"${i + 1}" for i in range(len(_ISO_PARTS)))
    )
    return F.when(
        text.rlike(_ANY_ISO_TIME),
        F.call_function(
            "transform", F.array(F.split(delimited_parts, ";")), to_seconds
        )[0],
    )


def as_instant(value: Column, data_type: DataType) -> Column:
    """Convert dates, datetimes, datetime strings and epoch seconds to timestamps; anything else becomes null."""
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, TIME_TYPES):
        return _ntz_to_utc(value.cast("timestamp_ntz"))
    if isinstance(data_type, TEXT_TYPES):
        has_zone = value.rlike(rf":[0-9.]+\s*(?:UTC|{_ZONE})\s*\z")
        has_date = value.rlike(r"\A\s*[0-9]{4}-[0-9]{1,2}-[0-9]")
        parsed_as_utc = _ntz_to_utc(value.try_cast("timestamp_ntz"))
        return F.when(has_date & has_zone, value.try_cast("timestamp")).when(
            has_date, parsed_as_utc
        )
    if isinstance(data_type, NumericType):
        seconds = value.cast("double")
        return F.when(
            is_valid_event_time(seconds),
            F.timestamp_micros(F.rint(seconds * MICROS).cast("long")),
        )
    return F.lit(None).cast("timestamp")


def _ntz_to_utc(timestamp_ntz: Column) -> Column:
    return F.timestamp_seconds(
        (timestamp_ntz - F.expr(_NTZ_EPOCH)).cast("decimal(20,6)")
    )


def _format_epoch_seconds(whole_seconds: Column) -> Column:
    return F.timestamp_add("SECOND", whole_seconds, F.expr(_NTZ_EPOCH)).cast("string")
