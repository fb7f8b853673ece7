"""Identifier quoting, and number formatting for alert messages and check details."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_LIMIT = 2.0**63
_DIGIT_GROUP_BASE = 10**9
# Enough optional digits for the smallest double.
_PLAIN_PATTERN = "0.0" + "#" * 330


def quoted(name: str) -> str:
    """Backtick-quote an identifier so dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def format_fraction(fraction: Column, places: int = 4) -> Column:
    """Format a number between 0 and 1, rounding its exact binary value half to even."""
    # The JVM incorrectly treats half a unit in the last decimal place (0.00005) as an exact tie.
    half_unit = float(f"5e-{places + 1}")
    return _format_number(
        F.when(fraction == half_unit, round(half_unit, places)).otherwise(fraction),
        _pattern(places),
    )


def format_fixed_point(value: Column, places: int = 4) -> Column:
    """Format any double like C's ``%.4f``, using its exact binary value.

    The JVM prints at most 17 significant digits, so the integer and fractional parts are formatted separately.
    """
    magnitude = F.abs(value)
    fraction = format_fraction(magnitude % 1, places)
    long_digits = (F.floor(magnitude) + fraction.startswith("1").cast("long")).cast(
        "string"
    )
    integer_part = F.when(magnitude < _LONG_LIMIT, long_digits).otherwise(
        _format_large_double(magnitude)
    )
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    formatted = F.concat(sign, integer_part, F.substring(fraction, 2, places + 1))
    return F.when(magnitude < math.inf, formatted).otherwise(
        _replace_infinity_symbol(_format_number(value, _pattern(places)))
    )


def plain(value: Column) -> Column:
    """Format a double with the fewest digits, no exponent and at least one decimal place, e.g. 300.0 or 0.00001."""
    return _replace_infinity_symbol(_format_number(value, _PLAIN_PATTERN))


def _format_large_double(magnitude: Column) -> Column:
    """Return the decimal digits of a finite double too large for a long, computed as a long times a power of two.

    The number is stored in nine-digit groups, least significant first, and shifted left by at most 29 bits per step
    so that the carry fits in one group.
    """
    exponent = "int(log2(size)) - 56"
    mantissa = f"bigint(size / pow(2, {exponent}))"
    shifted = "(shiftleft(digits, bits) + so_far.carry)"
    groups_sql = f"""aggregate(
        array_append(array_repeat(29, int(({exponent}) div 29)), ({exponent}) % 29),
        array({mantissa} % {_DIGIT_GROUP_BASE}, {mantissa} div {_DIGIT_GROUP_BASE}),
        (groups, bits) -> aggregate(
            groups,
            cast(struct(array(), 0) as struct<done: array<long>, carry: long>),
            (so_far, digits) -> struct(array_append(so_far.done, {shifted} % {_DIGIT_GROUP_BASE}), {shifted} div {_DIGIT_GROUP_BASE}),
            so_far -> array_append(so_far.done, so_far.carry)))"""
    digits_sql = f"trim(leading '0' from array_join(transform(reverse({groups_sql}), it -> lpad(string(it), 9, '0')), ''))"
    return F.call_function(
        "transform", F.array(magnitude), F.expr(f"size -> {digits_sql}")
    )[0]


def _pattern(places: int) -> str:
    return "0." + "0" * places


def _format_number(value: Column, pattern: str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))


def _replace_infinity_symbol(text: Column) -> Column:
    return F.replace(text, F.lit("\N{INFINITY}"), F.lit("inf"))
