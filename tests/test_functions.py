"""Test column expressions against Python's built-in formatting and date arithmetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import numbers, text, times
from tallyhouse.operators.frames import create_local_df
from tests.support import at


def evaluate(spark, values, data_type, build_expr):
    df = create_local_df(spark, zip(values), f"x {data_type}")
    return (
        df.select(build_expr(F.col("x"), df.schema["x"].dataType))
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize("places", [2, 4])
def test_format_fixed_point_rounds_exact_binary_value(spark, places):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        0.99995,
        0.999951,
        0.995,
        9.99999,
        1120484786162.944,
        2.0**62,
        inf,
        -inf,
    ]
    values += [
        2.0**63,
        -(2.0**64),
        1e23,
        1.7976931348623157e308,
        *(rng.random() * 10**n for n in range(19, 308)),
    ]
    values += [n / 100_000 for n in range(-505, 2_000, 5)] + [
        n / 32 for n in range(100)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-7, 18) for _ in range(2_000)]
    assert evaluate(
        spark, values, "double", lambda x, _: text.format_fixed_point(x, places)
    ) == [f"{x:.{places}f}" for x in values]


def test_plain_format_has_no_exponent_and_at_least_one_decimal_place(spark):
    expected_by_input = {
        300.0: "300.0",
        0.02: "0.02",
        1e7: "10000000.0",
        1e-5: "0.00001",
        -0.1: "-0.1",
        -inf: "-inf",
    }
    assert evaluate(
        spark, expected_by_input, "double", lambda x, _: text.plain(x)
    ) == list(expected_by_input.values())


def test_as_number_parses_only_decimal_strings(spark):
    expected_by_input = {
        " 12.5\t": 12.5,
        "\xa0-2": -2,
        "+.5": 0.5,
        "1e3": 1000,
        "1d": None,
        "NaN": None,
        "0x10": None,
        "٣": None,
        "": None,
    }
    assert evaluate(spark, expected_by_input, "string", numbers.as_number) == list(
        expected_by_input.values()
    )


@pytest.mark.parametrize(
    ("data_type", "value", "number"),
    [
        ("double", nan, None),
        ("boolean", True, 1.0),
        ("decimal(5,2)", Decimal("1.25"), 1.25),
        ("date", date(2024, 1, 1), None),
    ],
)
def test_as_number_handles_non_string_types(spark, data_type, value, number):
    assert evaluate(spark, [value], data_type, numbers.as_number) == [number]


DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 1, timezone.utc)


@pytest.mark.parametrize(
    ("data_type", "value", "instant"),
    [
        ("timestamp_ntz", DST_GAP_TIMESTAMP.replace(tzinfo=None), DST_GAP_TIMESTAMP),
        ("string", "2024-03-10 02:30:00.000001", DST_GAP_TIMESTAMP),
        ("string", "2024-03-10T08:00:00.000001+05:30", DST_GAP_TIMESTAMP),
        ("string", "1970-01-02", at(86_400)),
        ("string", "2024", None),
        ("string", "yesterday", None),
        ("date", date(1969, 12, 31), at(-86_400)),
        ("double", 1.5, at(1.5)),
        ("double", nan, None),
        ("boolean", True, None),
    ],
)
def test_naive_timestamps_default_to_utc(spark, data_type, value, instant):
    assert evaluate(spark, [value], data_type, times.as_instant) == [instant]


def test_format_utc_timestamp_matches_isoformat(spark):
    timestamps = [at(0), at(-0.5), at(1_781_438_400.12), DST_GAP_TIMESTAMP]
    assert evaluate(
        spark, timestamps, "timestamp", lambda x, _: times.format_utc_timestamp(x)
    ) == [str(ts) for ts in timestamps]


def test_windows_are_half_open_and_floor_negative_timestamps(spark):
    expected_by_input = {100.0: 60, 119.999: 60, 120.0: 120, -0.5: -60, -60.0: -60}
    assert evaluate(
        spark, expected_by_input, "double", lambda x, _: times.window_start(x, 60)
    ) == list(expected_by_input.values())


def test_naive_config_timestamps_default_to_utc():
    assert (
        times.utc("2026-06-14T12:00:00")
        == times.utc("2026-06-14T14:00:00+02:00")
        == at(1_781_438_400)
    )
    assert times.epoch_micros(at(0) - timedelta(microseconds=1)) == -1
