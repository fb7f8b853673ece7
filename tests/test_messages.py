"""Tests for message encoding and decoding. The corrupted payloads are synthetic."""

import json
import math
import random
from datetime import timedelta

import pytest

from tallyhouse.operators.metrics import messages
from tallyhouse.plans.metrics import decode_and_store_messages
from tallyhouse.queries.metrics import publish_events
from tallyhouse.runtime.files import Folder
from tallyhouse.sources.stored import ReleaseStore
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.topics import FolderTopic
from tests.odd_rows import MALFORMED_MESSAGES
from tests.support import (
    assert_rows,
    at,
    collect_sorted_rows,
    stopping_at,
    stream_events,
    table,
)

EVENT_JSON = '{"event_id": "e\\u00e9\\n", "user_id": 7, "extra":[{"event_ts":null}], "event_type": "true", "event_ts": 61.5}'


def make_messages(spark, values):
    encoded = (value.encode() if isinstance(value, str) else value for value in values)
    return table(
        spark,
        "topic_messages",
        [(n, b"key", value, at(0)) for n, value in enumerate(encoded)],
    )


def make_messages_with_timestamps(spark, *timestamps):
    return make_messages(spark, [json.dumps({"event_ts": ts}) for ts in timestamps])


def generate_corrupted_texts(text):
    rng = random.Random(3)
    for _ in range(4_000):
        chars = list(text)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\0e-. \n\tx']
            )
        yield "".join(chars)


def reference_decode(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return "undecodable", None, None, None, None, None
    fields = [
        value if isinstance(value := payload.get(name), str) else None
        for name in messages.TEXT_FIELDS
    ]
    event_ts = payload.get("event_ts")
    if fields[-1] is None or type(event_ts) not in (int, float) or abs(event_ts) > 1e10:
        return "incomplete", None, None, None, None, None
    return "event", *fields, float(event_ts)


def assert_decoding_matches_reference(spark, texts):
    decoded = (
        messages.decode_events(make_messages(spark, texts))
        .drop("msg_key", "msg_value", "received_at")
        .collect()
    )
    assert len(decoded) == len(texts)
    for message_id, *actual in decoded:
        assert tuple(actual) == reference_decode(texts[message_id]), texts[message_id]


def test_decoding_matches_strict_parser_on_corrupted_messages(spark):
    texts = [
        EVENT_JSON,
        f" {EVENT_JSON}\r\n",
        f"﻿{EVENT_JSON}",
        f"[{EVENT_JSON}]",
        EVENT_JSON.replace('"', "'"),
        EVENT_JSON.replace("7", "NaN"),
    ]
    texts += [
        EVENT_JSON + suffix
        for suffix in (
            " x",
            "}",
            "]",
            "]}",
            ",",
            ",{}",
            EVENT_JSON,
            ',{"_end":""}]}',
            "\0",
            "\f",
        )
    ]
    texts += [
        EVENT_JSON.replace("7", value)
        for value in (
            "1e400",
            '"7"',
            '"{}"',
            "{}",
            "false",
            '{"a":1,"a":2}',
            '7,"user_id":"last"',
        )
    ]
    texts += [
        EVENT_JSON.replace("event_type", "Event_Type"),
        EVENT_JSON.replace("extra", "corrupt"),
        EVENT_JSON.replace("extra", "_end"),
    ]
    assert_decoding_matches_reference(
        spark, [*texts, *generate_corrupted_texts(EVENT_JSON)]
    )


@pytest.mark.parametrize("time", ["1781438400.25", "1.78143840025E9"])
def test_fast_path_for_simple_events_matches_reference(spark, time):
    simple_json = f'{{"event_id": "é", "user_id": "7", "session_id": "", "event_type": "a: }}", "event_ts": {time}}}'
    assert_decoding_matches_reference(
        spark, [simple_json, *generate_corrupted_texts(simple_json)]
    )
    malformed_df = make_messages(
        spark, [simple_json.encode("latin-1"), *MALFORMED_MESSAGES]
    )
    assert_rows(
        messages.get_rejected_messages(messages.decode_events(malformed_df)).drop(
            "outcome"
        ),
        malformed_df,
    )


def test_decoding_accepts_iso_8601_timestamp_variants(spark):
    seconds_after_noon = {
        "2026-06-14T12:00Z": 0,
        "2026-06-14T12": 0,
        "20260614T120000Z": 0,
        "20260614T1730+0530": 0,
        "2026-06-14T12:00:00,5Z": 0.5,
        " 2026-06-14 12:00:01.250000+00:00\t": 1.25,
        "2026-06-14T12:00.5": 30,
        "2026-06-14T04,25-08": 900,
        "2026-W24-7T12:00:00Z": 0,
        "2026W247T12": 0,
        "2026-W01-1T12": -167 * 86_400,
        "2026-165T12:00:00Z": 0,
        "2026-06-14T24:00Z": 43_200,
        "2026-06-15T11:00:00+23:00": 0,
    }
    invalid = [
        "2026-06-14",
        "2026-02-30T12:00",
        "2026-06-14T24:01",
        "2026-06-14T12:60",
        "2026-366T12",
        "2026-000T12",
    ]
    invalid += [
        "2025-W53-1T12",
        "2026-W00-7T12",
        "2026-06-14T12:00+24:00",
        "2026-06-14T12:00Z!",
    ]
    payloads = [
        json.dumps({"event_type": "click", "event_ts": ts})
        for ts in (*seconds_after_noon, *invalid)
    ]
    decoded = messages.decode_events(make_messages(spark, payloads)).selectExpr(
        "message_id", "event_ts - 1781438400"
    )
    assert_rows(
        decoded, enumerate([*seconds_after_noon.values(), *[None] * len(invalid)])
    )


def test_normalization_rejects_unsupported_iso_formats(spark):
    unsupported_df = make_messages_with_timestamps(
        spark, "2026-06-14T12:00Z", "20260614T120000Z", "2026-06-14T12:00:00,5"
    )
    result = messages.normalize_event_time(unsupported_df)
    assert_rows(result.select("time_form"), [("invalid",)] * 3)


@pytest.mark.parametrize(
    ("digits", "second", "micros"),
    [
        ("9999999999.999999", 9_999_999_999, 999_999),
        ("1781438400.1234565001", 1_781_438_400, 123_457),
    ],
)
def test_numeric_and_string_timestamps_have_same_precision(
    spark, digits, second, micros
):
    messages_df = make_messages(
        spark, [f'{{"event_ts": {digits}}}', f'{{"event_ts": "{digits}"}}']
    )
    result = messages.normalize_event_time(messages_df)
    assert_rows(
        result.select("event_time"),
        [(at(second) + timedelta(microseconds=micros),)] * 2,
    )


def test_message_ids_increase_across_published_batches(spark, folder):
    topic = FolderTopic(folder)
    for batch_id, n_events in enumerate((20, 0, 1, 20)):
        topic.publish(
            stream_events(
                spark, [(str(batch_id), "click", 1.0, n) for n in range(n_events)]
            )
        )
    ids, keys = zip(*sorted(topic.read().select("message_id", "msg_key").collect()))
    assert len(set(ids)) == 41 and list(keys) == sorted(keys)


def test_equivalent_timestamps_normalize_to_same_time_and_window(spark):
    timestamps = [
        179.25,
        " 179.25\t",
        "1.7925e2",
        "1970-01-01T00:02:59.25Z",
        "\xa01970-01-01T00:02:59.250",
    ]
    timestamps += [
        "1970-01-01T05:32:59.25+05:30",
        "1969-12-31T17:02:59.25-0700",
        "1970-01-01T00:02:59.2499996Z",
    ]
    result = messages.normalize_event_time(
        make_messages_with_timestamps(spark, *timestamps)
    )
    assert_rows(
        result,
        [
            (n, "epoch" if n < 3 else "iso", at(179.25), 120, 180)
            for n in range(len(timestamps))
        ],
    )


def test_microsecond_precision_is_preserved_at_range_boundaries(spark):
    result = messages.normalize_event_time(
        make_messages_with_timestamps(
            spark, "9999999999.000001", "2286-11-20T17:46:39.000001Z", -1e10, 1e-300
        )
    )
    latest_ts = at(9_999_999_999) + timedelta(microseconds=1)
    assert_rows(
        result.select("message_id", "event_time"),
        enumerate([latest_ts, latest_ts, at(-1e10), at(0)]),
    )


def test_extreme_exponent_does_not_hang_job(spark):
    result = messages.normalize_event_time(
        make_messages_with_timestamps(spark, "1e-999999999", "1e999999999")
    )
    assert_rows(result, [(0, "epoch", at(0), 0, 60), (1, "invalid", None, None, None)])


def test_strict_mode_raises_on_invalid_timestamp(spark):
    invalid_df = make_messages_with_timestamps(
        spark,
        "2026-02-30T00:00:00",
        "2026-01-01T24:00:00",
        "2026-01-01",
        1_781_438_400_000,
        True,
        [1],
        "",
    )
    assert {
        row[1:]
        for row in collect_sorted_rows(messages.normalize_event_time(invalid_df))
    } == {("invalid", None, None, None)}
    assert (
        messages.normalize_event_time(
            make_messages_with_timestamps(spark, 5, None), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Invalid event time in message"):
        messages.normalize_event_time(invalid_df, strict=True).select(
            "event_time"
        ).collect()


@pytest.mark.parametrize("size", [0, -60])
def test_window_size_must_be_positive(spark, size):
    with pytest.raises(ValueError, match="longer than 0"):
        messages.normalize_event_time(make_messages_with_timestamps(spark, 1), size)


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_published_events_round_trip(request, spark, data):
    data_dir = request.getfixturevalue(data)
    events = collect_sorted_rows(read_table(spark, data_dir, "stream_events"))
    expected = [
        (
            *event[:4],
            event[4] if event[4] is not None and math.isfinite(event[4]) else None,
        )
        for event in events
    ]
    published = collect_sorted_rows(publish_events(spark, data_dir))
    assert sorted(repr(row[2:]) for row in published) == sorted(map(repr, expected))
    for key, value, *fields in published:
        assert key == fields[2]
        assert json.loads(value) == dict(
            zip((*messages.TEXT_FIELDS, "event_ts"), fields)
        )


def test_messages_are_published_in_arrival_order(spark, folder, odd_data, as_if_large):
    topic = FolderTopic(folder)
    topic.publish(read_table(spark, odd_data, "stream_events"))
    assert len(topic.read().inputFiles()) > 1
    for sort_cols in ["message_id"], ["_metadata.file_name", "_metadata.row_index"]:
        arrival_times = (
            topic.read().orderBy(*sort_cols).toArrow()["received_at"].to_pylist()
        )
        assert arrival_times == sorted(arrival_times)


def test_premature_check_uses_current_time_when_received_at_is_null(spark):
    payloads = [
        json.dumps({"event_type": "click", "event_ts": ts}).encode()
        for ts in (1e9, 9e9)
    ]
    messages_df = table(
        spark,
        "topic_messages",
        [(n, None, payload, None) for n, payload in enumerate(payloads)],
    )
    decoded = messages.decode_events(messages_df, max_seconds_ahead=600)
    assert_rows(
        decoded.select("message_id", "outcome"), [(0, "event"), (1, "premature")]
    )


def test_uncommitted_batch_is_not_visible_to_readers(spark, folder):
    topic = FolderTopic(folder)
    events = stream_events(spark, [("s", "click", 1.0, 1)])
    topic.publish(events)
    with stopping_at(Folder, "claim"):
        topic.publish(events)
    assert topic.read().count() == 1


def test_rejected_messages_preserve_raw_bytes(spark, folder):
    events, rejects = decode_and_store_messages(
        make_messages(spark, [*MALFORMED_MESSAGES, EVENT_JSON]), ReleaseStore(folder)
    )
    assert_rows(events.select("event_id", "event_ts"), [("eé\n", 61.5)])
    assert_rows(
        rejects.select("message_id", "msg_value"), enumerate(MALFORMED_MESSAGES)
    )
