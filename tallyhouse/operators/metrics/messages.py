"""Encode events as JSON messages, decode them strictly, and normalize epoch and ISO event times."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null, extract_numeric_string
from tallyhouse.functions.times import (
    EXACT_SECONDS_TYPE,
    MINUTE,
    any_iso_seconds,
    epoch_seconds,
    is_valid_event_time,
    iso_seconds,
    window_start,
)

TEXT_FIELDS = ("event_id", "user_id", "session_id", "event_type")
EVENT = "event"
INCOMPLETE = "incomplete"
UNDECODABLE = "undecodable"
PREMATURE = "premature"
LATE = "late"

_PAYLOAD_SCHEMA = ", ".join(
    f"{name} string" for name in (*TEXT_FIELDS, "event_ts", "_end")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Matches the text that the parser returns for a non-string JSON value.
_NON_STRING_JSON_PATTERN = r'\A(?:[\[{"]|(?:-?[0-9][-+.0-9Ee]*+|true|false)\z)'
# Matches the canonical producer format: all five fields in order, no escapes, and a plausible numeric timestamp.
_CANONICAL_EVENT_PATTERN = (
    r"\A\{"
    + "".join(rf'"{name}": ?"[^"\\\x00-\x1f]*+", ?' for name in TEXT_FIELDS)
    + r'"event_ts": ?[1-9](?:[0-9]{0,9}(?:\.[0-9]{1,20})?|\.[0-9]{1,20}E[0-9])\}\z'
)


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a message keyed by session ID. Missing and non-finite values become JSON null."""
    payload = F.struct(
        *TEXT_FIELDS, finite_or_null(F.col("event_ts")).alias("event_ts")
    )
    return events.select(
        F.col("session_id").cast("binary").alias("msg_key"),
        F.to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        "received_at",
    )


def parse_event_fields(
    messages: DataFrame, read_iso: Callable[[Column], Column] = any_iso_seconds
) -> DataFrame:
    """Add the five event fields to each message, using null for missing or unparseable values.

    ``is_object`` is true if the message is valid UTF-8 containing exactly one standard JSON object, and
    ``stated_time`` holds the raw timestamp text. Nearly all messages are in the canonical format and take
    a fast path that splits on quotes; the rest fall back to the JSON parser.
    """
    timestamp_sql = "btrim(element_at(pieces, -1), ': }')"
    text_fields_sql = "".join(
        f"pieces[{4 * i + 3}] as {name}, " for i, name in enumerate(TEXT_FIELDS)
    )
    canonical_fields = F.expr(
        f"struct(true as is_object, {text_fields_sql}{timestamp_sql} as stated_time, double({timestamp_sql}) as event_ts)"
    )
    parsed_fields = F.transform(_parse_payload(), partial(_payload_fields, read_iso))
    return (
        messages.withColumn(
            "pieces", F.when(_is_canonical_event(), F.split(_message_text(), '"'))
        ).withColumn("plain", F.when(F.isnotnull("pieces"), F.array(canonical_fields)))
        # Emit the fields from a generator so they are evaluated once, regardless of downstream filters.
        .select(*messages.columns, F.inline(F.coalesce("plain", parsed_fields)))
    )


def decode_events(
    messages: DataFrame, max_seconds_ahead: float | None = None
) -> DataFrame:
    """Add an ``outcome`` to each message and populate the event fields for valid events.

    A message is undecodable if it is not a JSON object, and incomplete if it lacks a type or a valid event time.
    If ``max_seconds_ahead`` is set, it is premature when its event time exceeds its arrival time by more than that.
    """
    complete_outcome = F.lit(EVENT)
    if max_seconds_ahead is not None:
        seconds_ahead = F.col("event_ts") - epoch_seconds(
            F.coalesce("received_at", F.current_timestamp())
        )
        complete_outcome = F.when(
            seconds_ahead > max_seconds_ahead, PREMATURE
        ).otherwise(EVENT)
    is_complete = F.isnotnull("event_type") & is_valid_event_time("event_ts")
    outcome = (
        F.when(~F.col("is_object"), UNDECODABLE)
        .when(is_complete, complete_outcome)
        .otherwise(INCOMPLETE)
    )
    field_exprs = (
        f"if(outcome = '{EVENT}', {name}, null) as {name}"
        for name in (*TEXT_FIELDS, "event_ts")
    )
    return (
        parse_event_fields(messages)
        .withColumn("outcome", outcome)
        .selectExpr(*messages.columns, "outcome", *field_exprs)
    )


def get_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the valid events, dropping the raw message key and value."""
    return decoded.where(F.col("outcome") == EVENT).drop("msg_key", "msg_value")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their original bytes."""
    return decoded.where(F.col("outcome") != EVENT).drop(*TEXT_FIELDS, "event_ts")


def normalize_event_time(
    messages: DataFrame, window_seconds: int = MINUTE, strict: bool = False
) -> DataFrame:
    """Return the time format, UTC timestamp and tumbling window of each message that has an event time.

    The only ISO format supported here is ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds and zone.
    Unsupported or invalid times get the ``time_form`` 'invalid', or fail the query if ``strict`` is set.
    """
    error_message = F.concat(F.lit("Invalid event time in message "), "message_id")
    raw_time = F.col("stated_time")
    is_iso = raw_time.contains(":")
    detected_format = F.when(is_iso, "iso").otherwise("epoch")
    time_form = F.when(is_valid_event_time("event_ts"), detected_format).otherwise(
        F.raise_error(error_message) if strict else "invalid"
    )
    is_valid = F.col("time_form") != "invalid"
    start = F.when(is_valid, window_start(F.col("event_ts"), window_seconds))
    # Round as a decimal, since a double lacks microsecond precision over part of the accepted range.
    # Values such as 1e-999999999 underflow to zero and must not be expanded as decimals.
    # The parser returns a JSON number as a stringified double, so reparse it to preserve precision.
    json_seconds = F.when(
        ~_is_canonical_event(),
        F.from_json(_message_text(), f"event_ts {EXACT_SECONDS_TYPE}")["event_ts"],
    )
    numeric_seconds = F.coalesce(
        json_seconds, extract_numeric_string(raw_time).try_cast(EXACT_SECONDS_TYPE)
    )
    exact_seconds = F.when(is_iso, iso_seconds(raw_time)).otherwise(numeric_seconds)
    seconds = F.when(F.col("event_ts") == 0, 0).otherwise(exact_seconds)
    timestamped = parse_event_fields(messages, iso_seconds).where(raw_time.isNotNull())
    return timestamped.withColumn("time_form", time_form).select(
        "message_id",
        "time_form",
        F.when(is_valid, F.timestamp_seconds(F.bround(seconds, 6))).alias("event_time"),
        start.alias("window_start"),
        (start + window_seconds).alias("window_end"),
    )


def _message_text() -> Column:
    return F.col("msg_value").cast("string")


def _is_canonical_event() -> Column:
    return F.is_valid_utf8(_message_text()) & _message_text().rlike(
        _CANONICAL_EVENT_PATTERN
    )


def _parse_payload() -> Column:
    """Parse a message into a one-element array whose payload is null unless the message is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the message is parsed as
    the first element of an array whose second element must be a sentinel: a hash of the message itself.
    """
    sentinel = F.xxhash64("msg_value").cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['),
        _message_text(),
        F.lit(',{"_end":"'),
        sentinel,
        F.lit('"}]}'),
    )
    schema = f"items array<struct<{_PAYLOAD_SCHEMA}>>, corrupt string"

    def extract_payload(envelope: Column) -> Column:
        is_well_formed = envelope["corrupt"].isNull() & (
            F.get(envelope["items"], 1)["_end"] == sentinel
        )
        return F.when(is_well_formed, F.get(envelope["items"], 0))

    return F.transform(
        F.array(
            F.from_json(
                F.when(F.is_valid_utf8(_message_text()), wrapped_json),
                schema,
                _STRICT_JSON_OPTIONS,
            )
        ),
        extract_payload,
    )


def _payload_fields(read_iso: Callable[[Column], Column], payload: Column) -> Column:
    raw_time = payload["event_ts"]
    return F.struct(
        payload.isNotNull().alias("is_object"),
        *(
            _json_string_or_null(payload[name], name).alias(name)
            for name in TEXT_FIELDS
        ),
        raw_time.alias("stated_time"),
        F.coalesce(
            extract_numeric_string(raw_time).cast("double"),
            read_iso(raw_time).cast("double"),
        ).alias("event_ts"),
    )


def _json_string_or_null(text: Column, field_name: str) -> Column:
    """Return the text if the field is a JSON string, else null. Only ambiguous text such as 7 or true is reparsed."""
    variant = F.from_json(_message_text(), f"{field_name} variant")[field_name]
    return F.when(
        text.rlike(_NON_STRING_JSON_PATTERN),
        F.when(F.schema_of_variant(variant) == "STRING", text),
    ).otherwise(text)
