"""Convert between JSON messages and typed events in batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.events import EventKind, field_type
from tillwatch.functions.evaluation import once
from tillwatch.functions.money import finite_or_null

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON grammar (RFC 8259) for an object without nested values.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+"'
_INTEGER = r"-?(?:0|[1-9]\d*+)"
_NUMBER = rf"{_INTEGER}(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_COLON = f"{_SPACE}:{_SPACE}"
_MEMBER = f'(?:"amount"{_COLON}{_NUMBER}|{_STRING}{_COLON}(?:{_STRING}|{_INTEGER}|null|true|false))'
_MEMBERS = f'(?:{_MEMBER}{_SPACE}(?:,{_SPACE}(?=")|(?=}})))*+'
_PLAIN_OBJECT = rf"\A{_SPACE}\{{{_SPACE}{_MEMBERS}}}{_SPACE}\z"

# ISO-8601 calendar dates, with or without a time and an offset, in extended and in basic format.
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_EXTENDED_TIME = (
    rf"\A\d{{4}}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?{_OFFSET}?)?\z"
)
_BASIC_TIME = rf"\A(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:[.,]\d+)?)?({_OFFSET}?)\z"

# Epoch seconds range for the years 1 to 9999. Out-of-range values, such as milliseconds sent as
# seconds, are invalid; accepting them would advance the watermark past all real events.
_EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)


def decode(
    messages: DataFrame,
    kind: EventKind,
    fields: Sequence[str] | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Parse each ``payload`` and add its typed ``fields``, ``event_time`` and ``is_object``.

    Malformed input never raises: an invalid field is null, and all fields are null if the payload
    is not a UTF-8 JSON object. ``amount`` accepts only JSON numbers; the other fields keep any
    value as a string. Timestamps are ISO-8601 strings or epoch seconds, and strings without an
    offset are local time in ``zone``. Pass only the required fields so the parser can skip the rest.
    """
    fields = kind.fields if fields is None else fields
    field_defs = [f"{name}: {field_type(name)}" for name in fields]
    schema = ", ".join([*field_defs, "timestamp: string"])
    event = F.from_json(
        _validated_json_text(tuple(fields)), f"struct<{schema}>", _STRICT_JSON
    )
    parsed = messages.withColumn("_event", once(event))

    event = F.col("_event")
    timestamped = parsed.withColumn(
        "event_time", once(_parse_event_time("_event.timestamp", zone))
    )
    return timestamped.select(
        *messages.columns,
        *[event[name].alias(name) for name in fields],
        "event_time",
        event.isNotNull().alias("is_object"),
    )


def decode_timestamped_events(
    messages: DataFrame,
    kind: EventKind,
    fields: Sequence[str] | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Decode messages and drop those without a valid timestamp."""
    return decode(messages, kind, fields, zone).filter(F.col("event_time").isNotNull())


def explode_top_level_fields(messages: DataFrame) -> DataFrame:
    """Return one row per top-level JSON object field, with ``field_name`` and ``json_type``."""
    parsed = messages.withColumn("_entries", once(_entries(_payload_text())))
    exploded = parsed.select(
        *messages.columns, F.explode("_entries").alias("field_name", "_value")
    )
    typed = exploded.withColumn("_type", once(F.schema_of_variant("_value")))
    sql_type = F.col("_type")
    json_type = (
        F.when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    return typed.select(*messages.columns, "field_name", json_type.alias("json_type"))


def encode(events: DataFrame, kind: EventKind) -> DataFrame:
    """Serialize events as single-line JSON in a binary ``value`` column, keeping microseconds."""
    offset = "'+00:00'" if kind.time_has_offset else ""
    event = F.struct(
        *[
            finite_or_null(name).alias(name) if name == "amount" else name
            for name in kind.fields
        ],
        F.col("event_time").cast("timestamp_ntz").alias("timestamp"),
    )
    options = {"timestampNTZFormat": f"yyyy-MM-dd'T'HH:mm:ss.SSSSSS{offset}"}
    return events.select(F.to_json(event, options).cast("binary").alias("value"))


def _payload_text() -> Column:
    return F.try_validate_utf8(F.col("payload").cast("string"))


@cache
def _validated_json_text(fields: tuple[str, ...]) -> Column:
    """Return the payload if it is exactly one well-formed JSON object, otherwise null.

    ``from_json`` cannot validate this because it ignores trailing content and continues after a
    syntax error. A regex fast path handles the usual flat payloads, and the rest are parsed
    strictly. That fallback quotes numbers in string fields, as Spark would reformat 1e3 as 1000.0.
    """
    text = _payload_text()
    names = "|".join(name for name in fields if field_type(name) == "string")
    quoted = F.regexp_replace(
        text, f'([{{,]{_SPACE}"(?:{names})"{_COLON})({_NUMBER})', '$1"$2"'
    )
    return F.when(text.rlike(_PLAIN_OBJECT), text).when(
        _entries(text).isNotNull(), quoted
    )


def _entries(text: Column) -> Column:
    """Parse a JSON object into a map of its fields, or return null for any other ``text``.

    The strict parser also ignores trailing content. To detect it, the text is parsed as the first
    element of an array whose second must be the text's own digest, which no payload can contain.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    )
    is_fully_parsed = F.try_variant_get(wrapped, "$[1]", "string") == F.md5(text)
    return F.when(
        is_fully_parsed, F.try_variant_get(wrapped, "$[0]", "map<string, variant>")
    )


def _parse_iso_timestamp(text: Column, zone: str) -> Column:
    """Parse ``text`` as an ISO-8601 timestamp in extended format."""
    # Spark cannot parse a decimal comma or an offset directly after the minutes.
    normalized = F.regexp_replace(
        F.translate(text, ",", "."), r"[T ]\d\d:\d\d(?=[Z+-])", "$0:00"
    )
    timestamp = F.coalesce(text.try_cast("timestamp"), normalized.try_cast("timestamp"))
    if zone == "UTC":
        return timestamp
    lacks_offset = text.rlike(r"^[\d-]+([T ][\d:.,]*)?$")
    return F.when(lacks_offset, F.to_utc_timestamp(timestamp, zone)).otherwise(
        timestamp
    )


@cache
def _parse_event_time(column: str, zone: str) -> Column:
    text = F.col(column)
    # A plain cast would accept a bare year, single digits and zone names, but reject basic format.
    with_separators = F.regexp_replace(text, _BASIC_TIME, "$1-$2-$3T$4:$5:$6$7")
    extended = F.regexp_replace(with_separators, r":(?!\d)", ":00")

    # As a string, a JSON integer looks like quoted digits, so reparse these rare messages.
    seconds = text.try_cast("bigint")
    document = F.try_parse_json(F.col("payload").cast("string"))
    source_type = F.schema_of_variant(
        F.try_variant_get(document, "$.timestamp", "variant")
    )
    is_epoch = F.when(seconds.between(*_EPOCH_SECONDS), source_type) == "BIGINT"

    return (
        F.when(text.rlike(_EXTENDED_TIME), _parse_iso_timestamp(text, zone))
        .when(text.rlike(_BASIC_TIME), _parse_iso_timestamp(extended, zone))
        .when(is_epoch, F.timestamp_seconds(seconds))
        .cast("timestamp_ntz")
    )
