"""Tests for message decoding and publishing, using synthetic and deliberately malformed data."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df, run_sql, write_tables
from tillwatch.events import ACTIVITY, ORDER, VIEW
from tillwatch.operators.messages import (
    decode,
    encode,
    decode_timestamped_events,
    explode_top_level_fields,
)
from tillwatch.plans import messages
from tillwatch.sources.tables import TableStream, read_table
from tillwatch.sources.topics import PublishedTopic
from tillwatch.streaming.publishing import publish

PUBLISHERS = {
    ORDER: messages.publish_orders,
    ACTIVITY: messages.publish_activity,
    VIEW: messages.publish_product_views,
}


def decode_column(spark, payloads, column, **options):
    decoded_df = decode(
        create_df(spark, "payload binary", [(body,) for body in payloads]),
        ORDER,
        **options,
    )
    return [row[column] for row in decoded_df.collect()]


def make_timestamp_payloads(values):
    return [json.dumps({"timestamp": value}).encode() for value in values]


def test_malformed_or_non_object_payload_decodes_to_nulls(spark):
    valid = b'{"order_id": "a", "amount": 5, "timestamp": "2024-01-01T00:00:00"}'
    invalid = [
        None,
        b"",
        b" ",
        b"null",
        b"42",
        b'"text"',
        b"ping",
        b"\xff\xfe",
        b"{'amount': 5}",
    ]
    invalid += [
        b"[" + valid + b"]",
        valid + b" junk",
        valid + valid,
        valid + b"]",
        valid + b",{}",
    ]
    invalid += [
        valid.replace(b'"a"', b'"\xff"'),
        *(valid[:end] for end in range(1, len(valid))),
    ]
    invalid += [
        valid.replace(b'"a"', text)
        for text in (b'"a\n', b'"a\n"', b'"\\q"', b"01", b"NaN")
    ]
    invalid += [
        valid + b",{}] junk",
        valid + b',"x"]',
        valid[:-1] + b",}",
        valid.replace(b",", b""),
    ]

    decoded_df = decode(
        create_df(spark, "payload binary", [(body,) for body in invalid]), ORDER
    )

    assert decoded_df.drop("payload").collect() == [(None,) * 7 + (False,)] * len(
        invalid
    )
    assert decode_column(spark, [b"{}", b" \n" + valid + b"\n"], "is_object") == [
        True,
        True,
    ]


def test_is_object_matches_strict_parser_on_fuzzed_payloads(spark):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, texts = random.Random(1), []
    valid_texts = [
        '{"order_id": "a\\n\\u00e9", "amount":-5.25e1,"x":null}',
        '{"a":{"b":[1,"]"]},"c":0}',
        "{}",
    ]
    for _ in range(20_000):
        text = rng.choice(valid_texts)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            insertion = rng.choice(["", *"{}[]\",:\\ \n\t\f0.e-'/x"])
            text = text[:position] + insertion + text[position + rng.randint(0, 1) :]
        texts.append(text)

    object_flags = decode_column(spark, map(str.encode, texts), "is_object")

    assert [
        text for text, flag in zip(texts, object_flags) if flag != is_object(text)
    ] == []


def test_string_fields_preserve_any_json_value(spark):
    values = [
        b"7",
        b'"007"',
        b'""',
        b"true",
        b"null",
        b'{"a":[1]}',
        b'" Z\\u00fcrich\\n"',
    ]
    values += [b"1e3", b"2.50", b"1" * 30]
    payloads = [b'{"User_id": 1, "user_id": ' + value + b"}" for value in values]

    expected = [
        "7",
        "007",
        "",
        "true",
        None,
        '{"a":[1]}',
        " Zürich\n",
        "1e3",
        "2.50",
        "1" * 30,
    ]
    assert decode_column(spark, payloads, "user_id") == expected


def test_very_long_and_very_wide_payloads_are_decoded(spark):
    bodies = [{"note": 'a"\n' * 200_000}, {f"field{n}": n for n in range(50_000)}]
    payloads = [json.dumps({**body, "amount": 5}).encode() for body in bodies]

    assert decode_column(spark, payloads, "amount") == [5.0, 5.0]


def test_invalid_amount_becomes_null_without_affecting_other_fields(spark):
    values = [
        b"5",
        b"-1.25e1",
        b'"12.5"',
        b'"NaN"',
        b'""',
        b"true",
        b'{"order_id": "x"}',
        b"[5]",
    ]
    payloads = [b'{"amount": ' + value + b', "order_id": "a"}' for value in values]

    assert decode_column(spark, payloads, "amount") == [5.0, -12.5] + [None] * 6
    assert decode_column(spark, payloads, "order_id") == ["a"] * 8


def test_timestamps_parse_only_from_iso_8601_or_epoch_seconds(spark):
    valid = {
        "2024-01-01T05:31:00.123456+05:30": at("00:01:00.123456"),
        "2024-01-01T00:01:00Z": at("00:01"),
        "2024-01-01T00:01:00.9": at("00:01:00.9"),
        "2024-01-01T00:01:00,5": at("00:01:00.5"),
        "2024-01-01T05:31+05:30": at("00:01"),
        "2024-01-01 01:01:00+01": at("00:01"),
        "20240101T000100Z": at("00:01"),
        "20240101T0531+0530": at("00:01"),
        "20240101T000100,5": at("00:01:00.5"),
        1704067260: at("00:01"),
        -1: datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        "",
        "now",
        "12:00:00",
        "2024",
        "01/02/2024 10:00",
        "2024-02-30T00:00:00",
        True,
    ]
    invalid += ["1704067260", 1704067260.5, 1704067260000, 10**30, {"timestamp": 1}]
    invalid += ["2024-01-01T1:2:3", "2024-01-01T00:01:00 EST", "20241301T000100Z"]

    assert decode_column(spark, make_timestamp_payloads(valid), "event_time") == list(
        valid.values()
    )
    assert decode_column(spark, make_timestamp_payloads(invalid), "event_time") == [
        None
    ] * len(invalid)


def test_time_zone_applies_only_to_timestamps_without_offset(spark):
    values = [
        "2024-01-01T13:00:00",
        "2024-01-01T12:00:00Z",
        "2024-01-01T07:00:00-05:00",
    ]
    values.append(1704110400)
    dst_payloads = make_timestamp_payloads(["2024-07-01T14:00:00"])

    assert (
        decode_column(
            spark, make_timestamp_payloads(values), "event_time", zone="Europe/Oslo"
        )
        == [at("12:00")] * 4
    )
    assert decode_column(spark, dst_payloads, "event_time", zone="Europe/Oslo") == [
        datetime(2024, 7, 1, 12)
    ]


def test_filters_do_not_reparse_payload(spark, sample_dir, capsys):
    events_df = decode_timestamped_events(
        read_table(spark, sample_dir, "order_messages"), ORDER, ["category"]
    )

    events_df.filter(F.col("category") == "Books").select("event_time").explain()

    assert capsys.readouterr().out.count("StructField(category") == 1


def test_duplicate_json_key_uses_type_of_last_value(spark):
    payloads = [
        (b'{"a": 1, "a": "x", "b": {"c": 1}, "d": null, "e": 1e999}',),
        (b'{"z": 1} x',),
    ]

    fields_df = explode_top_level_fields(
        create_df(spark, "payload binary", payloads)
    ).drop("payload")

    assert_same_rows(
        fields_df, [("a", "string"), ("b", "object"), ("d", "null"), ("e", "number")]
    )


def test_wire_format_has_integer_ids_and_no_non_finite_amounts(spark):
    event_time = at("00:00:00.000001")
    orders = [
        ("a", 7, 101, "Books", amount, "cod", event_time) for amount in (5.0, math.nan)
    ]
    encoded = encode(create_df(spark, "order_events", orders), ORDER).collect()

    expected = {
        "order_id": "a",
        "user_id": 7,
        "product_id": 101,
        "category": "Books",
        "payment_method": "cod",
        "timestamp": "2024-01-01T00:00:00.000001+00:00",
    }
    assert [json.loads(row.value) for row in encoded] == [
        {**expected, "amount": 5.0},
        expected,
    ]


@pytest.mark.parametrize("kind", PUBLISHERS, ids=lambda kind: kind.name)
def test_published_messages_round_trip_to_source_rows(spark, data_dir, kind):
    id_exprs = [
        f"{name}::VARCHAR AS {name}" for name in kind.fields if name.endswith("_id")
    ]
    amount_exprs = (
        ["if(isfinite(amount), amount, NULL) AS amount"] if kind == ORDER else []
    )
    sql = f"SELECT * REPLACE ({', '.join(id_exprs + amount_exprs)}) FROM {kind.name}_events"

    published = PUBLISHERS[kind](spark, data_dir).collect()

    assert_same_rows([row[1:] for row in published], run_sql(sql, data_dir)[1])
    assert not any("\n" in row.message for row in published)
    timestamps = [
        json.loads(row.message)["timestamp"] for row in published if row.event_time
    ]
    assert {
        datetime.fromisoformat(timestamp).tzinfo is not None for timestamp in timestamps
    } == {kind.time_has_offset}


def test_republishing_stream_is_idempotent(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, activity_events=[{"event_id": "a"}, {"event_id": "a"}]
    )

    counts = [
        messages.publish_activity(spark, tables_dir, tmp_path / "out").count()
        for _ in range(2)
    ]

    assert counts == [2, 2]


def test_topic_rejects_mixing_batch_and_streaming_writes(spark, tmp_path):
    tables_dir = write_tables(tmp_path, view_events=[{"view_id": "a"}])
    topic = PublishedTopic(str(tmp_path / "topic"))
    publish(read_table(spark, tables_dir, "view_events"), VIEW, topic)

    with pytest.raises(ValueError, match="cannot both publish"):
        publish(
            TableStream(tables_dir, "view_events").stream(spark),
            VIEW,
            topic,
            str(tmp_path / "c"),
        )
