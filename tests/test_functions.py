"""Tests for column expressions: payload and timestamp parsing, UTC buckets, monetary sums and rates."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows, to_tuples
from tests.shop import START_TIME, make_table_df, make_message, make_df_from_tuples
from tillflow.functions.measures import sum_money, percent
from tillflow.functions.payloads import parse_iso_timestamp
from tillflow.functions.utc import utc_day, utc_hour, utc_month, utc_week
from tillflow.layers.bronze import bronze_rows, with_ingested_at
from tillflow.quality.messages import malformed_messages, payload_schema_drift
from tillflow.schemas import TOPIC_MESSAGES

# Synthetic valid and malformed payloads, mapped to the expected (event_id, quantity, price, error reason).
PAYLOAD_CASES = {
    '{"event_id":"a","quantity":2,"price":3}': ("a", 2, 3.0, None),
    ' {"price" : 1e2,\n"event_id":"\\u00e9", "other":{"quantity":9}} ': (
        "é",
        None,
        100.0,
        None,
    ),
    '{"event_id":null,"quantity":null}': (None, None, None, None),
    '{"Event_Id":"a","QUANTITY":"x"}': (None, None, None, None),
    '{"event_id":17,"quantity":-2147483648}': ("17", -(2**31), None, None),
    '{"event_id":{"b":[1,true]}}': ('{"b":[1,true]}', None, None, None),
    '{"quantity":"2","event_id":"a","price":3.5}': ("a", None, 3.5, "mistyped_field"),
    '{"quantity":2.0,"event_id":"a"}': ("a", None, None, "mistyped_field"),
    '{"quantity":2147483648,"event_id":"a"}': ("a", None, None, "mistyped_field"),
    '{"quantity":[1,{"price":2}],"event_id":"a"}': ("a", None, None, "mistyped_field"),
    '{"price":"3.5","quantity":1,"event_id":"a"}': ("a", 1, None, "mistyped_field"),
    '{"event_id":"a","quantity":2': (None, None, None, "not_an_object"),
    '{"event_id":"a"} and more': (None, None, None, "not_an_object"),
    '{"event_id":"a"},{"event_id":"b"}': (None, None, None, "not_an_object"),
    '[{"event_id":"a"}]': (None, None, None, "not_an_object"),
    '"text"': (None, None, None, "not_an_object"),
    "null": (None, None, None, "not_an_object"),
    " ": (None, None, None, "not_an_object"),
    b"\xff\xfe{": (None, None, None, "not_an_object"),
    "": (None, None, None, "no_payload"),
    None: (None, None, None, "no_payload"),
}


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


TIMESTAMP_CASES = {
    "2025-03-03T10:15:30.123456": utc_datetime(2025, 3, 3, 10, 15, 30, 123456),
    "2025-03-03 10:15:30": utc_datetime(2025, 3, 3, 10, 15, 30),
    "2025-03-03T10:15:30Z": utc_datetime(2025, 3, 3, 10, 15, 30),
    "2025-03-03T23:30:00-02:00": utc_datetime(2025, 3, 4, 1, 30),
    "2025-03-03T10:15+0530": utc_datetime(2025, 3, 3, 4, 45),
    "2025-03-09T02:30:00": utc_datetime(2025, 3, 9, 2, 30),
    "2025-03-03": utc_datetime(2025, 3, 3),
    "2025-02-30T10:00:00": None,
    "2025-03-03T25:00:00": None,
    "10:15:00": None,
    "123456": None,
    "now": None,
    "": None,
    None: None,
}


def test_invalid_value_nulls_one_field_and_malformed_payload_nulls_all(spark):
    messages_df = make_table_df(
        spark,
        TOPIC_MESSAGES,
        [make_message(offset, payload) for offset, payload in enumerate(PAYLOAD_CASES)],
    )
    parsed_df = bronze_rows(messages_df).select(
        "offset", "event_id", "quantity", "price"
    )
    malformed_df = malformed_messages(messages_df).select("offset", "reason")
    expected = [
        (offset, *outcome) for offset, outcome in enumerate(PAYLOAD_CASES.values())
    ]
    assert_same_rows(parsed_df.join(malformed_df, "offset", "left"), expected)


def test_schema_drift_detects_all_json_types(spark):
    payload = '{"a":"1","b":1,"c":1.5,"d":1e999,"e":true,"f":null,"g":{"h":1},"i":[]}'
    drift_df = payload_schema_drift(
        make_table_df(spark, TOPIC_MESSAGES, [make_message(0, payload)])
    )
    expected_types = [
        "string",
        "number",
        "number",
        "number",
        "boolean",
        "null",
        "object",
        "array",
    ]
    assert_same_rows(
        drift_df.select("field_name", "json_type"),
        list(zip("abcdefgi", expected_types)),
    )


def test_timestamp_parsing_defaults_to_utc(spark):
    df = make_df_from_tuples(
        spark, "text string", [(text,) for text in TIMESTAMP_CASES]
    )
    assert (
        dict(to_tuples(df.select("text", parse_iso_timestamp("text"))))
        == TIMESTAMP_CASES
    )


def test_time_buckets_use_utc_before_and_after_epoch(spark):
    timestamps_df = make_df_from_tuples(
        spark,
        "event_timestamp timestamp",
        [(utc_datetime(1969, 12, 31, 23, 59, 59, 999999),), (START_TIME,)],
    )
    assert_same_rows(
        timestamps_df.select(utc_hour(), utc_day(), utc_week(), utc_month()),
        [
            (
                utc_datetime(1969, 12, 31, 23),
                date(1969, 12, 31),
                date(1969, 12, 29),
                date(1969, 12, 1),
            ),
            (START_TIME, date(2025, 3, 3), date(2025, 3, 3), date(2025, 3, 1)),
        ],
    )


def test_ingestion_timestamp_can_be_overridden(spark):
    assert to_tuples(with_ingested_at(spark.range(1), START_TIME)) == [(0, START_TIME)]


def test_sum_money_is_exact_regardless_of_partitioning(spark):
    cents = random.Random(0).choices(range(-5000, 10**7), k=5000)
    amounts_df = make_df_from_tuples(
        spark, "amount double", [(cent / 100,) for cent in cents]
    )
    totals = {
        amounts_df.repartition(num_partitions).agg(sum_money("amount")).first()[0]
        for num_partitions in (1, 3, 8)
    }
    assert totals == {sum(cents) / 100}


def test_sum_money_preserves_sub_cent_large_and_non_finite_values(spark):
    cases = {
        "fine": [1e-7, 2e-7],
        "huge": [1e300, 1e300],
        "nan": [1.0, math.nan],
        "inf": [1.0, math.inf],
    }
    rows = [(name, amount) for name, amounts in cases.items() for amount in amounts] + [
        ("none", None)
    ]
    totals_df = (
        make_df_from_tuples(spark, "name string, amount double", rows)
        .groupBy("name")
        .agg(sum_money("amount"))
    )
    assert_same_rows(
        totals_df,
        [(name, sum(amounts)) for name, amounts in cases.items()] + [("none", 0.0)],
    )


def test_percent_rounds_exact_quotient_half_up(spark):
    pairs_df = spark.range(400_000).selectExpr(
        "id % 100 AS part", "id div 100 + 1 AS whole"
    )
    exact = expr("((part * 20000 + whole) div (2 * whole)) / 100D")
    assert pairs_df.filter(percent("part", "whole") != exact).isEmpty()
    assert to_tuples(spark.range(1).select(percent("1", "id"))) == [(None,)]
