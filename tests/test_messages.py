"""Tests that compare payload parsing with Python's JSON parser.

All payloads are synthetic, and many are deliberately malformed.
"""

import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from dryspell.operators import messages
from dryspell.plans.requests import publish_requests
from dryspell.queries import requests
from dryspell.schemas import MESSAGES, READING_FIELDS, REQUESTS
from dryspell.sources.tables import Table
from dryspell.sources.topics import FolderTopic, from_kafka_records, to_kafka_records
from tests import by_hand, made_up
from tests.support import assert_same_rows, rows_of, runs, stated_in_sql

READING = made_up.make_raw_reading(made_up.make_station(), made_up.START)
VALID_PAYLOAD = made_up.payload(READING)

NUMBERS = """0 -0.0 1.005 1.00499999999999999999 -1.005 999.994 999.995 -999.995 1e2 1E+2 25e-1 1e999 0e99 92.0 61.5
    92.00000000000000000001 2147483647 2147483648 -2147483648 1e-25 01 1. .5 +1 0x10 NaN Infinity -Infinity 1d
    1.00499999999999999999e0 1e-400 92.00000000000000000000000000000001 920e-1 0.092E3 01e1 1e 1.e1 -1e+
    +007.50000000000000 1.004999999999999999999999999999999999999999 {"a":1e1}
    true null [] [1,] {} {"a":1,"a":2} '1' ١٢""".split()
TEXTS = r""""" "null" "é" "\u00e9" "\ud83d\udd25\ud83d\udd25" "ABC" "\"" "\x" "\u12"
    12 1e999 false ["DF"] {"UF":"DF"}""".split()
DATES = [
    "1/1/68",
    "1/1/69",
    "29/2/00",
    "29/02/1900",
    "2024/2/30",
    "0000/1/1",
    "1/1/0001",
]
DATES += ["1/1/024", "1/1/24 ", "١/1/24"]
HOURS = ["0000", "2359 UTC", " 1200  UTC", "12 UTC00", "2400", "1260", "900 UTC"]
HOURS += ["12:00", "1200 utc", "1200\n", "\t1200"]
ENVELOPES = [
    None,
    "",
    "null",
    "12",
    '"text"',
    "{}",
    f" \n{VALID_PAYLOAD}\r\n\t",
    f"\ufeff{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD} trailing",
    f"{VALID_PAYLOAD}{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD}]}}",
    f"[{VALID_PAYLOAD}]",
    f'],"items":[{VALID_PAYLOAD}',
    f'0],"items":[{{}},{VALID_PAYLOAD}',
    f'{VALID_PAYLOAD},{{"_mark":"0"}}],"other":[0',
    f'{VALID_PAYLOAD[:-1]}, "ESTACAO": "a\\": 1e5, \\\\", "ALTITUDE": 1e1}}',
    f"{VALID_PAYLOAD[:-1]},}}",
    f"{VALID_PAYLOAD[:-1]} /* note */}}",
    f'{VALID_PAYLOAD[:-1]}, "other": NaN}}',
    f'{VALID_PAYLOAD[:-1]}, "other": "raw\ttab"}}',
    f'{VALID_PAYLOAD[:-1]}, "UF": null}}',
    f'{VALID_PAYLOAD[:-1]}, "UF": "GO", "uf": 1, "nested": {{"UF": "ZZZ"}}, "_mark": [1], "corrupt": 2}}',
    f'{{"UF": 7, {VALID_PAYLOAD[1:]}',
    VALID_PAYLOAD.replace('"UF"', '"\\u0055F"'),
    VALID_PAYLOAD.replace('"', "'"),
    f'{VALID_PAYLOAD[:-1]}, "padding": "{"x" * 200_000}"}}',
]


def make_corrupted_payloads(count: int) -> list[str]:
    rng = random.Random(3)
    positions = (rng.randrange(len(VALID_PAYLOAD)) for _ in range(count))
    return [
        VALID_PAYLOAD[:pos]
        + rng.choice([*'{}[]",:\\.e-09 ', ""])
        + VALID_PAYLOAD[pos + rng.randrange(2) :]
        for pos in positions
    ]


PAYLOADS = [
    *ENVELOPES,
    *(
        made_up.payload(READING, **{name: literal})
        for name in ("rain_mm", "wind_direction_deg", "humidity", "radiation_kj_m2")
        for number in NUMBERS
        for literal in (number, json.dumps(number), json.dumps(f" {number}"))
    ),
    made_up.payload(READING, rain_mm='"1e-999999999"'),
    *(
        made_up.payload(READING, **{name: text})
        for name in ("state", "station_name")
        for text in TEXTS
    ),
    *(
        made_up.payload(READING | {name: text})
        for name in ("founded", "obs_date")
        for text in DATES
    ),
    *(made_up.payload(READING | {"obs_hour": text}) for text in HOURS),
    made_up.payload(
        READING
        | {
            "humidity": 101,
            "obs_hour": "x",
            "obs_date": "x",
            "region": None,
            "rain_mm": "x",
        }
    ),
    *make_corrupted_payloads(1500),
]


@pytest.fixture(scope="module")
def topic(spark):
    return made_up.create_df(spark, made_up.messages(PAYLOADS), MESSAGES).repartition(4)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_consumer_returns_first_rejection_reason_or_typed_reading(topic, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    parsed_rows = rows_of(messages.parse_readings(topic))
    assert {row["reason"] for row in parsed_rows} == {
        None,
        "malformed",
        "type",
        "missing",
        "date",
        "hour",
        "humidity",
    }
    for row in parsed_rows:
        reason, reading = by_hand.parse_message(row["payload"])
        assert row["reason"] == reason, row["payload"]
        if reading:
            assert [row[name] for name in messages.ACCEPTED_COLUMNS] == [
                reading[name] for name in messages.ACCEPTED_COLUMNS
            ]


def test_publisher_reports_all_invalid_fields(topic):
    for row in rows_of(messages.validate_requests(topic)):
        assert {
            name: row[name] for name in messages.VALIDATION_COLUMNS
        } == by_hand.validate_payload(row["payload"]), row["payload"]
        if row["is_valid"]:
            assert by_hand.parse_message(row["message"]) == by_hand.parse_message(
                row["payload"]
            ), row["payload"]


@runs(requests.publish_readings, "made_up", "sf0.01")
def test_published_messages_preserve_submitted_values(result, folder):
    assert_same_rows(
        result.drop_columns(["message_key", "message"]),
        stated_in_sql("published_values", folder),
    )
    for row in result.to_pylist():
        assert row["message_key"] == row["station_code"]
        assert json.loads(row["message"]) == {
            field.message_key: row[field.name] for field in READING_FIELDS
        }


def test_rejected_requests_are_stored_with_validation_errors(spark, tmp_path):
    payloads = [VALID_PAYLOAD, made_up.payload(READING, humidity="61.5"), VALID_PAYLOAD]
    output_topic = FolderTopic(f"{tmp_path}/topic")
    rejected_table = Table(spark, f"{tmp_path}/rejected")
    publish_requests(
        made_up.create_df(spark, made_up.requests(payloads), REQUESTS),
        output_topic,
        rejected_table,
    )
    assert sorted(row["msg_offset"] for row in rows_of(output_topic.read(spark))) == [
        0,
        2,
    ]
    assert [
        (row["payload"], row["mistyped_fields"])
        for row in rows_of(rejected_table.read())
    ] == [(payloads[1], "humidity")]


def test_kafka_round_trip_preserves_text_and_order_within_partition(spark):
    sent_rows = [
        {"msg_offset": offset, "message_key": "É", "payload": f"ação {offset}"}
        for offset in range(4)
    ]
    records_df = to_kafka_records(
        made_up.create_df(
            spark, sent_rows, "msg_offset bigint, message_key string, payload string"
        )
    )
    broker_rows = [
        row | {"partition": i % 2, "offset": i // 2}
        for i, row in enumerate(rows_of(records_df))
    ]
    assert {row["key"] for row in broker_rows} == {"É".encode()}
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    received_df = from_kafka_records(
        made_up.create_df(spark, broker_rows, schema)
    ).dropDuplicates(["msg_offset"])
    assert [row["payload"] for row in rows_of(received_df.sort("msg_offset"))] == [
        row["payload"] for row in sent_rows
    ]


def test_kafka_records_are_partitioned_by_key_and_sorted_by_offset(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sent_df = spark.range(500).selectExpr(
        "id AS msg_offset", "string(id % 9) AS message_key", "string(id) AS payload"
    )
    records = (
        to_kafka_records(sent_df.repartition(7))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    for key in range(9):
        key_records = [record for record in records if int(record.key) == key]
        assert len({record.task for record in key_records}) == 1
        assert [int(record.value) for record in key_records] == list(range(key, 500, 9))
