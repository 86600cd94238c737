"""Tests that compare model inference queries with row-by-row reference implementations."""

import json
import math
import re
from collections import defaultdict
from functools import cache
from operator import itemgetter
from statistics import fmean

from dryspell.queries import requests, streams
from dryspell.schemas import FACT_MEASURES, STATION_COLUMNS
from tests import by_hand
from tests.by_hand import FEATURES, HIGH_RISK_CLASSES, Network
from tests.support import assert_same_rows, read_input_rows, runs, stated_in_sql

DATASETS = ("made_up", "sf0.001")
FORECAST_KEY = itemgetter("region", "state", "station_name")
FACT_KEY = itemgetter("observed_at", "station_id")


def get_reference_rows(name: str, folder: str) -> list[dict]:
    return stated_in_sql(name, folder).to_pylist()


def group_rows(rows: list[dict], key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def load_networks(folder: str) -> list[Network]:
    return [
        Network(record)
        for record in sorted(
            read_input_rows("model_versions", folder), key=itemgetter("model_version")
        )
    ]


def scored(rows: list[dict], folder: str) -> list[dict]:
    latest_network = load_networks(folder)[-1]
    return [
        row | latest_network.forecast(row) | {"model_version": latest_network.version}
        for row in rows
    ]


@cache
def scored_examples(folder: str) -> list[dict]:
    facts = {
        FACT_KEY(fact): fact for fact in get_reference_rows("described_facts", folder)
    }
    return scored(
        [
            facts[FACT_KEY(example)] | example
            for example in get_reference_rows("training_set", folder)
        ],
        folder,
    )


def get_label_prediction_pairs(
    examples: list[dict], horizon: int
) -> list[tuple[str, str]]:
    return [(row[f"risk_t{horizon}h"], row[f"risk_{horizon}h"]) for row in examples]


def share(count: int, total: int) -> float | None:
    return count / total if total else None


@cache
def alerts_message_by_message(folder: str) -> dict[tuple, dict]:
    """Return the first high-risk forecast for each streamed reading.

    The index and forecasts for a station code are recomputed after each of its messages.
    """
    station_codes = {
        row["station_id"]: row["station_code"]
        for row in get_reference_rows("stations_after_messages", folder)
    }
    readings = {
        FACT_KEY(row): row for row in get_reference_rows("current_readings", folder)
    }
    latest_network = load_networks(folder)[-1]
    alerts = {}
    for message in sorted(
        get_reference_rows("keyed_messages", folder), key=itemgetter("msg_offset")
    ):
        readings[FACT_KEY(message)] = message
        index_by_station, history = defaultdict(float), []
        for key in sorted(
            key for key in readings if station_codes[key[1]] == message["station_code"]
        ):
            index_by_station[key[1]] = by_hand.next_index(
                index_by_station[key[1]], readings[key]
            )
            history.append(
                readings[key]
                | {"nesterov": by_hand.round_index(index_by_station[key[1]])}
            )
            if "msg_offset" in readings[key] and key not in alerts:
                if (forecast := latest_network.forecast(by_hand.features(history)))[
                    "risk_1h"
                ] in HIGH_RISK_CLASSES:
                    alerts[key] = history[-1] | forecast
    return alerts


def get_expected_responses(folder: str) -> list[dict]:
    facts_by_code = group_rows(
        sorted(get_reference_rows("described_facts", folder), key=FACT_KEY),
        itemgetter("station_code"),
    )
    expected = []
    for request in read_input_rows("reading_requests", folder):
        reason, reading = by_hand.parse_message(request["payload"])
        if reason is None and by_hand.validate_payload(request["payload"])["is_valid"]:
            history = [
                fact
                for fact in facts_by_code[reading["station_code"]]
                if fact["observed_at"] < reading["observed_at"]
            ]
            index = by_hand.next_index(
                history[-1]["index_state"] if history else 0, reading
            )
            reading["nesterov"] = by_hand.round_index(index)
            expected.append(request | reading | by_hand.features([*history, reading]))
    return scored(expected, folder)


@runs(requests.forecast_all_horizons, "made_up", "sf0.01")
def test_request_forecasts_use_station_history(result, folder):
    assert_same_rows(result, get_expected_responses(folder))


@runs(requests.submit_to_warehouse, *DATASETS, "empty")
def test_each_submission_returns_outcome_and_final_fact(result, folder):
    station_key = itemgetter(*STATION_COLUMNS)
    expected = []
    stations = sorted(
        read_input_rows("silver_stations", folder),
        key=itemgetter("station_id"),
        reverse=True,
    )
    stored_readings = group_rows(
        get_reference_rows("current_readings", folder), itemgetter("station_id")
    )
    series = {
        station_key(row): {
            fact["observed_at"]: fact for fact in stored_readings[row["station_id"]]
        }
        for row in stations
    }
    for request in sorted(
        read_input_rows("reading_requests", folder), key=itemgetter("request_id")
    ):
        reason, reading = by_hand.parse_message(request["payload"])
        expected.append(dict.fromkeys(result.column_names) | request)
        if not by_hand.validate_payload(request["payload"])["is_valid"]:
            expected[-1]["outcome"] = "rejected"
        elif reason:
            expected[-1]["outcome"] = "quarantined"
        else:
            expected[-1]["outcome"] = "superseded"
            expected[-1] |= {
                name: reading[name] for name in ("station_code", "observed_at")
            }
            series.setdefault(station_key(reading), {})[reading["observed_at"]] = (
                reading | {"answer": expected[-1]}
            )
    for readings in series.values():
        index = 0.0
        for _, reading in sorted(readings.items()):
            index = by_hand.next_index(index, reading)
            fact = {
                "outcome": "stored",
                "nesterov": by_hand.round_index(index),
                "risk": by_hand.risk(index),
            }
            reading.get("answer", {}).update(
                fact, **{name: reading[name] for name in FACT_MEASURES}
            )
    assert_same_rows(result, expected)


def feature_message(message: dict) -> dict:
    try:
        body = json.loads(message["payload"])
        values = {name: str(body.get(name)) for name in FEATURES}
    except (TypeError, ValueError, AttributeError):
        body, values = {}, dict.fromkeys(FEATURES, "")
    vector = {
        name: float(text) if re.fullmatch(by_hand.NUMBER_PATTERN, text) else None
        for name, text in values.items()
    }
    station_code = (
        body["station_code"] if isinstance(body.get("station_code"), str) else None
    )
    return (
        message
        | vector
        | {"station_code": station_code, "scored": None not in vector.values()}
    )


@runs(streams.stream_score_topic, *DATASETS)
def test_each_feature_message_gets_one_response(result, folder):
    assert_same_rows(
        result,
        scored(
            [
                feature_message(row)
                for row in read_input_rows("feature_messages", folder)
            ],
            folder,
        ),
    )


@runs(streams.forecast_topic_service, *DATASETS, "empty")
def test_service_replies_once_per_input_on_both_topics(result, folder):
    responses = {row["request_id"]: row for row in get_expected_responses(folder)}
    request_ids = [
        row["request_id"] for row in read_input_rows("reading_requests", folder)
    ]
    inputs = [
        ("reading", request_id, responses.get(request_id, {}))
        for request_id in request_ids
    ]
    scored_vectors = scored(
        [feature_message(row) for row in read_input_rows("feature_messages", folder)],
        folder,
    )
    expected = []
    for kind, input_id, response in inputs + [
        ("features", row["msg_offset"], row) for row in scored_vectors
    ]:
        reply = dict.fromkeys(result.column_names) | response
        reply |= {"input_kind": kind, "input_id": input_id, "status": "scored"}
        if not reply["risk_1h"]:
            reply |= {
                "status": (
                    "incomplete" if response and kind == "reading" else "rejected"
                ),
                "model_version": None,
            }
        expected.append(reply)
    assert_same_rows(result, expected)


@runs(streams.stream_model_rollover, *DATASETS)
def test_message_is_scored_by_model_version_active_at_arrival(result, folder):
    expected, networks = [], load_networks(folder)
    for message in filter(
        itemgetter("scored"),
        map(feature_message, read_input_rows("feature_messages", folder)),
    ):
        prediction = dict.fromkeys(["model_version", "risk_1h", "risk_6h", "risk_12h"])
        for network in networks:
            if network.registered_at <= message["arrived_at"]:
                prediction = {"model_version": network.version} | network.forecast(
                    message
                )
        expected.append(message | prediction)
    assert len({row["model_version"] for row in expected}) > 2
    assert_same_rows(result, expected)
