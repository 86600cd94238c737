"""Row-by-row reference implementations of parsing, the index, features and the network, to verify the Spark code."""

import json
import math
import re
import statistics
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from dryspell.schemas import READING_FIELDS, Field

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INVALID = object()

INPUT_COLUMNS = ("rain_mm", "temp_max", "temp_min", "humidity", "nesterov")
RISK_CLASSES = ("Fraco", "Grande", "Médio", "Nenhum", "Perigosíssimo")
HIGH_RISK_CLASSES = ("Grande", "Perigosíssimo")
HORIZONS = (1, 6, 12)
FEATURES = [
    *INPUT_COLUMNS,
    *(f"{name}_lag_{lag}" for lag in (1, 3, 6) for name in INPUT_COLUMNS),
    *(
        f"{name}_{stat}_{size}h"
        for size in (3, 6)
        for name in INPUT_COLUMNS
        for stat in ("mean", "std")
    ),
]


def parse_json_object(payload: str | None) -> dict | None:
    try:
        body = json.loads(
            payload, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        return None
    return body if isinstance(body, dict) else None


def cast_number(number: Decimal, sql_type: str):
    """Cast the number to `sql_type`, or return `INVALID` if the type cannot represent it."""
    if sql_type == "double":
        return float(number) if math.isfinite(number) else INVALID
    if sql_type == "int":
        return (
            int(number)
            if -(2**31) <= number < 2**31 and number == int(number)
            else INVALID
        )
    precision, scale = map(int, re.findall(r"\d+", sql_type))
    unit = Decimal(10) ** -scale
    return (
        number.quantize(unit, ROUND_HALF_UP)
        if number.copy_abs() < 10**precision * unit - unit / 2
        else INVALID
    )


def parse_json_field(body: dict, field: Field):
    value = body.get(field.message_key)
    if value is None or (field.name, value) == ("radiation_kj_m2", "null"):
        return None
    if field.type == "string":
        return value if isinstance(value, str) else INVALID
    if isinstance(value, Decimal) or (
        isinstance(value, str) and re.fullmatch(NUMBER_PATTERN, value)
    ):
        return cast_number(Decimal(value), field.type)
    return INVALID


def validate_payload(payload: str | None) -> dict:
    """Validate a payload against the publishing schema."""
    body = parse_json_object(payload)
    fields = (
        []
        if body is None
        else [f._replace(type="double") if "(" in f.type else f for f in READING_FIELDS]
    )
    errors = {
        "missing_fields": [f.name for f in fields if f.message_key not in body],
        "null_fields": [
            f.name
            for f in fields
            if body.get(f.message_key, 0) is None and f.name != "radiation_kj_m2"
        ],
        "mistyped_fields": [
            f.name for f in fields if parse_json_field(body, f) is INVALID
        ],
    }
    is_valid = body is not None and not any(errors.values())
    return {"is_valid": is_valid, "malformed": body is None} | {
        check: ",".join(names) for check, names in errors.items()
    }


def parse_date(text: str):
    for pattern, date_format in (
        (r"..?/..?/..", "%d/%m/%y"),
        (r"..?/..?/....", "%d/%m/%Y"),
        (r"..../..?/..?", "%Y/%m/%d"),
    ):
        if re.fullmatch(pattern.replace(".", "[0-9]"), text):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def parse_message(payload: str | None) -> tuple[str | None, dict | None]:
    """Return `(rejection_reason, None)` for an invalid message, or `(None, reading)` for a valid one."""
    if (body := parse_json_object(payload)) is None:
        return "malformed", None
    reading = {field.name: parse_json_field(body, field) for field in READING_FIELDS}
    if INVALID in reading.values() or len(reading["state"] or "") > 2:
        return "type", None
    if None in list(reading.values())[:10]:
        return "missing", None
    founded = parse_date(reading["founded"])
    obs_date = parse_date(reading["obs_date"])
    if None in (founded, obs_date):
        return "date", None
    hour = reading["obs_hour"].replace(" UTC", "").strip(" ")
    if not re.fullmatch("[0-9]{4}", hour) or hour[:2] > "23" or hour[2:] > "59":
        return "hour", None
    if any(
        not 0 <= (reading[name] or 0) <= 100
        for name in ("humidity", "humidity_max", "humidity_min")
    ):
        return "humidity", None
    observed_at = datetime(
        obs_date.year,
        obs_date.month,
        obs_date.day,
        int(hour[:2]),
        int(hour[2:]),
        tzinfo=UTC,
    )
    return None, reading | {"founded": founded, "observed_at": observed_at}


def next_index(index: float, reading: dict) -> float:
    rain = reading["rain_mm"]
    temp_max = reading["temp_max"]
    humidity = reading["humidity"]
    if None in (rain, temp_max, humidity) or float(temp_max) <= -237.3 or rain > 10:
        return 0.0
    temp_max = float(temp_max)
    decay_factor = 1 if rain <= 2 else 0.5 if rain <= 5 else 0.25 if rain <= 8 else 0.1
    increment = (
        6.11
        * 10 ** (7.5 * temp_max / (237.3 + temp_max))
        * (1 - humidity / 100)
        * temp_max
    )
    return min(10000.0, max(0.0, decay_factor * index + increment))


def round_index(index: float) -> float:
    return float(Decimal(index).quantize(Decimal("0.0001"), ROUND_HALF_UP))


def risk(index: float) -> str:
    return ("Nenhum", "Fraco", "Médio", *HIGH_RISK_CLASSES)[
        sum(index > threshold for threshold in (300, 500, 1000, 4000))
    ]


def features(history: list[dict]) -> dict:
    """Compute the features for the last reading in a series."""
    feature_values = {}
    for name in INPUT_COLUMNS:
        values = [None] * 6 + [
            None if row[name] is None else float(row[name]) for row in history[-7:]
        ]
        feature_values |= {name: values[-1]} | {
            f"{name}_lag_{lag}": values[-1 - lag] for lag in (1, 3, 6)
        }
        for size in (3, 6):
            window = values[-size:]
            feature_values[f"{name}_mean_{size}h"] = (
                None if None in window else statistics.fmean(window)
            )
            feature_values[f"{name}_std_{size}h"] = (
                None if None in window else statistics.stdev(window)
            )
    return feature_values


class Network:
    def __init__(self, record: dict):
        self.version = record["model_version"]
        self.registered_at = record["registered_at"]
        self.mean = np.array(record["scaler_mean"])
        self.scale = np.array(record["scaler_scale"])
        self.layers = [
            np.reshape(record["hidden_weights"], (128, 40)),
            np.array(record["hidden_bias"]),
            np.reshape(record["head_weights"], (3, 5, 128)),
            np.reshape(record["head_bias"], (3, 5)),
        ]

    def logits(self, row: dict) -> np.ndarray:
        scaled = (np.array([row[name] for name in FEATURES]) - self.mean) / self.scale
        return (
            self.layers[2] @ np.maximum(self.layers[0] @ scaled + self.layers[1], 0)
            + self.layers[3]
        )

    def forecast(self, row: dict) -> dict:
        if any(row[name] is None for name in FEATURES):
            return {f"risk_{horizon}h": None for horizon in HORIZONS}
        return {
            f"risk_{horizon}h": RISK_CLASSES[logits.argmax()]
            for horizon, logits in zip(HORIZONS, self.logits(row))
        }

    def loss(self, example: dict, horizon: int) -> float:
        logits = self.logits(example)[HORIZONS.index(horizon)]
        logits = logits - logits.max()
        return (
            math.log(np.exp(logits).sum())
            - logits[RISK_CLASSES.index(example[f"risk_t{horizon}h"])]
        )

    def train(self, examples: list[dict], steps: int) -> list[list[float]]:
        """Run full-batch Adam without dropout. Return each head's loss before the first step and after every step."""
        inputs = (
            np.array([[row[name] for name in FEATURES] for row in examples]) - self.mean
        ) / self.scale
        targets = np.eye(5)[
            [
                [RISK_CLASSES.index(row[f"risk_t{horizon}h"]) for horizon in HORIZONS]
                for row in examples
            ]
        ]
        first_moment = [0] * 4
        second_moment = [0] * 4
        losses = []
        for step in range(1, steps + 2):
            hidden = np.maximum(inputs @ self.layers[0].T + self.layers[1], 0)
            logits = np.einsum("nu,hcu->nhc", hidden, self.layers[2]) + self.layers[3]
            log_probs = logits - np.logaddexp.reduce(logits, axis=2, keepdims=True)
            losses.append((-(log_probs * targets).sum(axis=2).mean(axis=0)).tolist())
            d_logits = (np.exp(log_probs) - targets) / len(examples)
            d_hidden = np.einsum("nhc,hcu->nu", d_logits, self.layers[2]) * (hidden > 0)
            grads = [
                d_hidden.T @ inputs,
                d_hidden.sum(axis=0),
                np.einsum("nhc,nu->hcu", d_logits, hidden),
                d_logits.sum(axis=0),
            ]
            for layer, grad in enumerate(grads):
                first_moment[layer] = 0.9 * first_moment[layer] + 0.1 * grad
                second_moment[layer] = 0.999 * second_moment[layer] + 0.001 * grad**2
                update = (
                    first_moment[layer]
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment[layer] / (1 - 0.999**step)) + 1e-8)
                )
                self.layers[layer] = self.layers[layer] - 0.001 * update
        return losses
