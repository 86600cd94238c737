"""Synthetic test data for a small station network, including deliberate edge cases and malformed rows."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dryspell.functions.risk import RISK_CLASSES
from dryspell.operators.features import FEATURES
from dryspell.schemas import (
    FORECAST_KEY,
    FORECAST_RISKS,
    MEASURE_FIELDS,
    MEASURE_COLUMNS,
    READING_FIELDS,
    STATION_COLUMNS,
)
from dryspell.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 1, 30, tzinfo=UTC)
HOUR = timedelta(hours=1)
STORED_HOURS = 70


def to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table with a DDL schema. Missing columns are null; decimal columns are converted to Decimal."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    converted_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, arrow_schema)


def create_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def make_station(code: str = "A001", name: str = "SÃO JOÃO", **overrides) -> dict:
    values = ("CO", "DF", name, code, -15.25, -47.75, 1160.96, date(2000, 5, 7))
    return dict(zip(STATION_COLUMNS, values)) | overrides


def make_weather(**overrides) -> dict:
    """Build hourly measurements. The defaults (no rain, 30 °C, 60% humidity) add 509.2996 to the Nesterov index."""
    defaults = {
        field.name: 50 if field.type == "int" else 12.5 for field in MEASURE_FIELDS
    }
    return (
        defaults
        | {"rain_mm": 0, "temp_max": 30, "temp_min": 20, "humidity": 60}
        | overrides
    )


def make_raw_reading(place: dict, observed_at: datetime, **overrides) -> dict:
    """Build a reading with all 27 fields in the raw source format."""
    time_fields = {
        "founded": f"{place['founded']:%d/%m/%y}",
        "obs_date": f"{observed_at:%Y/%m/%d}",
        "obs_hour": f"{observed_at:%H%M} UTC",
    }
    return (
        {name: place[name] for name in STATION_COLUMNS}
        | time_fields
        | make_weather()
        | overrides
    )


def payload(reading: dict, **raw_overrides: str) -> str:
    """Serialize a reading to JSON. Values in `raw_overrides` are inserted verbatim."""
    values = {
        name: json.dumps(value) for name, value in reading.items()
    } | raw_overrides
    return (
        "{"
        + ", ".join(
            f'"{f.message_key}": {values[f.name]}'
            for f in READING_FIELDS
            if f.name in values
        )
        + "}"
    )


def messages(payloads: list[str | None]) -> list[dict]:
    return [
        {
            "msg_offset": offset,
            "arrived_at": START + 72 * HOUR + timedelta(seconds=offset * 97.3),
            "payload": text,
        }
        for offset, text in enumerate(payloads)
    ]


def requests(payloads: list[str | None]) -> list[dict]:
    return [
        {"request_id": request_id, "received_at": START, "payload": text}
        for request_id, text in enumerate(payloads)
    ]


def format_file_line(reading: dict) -> str:
    cells = (reading[name] for name in ("obs_date", "obs_hour", *MEASURE_COLUMNS))
    return ";".join(
        "" if cell is None else str(cell).replace(".", ",") for cell in cells
    )


def make_station_file(
    place: dict, lines: list[str], newline: str = "\n", **overrides
) -> bytes:
    fields = make_raw_reading(place, START) | overrides
    preamble = [
        f"{name}:;{str(fields[name]).replace('.', ',')}" for name in STATION_COLUMNS
    ]
    return newline.join([*preamble, "header", *lines, ""]).encode("latin-1")


def make_model_record(version: int, registered_at: datetime = START) -> dict:
    rng = np.random.default_rng(version)
    scale = np.array(
        [3000.0 if name.startswith("nesterov") else 15.0 for name in FEATURES]
    )
    param_sizes = {
        "hidden_weights": 5120,
        "hidden_bias": 128,
        "head_weights": 1920,
        "head_bias": 15,
    }
    return {
        "model_version": version,
        "registered_at": registered_at,
        "scaler_mean": (scale * rng.uniform(-1, 1.5, 40)).tolist(),
        "scaler_scale": scale.tolist(),
        **{
            name: rng.normal(0, 0.3, size).tolist()
            for name, size in param_sizes.items()
        },
    }


STATIONS = {
    -3: make_station("A001", "SÃO JOÃO"),
    0: make_station("A001", "SÃO JOÃO"),
    2: make_station("A001", "VILA NOVA", latitude=-15.75, longitude=-47.25),
    5: make_station("B002", "VILA NOVA", latitude=-16.25, longitude=-46.75),
    6: make_station("B002", "vila nova ", latitude=-16.75, longitude=-47.25),
    9: make_station("", "", region="", state="", latitude=0, longitude=-0.000001),
    10: make_station(
        "\U0001f525",
        "VILA NOVA",
        region="N",
        state="AM",
        latitude=2.5,
        founded=date(1969, 1, 1),
    ),
    11: make_station(
        "\uff21", "SA\u0303O JOA\u0303O", region="N", state="AM", latitude=2.999999
    ),
    40: make_station("IDLE", 'A; "B", C' * 40),
}
NEW_STATIONS = [
    make_station("N001", "NOVA", state="GO"),
    make_station("A001", "São João"),
    make_station("B002", "VILA NOVA", altitude=7),
]


def _generate_weather(rng: random.Random) -> dict:
    values = make_weather(
        rain_mm=rng.choice([0] * 40 + [0.2, 2, 2.01, 5, 5.01, 8, 8.01, 10, 10.01, -1]),
        temp_max=rng.choice(
            [round(rng.uniform(-4, 38), 1)] * 90 + [-237.3, -237.29, -999.99, 120]
        ),
        temp_min=round(rng.uniform(-8, 25), 1),
        humidity=rng.choice([rng.randint(15, 99)] * 9 + [100]),
        radiation_kj_m2=rng.choice([None, None, -9999, 812.25]),
    )
    return {
        name: None if rng.random() < 0.008 else value for name, value in values.items()
    }


def _generate_stored_readings(rng: random.Random) -> list[dict]:
    keys = [
        (station_id, START + hour * HOUR)
        for station_id in (-3, 2, 6, 9, 10, 41)
        for hour in range(STORED_HOURS)
        if rng.random() > 0.06
    ]
    keys += [(0, START + hour * HOUR) for hour in (3, 90)]
    keys += [
        (5, START + timedelta(seconds=rng.uniform(0, STORED_HOURS * 3600)))
        for _ in range(400)
    ]
    keys += [
        (5, START + 9 * HOUR + timedelta(microseconds=7 * tick)) for tick in range(120)
    ]
    keys += [
        (11, datetime(1969, 12, 31, 22, 30, 0, 5, UTC) + step * 1.5 * HOUR)
        for step in range(4)
    ]
    rows = [
        {"station_id": station_id, "observed_at": observed_at, **_generate_weather(rng)}
        for station_id, observed_at in keys
    ]
    stuck_sensor_values = {"humidity": 44}
    rows = [
        (
            row | stuck_sensor_values
            if START + 20 * HOUR <= row["observed_at"] <= START + 32 * HOUR
            else row
        )
        for row in rows
    ]
    rows += rng.sample(rows, 15) + [
        row | _generate_weather(rng) for row in rng.sample(rows, 25)
    ]
    rng.shuffle(rows)
    return [row | {"reading_id": 3 * i} for i, row in enumerate(rows)]


def _generate_new_readings(rng: random.Random) -> list[dict]:
    """Generate readings that follow the stored ones, mixed with duplicates, corrections and late arrivals."""
    stations = [STATIONS[station_id] for station_id in (-3, 2, 5, 9, 10)] + NEW_STATIONS
    readings = []
    for hour in range(STORED_HOURS, STORED_HOURS + 18):
        for station in stations[: -2 if hour > STORED_HOURS + 8 else None]:
            readings.append(
                make_raw_reading(station, START + hour * HOUR, **_generate_weather(rng))
            )
            if rng.random() < 0.2:
                backdated_at = (
                    START + (hour - rng.choice([0, 0.5, 1, 12.5, 30, 9000])) * HOUR
                )
                readings.append(
                    rng.choice(
                        [
                            readings[-1],
                            *[
                                make_raw_reading(
                                    station, backdated_at, **_generate_weather(rng)
                                )
                            ]
                            * 3,
                        ]
                    )
                )
    return readings


def _generate_payloads(rng: random.Random) -> list[str | None]:
    readings = _generate_new_readings(rng)
    base_reading = readings[40]
    edge_case_values = {
        "rain_mm": [
            '"2.5"',
            "1.005",
            "25e-1",
            "999.995",
            '"2,5"',
            "true",
            "[1]",
            "null",
            '"null"',
        ],
        "humidity": ["92.0", '"92"', "61.5", "101", "-1", "3000000000"],
        "radiation_kj_m2": ['"null"', '"NaN"', '""'],
        "state": ['"DFX"', "12", "null"],
        "latitude": ["-15.2500004", '"x"'],
        "founded": ['"7/5/2000"', '"2000-05-07"', '""'],
        "obs_date": ['"30/02/24"', '"2/2/24"'],
        "obs_hour": ['"2400"', '"12:00"', '" 0730 UTC "', '"0730 utc"'],
    }
    payloads = [payload(reading) for reading in readings]
    edge_case_payloads = [
        payload(base_reading, **{name: value})
        for name, values in edge_case_values.items()
        for value in values
    ]
    edge_case_payloads += [
        None,
        "",
        "{}",
        "[]",
        payloads[0][:-9],
        f"[{payloads[0]}]",
        payloads[9].replace(", ", ",\n"),
        payloads[3].lower(),
    ]
    edge_case_payloads += [
        payload(
            {name: value for name, value in base_reading.items() if name != "temp_max"}
        )
    ]
    edge_case_payloads += [
        payloads[50][:-1] + ', "extra": {"UF": 1}, "PRECIPITACAO_TOTAL_HORARIO_mm": 7}'
    ]
    for text in edge_case_payloads:
        payloads.insert(rng.randrange(60, len(payloads)), text)
    return payloads


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = _generate_new_readings(rng)
    edge_case_values = {
        "founded": ["7/5/2000", "2000/5/07", " 07/05/00", "", None],
        "obs_date": ["29/2/24", "29/02/2023", "2024/1/30\n", "20240130", None],
        "obs_hour": [
            "07:30",
            "07:30:15",
            "0730 UTC UTC",
            "730",
            "24:00",
            "07:3015",
            "",
            None,
        ],
        "humidity_min": [-1, 0, 100, 101, None],
        "station_name": ["", None],
        "altitude": [None],
        "state": [None],
    }
    rows += [
        rng.choice(rows) | {name: value}
        for name, values in edge_case_values.items()
        for value in values
    ] + [{}]
    rng.shuffle(rows)
    return [row | {"load_seq": 2 * i} for i, row in enumerate(rows)]


def _files(rng: random.Random) -> list[dict]:
    station = STATIONS[-3]
    relocated_station = STATIONS[2]

    def generate_lines(start_hour: int, count: int) -> list[str]:
        return [
            format_file_line(
                make_raw_reading(
                    station, START + (start_hour + n) * HOUR, **_generate_weather(rng)
                )
            )
            for n in range(count)
        ]

    def make_line(hour: int, **overrides) -> str:
        return format_file_line(
            make_raw_reading(station, START + hour * HOUR, **overrides)
        )

    edge_case_lines = [
        "",
        "too;short",
        make_line(1).rpartition(";")[0],
        make_line(2) + ";;extra",
        make_line(
            3,
            rain_mm=".9",
            temp_max=" 21.005\t",
            temp_min='"-.004"',
            humidity="+7",
            obs_date="\xa030/1/24 ",
        ),
        make_line(4, rain_mm="1e1", temp_air='""', obs_hour="04:00:30"),
        make_line(5, wind_gust_ms='"a;b"').rpartition(";")[0],
        make_line(6, humidity=101),
        make_line(7, obs_date="no date"),
        make_line(8, obs_hour=None),
    ]
    invalid_lines = [
        make_line(1, temp_max="abc", humidity="92.0"),
        make_line(2, rain_mm=" ", temp_min=-9999),
        make_line(3, humidity=2**31),
    ]
    contents = {
        "2024/a.csv": make_station_file(station, generate_lines(0, 60)),
        "2024/b é+%20.CSV": make_station_file(
            station, generate_lines(50, 25) + generate_lines(74, 1), "\r\n"
        ),
        "_hidden/.also.csv": make_station_file(
            relocated_station, generate_lines(20, 45)
        )[:-1],
        "../up/a:b[1]*.Csv": make_station_file(
            station, edge_case_lines, founded="2000/5/7"
        ),
        "/rooted//twice.csv": make_station_file(
            station, generate_lines(74, 3), station_name='"A; ""B"""', founded="soon"
        ),
        "2024/a copy.csv": make_station_file(station, generate_lines(0, 60)),
        "bad cells.csv": make_station_file(
            station, generate_lines(0, 2) + invalid_lines
        ),
        "bad latitude.csv": make_station_file(
            station, generate_lines(0, 2) + invalid_lines, latitude="n/a"
        ),
        "long state.csv": make_station_file(station, generate_lines(0, 2), state="DFX"),
        "no second cell.csv": make_station_file(station, generate_lines(0, 2)).replace(
            b"region:;CO", b"region"
        ),
        "header only.csv": make_station_file(station, []),
        "no header.csv": make_station_file(station, []).removesuffix(b"header\n"),
        "zero.csv": b"",
        "zero.txt": b"",
        "a.csv.bak": make_station_file(station, generate_lines(0, 2)),
    }
    return [
        {"file_path": path, "modified_at": START - i // 2 * HOUR, "file_bytes": content}
        for i, (path, content) in enumerate(contents.items(), 1)
    ]


def _generate_forecast(place: dict, rng: random.Random) -> dict:
    risk_classes = [*RISK_CLASSES * 3, None, "grande", "Grande ", "Perigosi\u0301ssimo"]
    return {
        **{name: place[name] for name in FORECAST_KEY},
        "latitude": rng.choice([None, -18.2, -18, 0.5]),
        "longitude": round(rng.uniform(-48, -47), 6),
        "altitude": rng.choice([None, 12.5]),
        "nesterov": rng.choice([None, 0, 300, 300.0001, 500, 1000, 4000, 4000.0001]),
        **{name: rng.choice(risk_classes) for name in FORECAST_RISKS},
    }


def _generate_responses(rng: random.Random) -> list[dict]:
    stations = [STATIONS[-3], STATIONS[9], *NEW_STATIONS]
    keys = [
        {"reply_id": reply_id, "observed_at": START + rng.randrange(30) * HOUR}
        for reply_id in range(150)
    ]
    rows = [key | _generate_forecast(rng.choice(stations), rng) for key in keys]
    return rows + rng.sample(rows, 20)


def _generate_feature_payloads(rng: random.Random) -> list[str | None]:
    def make_vector(**overrides) -> dict:
        values = {
            name: rng.uniform(0, 9000 if name.startswith("nesterov") else 40)
            for name in FEATURES
        }
        return {"station_code": "A001"} | values | overrides

    vectors = [make_vector() for _ in range(40)]
    vectors += [
        make_vector(rain_mm=value)
        for value in ("2.5", "-.5e1", None, "NaN", "n/a", True, [1.0])
    ]
    vectors += [make_vector(station_code=code) for code in (None, 7, "")] + [
        {"station_code": "A002"}
    ]
    rng.shuffle(vectors)
    return [
        *map(json.dumps, vectors),
        None,
        "",
        json.dumps(make_vector())[:-1],
        json.dumps([make_vector()]),
    ]


def generate_input_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    timestamps = [START + hour * HOUR for hour in (*range(60), 3, 4)]
    time_rows = [
        {"obs_date": ts.date(), "obs_hour": f"{ts:%H:%M:%S}"} for ts in timestamps
    ]
    time_rows.append({"obs_date": (START + 61 * HOUR).date(), "obs_hour": "13:00"})
    rng.shuffle(time_rows)
    feature_messages = messages(_generate_feature_payloads(rng))
    return {
        "silver_stations": [
            station | {"station_id": station_id}
            for station_id, station in STATIONS.items()
        ],
        "silver_times": [row | {"time_id": 5 * i} for i, row in enumerate(time_rows)],
        "silver_readings": _generate_stored_readings(rng),
        "bronze_readings": _generate_bronze_rows(rng),
        "station_files": _files(rng),
        "reading_messages": messages(_generate_payloads(rng)),
        "reading_requests": requests(_generate_payloads(rng)),
        "feature_messages": feature_messages,
        "model_versions": [
            make_model_record(version, feature_messages[offset]["arrived_at"])
            for version, offset in ((2, 8), (12, 30), (9, 20), (7, 25))
        ],
        "station_forecasts": [
            _generate_forecast(STATIONS[station_id], rng)
            for station_id in (-3, 6, 9, 40)
        ],
        "forecast_replies": _generate_responses(rng),
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any table missing from `tables` is written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
