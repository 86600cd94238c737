"""Report tests on small synthetic series with manually calculated expected results.

An hour of default weather adds 509.2996 to the index.
"""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.types import StructType

from dryspell.operators import fire_index, repairs
from dryspell.operators.series import MIN_SLICE_ROWS_SETTING, Series
from dryspell.reports import index_dynamics, maps, quality, stations
from dryspell.schemas import FACTS, READING_LOG, STATIONS
from tests import by_hand, made_up
from tests.support import assert_same_rows, rows_of


def at(hour: float) -> datetime:
    return made_up.START + hour * made_up.HOUR


@pytest.fixture(params=["whole", "cut"])
def readings(request, spark, setting):
    """Return a factory that builds a series for station 1 from per-hour overrides of the default weather."""
    setting(MIN_SLICE_ROWS_SETTING, 3 if request.param == "cut" else 1000)

    def make_series(overrides_by_hour: dict[float, dict]) -> Series:
        rows = [
            made_up.make_weather(**overrides)
            | {"station_id": 1, "observed_at": at(hour)}
            for hour, overrides in overrides_by_hour.items()
        ]
        return Series.of(made_up.create_df(spark, rows, READING_LOG), ["station_id"])

    return make_series


def assert_rows(actual_df, schema_ddl: str, *rows: tuple) -> None:
    schema = StructType.fromDDL(schema_ddl)
    assert actual_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows(
        actual_df,
        made_up.to_arrow_table(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema_ddl
        ),
    )


def test_stuck_sensor_requires_consecutive_unsaturated_readings(readings):
    temp_by_hour = {
        0: 21,
        1: 21,
        2: 21,
        3: 21,
        5: 21,
        6: 22,
        400: 22,
        401: 23,
        402: 23,
        403: 23,
        404: None,
        405: 23,
    }
    series = readings(
        {
            hour: {
                "temp_max": temp_by_hour[hour],
                "humidity": 100 if hour < 400 else 55,
            }
            for hour in temp_by_hour
        }
    )
    assert_rows(
        quality.stuck_sensors(series),
        "station_id long, field_name string, started_at timestamp, ended_at timestamp, readings long, "
        "stuck_value double",
        (1, "temp_max", at(0), at(3), 4, 21),
        (1, "humidity", at(400), at(405), 6, 55),
    )


def test_episodes_end_on_lower_risk_or_gap_or_stay_open(readings):
    overrides_by_hour = {
        0: {},
        1: {},
        2: {},
        3: {"rain_mm": 11},
        4: {},
        5: {},
        7: {},
        8: {},
    }
    assert_rows(
        index_dynamics.danger_episodes(
            fire_index.with_index(readings(overrides_by_hour))
        ),
        "station_id long, started_at timestamp, ended_at timestamp, readings long, peak_nesterov double, "
        "ended_by string",
        (1, at(1), at(2), 2, 1527.8987, "lower_risk"),
        (1, at(5), at(5), 1, 1018.5991, "gap"),
        (1, at(7), at(8), 2, 2037.1982, "open"),
    )


def test_reset_causes_reports_only_high_index_resets(readings):
    overrides_by_hour = {
        2: {"rain_mm": 11, "humidity": None},
        3: {"humidity": None},
        7: {"temp_max": None},
    }
    assert_rows(
        index_dynamics.reset_causes(
            fire_index.with_index(
                readings({hour: overrides_by_hour.get(hour, {}) for hour in range(9)})
            )
        ),
        "station_id long, observed_at timestamp, cause string, lost_index double, recovered_at timestamp, "
        "readings_below long",
        (1, at(2), "heavy_rain", 1018.5991, at(5), 3),
        (1, at(7), "missing_input", 1527.8987, None, None),
    )


def test_daily_index_uses_daily_extremes_and_latest_rain_per_hour(readings):
    first_day = {0: {"temp_max": 20}, 1: {"humidity": 90}}
    rainy_day = {48: {"rain_mm": 9}, 48.5: {"rain_mm": 2}, 49: {"rain_mm": 1}}
    assert_rows(
        index_dynamics.daily_index(
            readings(first_day | {24: {}} | rainy_day | {96: {}})
        ),
        "station_id long, obs_date date, temp_max decimal(5,2), humidity int, rain_mm decimal(9,2), nesterov double, "
        "risk string, dry_days int",
        (1, at(0).date(), 30, 60, 0, 509.2996, "Médio", 1),
        (1, at(24).date(), 30, 60, 0, 1018.5991, "Grande", 2),
        (1, at(48).date(), 30, 60, 3, 1018.5991, "Grande", 0),
        (1, at(96).date(), 30, 60, 0, 1527.8987, "Grande", 1),
    )


def test_only_short_outages_are_interpolated(readings):
    null_measures = {
        "rain_mm": None,
        "temp_max": None,
        "temp_min": None,
        "humidity": None,
    }
    overrides_by_hour = {
        0: {"temp_min": -0.01},
        1: null_measures,
        2: {"temp_min": -0.02},
        3: null_measures,
        5: null_measures,
        14: {"temp_min": 0.04},
    }
    overrides_by_hour |= {
        15: null_measures,
        26.5: {"rain_mm": 1},
        27: {"rain_mm": None},
        28: {},
        29: {"humidity": None},
    }
    assert_rows(
        repairs.repaired_facts(readings(overrides_by_hour)),
        "station_id long, observed_at timestamp, rain_mm decimal(5,2), temp_max decimal(5,2), temp_min decimal(5,2), "
        "humidity int, filled_values int, nesterov double, risk string, original_risk string",
        (1, at(0), 0, 30, -0.01, 60, 0, 509.2996, "Médio", "Médio"),
        (1, at(1), 0, 30, -0.02, 60, 4, 1018.5991, "Grande", "Nenhum"),
        (1, at(2), 0, 30, -0.02, 60, 0, 1527.8987, "Grande", "Médio"),
        (1, at(3), 0, 30, -0.02, 60, 4, 2037.1982, "Grande", "Nenhum"),
        (1, at(5), 0, 30, -0.01, 60, 4, 2546.4978, "Grande", "Nenhum"),
        (1, at(14), 0, 30, 0.04, 60, 0, 3055.7973, "Grande", "Médio"),
        (1, at(15), None, None, None, None, 0, 0, "Nenhum", "Nenhum"),
        (1, at(26.5), 1, 30, 20, 60, 0, 509.2996, "Médio", "Médio"),
        (1, at(27), None, 30, 20, 60, 0, 0, "Nenhum", "Nenhum"),
        (1, at(28), 0, 30, 20, 60, 0, 509.2996, "Médio", "Médio"),
        (1, at(29), 0, 30, 20, None, 0, 0, "Nenhum", "Nenhum"),
    )


def create_stations_df(spark, coordinates: list[tuple[float, float]]):
    rows = [
        made_up.make_station(latitude=lat, longitude=lon) | {"station_id": station_id}
        for station_id, (lat, lon) in enumerate(coordinates)
    ]
    return made_up.create_df(spark, rows, STATIONS)


def test_danger_surface_matches_brute_force_including_poles_and_antimeridian(spark):
    coordinates = [(-15.25, -47.75)] * 2 + [
        (-15.9, -47.1),
        (0, 180),
        (1, -179.9),
        (90, 0),
        (-88.9, 20),
        (91, 0),
    ]
    facts = [
        {
            "station_id": station_id,
            "observed_at": at(hour),
            "nesterov": 700 * station_id + hour,
        }
        for station_id in range(len(coordinates))
        for hour in range(station_id + 1)
    ]
    cell_y, cell_x = np.mgrid[-180:180, -360:360].reshape(2, -1)
    lat, lon = np.radians([(cell_y + 0.5) / 2, (cell_x + 0.5) / 2])
    station_lat, station_lon = np.radians(coordinates[:-1]).T[:, :, None]
    haversine = (
        np.sin((lat - station_lat) / 2) ** 2
        + np.cos(lat) * np.cos(station_lat) * np.sin((lon - station_lon) / 2) ** 2
    )
    distance_km = 2 * 6371 * np.arcsin(np.sqrt(haversine))
    weights = (distance_km <= 100) / np.maximum(distance_km, 1) ** 2
    expected = []
    for cell in np.flatnonzero(weights.any(axis=0)):
        peak = np.average(701 * np.arange(len(weights)), weights=weights[:, cell])
        station_count = np.count_nonzero(weights[:, cell])
        expected.append(
            (
                at(0).date(),
                cell_y[cell],
                cell_x[cell],
                station_count,
                peak,
                by_hand.risk(peak),
            )
        )
    surface_df = maps.danger_surface(
        made_up.create_df(spark, facts, FACTS), create_stations_df(spark, coordinates)
    )
    schema_ddl = "obs_date date, cell_y int, cell_x int, stations long, estimated_peak double, risk string"
    assert_rows(surface_df, schema_ddl, *expected)


def test_long_cell_chain_forms_one_zone_only_when_connected(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    facts = [
        {"station_id": station_id, "observed_at": at(hour), "risk": "Perigosíssimo"}
        for station_id in range(300)
        for hour in (0, 24)
        if (station_id, hour) != (100, 24)
    ]
    stations_df = create_stations_df(
        spark, [(Decimal(i % 2) / 2, Decimal(i) / 2 - 70) for i in range(300)]
    )
    zones_df = maps.danger_zones(made_up.create_df(spark, facts, FACTS), stations_df)
    assert_rows(
        zones_df.groupBy("obs_date", "zone_y", "zone_x", "zone_cells").count(),
        "obs_date date, zone_y int, zone_x int, zone_cells long, count long",
        (at(0).date(), 0, -140, 300, 300),
        (at(24).date(), 0, -140, 100, 100),
        (at(24).date(), 0, -38, 199, 199),
    )


def test_long_chain_of_name_and_code_changes_resolves_to_one_station(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [
        made_up.make_station(f"C{i // 2}", f"N{(i + 1) // 2}") | {"station_id": i + 7}
        for i in range(400)
    ]
    groups_df = stations.identity_groups(
        made_up.create_df(spark, [], READING_LOG),
        made_up.create_df(spark, records, STATIONS),
    )
    assert [(row["group_id"], row["group_size"]) for row in rows_of(groups_df)] == [
        (7, 400)
    ] * 400
