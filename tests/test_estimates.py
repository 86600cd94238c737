"""Test that approximate reports stay within their documented error bounds."""

from collections import defaultdict

import pytest

from dryspell.queries import audits, dashboards
from dryspell.reports import quality
from dryspell.schemas import MEASURE_COLUMNS
from tests.support import (
    assert_same_rows,
    read_input_rows,
    rows_of,
    runs,
    stated_in_sql,
)

DATASETS = ("made_up", "sf0.01")


def assert_percentile(
    estimate: float, values: list[float], quantile: float, error: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - error) * len(values) - 1
    )


@runs(dashboards.index_quantiles_approx, *DATASETS)
def test_index_percentiles(result, folder):
    groups = defaultdict(list)
    for fact in stated_in_sql("described_facts", folder).to_pylist():
        groups[fact["state"], fact["obs_month"]].append(fact["nesterov"])
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        values = groups[row["state"], row["obs_month"]]
        assert row["facts"] == len(values)
        for percentile in (10, 25, 50, 75, 90):
            assert_percentile(
                row[f"p{percentile}"], values, percentile / 100, error=0.005
            )


@runs(audits.measure_profile_approx, *DATASETS)
def test_measure_profile(result, folder):
    groups = defaultdict(list)
    for reading in read_input_rows("bronze_readings", folder):
        for name in MEASURE_COLUMNS:
            groups[reading["state"], name].append(reading[name])
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        values = groups[row["state"], row["field_name"]]
        valid_values = [float(value) for value in values if value not in (None, -9999)]
        expected_counts = (values.count(None), values.count(-9999), len(valid_values))
        assert (
            row["null_values"],
            row["sentinels"],
            row["usable_values"],
        ) == expected_counts
        assert (row["lowest"], row["highest"]) == (
            min(valid_values, default=None),
            max(valid_values, default=None),
        )
        for name, quantile in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            if valid_values:
                assert_percentile(row[name], valid_values, quantile, error=0.002)
            else:
                assert row[name] is None


@runs(audits.network_coverage_approx, *DATASETS)
def test_network_coverage(result, folder):
    stations = {
        station["station_id"]: station
        for station in read_input_rows("silver_stations", folder)
    }
    groups = defaultdict(list)
    for reading in read_input_rows("silver_readings", folder):
        if station := stations.get(reading["station_id"]):
            observed_at = reading["observed_at"]
            for month in (observed_at.date().replace(day=1), None):
                groups[station["region"], month].append(
                    (station["station_code"], observed_at.date(), observed_at.hour)
                )
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        station_hours = groups[row["region"], row["obs_month"]]
        assert row["readings"] == len(station_hours)
        assert row["approx_stations"] == pytest.approx(
            len({station_hour[0] for station_hour in station_hours}), rel=0.05, abs=2
        )
        assert row["approx_station_hours"] == pytest.approx(
            len(set(station_hours)), rel=0.05, abs=2
        )


def test_coverage_beyond_sketch_capacity_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    stations_df = spark.range(300).selectExpr(
        "id AS station_id", "'N' AS region", "string(id) AS station_code"
    )
    readings_df = spark.range(300_000).selectExpr(
        "id % 300 AS station_id", "timestamp_seconds(id * 12) AS observed_at"
    )
    coverage_df = quality.network_coverage(readings_df, stations_df)
    for row in rows_of(coverage_df):
        assert row["approx_station_hours"] == pytest.approx(row["readings"], rel=0.05)
    coverage_with_duplicates_df = quality.network_coverage(
        readings_df.union(readings_df.where("station_id < 40")), stations_df
    )
    assert_same_rows(
        coverage_with_duplicates_df.drop("readings"), coverage_df.drop("readings")
    )
