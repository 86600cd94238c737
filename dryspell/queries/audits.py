"""Data quality audit queries for stations and their readings."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.operators import fire_index
from dryspell.reports import quality, stations
from dryspell.sources.dataset import Dataset


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's hourly readings."""
    return quality.reading_gaps(Dataset(spark, data_dir).readings)


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and the longest outage per station, month and sensor."""
    return quality.sensor_completeness(Dataset(spark, data_dir).readings)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor used by the index reported a constant value for hours."""
    dataset = Dataset(spark, data_dir)
    return quality.stuck_sensors(
        fire_index.current_readings(dataset.readings, dataset.stations)
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that share a station and timestamp, both exact duplicates and conflicting corrections."""
    return quality.duplicate_readings(Dataset(spark, data_dir).readings)


def horizon_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the row-based forecast horizons deviate from elapsed hours at each station."""
    dataset = Dataset(spark, data_dir)
    return quality.horizon_stretch(
        fire_index.build_series_by_station_code(
            dataset.readings, dataset.stations
        ).keep_latest(["reading_id"])
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each station code's name, location and other attributes."""
    dataset = Dataset(spark, data_dir)
    return stations.station_history(dataset.readings, dataset.stations)


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the records of each physical station, linking them by shared codes and names."""
    dataset = Dataset(spark, data_dir)
    return stations.identity_groups(dataset.readings, dataset.stations)


def network_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stations and station-hours per region, by month and overall."""
    dataset = Dataset(spark, data_dir)
    return quality.network_coverage(dataset.readings, dataset.stations)


def measure_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 17 measures of a bronze batch, for review before loading it."""
    return quality.measure_profile(Dataset(spark, data_dir).table("bronze_readings"))
