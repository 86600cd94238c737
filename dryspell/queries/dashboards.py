"""Queries that feed fire-danger dashboards and maps."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.operators import forecasts
from dryspell.queries import workspace
from dryspell.reports import danger, maps
from dryspell.sources.dataset import Dataset
from dryspell.sources.folders import new_folder
from dryspell.sources.tables import publish_parquet


def station_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and peak index per station code and risk class."""
    data = Dataset(spark, data_dir)
    return danger.station_risk_summary(
        workspace.facts(data, measures=()), data.stations
    )


def latest_fact_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading with its index and risk class."""
    data = Dataset(spark, data_dir)
    return danger.latest_station_facts(workspace.facts(data), data.stations)


def state_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily fire danger per state, counting each station once."""
    data = Dataset(spark, data_dir)
    summary = danger.state_daily_risk(workspace.facts(data, measures=()), data.stations)
    return publish_parquet(summary, new_folder(spark, "state_daily_risk"))


def region_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fire danger by region, state and month, with subtotals and a grand total."""
    data = Dataset(spark, data_dir)
    return danger.region_month_rollup(
        workspace.facts(data, measures=("temp_max", "humidity")), data.stations
    )


def top_danger_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-risk stations per state and month."""
    data = Dataset(spark, data_dir)
    return danger.top_danger_stations(workspace.facts(data, measures=()), data.stations)


def diurnal_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather and fire danger by region and hour of day."""
    data = Dataset(spark, data_dir)
    return danger.diurnal_profile(
        workspace.facts(data, measures=("temp_max", "humidity")), data.stations
    )


def index_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate index quantiles per state and month, for comparison with the fixed class thresholds."""
    data = Dataset(spark, data_dir)
    return danger.index_quantiles(workspace.facts(data, measures=()), data.stations)


def danger_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous zones of extreme fire danger for each day."""
    data = Dataset(spark, data_dir)
    return maps.danger_zones(workspace.facts(data, measures=()), data.stations)


def danger_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a map of daily peak fire danger, interpolated between stations."""
    data = Dataset(spark, data_dir)
    surface = maps.danger_surface(workspace.facts(data, measures=()), data.stations)
    return publish_parquet(surface, new_folder(spark, "danger_surface"))


def forecast_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged replies into the current forecasts and map them onto a one-degree grid."""
    data = Dataset(spark, data_dir)
    return maps.forecast_grid(
        forecasts.merged(
            data.table("station_forecasts"), data.table("forecast_replies")
        )
    )
