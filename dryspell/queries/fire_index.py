"""Queries that compute and analyse the Nesterov fire-danger index."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.functions import nesterov
from dryspell.operators import features, fire_index, repairs
from dryspell.queries import workspace
from dryspell.reports import index_dynamics
from dryspell.sources.dataset import Dataset


def saturation_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vapour pressures, saturation deficit and index increment for each stored reading."""
    readings = fire_index.with_saturation_deficit(Dataset(spark, data_dir).readings)
    return readings.select(
        "reading_id", "saturation_hpa", "vapour_hpa", "deficit_hpa", "index_increment"
    )


def sql_nesterov_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the `nesterov_step` SQL function to each stored reading with three initial index values."""
    nesterov.register_sql_function(spark)
    return spark.sql(
        """
        SELECT reading_id,
               nesterov_step(temp_max, humidity, rain_mm, 0) AS from_0,
               nesterov_step(temp_max, humidity, rain_mm, 1000) AS from_1000,
               nesterov_step(temp_max, humidity, rain_mm, 10000) AS from_10000
        FROM {readings}
        """,
        readings=Dataset(spark, data_dir).readings,
    )


def legacy_index_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fact's index with the index accumulated under the legacy rules."""
    data = Dataset(spark, data_dir)
    return index_dynamics.archived_index_comparison(
        fire_index.current_readings(data.readings, data.stations)
    )


def daily_nesterov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily index and the number of consecutive dry days per station."""
    data = Dataset(spark, data_dir)
    return index_dynamics.daily_index(
        fire_index.current_readings(data.readings, data.stations)
    )


def danger_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's continuous high-danger episodes, with their peak index and end reason."""
    return index_dynamics.danger_episodes(
        workspace.facts_by_station(Dataset(spark, data_dir), measures=())
    )


def index_reset_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resets from a high index value and attribute them to rain or sensor failure."""
    return index_dynamics.reset_causes(
        workspace.facts_by_station(Dataset(spark, data_dir))
    )


def repair_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute short sensor gaps and write the recomputed facts alongside their original risk class."""
    data = Dataset(spark, data_dir)
    repaired_facts = repairs.repaired_facts(
        fire_index.current_readings(data.readings, data.stations)
    )
    return workspace.new_table(spark, "repaired_facts").replace(repaired_facts)


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probabilities between risk classes for each forecast horizon."""
    facts = workspace.facts_by_code(Dataset(spark, data_dir), measures=())
    return index_dynamics.risk_transitions(features.with_targets(facts))
