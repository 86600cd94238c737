"""Build the silver layer: validated readings that reference stations and times by surrogate key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dryspell.operators import constraints, dimensions, fire_index
from dryspell.operators.keyed import latest_per_key
from dryspell.schemas import (
    FILE_LINEAGE_COLUMNS,
    FILE_PRECEDENCE,
    MEASURE_COLUMNS,
    READING_KEY,
    STATION_COLUMNS,
)
from dryspell.session import run_concurrently
from dryspell.sources.folders import stage, staging_scope
from dryspell.sources.tables import Table
from dryspell.sources.warehouse import Warehouse, with_month


class ConstraintViolation(ValueError):
    """Raised when rows violate a warehouse constraint."""


def quarantine_invalid(
    quarantine: Table, bronze: DataFrame, strict: bool = False
) -> DataFrame:
    """Quarantine invalid bronze rows with all their columns and violations. If `strict`, raise if there are any."""
    invalid = quarantine.replace(constraints.get_invalid_readings(bronze))
    if strict and (invalid_count := invalid.count()):
        raise ConstraintViolation(
            f"{invalid_count} bronze rows are invalid; they are listed in {quarantine.path}"
        )
    return invalid


def to_silver_rows(readings: DataFrame) -> DataFrame:
    """Conform keyed readings to the silver schema. Lineage columns are null for readings not loaded from a file."""
    missing_lineage = {
        name: lit(None) for name in FILE_LINEAGE_COLUMNS if name not in readings.columns
    }
    return with_month(readings).withColumns(missing_lineage)


def build_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    precedence: Sequence[str] = FILE_PRECEDENCE,
    strict: bool = False,
) -> None:
    """Rebuild the three silver tables, keeping the last valid row by `precedence` per station and timestamp."""
    with staging_scope(warehouse.spark):
        valid, _ = run_concurrently(
            warehouse.spark,
            lambda: stage(constraints.get_valid_readings(bronze)),
            lambda: quarantine_invalid(warehouse.quarantine, bronze, strict),
        )
        stations, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.stations.replace(
                dimensions.build_station_dimension(valid)
            ),
            lambda: warehouse.times.replace(dimensions.build_time_dimension(valid)),
        )
        deduplicated = latest_per_key(
            valid.join(stations, list(STATION_COLUMNS)), READING_KEY, precedence
        )
        warehouse.readings.replace(
            to_silver_rows(dimensions.with_computed_time_id(deduplicated))
        )


def import_silver(
    warehouse: Warehouse,
    reading_log: DataFrame,
    stations: DataFrame,
    times: DataFrame | None = None,
) -> None:
    """Populate the silver layer from external tables, preserving their ids.

    Superseded readings and readings from unknown stations are excluded. Timestamps missing from `times` are added.
    """
    matched_readings = fire_index.filter_known_stations(reading_log, stations)

    def write_time_dimension() -> DataFrame:
        if times is None:
            return warehouse.times.replace(
                dimensions.build_time_dimension(matched_readings)
            )
        missing_times = dimensions.find_new_times(
            dimensions.get_distinct_time_keys(matched_readings), times
        )
        return warehouse.times.replace(times.unionByName(missing_times))

    current, all_times, _ = run_concurrently(
        warehouse.spark,
        lambda: fire_index.current_readings(
            reading_log, stations, MEASURE_COLUMNS
        ).to_frame(),
        write_time_dimension,
        lambda: warehouse.stations.replace(stations),
    )
    keyed_readings = (
        dimensions.with_computed_time_id(current)
        if times is None
        else dimensions.with_time_id(current, all_times)
    )
    warehouse.readings.replace(to_silver_rows(keyed_readings))
