"""Station and time dimensions, and surrogate key lookups for readings.

A station's natural key consists of all eight fields, so a change to any of them creates a new station.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from dryspell.functions import instants
from dryspell.operators.keyed import join_summary
from dryspell.operators.ranks import number_rows
from dryspell.schemas import STATION_COLUMNS, TIME_KEY


def build_station_dimension(readings: DataFrame) -> DataFrame:
    """Build a station dimension. Ids are assigned in natural key order, regardless of input row order."""
    return number_rows(
        readings.select(*STATION_COLUMNS).distinct(), STATION_COLUMNS, "station_id"
    )


def build_time_dimension(readings: DataFrame) -> DataFrame:
    """Build a time dimension with one row per distinct observation timestamp."""
    return with_date_and_hour(
        with_computed_time_id(readings.select("observed_at").distinct())
    )


def with_computed_time_id(df: DataFrame) -> DataFrame:
    """Add the same `time_id` that `build_time_dimension` assigns, so a full build can skip the join."""
    return df.withColumn("time_id", unix_micros("observed_at"))


def with_date_and_hour(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"obs_date": instants.utc_date(), "obs_hour": instants.format_utc_time()}
    )


def find_new_stations(
    readings: DataFrame, stations: DataFrame, arrival_column: str
) -> DataFrame:
    """Return stations missing from the dimension, assigning the next ids in order of first arrival."""
    batch_stations = readings.groupBy(*STATION_COLUMNS).agg(
        F.min(arrival_column).alias("_arrival")
    )
    # Only the right side of an anti join can be broadcast, so filter the dimension to the batch's keys first.
    new_stations = batch_stations.join(
        stations.join(batch_stations, list(STATION_COLUMNS), "left_semi"),
        list(STATION_COLUMNS),
        "left_anti",
    )
    return _assign_surrogate_keys(
        new_stations, stations, "station_id", ["_arrival", *STATION_COLUMNS]
    ).drop("_arrival")


def get_distinct_time_keys(readings: DataFrame) -> DataFrame:
    """Return the readings' distinct join keys for the time dimension."""
    distinct_seconds = readings.selectExpr(
        "timestamp_seconds(unix_seconds(observed_at)) AS observed_at"
    ).distinct()
    return with_date_and_hour(distinct_seconds).select(*TIME_KEY)


def find_new_times(
    time_keys: DataFrame, times: DataFrame, matched_times: DataFrame | None = None
) -> DataFrame:
    """Return the dates and hours in `time_keys` that are missing from the dimension, assigning the next ids.

    Pass `matched_times` if the dimension rows matching `time_keys` have already been looked up.
    """
    new_times = time_keys.join(
        times if matched_times is None else matched_times, list(TIME_KEY), "left_anti"
    )
    return _assign_surrogate_keys(new_times, times, "time_id", TIME_KEY)


def _assign_surrogate_keys(
    members: DataFrame, dimension: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    max_id = dimension.agg(F.max(id_column)).first()[0] or 0
    return number_rows(members, order_by, id_column, first=max_id + 1)


def get_min_id_per_key(
    dimension: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Return one id per key, resolving duplicate dimension members to the lowest id."""
    return dimension.groupBy(*key).agg(F.min(id_column).alias(id_column))


def with_station_id(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace the eight station fields with `station_id`, dropping readings with no matching station."""
    return join_summary(
        readings,
        get_min_id_per_key(stations, STATION_COLUMNS, "station_id"),
        STATION_COLUMNS,
    ).drop(*STATION_COLUMNS)


def with_time_id(readings: DataFrame, times: DataFrame) -> DataFrame:
    """Look up `time_id` by date and hour, dropping readings with no matching time."""
    return join_summary(
        with_date_and_hour(readings),
        get_min_id_per_key(times, TIME_KEY, "time_id"),
        TIME_KEY,
    ).drop(*TIME_KEY)


def star_join(
    facts: DataFrame, dim_station: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Join the facts to the station and time dimensions."""
    return facts.join(dim_station, "station_id").join(dim_time, "time_id")
