"""Build facts from readings by computing the cumulative Nesterov index and its risk class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from dryspell.functions import nesterov, risk
from dryspell.operators.recurrence import Recurrence, accumulate
from dryspell.operators.series import Series
from dryspell.schemas import FACT_MEASURES

# Features are computed per station code, which spans multiple ids if a station is moved or renamed.
STATION_CODE_ORDER = ("observed_at", "station_id")


def index_recurrence(
    name: str = "index_state",
    rules: nesterov.IndexRules = nesterov.CURRENT_RULES,
    seed: str = "0D",
    skip: str | None = None,
) -> Recurrence:
    """Build the index recurrence. A null `seed` is treated as 0, and rows matching `skip` leave the index unchanged."""
    factor = nesterov.factor(rules)
    increment = nesterov.increment()
    if skip:
        factor = when(expr(skip), 1.0).otherwise(factor)
        increment = when(expr(skip), 0.0).otherwise(increment)
    return Recurrence(
        name, factor, increment, expr(f"coalesce({seed}, 0D)"), rules.bounds
    )


def published_index_columns(index: str = "index_state") -> dict[str, Column]:
    """Derive the `nesterov` and `risk` columns from an unrounded index."""
    return {"nesterov": nesterov.round_index(index), "risk": risk.classify(index)}


def with_index(
    readings: Series, seed: str = "0D", measures: Sequence[str] = FACT_MEASURES
) -> Series:
    """Add `index_state`, `nesterov` and `risk` to each series. Invalid input resets the index to 0.

    Fire-weather measures not listed in `measures` are dropped.
    """
    columns_to_drop = [name for name in FACT_MEASURES if name not in measures]
    return accumulate(
        readings, index_recurrence(seed=seed), drop=columns_to_drop
    ).with_columns(published_index_columns())


def filter_known_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    return readings.join(stations.select("station_id"), "station_id", "left_semi")


def with_station(df: DataFrame, stations: DataFrame, *columns: str) -> DataFrame:
    """Join station columns by id. Spark broadcasts a small dimension and splits skewed partitions for a large one."""
    return df.join(stations.select("station_id", *columns), "station_id")


def current_readings(
    readings_log: DataFrame,
    stations: DataFrame,
    measures: Sequence[str] = FACT_MEASURES,
) -> Series:
    """Return the most recently loaded measures per known station and timestamp, as one series per station."""
    series = Series.of(readings_log, ["station_id"])
    matched_series = series.with_rows(filter_known_stations(series.rows, stations))
    return matched_series.keep_latest(["reading_id"]).select(*measures)


def build_facts_by_station_id(
    readings_log: DataFrame,
    stations: DataFrame,
    measures: Sequence[str] = FACT_MEASURES,
) -> Series:
    """Build facts from the readings log, as one series per station id."""
    return with_index(current_readings(readings_log, stations), measures=measures)


def build_facts_by_station_code(
    readings_log: DataFrame,
    stations: DataFrame,
    measures: Sequence[str] = FACT_MEASURES,
) -> Series:
    """Build facts from the readings log, as one series per station code. The index accumulates per station id."""
    by_code = build_series_by_station_code(readings_log, stations)
    by_id = by_code.regroup(["station_id"], ["observed_at"])
    facts = with_index(
        by_id.keep_latest(["reading_id"]).select("station_code", *FACT_MEASURES),
        measures=measures,
    )
    return facts.regroup(by_code.key, by_code.order)


def build_series_by_station_code(
    df: DataFrame, stations: DataFrame, order_by: Sequence[str] = STATION_CODE_ORDER
) -> Series:
    """Group the rows of known stations into one series per station code."""
    return Series.of(
        with_station(df, stations, "station_code"), ["station_code"], order_by
    )


def instant_facts(readings_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Build facts using the archived rules: each complete reading's index is a single unclamped step from 0."""
    return (
        current_readings(readings_log, stations)
        .to_frame()
        .dropna(subset=["rain_mm", "temp_max", "temp_min"])
        .withColumn("index_state", nesterov.step("0D", nesterov.ARCHIVED_RULES))
        .withColumns(published_index_columns())
    )


def with_saturation_deficit(readings: DataFrame) -> DataFrame:
    """Add the vapour pressures and saturation deficit in hPa, and the index increment assuming no rain."""
    return (
        readings.withColumn("saturation_hpa", nesterov.saturation_pressure())
        .selectExpr("*", "saturation_hpa * (humidity / 100D) AS vapour_hpa")
        .selectExpr("*", "saturation_hpa - vapour_hpa AS deficit_hpa")
        .selectExpr("*", "deficit_hpa * CAST(temp_max AS DOUBLE) AS index_increment")
    )


def get_latest_facts(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `observed_at` and `columns` from each station's latest fact, partially aggregating before the shuffle."""
    latest_exprs = [
        expr(f"max_by({column}, observed_at) AS {column}") for column in columns
    ]
    return facts.groupBy("station_id").agg(
        expr("max(observed_at) AS observed_at"), *latest_exprs
    )
