"""Expressions for one step of the Nesterov fire-danger index recurrence.

Each step updates the previous index x to `factor * x + increment`. The increment grows with higher temperature
and lower humidity; the factor is the fraction of the accumulated index retained after rain.
"""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Tetens' formula for the saturation vapour pressure in hPa: 6.11 * 10 ^ (7.5 T / (237.3 + T)).
TETENS_HPA = 6.11
TETENS_SLOPE = 7.5
TETENS_OFFSET = 237.3

# Rainfall above this threshold, in mm, resets the index to zero.
HEAVY_RAIN_MM = 10
INDEX_DECIMALS = 4
SQL_FUNCTION_NAME = "nesterov_step"


@dataclass(frozen=True)
class IndexRules:
    """Index calculation rules. `rain_bands` holds (maximum rainfall in mm, fraction of the index retained) pairs."""

    rain_bands: tuple[tuple[float, float], ...]
    bounds: tuple[float, float] | None


CURRENT_RULES = IndexRules(
    rain_bands=((2, 1.0), (5, 0.5), (8, 0.25), (10, 0.1)), bounds=(0.0, 10_000.0)
)
ARCHIVED_RULES = IndexRules(
    rain_bands=((2, 1.0), (5, 0.75), (8, 0.5), (10, 0.0)), bounds=None
)

_TEMP_SQL = "CAST(temp_max AS DOUBLE)"
_TEMP_IN_RANGE_SQL = f"{_TEMP_SQL} > -{TETENS_OFFSET}D"
_VALID_INPUT_SQL = f"coalesce({_TEMP_IN_RANGE_SQL} AND humidity IS NOT NULL AND rain_mm IS NOT NULL, false)"
_SATURATION_PRESSURE_SQL = f"{TETENS_HPA}D * pow(10D, {TETENS_SLOPE}D * {_TEMP_SQL} / ({TETENS_OFFSET}D + {_TEMP_SQL}))"
_DRYING_TERM_SQL = f"{_SATURATION_PRESSURE_SQL} * (1 - humidity / 100D) * {_TEMP_SQL}"
_INCREMENT_SQL = (
    f"IF({_VALID_INPUT_SQL} AND rain_mm <= {HEAVY_RAIN_MM}, {_DRYING_TERM_SQL}, 0D)"
)


def _rain_factor_sql(rules: IndexRules) -> str:
    branches = " ".join(
        f"WHEN rain_mm <= {max_mm} THEN {rain_factor}D"
        for max_mm, rain_factor in rules.rain_bands
    )
    return f"CASE WHEN NOT {_VALID_INPUT_SQL} THEN 0D {branches} ELSE 0D END"


def _step_sql(previous_index: str, rules: IndexRules) -> str:
    index_sql = f"{_rain_factor_sql(rules)} * ({previous_index}) + {_INCREMENT_SQL}"
    if rules.bounds:
        index_sql = (
            f"least(greatest({index_sql}, {rules.bounds[0]}D), {rules.bounds[1]}D)"
        )
    return f"CASE WHEN {_VALID_INPUT_SQL} AND ({previous_index}) IS NOT NULL THEN {index_sql} END"


def is_usable() -> Column:
    """Return whether `temp_max`, `humidity` and `rain_mm` are non-null and `temp_max` is in the formula's range."""
    return expr(_VALID_INPUT_SQL)


def saturation_pressure() -> Column:
    """Return the saturation vapour pressure at `temp_max`, in hPa."""
    return expr(f"CASE WHEN {_TEMP_IN_RANGE_SQL} THEN {_SATURATION_PRESSURE_SQL} END")


def factor(rules: IndexRules = CURRENT_RULES) -> Column:
    """Return the fraction of the previous index to retain: 0 for heavy rain or invalid input."""
    return expr(_rain_factor_sql(rules))


def increment() -> Column:
    """Return a reading's index increment: 0 for heavy rain or invalid input, negative below freezing."""
    return expr(_INCREMENT_SQL)


def step(previous_index: str, rules: IndexRules = CURRENT_RULES) -> Column:
    """Return the index after one reading, or null if the reading is invalid or `previous_index` is null."""
    return expr(_step_sql(previous_index, rules))


def round_index(index_col: str) -> Column:
    """Round the index half away from zero for output. Accumulation and classification use the unrounded value."""
    # Several times faster than `round`, which converts each double to a decimal.
    scale = f"{10**INDEX_DECIMALS}D"
    return expr(
        f"CAST({index_col} * {scale} + 0.5D * signum({index_col}) AS BIGINT) / {scale}"
    )


def register_sql_function(
    spark: SparkSession,
    name: str = SQL_FUNCTION_NAME,
    rules: IndexRules = CURRENT_RULES,
) -> None:
    """Register `name(temp_max, humidity, rain_mm, previous)` as a temporary SQL function. Spark inlines its body."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(temp_max DOUBLE, humidity DOUBLE, rain_mm DOUBLE, previous DOUBLE) "
        f"RETURNS DOUBLE RETURN {_step_sql('previous', rules)}"
    )
