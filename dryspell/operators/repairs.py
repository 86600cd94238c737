"""Impute values during short sensor outages so that nulls do not reset the accumulated fire index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dryspell.functions import instants, nesterov, risk
from dryspell.operators import fire_index
from dryspell.operators.recurrence import Recurrence, accumulate
from dryspell.operators.series import Series
from dryspell.schemas import FACT_MEASURES, READING_KEY

MAX_GAP_HOURS = 12


def repaired_facts(readings: Series, max_gap_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """Compute facts from imputed measures, each with its `filled_values` count and `original_risk`.

    A null is filled if the previous and next non-null values are at most `max_gap_hours` apart.
    Temperatures and humidity are linearly interpolated. Rain is only filled with 0, and only between two
    dry readings. No rows are added for hours without a reading.
    """
    observations = {
        name: f"IF({name} IS NULL, NULL, (unix_micros(observed_at) AS at, {name} AS value))"
        for name in FACT_MEASURES
    }
    with_neighbours = readings.running(
        {f"_before_{name}": ("max", expr) for name, expr in observations.items()}
    ).running(
        {f"_after_{name}": ("min", expr) for name, expr in observations.items()},
        backwards=True,
    )
    dtypes = dict(readings.rows.dtypes)
    max_gap = round(max_gap_hours * instants.MICROS_PER_HOUR)
    null_count = " + ".join(f"int({name} IS NULL)" for name in FACT_MEASURES)
    imputed = (
        with_neighbours.with_columns(
            {
                "_kept": nesterov.factor(),
                "_added": nesterov.increment(),
                "_nulls": F.expr(null_count),
            }
        )
        .with_columns(
            {
                name: F.expr(
                    f"coalesce({name}, {_interpolation_sql(name, dtypes[name], max_gap)})"
                )
                for name in observations
            }
        )
        .with_columns({"filled_values": F.expr(f"_nulls - ({null_count})")})
        .select(*FACT_MEASURES, "filled_values", "_kept", "_added")
    )
    original_index = Recurrence(
        "original_state",
        col("_kept"),
        col("_added"),
        lit(0.0),
        nesterov.CURRENT_RULES.bounds,
    )
    facts = accumulate(
        imputed, fire_index.index_recurrence(), original_index
    ).rows.withColumns(fire_index.published_index_columns())
    original_risk = risk.classify("original_state").alias("original_risk")
    return facts.select(
        *READING_KEY, *FACT_MEASURES, "filled_values", "nesterov", "risk", original_risk
    )


def _interpolation_sql(name: str, sql_type: str, max_gap_micros: int) -> str:
    """Build the interpolation SQL, using fixed-point arithmetic so that it rounds exactly, half away from zero."""
    before = f"_before_{name}"
    after = f"_after_{name}"
    row_micros = "unix_micros(observed_at)"
    gap = f"({after}.at - {before}.at)"
    scale_factor = 1 if sql_type == "int" else 100
    if name == "rain_mm":
        value = f"IF({before}.value = 0 AND {after}.value = 0, 0, NULL)"
    else:
        start_value, end_value = (
            f"CAST({point}.value * {scale_factor} AS DECIMAL(10,0))"
            for point in (before, after)
        )
        weighted = f"({start_value} * ({after}.at - {row_micros}) + {end_value} * ({row_micros} - {before}.at))"
        value = f"CAST((2 * {weighted} + IF({weighted} < 0, -{gap}, {gap})) DIV (2 * {gap}) AS DECIMAL(10,0)) / {scale_factor}"
    return f"IF({gap} <= {max_gap_micros}, CAST({value} AS {sql_type}), NULL)"
