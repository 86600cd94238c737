"""Data quality reports: gaps, missing values, duplicates and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dryspell.functions import instants, text
from dryspell.operators.fire_index import with_station
from dryspell.operators.series import Series
from dryspell.schemas import HORIZONS, MEASURE_COLUMNS, READING_KEY
from dryspell.sources.folders import stage

# Placeholder that some data loggers write for a missing value.
SENTINEL = -9999

STUCK_AFTER_HOURS = 3
SATURATED_HUMIDITY = 100

PROFILE_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
PROFILE_ACCURACY = 5000

# Theta sketches retain 2 ** 14 hashes. Distinct counts are exact up to that size, with about 0.8% error above it.
SKETCH_BITS = 14

_HOUR = instants.MICROS_PER_HOUR


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of more than one hour between consecutive readings of each station.

    Such a gap cannot fall within a single clock hour, so readings are pre-aggregated per station and hour.
    """
    hourly = readings.groupBy(
        "station_id", instants.truncate_to_hour().alias("hour")
    ).agg(F.min("observed_at").alias("gap_end"), F.max("observed_at").alias("last_at"))
    window = "OVER (PARTITION BY station_id ORDER BY hour)"
    return (
        hourly.selectExpr(
            "*",
            f"lag(last_at) {window} AS gap_start",
            f"lag(hour) {window} AS previous_hour",
        )
        .withColumn("micros", expr("unix_micros(gap_end) - unix_micros(gap_start)"))
        .where(f"micros > {_HOUR}")
        .selectExpr(
            "station_id",
            "gap_start",
            "gap_end",
            "micros DIV 1000000 AS gap_seconds",
            f"(unix_micros(hour) - unix_micros(previous_hour)) DIV {_HOUR} - int(gap_end = hour) AS missing_hours",
        )
    )


def sensor_completeness(reading_log: DataFrame) -> DataFrame:
    """Return the deduplicated reading count, null count and longest null run per station, month and measure."""
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(MEASURE_COLUMNS)
    )
    is_null = {
        name: f"(null_bits & {1 << bit}) != 0"
        for bit, name in enumerate(MEASURE_COLUMNS)
    }
    flagged = reading_log.withColumn("obs_month", instants.utc_month()).withColumn(
        "null_bits", expr(null_mask)
    )
    series = (
        Series.of(flagged, ["station_id", "obs_month"])
        .keep_latest(["reading_id"])
        .select("null_bits")
        .running({"earlier": ("sum", "1L")})
        .with_columns({"place": expr("coalesce(earlier, 0) + 1")})
        .running(
            {
                f"last_{name}": ("max", f"IF({is_null[name]}, NULL, place)")
                for name in MEASURE_COLUMNS
            }
        )
    )
    monthly_stats = series.rows.groupBy("station_id", "obs_month").agg(
        expr("count(*) AS readings"),
        *(
            expr(f"count_if({is_null[name]}) AS nulls_{name}")
            for name in MEASURE_COLUMNS
        ),
        *(
            expr(
                f"max(IF({is_null[name]}, place - coalesce(last_{name}, 0), 0)) AS run_{name}"
            )
            for name in MEASURE_COLUMNS
        ),
    )
    stack_args = ", ".join(
        f"'{name}', readings, nulls_{name}, run_{name}" for name in MEASURE_COLUMNS
    )
    return monthly_stats.selectExpr(
        "station_id",
        "obs_month",
        f"stack({len(MEASURE_COLUMNS)}, {stack_args}) AS (field_name, readings, null_readings, longest_null_run)",
    )


def stuck_sensors(readings: Series, min_hours: int = STUCK_AFTER_HOURS) -> DataFrame:
    """Find runs of constant temperature or humidity lasting at least `min_hours`, with no gap over one hour.

    A failed sensor visibly resets the index, whereas a stuck sensor keeps supplying a plausible value.
    Humidity of 100% is excluded because saturated air can legitimately stay at that value.
    """
    humidity_expr = f"double(nullif(humidity, {SATURATED_HUMIDITY}))"
    unpivot_expr = f"stack(2, 'temp_max', double(temp_max), 'humidity', {humidity_expr}) AS (field_name, value)"
    shift_specs = {
        "before": ("value", -1),
        "previous_at": ("observed_at", -1),
        "after": ("value", 1),
        "next_at": ("observed_at", 1),
    }
    sensor_values = (
        readings.with_rows(
            readings.rows.selectExpr(*readings.slice_key, "observed_at", unpivot_expr)
        )
        .regroup(["station_id", "field_name"], ["observed_at"])
        .shift(shift_specs)
    )
    matches_previous = f"(value = before AND unix_micros(observed_at) - unix_micros(previous_at) <= {_HOUR})"
    matches_next = f"(value = after AND unix_micros(next_at) - unix_micros(observed_at) <= {_HOUR})"
    runs = sensor_values.where(f"{matches_previous} OR {matches_next}").runs(
        starts=f"{matches_previous} IS NOT TRUE",
        ends=f"{matches_next} IS NOT TRUE",
        totals={
            "ended_at": ("max", "observed_at"),
            "readings": ("sum", "1L"),
            "stuck_value": ("max", "value"),
        },
    )
    stuck_runs = runs.where(
        f"unix_micros(ended_at) - unix_micros(run_start) >= {min_hours * _HOUR}"
    )
    return stuck_runs.withColumnRenamed("run_start", "started_at")


def duplicate_readings(reading_log: DataFrame) -> DataFrame:
    """Find duplicate (station, timestamp) keys and the measures that differ between their rows.

    Duplicate keys are identified first to avoid shuffling the measure columns of all other rows.
    """
    duplicate_keys = stage(
        reading_log.groupBy(*READING_KEY)
        .count()
        .where("count > 1")
        .select(*READING_KEY)
    )
    variants = (
        reading_log.join(duplicate_keys, list(READING_KEY), "left_semi")
        .groupBy(*READING_KEY, *MEASURE_COLUMNS)
        .agg(expr("count(*) AS copies"), expr("max(reading_id) AS reading_id"))
    )
    has_conflict = {
        name: f"min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        for name in MEASURE_COLUMNS
    }
    return variants.groupBy(*READING_KEY).agg(
        expr("sum(copies) AS copies"),
        expr("count(*) AS variants"),
        expr("max(reading_id) AS kept_reading_id"),
        text.concat_matching_names(has_conflict).alias("differing_fields"),
    )


def horizon_stretch(facts: Series) -> DataFrame:
    """Compare each horizon, which is a row offset, with the actual elapsed hours, per station code."""
    shifted = facts.select().shift(
        {f"after_{horizon}": ("observed_at", horizon) for horizon in HORIZONS}
    )
    stack_args = ", ".join(
        f"{h}, unix_micros(after_{h}) - unix_micros(observed_at)" for h in HORIZONS
    )
    return (
        shifted.rows.selectExpr(
            "station_code", f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, micros)"
        )
        .where("micros IS NOT NULL")
        .groupBy("station_code", "horizon")
        .agg(
            expr("count(*) AS pairs"),
            expr(f"count_if(micros = horizon * {_HOUR}) AS on_time"),
            expr(f"count_if(micros > horizon * {_HOUR}) AS stretched"),
            expr(f"count_if(micros < horizon * {_HOUR}) AS shortened"),
            expr(f"avg(micros) / {_HOUR} AS mean_hours"),
            expr(f"max(micros) / {_HOUR} AS max_hours"),
        )
    )


def network_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate distinct station codes and station-hours per region and month. Region totals have a null month."""
    monthly_sketches = (
        with_station(readings, stations, "region", "station_code")
        .withColumn("hour", instants.truncate_to_hour())
        .groupBy("region", instants.utc_month().alias("month"))
        .agg(
            expr("count(*) AS readings"),
            expr(f"theta_sketch_agg(xxhash64(station_code), {SKETCH_BITS}) AS codes"),
            expr(
                f"theta_sketch_agg(xxhash64(station_code, hour), {SKETCH_BITS}) AS hours"
            ),
        )
    )
    return (
        monthly_sketches.withColumn("obs_month", expr("explode(array(month, NULL))"))
        .groupBy("region", "obs_month")
        .agg(
            expr("sum(readings) AS readings"),
            expr(
                f"theta_sketch_estimate(theta_union_agg(codes, {SKETCH_BITS})) AS approx_stations"
            ),
            expr(
                f"theta_sketch_estimate(theta_union_agg(hours, {SKETCH_BITS})) AS approx_station_hours"
            ),
        )
    )


def measure_profile(bronze: DataFrame) -> DataFrame:
    """Profile a bronze delivery per state and measure.

    Reports null and sentinel counts, plus the range and approximate percentiles of the remaining values.
    """
    percentiles = ", ".join(
        f"{percentile}D" for percentile in PROFILE_PERCENTILES.values()
    )

    def build_profile_expr(name: str) -> str:
        usable = f"nullif(double({name}), {SENTINEL}D)"
        return f"""struct(
            '{name}' AS field_name, count_if({name} IS NULL) AS null_values,
            count({name}) - count({usable}) AS sentinels, count({usable}) AS usable_values,
            min({usable}) AS lowest, max({usable}) AS highest,
            percentile_approx({usable}, array({percentiles}), {PROFILE_ACCURACY}) AS estimates)"""

    return (
        bronze.groupBy("state")
        .agg(
            expr(
                f"array({', '.join(map(build_profile_expr, MEASURE_COLUMNS))}) AS profiles"
            )
        )
        .selectExpr("state", "inline(profiles)")
        .selectExpr(
            "state",
            "field_name",
            "null_values",
            "sentinels",
            "usable_values",
            "lowest",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(PROFILE_PERCENTILES)
            ),
            "highest",
        )
    )
