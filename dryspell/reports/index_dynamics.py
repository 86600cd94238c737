"""Reports on fire index dynamics: high-risk episodes, resets, risk transitions and index variant comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from dryspell.functions import instants, nesterov, risk
from dryspell.operators import dimensions, fire_index
from dryspell.operators.recurrence import Recurrence, accumulate
from dryspell.operators.series import Series
from dryspell.schemas import FACT_MEASURES, HORIZONS, READING_KEY, TARGET_RISKS
from dryspell.sources.folders import stage


def _within_an_hour(start_col: str, end_col: str) -> str:
    return f"unix_micros({end_col}) - unix_micros({start_col}) <= {instants.MICROS_PER_HOUR}"


def danger_episodes(facts: Series) -> DataFrame:
    """Return each station's high-risk episodes and the reason each one ended.

    An episode is a maximal run of consecutive high-risk facts at most one hour apart.
    """
    shift_specs = {
        "previous_at": ("observed_at", -1),
        "was_high": ("is_high", -1),
        "next_at": ("observed_at", 1),
        "stays_high": ("is_high", 1),
    }
    end_reason = f"""CASE WHEN next_at IS NULL THEN 0 WHEN NOT {_within_an_hour("observed_at", "next_at")} THEN 1
                      WHEN NOT stays_high THEN 2 END"""
    flagged = (
        facts.with_columns({"is_high": risk.is_high()})
        .select("nesterov", "is_high")
        .shift(shift_specs)
    )
    episodes = flagged.where("is_high").runs(
        starts=f"(was_high AND {_within_an_hour('previous_at', 'observed_at')}) IS NOT TRUE",
        ends=f"{end_reason} IS NOT NULL",
        totals={
            "ended_at": ("max", "observed_at"),
            "readings": ("sum", "1L"),
            "peak_nesterov": ("max", "double(nesterov)"),
            "ending": ("max", end_reason),
        },
    )
    return episodes.selectExpr(
        "station_id",
        "run_start AS started_at",
        "ended_at",
        "readings",
        "peak_nesterov",
        "array('open', 'gap', 'lower_risk')[ending] AS ended_by",
    )


def reset_causes(facts: Series) -> DataFrame:
    """Find resets of a high index caused by heavy rain or sensor failure, and how long the risk stayed below high."""
    flags = {
        "is_high": risk.is_high(),
        "is_soaked": expr(f"(rain_mm > {nesterov.HEAVY_RAIN_MM}) IS TRUE"),
        "is_usable": nesterov.is_usable(),
    }
    shift_specs = {
        "previous_index": ("nesterov", -1),
        "was_high": ("is_high", -1),
        "next_at": ("observed_at", 1),
        "gets_high": ("is_high", 1),
    }
    lower_risk = (
        facts.with_columns(flags)
        .select("nesterov", *flags)
        .shift(shift_specs)
        .where("NOT is_high")
    )
    lower_risk_runs = lower_risk.runs(
        starts="was_high IS NOT FALSE",
        ends="gets_high IS NOT FALSE",
        totals={
            "by_rain": ("max", "was_high AND is_soaked"),
            "by_sensor": ("max", "was_high AND NOT is_usable"),
            "lost_index": ("max", "IF(was_high, double(previous_index), NULL)"),
            "recovered_at": ("max", "IF(gets_high, next_at, NULL)"),
            "readings": ("sum", "1L"),
        },
    )
    return lower_risk_runs.where("by_rain OR by_sensor").selectExpr(
        "station_id",
        "run_start AS observed_at",
        "IF(by_rain, 'heavy_rain', 'missing_input') AS cause",
        "lost_index",
        "recovered_at",
        "IF(recovered_at IS NULL, NULL, readings) AS readings_below",
    )


def risk_transitions(targets: DataFrame) -> DataFrame:
    """Compute risk class transition counts and probabilities per horizon from facts with target labels."""
    stack_args = ", ".join(
        f"{horizon}, {name}" for horizon, name in zip(HORIZONS, TARGET_RISKS)
    )
    return (
        targets.selectExpr(
            "risk AS from_risk",
            f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, to_risk)",
        )
        .where("to_risk IS NOT NULL")
        .groupBy("horizon", "from_risk", "to_risk")
        .agg(expr("count(*) AS pairs"))
        .selectExpr(
            "*",
            "pairs / sum(pairs) OVER (PARTITION BY horizon, from_risk) AS probability",
        )
    )


def daily_index(readings: Series) -> DataFrame:
    """Compute the daily index and consecutive dry days from maximum temperature, minimum humidity and total rain.

    Rain is reported for the preceding hour, so only the last report of each clock hour counts towards the total.
    """
    hourly = readings.rows.groupBy(
        *readings.slice_key, instants.truncate_to_hour().alias("hour")
    ).agg(
        expr("max(temp_max) AS temp_max"),
        expr("min(humidity) AS humidity"),
        expr(
            "max_by(rain_mm, observed_at) FILTER (WHERE rain_mm IS NOT NULL) AS rain_mm"
        ),
        expr("max(observed_at) FILTER (WHERE rain_mm IS NOT NULL) AS observed_at"),
    )
    min_max_aggs = [
        expr("max(temp_max) AS temp_max"),
        expr("min(humidity) AS humidity"),
    ]
    # After pre-aggregation, each station has one row per clock hour, plus one per slice boundary.
    daily = (
        hourly.repartition("station_id")
        .groupBy("station_id", "hour")
        .agg(*min_max_aggs, expr("max_by(rain_mm, observed_at) AS rain_mm"))
        .groupBy("station_id", instants.utc_date("hour").alias("obs_date"))
        .agg(*min_max_aggs, expr("CAST(sum(rain_mm) AS DECIMAL(9,2)) AS rain_mm"))
    )
    series = Series(daily, ["station_id"], ["obs_date"]).shift(
        {"previous_date": ("obs_date", -1)}
    )
    dry_days = Recurrence(
        "dry_days",
        factor=expr(
            "IF(rain_mm = 0 AND date_diff(obs_date, previous_date) = 1, 1D, 0D)"
        ),
        increment=expr("IF(rain_mm = 0, 1D, 0D)"),
        seed=lit(0.0),
    )
    indexed = accumulate(series, fire_index.index_recurrence(), dry_days).with_columns(
        fire_index.published_index_columns()
    )
    return indexed.rows.selectExpr(
        *daily.columns, "nesterov", "risk", "int(dry_days) AS dry_days"
    )


def archived_index_comparison(readings: Series) -> DataFrame:
    """Compare the current index with an unbounded index computed from the archived rain weights."""
    archived_recurrence = fire_index.index_recurrence(
        "archived_state", nesterov.ARCHIVED_RULES
    )
    return (
        accumulate(readings, fire_index.index_recurrence(), archived_recurrence)
        .rows.withColumns(fire_index.published_index_columns())
        .withColumn(
            "legacy_nesterov", when(nesterov.is_usable(), col("archived_state"))
        )
        .select(*READING_KEY, "nesterov", "risk", "legacy_nesterov")
        .withColumn("legacy_risk", risk.classify("legacy_nesterov"))
        .withColumn("class_changed", expr("risk != legacy_risk"))
    )


def correction_impact(
    reading_log: DataFrame, stations: DataFrame, readings: DataFrame, arrival_col: str
) -> DataFrame:
    """Dry-run an upsert of `readings` and return the stored facts whose index or risk class would change.

    Both index versions are computed in one pass: the old version skips the incoming readings, and the new
    version skips the rows they replace.
    """
    updates = stage(
        dimensions.with_station_id(readings, stations).select(
            *READING_KEY, *FACT_MEASURES, arrival_col
        )
    )
    existing = reading_log.join(
        updates.select("station_id").distinct().transform(stage),
        "station_id",
        "left_semi",
    )
    combined = existing.selectExpr(
        *READING_KEY, *FACT_MEASURES, "reading_id AS sequence", "true AS is_stored"
    ).union(updates.selectExpr("*", "false"))
    # An incoming reading sorts immediately before the stored row it replaces, so that row carries the new index.
    series = (
        Series.of(combined, ["station_id"], ["observed_at", "is_stored"])
        .keep_latest(["sequence"])
        .shift({"previous_at": ("observed_at", -1)})
        .with_columns({"replaced": expr("previous_at <=> observed_at")})
    )
    indexed = accumulate(
        series,
        fire_index.index_recurrence("old_state", skip="NOT is_stored"),
        fire_index.index_recurrence("new_state", skip="replaced"),
    )
    index_columns = {
        f"{version}_{name}": value
        for version in ("old", "new")
        for name, value in fire_index.published_index_columns(
            f"{version}_state"
        ).items()
    }
    return (
        indexed.rows.where("is_stored AND old_state != new_state")
        .withColumns(index_columns)
        .where("old_nesterov != new_nesterov OR old_risk != new_risk")
        .select(
            *READING_KEY,
            "old_nesterov",
            "new_nesterov",
            "old_risk",
            "new_risk",
            "replaced",
        )
    )
