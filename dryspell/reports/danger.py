"""Fire-danger aggregations by station, state, region and time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, expr, percentile_approx

from dryspell.functions import instants, risk
from dryspell.operators.fire_index import get_latest_facts, with_station
from dryspell.operators.keyed import top_per_key
from dryspell.schemas import FACT_MEASURES

# Dashboard labels for the five risk classes, in ascending order of severity.
CLASS_LABELS = ("none", "low", "medium", "high", "extreme")

INDEX_PERCENTILES = (10, 25, 50, 75, 90)

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def latest_station_facts(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every station with its latest fact, or with nulls if it has no facts."""
    latest = get_latest_facts(
        facts.withColumn("_severity", risk.severity()),
        [*FACT_MEASURES, "nesterov", "_severity"],
    )
    latest = latest.withColumn("risk", risk.from_severity("_severity")).drop(
        "_severity"
    )
    return stations.select("station_id", "station_code", "state").join(
        latest, "station_id", "left"
    )


def station_risk_summary(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the reading count, distinct clock hours and earliest index peak per station code and risk class."""
    # `hours` is a bitmask of the day's hours. The minimum `peak` has the highest index, with ties broken by earliest time.
    daily_stats = (
        with_station(facts, stations, "station_code")
        .withColumn("hour", instants.hour_of_day())
        .groupBy("station_code", "risk", instants.utc_date())
        .agg(
            expr("count(*) AS readings"),
            expr("bit_or(shiftleft(1, hour)) AS hours"),
            expr("min(struct(-nesterov AS depth, observed_at)) AS peak"),
        )
    )
    return (
        daily_stats.groupBy("station_code", "risk")
        .agg(
            expr("sum(readings) AS readings"),
            expr("sum(bit_count(hours)) AS clock_hours"),
            expr("min(peak) AS peak"),
        )
        .selectExpr(
            "station_code",
            "risk",
            "readings",
            "clock_hours",
            "0D - peak.depth AS peak_nesterov",
            "peak.observed_at AS peak_at",
            "readings / sum(readings) OVER (PARTITION BY station_code) AS share_of_station",
        )
    )


def state_daily_risk(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return station counts by highest risk class and the mean and maximum station peak, per state and day."""
    daily_peaks = (
        facts.withColumn("severity", risk.severity())
        .groupBy("station_id", instants.utc_date().alias("obs_date"))
        .agg(expr("max(double(nesterov)) AS peak"), expr("max(severity) AS worst"))
    )
    counts = [
        expr(f"count_if(worst = {level}) AS {label}_stations")
        for level, label in enumerate(CLASS_LABELS)
    ]
    return (
        with_station(daily_peaks, stations, "state")
        .groupBy("state", "obs_date")
        .agg(
            expr("count(*) AS stations"),
            *counts,
            expr("avg(peak) AS mean_peak"),
            expr("max(peak) AS max_peak"),
        )
    )


def region_month_rollup(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up facts by region, state and month, with subtotals and a grand total; `grain` is the rollup level."""
    monthly_stats = facts.groupBy(
        "station_id", instants.utc_month().alias("obs_month")
    ).agg(
        expr("count(*) AS facts"),
        count_if(risk.is_high()).alias("high_facts"),
        expr("sum(double(nesterov)) AS index_total"),
        expr("max(temp_max) AS hottest"),
        expr("min(humidity) AS driest"),
    )
    totals = (
        with_station(monthly_stats, stations, "region", "state")
        .rollup("region", "state", "obs_month")
        .agg(
            expr(
                "array('month', 'state', 'region', 'total')[bit_count(grouping_id())] AS grain"
            ),
            expr("sum(facts) AS facts"),
            expr("count(DISTINCT station_id) AS stations"),
            expr("sum(high_facts) AS high_facts"),
            expr("sum(index_total) / sum(facts) AS mean_nesterov"),
            expr("max(hottest) AS hottest"),
            expr("min(driest) AS driest"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def top_danger_stations(
    facts: DataFrame, stations: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top stations per state and month, ranked by clock hours of extreme risk, then by peak index."""
    # Filtering first is safe: if a station has any extreme-risk facts, its peak index is among them.
    extreme_stats = (
        facts.where(col("risk") == risk.EXTREME_RISK)
        .groupBy("station_id", instants.utc_month().alias("obs_month"))
        .agg(
            count_distinct(instants.truncate_to_hour()).alias("extreme_hours"),
            expr("max(double(nesterov)) AS peak_nesterov"),
        )
    )
    ranked = top_per_key(
        with_station(extreme_stats, stations, "state", "station_name"),
        ["state", "obs_month"],
        ["extreme_hours DESC", "peak_nesterov DESC", "station_id"],
        top_n,
        rank="danger_rank",
    )
    return ranked.select(
        "state",
        "obs_month",
        "danger_rank",
        "station_id",
        "station_name",
        "extreme_hours",
        "peak_nesterov",
    )


def diurnal_profile(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Average weather and fire danger by region and hour of day, using each station's latest fact per clock hour."""
    avg_columns = ("temp_max", "humidity", "nesterov")
    hourly_facts = (
        facts.withColumn("is_high", risk.is_high())
        .groupBy("station_id", instants.truncate_to_hour().alias("hour"))
        .agg(
            *(
                expr(f"double(max_by({name}, observed_at)) AS {name}")
                for name in (*avg_columns, "is_high")
            )
        )
    )
    return (
        with_station(hourly_facts, stations, "region")
        .groupBy("region", instants.hour_of_day("hour").alias("hour_of_day"))
        .agg(
            expr("count(*) AS station_hours"),
            *(expr(f"avg({name}) AS mean_{name}") for name in avg_columns),
            expr("avg(is_high) AS high_share"),
        )
    )


def index_quantiles(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute approximate index percentiles per state and month, using sketches merged across tasks."""
    quantiles = [percent / 100 for percent in INDEX_PERCENTILES]
    return (
        with_station(facts, stations, "state")
        .groupBy("state", instants.utc_month().alias("obs_month"))
        .agg(
            expr("count(*) AS facts"),
            percentile_approx(
                expr("double(nesterov)"), quantiles, PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        .selectExpr(
            "state",
            "obs_month",
            "facts",
            *(
                f"estimates[{i}] AS p{percent}"
                for i, percent in enumerate(INDEX_PERCENTILES)
            ),
        )
    )
