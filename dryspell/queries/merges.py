"""Queries that merge a batch of changes into a writable copy of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dryspell.operators import dimensions
from dryspell.operators.keyed import join_summary, with_merge_outcome
from dryspell.plans import exports, merges, silver
from dryspell.queries import workspace
from dryspell.reports import index_dynamics
from dryspell.schemas import (
    COORDINATE_COLUMNS,
    FORECAST_KEY,
    FORECAST_RISKS,
    MEASURE_COLUMNS,
    READING_KEY,
    STATION_COLUMNS,
    TIME_KEY,
)
from dryspell.session import run_concurrently
from dryspell.sources.dataset import Dataset
from dryspell.sources.folders import new_folder, stage


def get_or_create_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new stations from the messages into the station dimension and return it with message counts."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.new_warehouse(spark)
    readings, _ = run_concurrently(
        spark,
        lambda: stage(
            workspace.read_accepted_messages(data).select(
                "msg_offset", *STATION_COLUMNS
            )
        ),
        lambda: warehouse.stations.replace(data.stations),
    )
    new_stations = merges.add_stations(warehouse, readings, "msg_offset").selectExpr(
        "station_id", "true AS is_new"
    )
    stations = warehouse.stations.read()
    counts = dimensions.with_station_id(
        readings.groupBy(*STATION_COLUMNS).agg(count("*").alias("messages")), stations
    )
    enriched_stations = stations.join(new_stations, "station_id", "left").join(
        counts, "station_id", "left"
    )
    return enriched_stations.fillna({"is_new": False, "messages": 0})


def get_or_create_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all stored and incoming timestamps to the time dimension and return it with the previously stored IDs."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.new_warehouse(spark)
    stored_times = warehouse.times.replace(data.table("silver_times"))
    incoming_times = workspace.read_accepted_messages(data).select("observed_at")
    merges.add_times(
        warehouse, data.readings.select("observed_at").union(incoming_times)
    )
    times = dimensions.get_min_id_per_key(warehouse.times.read(), TIME_KEY, "time_id")
    times = times.join(
        stored_times.selectExpr("time_id", "time_id AS stored_time_id"),
        "time_id",
        "left",
    )
    return times.select(*TIME_KEY, "stored_time_id", "time_id")


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages into the silver readings table and return it with each row's merge outcome."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.new_warehouse(spark)
    readings, _ = run_concurrently(
        spark,
        lambda: stage(workspace.read_accepted_messages(data)),
        lambda: silver.import_silver(warehouse, data.readings, data.stations),
    )
    before = warehouse.readings.read()
    changes = merges.upsert_readings(warehouse, readings, "msg_offset")
    return with_merge_outcome(
        warehouse.readings.read().selectExpr(*READING_KEY, *MEASURE_COLUMNS),
        before,
        changes,
        READING_KEY,
    )


def append_gold_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming readings newer than their station's latest fact to gold and return the new facts."""
    data = Dataset(spark, data_dir)
    readings, warehouse = run_concurrently(
        spark,
        lambda: stage(workspace.read_accepted_messages(data)),
        lambda: workspace.build_gold_warehouse(data),
    )
    run_concurrently(
        spark,
        lambda: warehouse.stations.replace(data.stations),
        lambda: warehouse.times.replace(warehouse.dim_time.read()),
    )
    new_facts = merges.append_facts(warehouse, readings, "msg_offset")
    return new_facts.selectExpr(*READING_KEY, "seed_index", *workspace.FACT_VALUE_EXPRS)


def backfill_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse with late-arriving bronze data and return all facts for the affected stations."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.import_warehouse(data)
    before = warehouse.facts.read()
    changes = merges.backfill(warehouse, data.table("bronze_readings"))
    affected = join_summary(
        workspace.read_facts(warehouse),
        changes.select("station_id").distinct(),
        ["station_id"],
    )
    return with_merge_outcome(affected, before, changes, READING_KEY)


def late_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts whose index or risk class changes due to late-arriving corrections."""
    data = Dataset(spark, data_dir)
    readings = workspace.read_accepted_messages(data)
    return index_dynamics.correction_impact(
        data.readings, data.stations, readings, "msg_offset"
    )


def upsert_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged forecasts into the current-forecast table and return it with each row's merge outcome."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.new_warehouse(spark)
    before = warehouse.forecasts.replace(
        merges.without_fact(data.table("station_forecasts"))
    )
    changes = merges.merge_forecast_replies(warehouse, data.table("forecast_replies"))
    merged = warehouse.forecasts.read().select(
        *FORECAST_KEY, *COORDINATE_COLUMNS, "nesterov", *FORECAST_RISKS
    )
    return with_merge_outcome(merged, before, changes, FORECAST_KEY)


def render_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue an alert for each logged one-hour forecast of high or extreme risk and return the outbox."""
    replies = Dataset(spark, data_dir).table("forecast_replies")
    return exports.queue_reply_alerts(
        replies, new_folder(spark, "outbox"), workspace.ALERT_RECIPIENT
    )
