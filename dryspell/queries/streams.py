"""Queries that replay an archived topic through a streaming job and return its final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dryspell.plans import exports, merges
from dryspell.queries import workspace
from dryspell.schemas import (
    COORDINATE_COLUMNS,
    FORECAST_KEY,
    FORECAST_RISKS,
    MEASURE_COLUMNS,
    STATION_COLUMNS,
)
from dryspell.session import run_concurrently
from dryspell.sources import bucket
from dryspell.sources.dataset import Dataset
from dryspell.sources.folders import new_folder
from dryspell.sources.topics import FolderTopic
from dryspell.sources.warehouse import Warehouse
from dryspell.streaming import live_index, monitoring, scoring, service
from dryspell.streaming.intake import ReadingIngestion
from dryspell.streaming.warehouse import (
    ForecastExportStream,
    ForecastStream,
    StationFileStream,
    WarehouseStream,
    alert_history,
)


def _run_ingestion(spark: SparkSession, data_dir: str) -> ReadingIngestion:
    job = ReadingIngestion(spark, new_folder(spark, "intake"))
    job.catch_up(Dataset(spark, data_dir).replay("reading_messages"))
    return job


def _run_forecasts(data: Dataset, warehouse: Warehouse) -> None:
    load_model = partial(workspace.newest_model, data)
    job = ForecastStream(
        warehouse, f"{warehouse.folder}/stream", load_model, workspace.ALERT_RECIPIENT
    )
    job.catch_up(data.replay("reading_messages"))


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings topic into a raw log and a typed table, and return the accepted readings."""
    return _run_ingestion(spark, data_dir).accepted.read()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings topic and return the quarantined messages with their rejection reasons."""
    return _run_ingestion(spark, data_dir).quarantine.read()


def stream_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings topic into silver and gold, including late corrections, and return the final facts."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.import_warehouse(data, data.table("silver_times"))
    WarehouseStream(warehouse, f"{warehouse.folder}/stream").catch_up(
        data.replay("reading_messages")
    )
    return workspace.read_facts(warehouse)


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming pipeline from readings to alerts and return the current-forecast table."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.import_warehouse(data, data.table("silver_times"))
    warehouse.forecasts.replace(merges.without_fact(data.table("station_forecasts")))
    _run_forecasts(data, warehouse)
    forecasts = warehouse.forecasts.read()
    return forecasts.selectExpr(
        *FORECAST_KEY,
        *COORDINATE_COLUMNS,
        "double(nesterov) AS nesterov",
        *FORECAST_RISKS,
    )


def stream_warehouse_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline and return all alerts, flagging whether each is still valid after corrections."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.import_warehouse(data)
    _run_forecasts(data, warehouse)
    return alert_history(warehouse, workspace.newest_model(data))


def stream_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load station files into silver as they arrive and return each reading with its source file and line number."""
    warehouse = workspace.new_warehouse(spark)
    incoming_files = map(
        bucket.archived_objects, Dataset(spark, data_dir).replay("station_files")
    )
    StationFileStream(warehouse, f"{warehouse.folder}/file_stream").catch_up(
        incoming_files
    )
    readings = warehouse.readings.read().join(warehouse.stations.read(), "station_id")
    return readings.selectExpr(
        *STATION_COLUMNS, "observed_at", "file_path", "line_no", *MEASURE_COLUMNS
    )


def stream_nesterov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's index incrementally from the readings topic, flagging late readings."""
    job = live_index.IndexStream(spark, new_folder(spark, "live_index"))
    job.catch_up(Dataset(spark, data_dir).replay("reading_messages"))
    return job.output.read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 40 features for each on-time reading in the topic."""
    job = live_index.FeatureStream(spark, new_folder(spark, "live_features"))
    job.catch_up(Dataset(spark, data_dir).replay("reading_messages"))
    return job.output.read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each on-time reading in the topic and return the resulting alerts."""
    data = Dataset(spark, data_dir)
    load_model = partial(workspace.newest_model, data)
    job = live_index.AlertStream(
        spark, new_folder(spark, "live_alerts"), load_model, workspace.ALERT_RECIPIENT
    )
    job.catch_up(data.replay("reading_messages"))
    return job.output.read()


def stream_score_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature vector topic and return the predictions published to the output topic."""
    data = Dataset(spark, data_dir)
    output_topic = FolderTopic(new_folder(spark, "predictions_topic"))
    job = scoring.TopicScorer(
        spark,
        new_folder(spark, "scorer"),
        partial(workspace.newest_model, data),
        output_topic,
    )
    job.catch_up(data.replay("feature_messages"))
    return scoring.read_predictions(output_topic.read(spark))


def forecast_topic_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve forecasts for submitted readings and feature vectors, and return the replies from their shared topic."""
    data = Dataset(spark, data_dir)
    topic = FolderTopic(new_folder(spark, "replies_topic"))
    folder = new_folder(spark, "service")
    load_model = partial(workspace.newest_model, data)

    def run_reading_responder() -> None:
        job = service.ReadingResponder(
            workspace.build_gold_warehouse(data),
            f"{folder}/readings",
            load_model,
            topic,
        )
        job.catch_up(
            stream.toDF("msg_offset", "arrived_at", "payload")
            for stream in data.replay("reading_requests")
        )

    def run_feature_responder() -> None:
        service.FeatureResponder(
            spark, f"{folder}/features", load_model, topic
        ).catch_up(data.replay("feature_messages"))

    run_concurrently(spark, run_reading_responder, run_feature_responder)
    return service.read_replies(topic.read(spark))


def forecast_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the current forecasts to a SQL database and Parquet as replies arrive, and return the database table."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.new_warehouse(spark)
    database = workspace.get_database(data)
    parquet_dir = f"{warehouse.folder}/published_forecasts"
    warehouse.forecasts.replace(merges.without_fact(data.table("station_forecasts")))
    exports.export_forecasts(warehouse, database, parquet_dir)
    job = ForecastExportStream(
        warehouse, f"{warehouse.folder}/export_stream", database, parquet_dir
    )
    job.catch_up(data.replay("forecast_replies"))
    return exports.read_exported_forecasts(spark, database)


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature vector with the model active at its arrival time, recording the model version."""
    data = Dataset(spark, data_dir)
    job = scoring.RolloverScorer(
        spark, new_folder(spark, "rollover"), partial(data.table, "model_versions")
    )
    job.catch_up(data.replay("feature_messages"))
    return job.predictions.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency, duplicates, out-of-order messages and inactivity per station in the live feed."""
    job = monitoring.FeedHealthStream(spark, new_folder(spark, "feed_health"))
    job.catch_up(Dataset(spark, data_dir).replay("reading_messages"))
    return job.status()


def stream_hourly_state_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fire weather by state and hour, updating the results as corrections arrive."""
    job = monitoring.HourlyWeatherStream(spark, new_folder(spark, "hourly_weather"))
    job.catch_up(Dataset(spark, data_dir).replay("reading_messages"))
    return job.summary.read()


def stream_forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify live forecasts against the index reported by the same station 1, 6 and 12 hours later."""
    job = monitoring.VerificationStream(spark, new_folder(spark, "verification"))
    job.catch_up(Dataset(spark, data_dir).replay("forecast_replies"))
    return job.verdicts()
