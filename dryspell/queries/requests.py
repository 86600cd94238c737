"""Queries over readings submitted for publishing or forecasting."""

from pyspark.sql import DataFrame, SparkSession

from dryspell.operators import messages, revisions
from dryspell.operators.costly import spread
from dryspell.plans import requests, submissions
from dryspell.queries import workspace
from dryspell.session import run_concurrently
from dryspell.sources.dataset import Dataset
from dryspell.sources.folders import new_folder, stage
from dryspell.sources.topics import FolderTopic
from dryspell.sources.warehouse import with_month


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted reading against the publishing schema and report any invalid fields."""
    requests_df = spread(
        Dataset(spark, data_dir).table("reading_requests"), "request_id"
    )
    return messages.validate_requests(requests_df).select(
        "request_id", *messages.VALIDATION_COLUMNS
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid submitted readings as JSON and return the messages with their parsed fields."""
    topic = FolderTopic(new_folder(spark, "readings_topic"))
    requests_df = Dataset(spark, data_dir).table("reading_requests")
    requests.publish_requests(
        requests_df, topic, workspace.new_table(spark, "rejected_requests")
    )
    published_df = topic.read(spark).selectExpr(
        "msg_offset AS request_id", "message_key", "payload AS message"
    )
    return messages.with_published_fields(published_df, "message")


def forecast_all_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the latest model and return its index and forecasts for all three horizons."""
    data = Dataset(spark, data_dir)
    rejected_table = workspace.new_table(spark, "rejected_requests")
    readings, facts, model = run_concurrently(
        spark,
        lambda: requests.accept_requests(
            data.table("reading_requests"), rejected_table
        ),
        lambda: stage(with_month(workspace.facts(data))),
        lambda: workspace.newest_model(data),
    )
    stored_facts = revisions.StoredFacts(facts, revisions.compute_spans(facts))
    return requests.score_requests(readings, stored_facts, data.stations, model)


def submit_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the submitted readings, load them into gold via a topic, and return each request's outcome."""
    data = Dataset(spark, data_dir)
    warehouse = workspace.import_warehouse(data, data.table("silver_times"))
    return submissions.submit(
        warehouse, data.table("reading_requests"), f"{warehouse.folder}/submission"
    )
