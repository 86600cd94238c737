"""Ingest submitted readings end to end: validate them, publish them to a topic and consume them into gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.operators import dimensions
from dryspell.plans.requests import publish_requests
from dryspell.schemas import FACT_MEASURES, READING_KEY, STATION_COLUMNS
from dryspell.sources.folders import stage
from dryspell.sources.tables import Table
from dryspell.sources.topics import FolderTopic
from dryspell.sources.warehouse import Warehouse
from dryspell.streaming.warehouse import WarehouseStream


def submit(warehouse: Warehouse, requests: DataFrame, folder: str) -> DataFrame:
    """Publish the requests, consume them into the warehouse, and return each request's `outcome`.

    The outcome is `rejected` by the publisher, `quarantined` by the consumer, `superseded` by a later request for
    the same station and timestamp, or `stored`, in which case the row includes the fact's values. `folder` holds
    this submission's topic and logs. Rerunning with the same folder resumes an interrupted run without duplicates.
    """
    spark = warehouse.spark
    topic = FolderTopic(f"{folder}/topic")
    rejected_table = Table(spark, f"{folder}/rejected_requests")
    publish_requests(requests, topic, rejected_table, batch=0)
    consumer = WarehouseStream(warehouse, f"{folder}/consumer")
    consumer.catch_up(topic.stream(spark))

    accepted = consumer.accepted.read().selectExpr(
        "msg_offset AS request_id",
        *STATION_COLUMNS,
        "observed_at",
        "station_code AS code",
    )
    accepted = stage(dimensions.with_station_id(accepted, warehouse.stations.read()))
    latest_requests = accepted.groupBy(*READING_KEY).agg(
        F.max("request_id").alias("request_id")
    )
    stored = (
        warehouse.facts.matching(accepted)
        .join(latest_requests, list(READING_KEY))
        .drop(*READING_KEY)
    )
    consumed = accepted.join(stored, "request_id", "left").selectExpr(
        "request_id",
        "IF(risk IS NULL, 'superseded', 'stored') AS outcome",
        "code AS station_code",
        "observed_at",
        *FACT_MEASURES,
        "double(nesterov) AS nesterov",
        "risk",
    )
    failed = rejected_table.read().selectExpr("request_id", "'rejected' AS outcome")
    failed = failed.union(
        consumer.quarantine.read().selectExpr("msg_offset", "'quarantined'")
    )
    return consumed.unionByName(failed, allowMissingColumns=True)
