"""Streaming forecast service that publishes one JSON reply per raw reading or feature vector, valid or not."""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from dryspell.forecasting import scoring
from dryspell.forecasting.network import Model
from dryspell.operators import messages
from dryspell.operators.costly import spread
from dryspell.plans.requests import score_requests
from dryspell.schemas import FORECAST_RISKS, build_ddl
from dryspell.sources.folders import stage
from dryspell.sources.topics import Topic
from dryspell.sources.warehouse import Warehouse
from dryspell.streaming.job import StreamJob

REPLY_SCHEMA = build_ddl(
    "input_kind string",
    "input_id bigint",
    "status string",
    "station_code",
    "model_version bigint",
    *FORECAST_RISKS,
)


class _Responder(StreamJob):
    """Base job that replies with a `status` of `rejected`, `incomplete` (history lacks some features) or `scored`."""

    INPUT_KIND: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Callable[[], Model],
        replies: Topic,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.replies = replies

    @abstractmethod
    def answer(self, batch_df: DataFrame, model: Model) -> DataFrame:
        """Return each message's offset, arrival time, `is_usable` flag, station code and predicted risk classes."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        model = self.model()
        is_scored = f"{FORECAST_RISKS[0]} IS NOT NULL"
        reply_exprs = {
            "input_kind": f"'{self.INPUT_KIND}'",
            "input_id": "msg_offset",
            "status": f"CASE WHEN {is_scored} THEN 'scored' WHEN is_usable THEN 'incomplete' ELSE 'rejected' END",
            "station_code": "station_code",
            "model_version": f"IF({is_scored}, {model.version}L, NULL)",
            **dict(zip(FORECAST_RISKS, FORECAST_RISKS)),
        }
        message_columns = {
            "payload": messages.to_json_object(reply_exprs),
            "message_key": col("station_code"),
        }
        replies_df = self.answer(spread(batch_df, "msg_offset"), model)
        self.replies.publish(
            replies_df.withColumns(message_columns), self._publication(batch_id)
        )


class FeatureResponder(_Responder):
    """Scores precomputed feature vectors."""

    INPUT_KIND = "features"

    def answer(self, batch_df: DataFrame, model: Model) -> DataFrame:
        return scoring.with_forecasts(
            messages.parse_features(batch_df), model
        ).withColumnRenamed("scored", "is_usable")


class ReadingResponder(_Responder):
    """Scores raw readings using their station's stored history, without modifying the warehouse."""

    INPUT_KIND = "reading"

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        model: Callable[[], Model],
        replies: Topic,
    ):
        super().__init__(warehouse.spark, folder, model, replies)
        self.warehouse = warehouse

    def answer(self, batch_df: DataFrame, model: Model) -> DataFrame:
        parsed_df = messages.parse_readings(batch_df, require_measures=True)
        parsed_df = stage(
            parsed_df.selectExpr(
                "msg_offset",
                "arrived_at",
                "reason IS NULL AS is_usable",
                *messages.ACCEPTED_COLUMNS,
            )
        )
        facts_df = self.warehouse.stored_facts()
        stations_df = self.warehouse.dim_station.read()
        scored_df = score_requests(
            parsed_df.where("is_usable"), facts_df, stations_df, model
        )
        return scored_df.unionByName(
            parsed_df.where("NOT is_usable").drop(*messages.ACCEPTED_COLUMNS),
            allowMissingColumns=True,
        )


def read_replies(published_df: DataFrame) -> DataFrame:
    """Parse the JSON replies published by the service into columns."""
    return published_df.select(
        from_json("payload", REPLY_SCHEMA).alias("reply")
    ).select("reply.*")
