"""Streaming jobs that score a topic of precomputed feature vectors."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, from_json, lit

from dryspell.forecasting import registry, scoring
from dryspell.forecasting.network import Model
from dryspell.operators import messages
from dryspell.operators.costly import spread
from dryspell.schemas import FORECAST_RISKS, build_ddl
from dryspell.sources.topics import Topic
from dryspell.streaming.job import StreamJob

PREDICTION_SCHEMA = build_ddl(
    "msg_offset", "station_code", "scored boolean", *FORECAST_RISKS
)


class TopicScorer(StreamJob):
    """Publishes one JSON prediction per message. Invalid messages get null risk classes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Callable[[], Model],
        predictions: Topic,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.predictions = predictions

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scored = scoring.with_forecasts(
            messages.parse_features(spread(batch, "msg_offset")), self.model()
        )
        fields = ("msg_offset", "station_code", "scored", *FORECAST_RISKS)
        message_columns = {
            "payload": messages.to_json_object(dict(zip(fields, fields))),
            "message_key": col("station_code"),
        }
        self.predictions.publish(
            scored.withColumns(message_columns), self._publication(batch_id)
        )


def read_predictions(published: DataFrame) -> DataFrame:
    """Parse the JSON messages published by a `TopicScorer` into columns."""
    return published.select(
        from_json("payload", PREDICTION_SCHEMA).alias("prediction")
    ).select("prediction.*")


class RolloverScorer(StreamJob):
    """Scores each message with the highest model version registered as of its arrival time.

    `versions` is reloaded for every batch, so new models are picked up while the stream runs, and a replay
    produces the same predictions as the original run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, versions: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.versions = versions
        self.predictions = self._table(
            "predictions",
            build_ddl("msg_offset", "model_version bigint", *FORECAST_RISKS),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        versions = self.versions()
        activation_times = _get_activation_times(versions, batch)
        vectors = messages.parse_features(spread(batch, "msg_offset")).where("scored")
        vectors = vectors.withColumn("model_version", _active_version(activation_times))

        active_versions = versions.where(
            col("model_version").isin(list(activation_times))
        )
        model_batches = list(registry.iter_model_batches(active_versions)) or [[]]
        scored_dfs = []
        for index, models in enumerate(model_batches):
            in_model_batch = col("model_version").isin(
                [model.version for model in models]
            )
            rows = vectors.where(
                in_model_batch | expr(f"model_version IS NULL AND {index} = 0")
            )
            scored_dfs.append(scoring.with_forecasts_by_version(rows, models))
        self.predictions.append(reduce(DataFrame.union, scored_dfs), batch_id)


def _get_activation_times(versions: DataFrame, batch: DataFrame) -> dict[int, int]:
    """Map each model version active at any point during the batch to its activation time in epoch microseconds."""
    batch_start, batch_end = batch.selectExpr(
        "min(unix_micros(arrived_at))", "max(unix_micros(arrived_at))"
    ).first()
    if batch_start is None:
        return {}
    registered = versions.selectExpr(
        "model_version", "unix_micros(registered_at) AS since"
    ).where(f"since <= {batch_end}")
    initial_version = (
        registered.where(f"since <= {batch_start}").agg(F.max("model_version")).scalar()
    )
    return dict(
        registered.where(
            coalesce(col("model_version") >= initial_version, lit(True))
        ).collect()
    )


def _active_version(activation_times: dict[int, int]) -> Column:
    candidates = (
        f"IF(unix_micros(arrived_at) >= {since}, {version}L, NULL)"
        for version, since in activation_times.items()
    )
    return expr(f"array_max(array({', '.join(['bigint(NULL)', *candidates])}))")
