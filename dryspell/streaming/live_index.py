"""Compute the fire index, features and alerts directly from the readings topic, without a warehouse.

These jobs process messages in offset order and never revise a result. A reading that is not newer than
all previous readings of its station is late and does not affect state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, struct, when

from dryspell.forecasting import scoring
from dryspell.forecasting.network import Model
from dryspell.operators import features, fire_index, forecasts
from dryspell.operators.keyed import latest_per_key, join_summary
from dryspell.operators.recurrence import accumulate
from dryspell.operators.series import Series
from dryspell.schemas import FACT_MEASURES, FORECAST_RISKS, STATION_COLUMNS, build_ddl
from dryspell.sources.folders import stage
from dryspell.streaming.intake import parse_accepted_readings
from dryspell.streaming.job import StreamJob

_MESSAGE_COLUMNS = ("msg_offset", "station_code", "observed_at")
_RECENT_INPUTS_SCHEMA = ", ".join(f"{name}:double" for name in features.INPUTS)


class IndexStream(StreamJob):
    """Appends each accepted message to `output` with its fire index and risk class. Station state never expires."""

    OUTPUT = build_ddl(*_MESSAGE_COLUMNS, "is_late boolean", "nesterov double", "risk")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._table("output", self.OUTPUT)
        state_schema = build_ddl(
            *STATION_COLUMNS, "last_at timestamp", "last_index double"
        )
        self.stations = self._table("station_state", state_schema, STATION_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.stations.has_batch(batch_id):
            return
        readings = stage(
            parse_accepted_readings(batch).select(
                "msg_offset", *STATION_COLUMNS, "observed_at", *FACT_MEASURES
            )
        )
        indexed = stage(self._advance(readings))
        self.emit(indexed, batch_id)
        state = indexed.groupBy(*STATION_COLUMNS).agg(
            expr("greatest(max(observed_at), max(last_at)) AS last_at"),
            expr("max_by(index_state, msg_offset) AS last_index"),
        )
        self.stations.upsert(state, batch_id)

    def emit(self, indexed: DataFrame, batch_id: int) -> None:
        self.output.append(indexed, batch_id)

    def _advance(self, readings: DataFrame) -> DataFrame:
        series = Series.of(readings, STATION_COLUMNS, ["msg_offset"]).running(
            {"_seen_until": ("max", "observed_at")}
        )
        rows = join_summary(
            series.rows, self.stations.read(), STATION_COLUMNS, "left"
        ).selectExpr(
            "*",
            "coalesce(observed_at <= greatest(_seen_until, last_at), false) AS is_late",
        )
        accumulated = accumulate(
            series.with_rows(rows),
            fire_index.index_recurrence(seed="last_index", skip="is_late"),
        )
        index_columns = {
            name: when(~col("is_late"), value)
            for name, value in fire_index.published_index_columns().items()
        }
        return accumulated.to_frame().withColumns(index_columns)


class FeatureStream(IndexStream):
    """Appends the 40 features of each on-time reading to `output`, using its station code's recent readings."""

    OUTPUT = build_ddl(
        *_MESSAGE_COLUMNS, *(f"{name} double" for name in features.FEATURES)
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        history_schema = build_ddl(
            "station_code",
            f"readings array<struct<msg_offset:bigint,{_RECENT_INPUTS_SCHEMA}>>",
        )
        self.history = self._table("recent_readings", history_schema, ["station_code"])

    def emit(self, indexed: DataFrame, batch_id: int) -> None:
        on_time = indexed.where("NOT is_late").selectExpr(
            *_MESSAGE_COLUMNS,
            "state",
            "station_name",
            *(f"double({name}) AS {name}" for name in features.INPUTS),
        )
        history = self.history.matching(on_time).selectExpr(
            "station_code", "inline(readings)"
        )
        rows = on_time.unionByName(history, allowMissingColumns=True)
        vectors = features.with_features(
            Series.of(rows, ["station_code"], ["msg_offset"])
        )
        self.output.append(
            self.results(vectors.where("observed_at IS NOT NULL")), batch_id
        )

        recent = latest_per_key(
            rows, ["station_code"], ["msg_offset"], features.HISTORY_LENGTH
        ).groupBy("station_code")
        readings = collect_list(struct("msg_offset", *features.INPUTS)).alias(
            "readings"
        )
        self.history.upsert(recent.agg(readings), batch_id)

    def results(self, vectors: DataFrame) -> DataFrame:
        return vectors


class AlertStream(FeatureStream):
    """Scores each on-time reading and appends alerts to the outbox table `output`. Does not send email."""

    OUTPUT = build_ddl(
        "msg_offset",
        "state",
        "station_name",
        "observed_at",
        "nesterov double",
        *FORECAST_RISKS,
        "recipient string",
        "subject string",
        "body string",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Callable[[], Model],
        recipient: str,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.recipient = recipient

    def results(self, vectors: DataFrame) -> DataFrame:
        return forecasts.alerts(
            scoring.with_forecasts(vectors, self.model()), self.recipient
        )
