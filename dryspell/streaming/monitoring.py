"""Streaming jobs that monitor the feed and the forecasts. Late data is never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    unix_micros,
    when,
)

from dryspell.functions import instants, risk
from dryspell.operators.keyed import latest_per_key, join_summary, top_per_key
from dryspell.operators.series import Series
from dryspell.schemas import (
    FORECAST_KEY,
    FORECAST_RISKS,
    HORIZONS,
    STATION_COLUMNS,
    build_ddl,
)
from dryspell.sources.folders import stage
from dryspell.sources.tables import Table
from dryspell.streaming.intake import parse_accepted_readings
from dryspell.streaming.job import StreamJob

SILENT_AFTER_HOURS = 2


def _upsert_by_rank(
    table: Table, rows: DataFrame, rank_column: str, operator: str
) -> DataFrame:
    """Conditionally upsert `rows` and return those written.

    A row is skipped if `existing <operator> incoming` holds for `rank_column`, where `operator` is ">" or "<".
    """
    rows = stage(rows)
    existing = table.matching(rows).selectExpr(*table.key, f"{rank_column} AS _stored")
    return table.upsert(
        rows.join(existing, table.key, "left").where(
            f"(_stored {operator} {rank_column}) IS NOT TRUE"
        )
    )


class FeedHealthStream(StreamJob):
    """Tracks message, duplicate and out-of-order counts, maximum delay and last reading time per station code."""

    _SIGHTING = ("station_code", "observed_at")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counter_fields = (
            f"{name} bigint"
            for name in ("messages", "repeats", "out_of_order", "max_delay_seconds")
        )
        status_schema = build_ddl(
            "station_code", *counter_fields, "last_observed_at timestamp"
        )
        self.counters = self._table("feed_status", status_schema, ["station_code"])
        self.seen = self._table(
            "seen_instants", build_ddl(*self._SIGHTING), self._SIGHTING
        )

    def status(self) -> DataFrame:
        """Return the counters with `is_silent`, which is relative to the latest reading across all stations."""
        rows = self.counters.read()
        latest_micros = rows.agg(F.max(unix_micros("last_observed_at"))).scalar()
        lag_micros = latest_micros - unix_micros("last_observed_at")
        return rows.withColumn(
            "is_silent", lag_micros >= SILENT_AFTER_HOURS * instants.MICROS_PER_HOUR
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = stage(
            parse_accepted_readings(batch).select(
                "msg_offset", "arrived_at", *self._SIGHTING
            )
        )
        reading_keys = readings.select(*self._SIGHTING).distinct()
        new_keys = reading_keys.join(
            self.seen.matching(readings), list(self._SIGHTING), "left_anti"
        )
        new_keys = self.seen.append(new_keys, batch_id)

        existing_counters = self.counters.matching(readings)
        series = Series.of(readings, ["station_code"], ["msg_offset"]).running(
            {"_seen_until": ("max", "observed_at")}
        )
        # Count every message as a duplicate, then subtract one for each new (station_code, observed_at) key.
        per_message = join_summary(
            series.rows, existing_counters, ["station_code"], "left"
        ).selectExpr(
            "station_code",
            "1L AS messages",
            "1L AS repeats",
            "IF(observed_at < greatest(_seen_until, last_observed_at), 1L, 0L) AS out_of_order",
            "unix_seconds(arrived_at) - unix_seconds(observed_at) AS max_delay_seconds",
            "observed_at AS last_observed_at",
        )
        partial_counts = per_message.unionByName(existing_counters).unionByName(
            new_keys.selectExpr("station_code", "-1L AS repeats"),
            allowMissingColumns=True,
        )
        totals = partial_counts.groupBy("station_code").agg(
            *(
                F.sum(name).alias(name)
                for name in ("messages", "repeats", "out_of_order")
            ),
            *(
                F.max(name).alias(name)
                for name in ("max_delay_seconds", "last_observed_at")
            ),
        )
        self.counters.upsert(totals, batch_id)


class HourlyWeatherStream(StreamJob):
    """Maintains a `summary` per state and clock hour. A correction replaces the original reading in the aggregates."""

    _HOUR = ("state", "hour_start")
    _READING = (
        *STATION_COLUMNS,
        "observed_at",
        "msg_offset",
        "rain_mm",
        "temp_max",
        "humidity",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        reading_schema = build_ddl(*self._READING, "hour_start timestamp")
        self.readings = self._table(
            "current_readings",
            reading_schema,
            [*STATION_COLUMNS, "observed_at", "hour_start"],
        )
        summary_schema = build_ddl(
            "state",
            "hour_start timestamp",
            "readings bigint",
            "stations bigint",
            "hottest decimal(5,2)",
            "driest int",
            "mean_rain_mm double",
        )
        self.summary = self._table("hourly_state_weather", summary_schema, self._HOUR)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(
            parse_accepted_readings(batch).select(*self._READING),
            [*STATION_COLUMNS, "observed_at"],
            ["msg_offset"],
        )
        latest = latest.withColumn("hour_start", instants.truncate_to_hour())
        upserted = _upsert_by_rank(self.readings, latest, "msg_offset", ">")
        affected_hours = self.readings.matching(upserted, self._HOUR).groupBy(
            *self._HOUR
        )
        self.summary.upsert(
            affected_hours.agg(
                expr("count(*) AS readings"),
                count_distinct(*STATION_COLUMNS).alias("stations"),
                expr("max(temp_max) AS hottest"),
                expr("min(humidity) AS driest"),
                expr(
                    "try_divide(double(sum(rain_mm)), count(rain_mm)) AS mean_rain_mm"
                ),
            )
        )


class VerificationStream(StreamJob):
    """Verifies each forecast against the index that its station reports 1, 6 and 12 hours later.

    Replies are deduplicated by station and timestamp, keeping the lowest `reply_id`. A forecast and its outcome
    may arrive in either order.
    """

    _REPLY = (*FORECAST_KEY, "observed_at")
    _VERDICT = (
        "reply_id",
        "horizon",
        "outcome_reply_id",
        "forecast_risk",
        "observed_risk",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.replies = self._table(
            "counted_replies",
            build_ddl(*self._REPLY, "reply_id", "nesterov", *FORECAST_RISKS),
            self._REPLY,
        )
        pair_schema = build_ddl(
            *self._REPLY,
            "horizon int",
            "reply_id",
            "outcome_reply_id bigint",
            "forecast_risk string",
            "observed_risk string",
        )
        self.pairs = self._table(
            "forecast_outcomes", pair_schema, [*self._REPLY, "horizon"]
        )

    def verdicts(self) -> DataFrame:
        """Return the pairs whose forecast and observed risk are both non-null, with an `is_right` flag."""
        pairs = self.pairs.read().selectExpr(
            *self._VERDICT, "forecast_risk = observed_risk AS is_right"
        )
        return pairs.where("is_right IS NOT NULL")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        replies = batch.select(*self._REPLY, "reply_id", "nesterov", *FORECAST_RISKS)
        first_replies = top_per_key(replies, self._REPLY, ["reply_id"], 1)
        upserted = _upsert_by_rank(self.replies, first_replies, "reply_id", "<")

        # Each reply is the forecast in three pairs (one per horizon) and the outcome in three others.
        pairs = (
            upserted.withColumn("horizon", explode(lit(list(HORIZONS))))
            .withColumn(
                "observed_at",
                expr(f"explode(array(observed_at, {_add_hours_sql('-horizon')}))"),
            )
            .selectExpr(
                *self._REPLY, "horizon", f"{_add_hours_sql('horizon')} AS outcome_at"
            )
        )
        matched_replies = stage(
            self.replies.matching(
                _explode_timestamps(pairs, ["observed_at", "outcome_at"])
            )
        )
        outcomes = matched_replies.select(
            *FORECAST_KEY,
            col("observed_at").alias("outcome_at"),
            col("reply_id").alias("outcome_reply_id"),
            when(col("nesterov").isNotNull(), risk.classify("nesterov")).alias(
                "observed_risk"
            ),
        )
        when_clauses = " ".join(
            f"WHEN {horizon} THEN {name}"
            for horizon, name in zip(HORIZONS, FORECAST_RISKS)
        )
        self.pairs.upsert(
            pairs.distinct()
            .join(matched_replies, list(self._REPLY))
            .join(outcomes, [*FORECAST_KEY, "outcome_at"])
            .withColumn("_severity", risk.severity(f"CASE horizon {when_clauses} END"))
            .withColumn("forecast_risk", risk.from_severity("_severity"))
        )


def _add_hours_sql(hours: str) -> str:
    return f"timestamp_micros(unix_micros(observed_at) + {hours} * {instants.MICROS_PER_HOUR})"


def _explode_timestamps(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return pairs.select(*FORECAST_KEY, explode(array(*columns)).alias("observed_at"))
