"""Process submitted readings in batch: publish them to a topic, or score them with the forecasting model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from dryspell.forecasting import scoring
from dryspell.forecasting.network import Model
from dryspell.functions import nesterov
from dryspell.operators import features, messages
from dryspell.operators.costly import spread
from dryspell.operators.fire_index import STATION_CODE_ORDER
from dryspell.operators.keyed import join_summary
from dryspell.operators.revisions import StoredFacts, get_facts_since
from dryspell.operators.series import Series
from dryspell.schemas import FORECAST_RISKS
from dryspell.session import run_concurrently
from dryspell.sources.folders import stage
from dryspell.sources.tables import Table
from dryspell.sources.topics import Topic

_STATION_TIME_KEY = ("station_code", "observed_at")


def publish_requests(
    requests: DataFrame, topic: Topic, rejected_table: Table, batch: int | None = None
) -> None:
    """Publish valid requests as JSON messages keyed by station code, and store invalid ones with their errors.

    Without a `batch` number, a rerun publishes duplicate readings, which consumers tolerate.
    """
    validated = messages.validate_requests(spread(requests, "request_id"))
    validated = stage(
        validated.withColumn("payload", coalesce("message", "payload")).drop("message")
    )
    outgoing = validated.where("is_valid").selectExpr(
        "request_id AS msg_offset",
        "received_at AS arrived_at",
        "payload",
        "station_code AS message_key",
    )
    run_concurrently(
        requests.sparkSession,
        lambda: topic.publish(outgoing, batch),
        lambda: rejected_table.append(
            validated.where("NOT is_valid").drop("is_valid", "station_code"), batch
        ),
    )


def accept_requests(requests: DataFrame, rejected_table: Table) -> DataFrame:
    """Return the readings valid for both publishing and storage. Append the rest to `rejected_table` with a reason."""
    parsed = messages.parse_readings(
        spread(requests, "request_id"), require_measures=True
    )
    parsed = stage(
        parsed.withColumn("payload", expr("IF(reason IS NULL, NULL, payload)"))
    )
    rejected_table.append(
        parsed.where("reason IS NOT NULL").select(*requests.columns, "reason")
    )
    return messages.accepted_readings(parsed, "request_id")


def score_requests(
    readings: DataFrame, facts: StoredFacts, stations: DataFrame, model: Model
) -> DataFrame:
    """Score each reading as if it were the next fact for its station code. Nothing is persisted.

    Extra columns in `readings`, such as the request id, are passed through to the result.
    """
    readings_with_index = (
        join_summary(
            readings,
            _lookup_histories(
                readings.select(*_STATION_TIME_KEY).distinct(), facts, stations
            ),
            _STATION_TIME_KEY,
        )
        .withColumn(
            "_index", nesterov.step("coalesce(get(_history, 0).index_state, 0D)")
        )
        .withColumn("nesterov", nesterov.round_index("coalesce(_index, 0D)"))
    )
    forecasts = scoring.with_forecasts(
        features.features_from_history(readings_with_index, "_history"), model
    )
    passthrough_columns = [
        name for name in readings.columns if name not in messages.ACCEPTED_COLUMNS
    ]
    return forecasts.select(
        *passthrough_columns, *_STATION_TIME_KEY, "nesterov", *FORECAST_RISKS
    )


def _lookup_histories(
    lookup_keys: DataFrame, facts: StoredFacts, stations: DataFrame
) -> DataFrame:
    """For each station code and timestamp, return the latest facts strictly before it as `_history`.

    Only the last few facts before a code's earliest lookup timestamp are read. The lookup keys are unioned with
    the facts, and their null `station_id` sorts them ahead of any fact with the same timestamp.
    """
    time_ranges = lookup_keys.groupBy("station_code").agg(
        F.min("observed_at").alias("since"), F.max("observed_at").alias("until")
    )
    station_ranges = join_summary(
        stations.select("station_id", "station_code"), time_ranges, ["station_code"]
    )
    inputs_sql = ", ".join(f"double({name}) AS {name}" for name in features.INPUTS)
    prior_facts = stage(
        get_facts_since(facts, station_ranges, features.HISTORY_LENGTH, "station_code")
        .where("observed_at < until")
        .selectExpr(
            *_STATION_TIME_KEY,
            "station_id",
            f"struct({inputs_sql}, index_state) AS _fact",
        )
    )
    series = Series.of(
        prior_facts.unionByName(lookup_keys, allowMissingColumns=True),
        ["station_code"],
        STATION_CODE_ORDER,
    )
    histories = series.look_back("_fact", features.HISTORY_LENGTH, "_history").where(
        "station_id IS NULL"
    )
    return histories.rows.select(*_STATION_TIME_KEY, "_history")
