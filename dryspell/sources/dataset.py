"""Read a station network's inputs from a folder containing one Parquet table per input."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from dryspell import schemas
from dryspell.sources import folders, topics

DELIVERIES_SETTING = "spark.dryspell.minDeliveries"
MAX_DELIVERY_BYTES = 64 * 2**30

TABLE_SCHEMAS = {
    "station_files": schemas.STATION_FILES,
    "bronze_readings": schemas.BRONZE_DELIVERY,
    "silver_stations": schemas.STATIONS,
    "silver_times": schemas.TIMES,
    "silver_readings": schemas.READING_LOG,
    "reading_requests": schemas.REQUESTS,
    "reading_messages": schemas.MESSAGES,
    "feature_messages": schemas.MESSAGES,
    "model_versions": schemas.MODEL_VERSIONS,
    "station_forecasts": schemas.FORECASTS,
    "forecast_replies": schemas.FORECAST_REPLIES,
}

# Maps each stream archive table to the column that defines its arrival order.
ARRIVAL_COLUMNS = {
    "station_files": "modified_at",
    "reading_requests": "request_id",
    "reading_messages": "msg_offset",
    "feature_messages": "msg_offset",
    "forecast_replies": "reply_id",
}


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    @property
    def readings(self) -> DataFrame:
        """The full reading log, including superseded rows."""
        return self.table("silver_readings")

    @property
    def stations(self) -> DataFrame:
        return self.table("silver_stations")

    def replay(self, name: str, min_batches: int = 1) -> Iterator[DataFrame]:
        """Replay an archive in arrival order, yielding the stream after each batch is delivered.

        Each delivery becomes one micro-batch, so the batch count scales with archive size. An archive that fits
        in a single batch is read in place as the consumer's initial backlog.
        """
        num_batches = max(
            min_batches,
            int(self.spark.conf.get(DELIVERIES_SETTING, "1")),
            math.ceil(
                folders.size_in_bytes(self.spark, self._path(name)) / MAX_DELIVERY_BYTES
            ),
        )
        if num_batches == 1:
            yield topics.stream_archive(
                self.spark, self._path(name), TABLE_SCHEMAS[name]
            )
        else:
            folder = folders.new_folder(self.spark, name)
            yield from topics.replay_archive(
                self.table(name), ARRIVAL_COLUMNS[name], num_batches, folder
            )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
