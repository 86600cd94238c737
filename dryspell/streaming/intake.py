"""Shared ingestion for jobs on the readings topic: log, validate and parse the messages."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from dryspell.operators import messages
from dryspell.operators.costly import spread
from dryspell.schemas import MESSAGES, build_ddl
from dryspell.session import run_concurrently
from dryspell.streaming.job import StreamJob


class ReadingIngestion(StreamJob):
    """Appends every message to `raw` and routes it to either `accepted` or `quarantine`.

    Subclasses override `apply` to process the accepted readings of each batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.raw = self._table("bronze_messages", MESSAGES)
        self.accepted = self._table(
            "accepted_readings", build_ddl("msg_offset", *messages.ACCEPTED_COLUMNS)
        )
        self.quarantine = self._table(
            "quarantine",
            build_ddl("msg_offset", "arrived_at", "reason string", "payload"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = messages.parse_readings(spread(batch, "msg_offset")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            readings, *_ = run_concurrently(
                self.spark,
                lambda: self.accepted.append(
                    messages.accepted_readings(parsed), batch_id
                ),
                lambda: self.quarantine.append(
                    messages.get_rejected_messages(parsed), batch_id
                ),
                lambda: self.raw.append(batch, batch_id),
            )
        finally:
            parsed.unpersist()
        self.apply(readings, batch_id)

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Process the accepted readings of one micro-batch."""


def parse_accepted_readings(batch: DataFrame) -> DataFrame:
    """Return a batch's accepted readings with offset and arrival time, for jobs that do not store raw messages."""
    return (
        messages.parse_readings(spread(batch, "msg_offset"))
        .where("reason IS NULL")
        .drop("payload", "reason")
    )
