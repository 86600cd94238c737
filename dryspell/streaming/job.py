"""Base class for streaming jobs.

Jobs store their state in tables and process each micro-batch with the same operators as the batch jobs.
Unlike a keyed state store, this lets a high-volume station's backlog be distributed across many tasks.

On restart, Spark replays the uncommitted batch. A job handles this in one of two ways: its writes are
idempotent, or they are tagged with the batch ID and so are committed only once. In the latter case, a
state table must be written only after all outputs derived from its previous contents.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dryspell.sources.folders import staging_scope
from dryspell.sources.tables import Table

# A streaming DataFrame, or an iterable that yields the same stream each time new data is delivered.
Feed = DataFrame | Iterable[DataFrame]


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, which may already have been fully or partially processed."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint. `trigger` is passed to Spark, e.g. `processingTime="1 minute"`."""
        writer = stream.writeStream.foreachBatch(self._process_in_scope)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, feed: Feed) -> None:
        """Process all available data, then stop."""
        for stream in [feed] if isinstance(feed, DataFrame) else feed:
            self.start(stream, availableNow=True).awaitTermination()

    def _process_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with staging_scope(self.spark):
            self.process(batch, batch_id)

    def _publication(self, batch_id: int) -> str:
        """Return a job-specific idempotency key for publishing a batch, since every job's batch IDs start at 0."""
        return f"{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}-{batch_id}"

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, key)
