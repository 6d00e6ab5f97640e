"""Run streaming jobs and write their micro-batches to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from porchlight.sources.store import Store
from porchlight.sources.tables import BatchId


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with its checkpoint in ``store`` under ``name``.

    Attributes:
        apply: Writes a micro-batch of new or changed rows. After a restart, the last batch may be replayed with the
            same ``BatchId``. A stateful stream commits its state when a batch is evaluated, so evaluate it exactly
            once, by writing or checkpointing it.
        read: Returns the result as stored so far.
    """

    store: Store
    name: str
    stream: DataFrame
    apply: Callable[[DataFrame, BatchId], object]
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering a micro-batch at the given interval until stopped."""
        return self._launch(processingTime=every)

    def catch_up(self) -> None:
        """Process all data available since the last checkpoint, then stop. Suitable for scheduled runs."""
        query = self._launch(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.store.folder}/checkpoints/{self.name}"
        ).start()

    def _handle(self, batch_df: DataFrame, batch_number: int) -> None:
        # The query id is stored in the checkpoint, so a stream with a new checkpoint is not mistaken for a replay.
        self.apply(
            batch_df,
            BatchId(
                self.store.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_number,
            ),
        )
