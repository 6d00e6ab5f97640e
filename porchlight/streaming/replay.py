"""Backfill a streaming job from an existing table."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from porchlight.sources import files
from porchlight.streaming.job import StreamJob

# Response bodies compress so well that a Parquet row group could hold millions, and tasks cannot split a row group.
ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class Replay:
    """Replays a table's rows, unchanged, into a directory in several batches of roughly equal size.

    Attributes:
        arrival: A numeric column that defines the rows' arrival order, ascending.
    """

    rows: DataFrame
    arrival: Column
    folder: str
    deliveries: int

    @property
    def stream(self) -> DataFrame:
        """The delivered rows as a file stream, with the table's schema."""
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(
            f"{self.folder}/delivered/*"
        )

    def deliver(self, index: int) -> None:
        """Publish all files of one batch to the stream at once. This operation is idempotent."""
        spark = self.rows.sparkSession
        pending_dir = f"{self.folder}/waiting"
        if not files.exists(spark, pending_dir):
            files.move(spark, self._split(), pending_dir)
        if files.exists(spark, f"{pending_dir}/delivery={index}"):
            files.move(
                spark,
                f"{pending_dir}/delivery={index}",
                f"{self.folder}/delivered/{index}",
            )

    def _split(self) -> str:
        quantiles = [index / self.deliveries for index in range(1, self.deliveries + 1)]
        upper_bounds = (
            self.rows.agg(percentile_approx(self.arrival, quantiles, 100)).first()[0]
            or []
        )
        batch_index = sum(
            ((self.arrival > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
        )
        staging_dir = f"{self.folder}/drafts/{uuid4().hex}"
        # A partitioned write would first sort each task's rows, bodies included. Separate writes avoid buffering them.
        for index in range(self.deliveries if upper_bounds else 0):
            writer = self.rows.filter(batch_index == index).write.option(
                "maxRecordsPerFile", ROWS_PER_FILE
            )
            writer.parquet(f"{staging_dir}/delivery={index}")
        # Writing the success marker also creates the directory when the table is empty.
        files.write_bytes(self.rows.sparkSession, f"{staging_dir}/_SUCCESS", b"")
        return staging_dir


def backfill(job: StreamJob, *replays: Replay) -> DataFrame:
    """Restart the job from its checkpoint after each replay batch and return its final stored result."""
    for index in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(index)
        job.catch_up()
    return job.read()
