"""Streaming file source for a landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starmill import schemas
from starmill.session import (
    SHUFFLE_PARTITIONS_KEY,
    create_isolated_session,
    shuffle_partitions,
)
from starmill.sources.csv_files import TEXT_OPTIONS, select_lines_with_metadata


@dataclass(frozen=True)
class LandingZone:
    """The input folder and micro-batch settings for a file stream.

    Without a `poll_every` interval (e.g. '5 minutes'), the stream processes the available files and stops.
    `state_partitions` sets the number of state store partitions and defaults to the session's shuffle partitions.
    Spark fixes this number on the first run and checkpoints every partition in every batch, however small.
    """

    folder: str
    files_per_batch: int = 10_000
    poll_every: str | None = None
    state_partitions: int | None = None

    @property
    def trigger(self) -> dict[str, object]:
        """The keyword arguments for `DataStreamWriter.trigger`."""
        return (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )

    def deliveries(self, spark: SparkSession, feed: str) -> DataFrame:
        """Read a CRM feed's Parquet deliveries as a stream."""
        return (
            self._reader(spark)
            .schema(schemas.DELIVERY_SCHEMAS[feed])
            .parquet(self.folder)
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read CSV files as a stream of raw lines, including headers."""
        return select_lines_with_metadata(
            self._reader(spark).options(**TEXT_OPTIONS).text(self.folder)
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        if self.state_partitions not in (None, shuffle_partitions(spark)):
            spark = create_isolated_session(
                spark, {SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            )
        # By default Spark skips files over a week older than the newest. Raise maxFileAge to keep late arrivals.
        return spark.readStream.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
        )
