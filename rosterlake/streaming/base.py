"""Base class for streaming jobs with a file source, checkpointing, and exactly-once table writes.

After a restart, Spark replays the unfinished micro-batch with the same batch ID. Every write uses the
checkpoint's query ID and the batch ID as its load ID, so tables that already committed the batch skip
it, the others catch up, and batches from a new checkpoint never collide with earlier ones.

Records can arrive up to a year late and must not be dropped, so no watermark is used. Unbounded state
is therefore kept in persistent tables, where each batch reads only the affected partitions. Spark's
state store holds only low-cardinality aggregates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlake.session import temporary_stages
from rosterlake.sources.inputs import SCHEMAS
from rosterlake.sources.tables import Partitioning, PersistentTable

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StreamJob(ABC):
    """A job that streams one input table's files into tables under ``output_dir``."""

    source: str
    output_mode = "append"
    batches_per_fold = 24

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = str(output_dir)

    def table(
        self, name: str, partition_by: Partitioning | None = None
    ) -> PersistentTable:
        """Open one of the job's tables."""
        return PersistentTable(self.spark, f"{self.folder}/{name}", partition_by)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, load_id: str) -> None:
        """Write one micro-batch to the job's tables. Implementations must be idempotent."""

    def fold(self) -> None:
        """Run expensive maintenance. Called every ``batches_per_fold`` batches and at the end of ``drain``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current persisted output."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int = 1000,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query on a directory of Parquet files.

        With ``trigger_interval`` (such as ``"5 minutes"``), the query polls for new files at that
        interval. Otherwise, it processes the available files and stops.
        """
        stream_df = (
            self.spark.readStream.schema(SCHEMAS[self.source])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(str(input_dir))
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def drain(self, input_dir: str, files_per_batch: int = 1000) -> DataFrame:
        """Process all new files and return the result."""
        self.start(input_dir, files_per_batch).awaitTermination()
        with temporary_stages():
            self.fold()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        with temporary_stages():
            self.store(batch_df, f"{query_id}/{batch_id}")
            if (batch_id + 1) % self.batches_per_fold == 0:
                self.fold()
