"""File-based streaming sources and helpers for writing a stream to a table."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carecorpus.sources.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 1_000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MIN_ROWS_PER_FILE = 500


@dataclass(frozen=True)
class Feed:
    """A landing directory for Parquet files. `files_per_batch` limits the micro-batch size."""

    folder: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the feed as a stream, using the declared schema of a standard table."""
        reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location and trigger interval, such as "30 seconds".

    Without an `interval`, the stream processes all available data and stops. `partitions` overrides
    the session's shuffle partitions for this stream. Each partition commits its own state in every
    batch, so use about one per core. The count is fixed when a checkpoint is first used.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def append(self, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet table. The file sink commits each batch exactly once."""
        writer = stream_df.writeStream.format("parquet").option("path", path)
        return self._start(stream_df.sparkSession, writer)

    def update(
        self, stream_df: DataFrame, sink: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to `sink`, with at-least-once delivery."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: sink(df)
        )
        return self._start(stream_df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A stream copies the session config on start, so the setting can be restored immediately.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, self.partitions or original_partitions)
        try:
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def replay_as_feed(df: DataFrame, path: str, batches: int = 3) -> Feed:
    """Copy a stored table unchanged into a feed of about `batches` micro-batches for a backfill."""
    spark = df.sparkSession
    rows_per_batch = ceil(df.count() / batches)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_ROWS_PER_FILE or 1
    )
    df.write.option("maxRecordsPerFile", ceil(rows_per_batch / num_tasks)).parquet(path)
    files = spark.read.schema(df.schema).parquet(path).inputFiles()
    return Feed(path, files_per_batch=max(ceil(len(files) / batches), 1))
