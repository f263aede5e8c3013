"""Merge-on-read upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carecorpus.functions.sql import Sql
from carecorpus.operators.skew import keep_latest_version
from carecorpus.storage import Version, VersionStore


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest `version` for each `key`.

    An upsert writes only its own rows, so the cost of a batch is independent of table size. The
    merge is order-independent and idempotent, so late rows and replayed batches are safe. Every
    `snapshot_every` upserts, the table is compacted into a snapshot and a new change directory is
    started, so earlier changes are neither read nor listed. Only a single writer is supported.
    """

    folder: str
    schema: str
    key: Sequence[str]
    version: Sql
    snapshot_every: int = 200

    def upsert(self, df: DataFrame) -> None:
        """Upsert the rows, keeping the higher version when a key already exists."""
        spark = df.sparkSession
        with self._changes(spark, self._snapshot(spark)).begin() as change:
            df.to(StructType.fromDDL(self.schema)).write.parquet(change.path)
        if change.number >= self.snapshot_every:
            with self._snapshots(spark).begin() as snapshot:
                self.read(spark).write.parquet(snapshot.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key by merging the latest snapshot with later changes."""
        snapshot = self._snapshot(spark)
        versions = filter(None, [snapshot, *self._changes(spark, snapshot).finished()])
        df = spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )
        return keep_latest_version(df, self.key, self.version)

    def _snapshot(self, spark: SparkSession) -> Version | None:
        return next(self._snapshots(spark).finished(), None)

    def _snapshots(self, spark: SparkSession) -> VersionStore:
        return VersionStore(spark, f"{self.folder}/snapshots", "snapshot")

    def _changes(self, spark: SparkSession, since: Version | None) -> VersionStore:
        return VersionStore(
            spark, f"{self.folder}/since-{since.number if since else 0}", "change"
        )
