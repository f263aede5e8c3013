"""Append-only storage for language model completion attempts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carecorpus.sources.schemas import TABLE_SCHEMAS
from carecorpus.storage import VersionStore

_SCHEMA = TABLE_SCHEMAS["completions"]


@dataclass(frozen=True)
class AttemptStore:
    """Stores `completions` rows in numbered, immutable chunks.

    A chunk is visible only once committed, so an interrupted run never exposes partial writes.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read all committed attempts, or an empty DataFrame if the folder does not exist yet."""
        chunk_paths = (chunk.path for chunk in self._chunks().finished())
        return self.spark.read.schema(_SCHEMA).parquet(*chunk_paths)

    def append(self, attempts: DataFrame) -> None:
        """Append attempts, such as an existing completions table, as a single chunk."""
        with self._chunks().begin() as chunk:
            attempts.to(StructType.fromDDL(_SCHEMA)).write.parquet(chunk.path)

    def _chunks(self) -> VersionStore:
        return VersionStore(self.spark, self.folder, "chunk")
