"""Read the standard tables, each stored as a `<name>.parquet` file or folder in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import PAIR_KEY
from carecorpus.operators.cleaning import union_standard_sources
from carecorpus.policy import Prototype, SitePolicy, load_prototypes
from carecorpus.sources.record_files import parse_lines
from carecorpus.sources.schemas import TABLE_SCHEMAS

TEXT_PARTITIONS_CONF = "spark.carecorpus.textPartitions"

_SOURCE_TABLES = ("counsel_pairs", "medical_pairs")


@dataclass(frozen=True)
class Tables:
    """Reads the standard tables from a data folder.

    Text-heavy jobs pass `spread` to repartition a table, which helps when it has only a few
    unsplittable files. This is a no-op unless `TEXT_PARTITIONS_CONF` sets a partition count.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read the named table with its declared schema."""
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
        return self._spread(df) if spread else df

    def pairs(self, spread: bool = False) -> DataFrame:
        """All rows of both sources as `(source, row_id, question, answer)`."""
        pairs_df = union_standard_sources(*map(self.read, _SOURCE_TABLES))
        return self._spread(pairs_df, *PAIR_KEY) if spread else pairs_df

    def lines(self) -> DataFrame:
        """Parse and classify the JSON lines in the `finetune_lines` table."""
        return parse_lines(self.read("finetune_lines", spread=True))

    def policy(self) -> SitePolicy:
        """Load the site's policy texts and protected names."""
        return SitePolicy.from_table(self.read("policy_texts"))

    def prototypes(self) -> tuple[Prototype, ...]:
        """Load the site's context prototypes."""
        return load_prototypes(self.read("context_prototypes"))

    def _spread(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        num_partitions = self.spark.conf.get(TEXT_PARTITIONS_CONF, None)
        return (
            df.repartition(int(num_partitions), *partition_cols)
            if num_partitions
            else df
        )
