"""Write job outputs: tables, JSON reports and the two corpus exports.

Each run writes to a numbered subfolder of the job's output folder. On completion, a rerun
atomically supersedes the previous run, so readers never see mixed or partial results.
Superseded runs stay on disk until the site's retention policy removes them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carecorpus.functions.sql import literal
from carecorpus.session import run_concurrently
from carecorpus.sources.schemas import FINETUNE_RECORD_SCHEMA, SPLIT_CSV_SCHEMA
from carecorpus.storage import get_run_store

RECORDS_DIR = "records"
CSV_DIR = "csv"

# RFC 4180: quotes are escaped by doubling, and whitespace and line breaks in fields are preserved.
# Without an explicit line separator, the parser would normalize CRLF inside fields to LF.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# The parser fills unquoted empty fields with this sentinel, distinguishing them from quoted ones.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0null\0"}


@dataclass(frozen=True)
class Run:
    """A run's output folder. Each write creates a subfolder and returns a lazy read of it."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a Parquet table, optionally partitioned by the given columns."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_splits(
        self, name: str, df: DataFrame, splits: Sequence[str]
    ) -> DataFrame:
        """Write the rows of the given splits as Parquet, one folder per split.

        A partitioned write makes each task sort its rows first. Writing each split separately
        avoids sorting wide rows, at the cost of reading `df` once per split.
        """

        def write_split(split: str) -> None:
            split_df = df.filter(f"split = {literal(split)}").drop("split")
            split_df.write.parquet(f"{self.path(name)}/split={split}")

        run_concurrently(self.spark, *(partial(write_split, split) for split in splits))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write one JSON object per row, keeping null fields."""
        df.write.json(self.path(name), ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(self.path(name), mode="FAILFAST")

    def write_records(self, records_df: DataFrame) -> DataFrame:
        """Write fine-tuning records as UTF-8 JSON Lines, partitioned by split."""
        records_df.write.partitionBy("split").json(self.path(RECORDS_DIR))
        return self.read_records()

    def write_csv(self, pairs_df: DataFrame) -> DataFrame:
        """Write question, answer and source as CSV with a header, partitioned by split."""
        export_df = pairs_df.select("question", "answer", "source", "split")
        export_df.write.partitionBy("split").options(**CSV_OPTIONS).csv(
            self.path(CSV_DIR)
        )
        return self.read_csv()

    def read_records(self) -> DataFrame:
        """Read the JSON Lines export written by `write_records`."""
        return self.spark.read.schema(FINETUNE_RECORD_SCHEMA).json(
            self.path(RECORDS_DIR), mode="FAILFAST"
        )

    def read_csv(self) -> DataFrame:
        """Read the CSV export written by `write_csv`."""
        reader = self.spark.read.schema(SPLIT_CSV_SCHEMA).options(**CSV_READ_OPTIONS)
        return reader.csv(self.path(CSV_DIR), mode="FAILFAST")


@contextmanager
def new_run(spark: SparkSession, output: str) -> Iterator[Run]:
    """Start a run in an output folder and commit it as the current run if the block succeeds."""
    with get_run_store(spark, output).begin() as version:
        yield Run(spark, version.path)


def current_timestamp() -> str:
    """Return the local time in the ISO 8601 format used in records and reports."""
    return datetime.now().isoformat(timespec="seconds")
