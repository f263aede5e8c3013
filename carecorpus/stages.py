"""Cache intermediate tables so that later runs can reuse them if their inputs are unchanged."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from carecorpus import __version__
from carecorpus.storage import VersionStore, list_data_files, new_work_folder

log = logging.getLogger(__name__)

STAGES_DIR = "stages"


@dataclass(frozen=True)
class Inputs:
    """A job's dependencies: input `paths` and configuration `choices`, such as a model version.

    Files are fingerprinted by path, size and modification time, and choices by their `repr`.
    """

    paths: Sequence[str] = ()
    choices: Sequence[object] = ()

    def __add__(self, other: Self) -> Self:
        return type(self)([*self.paths, *other.paths], [*self.choices, *other.choices])

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a cache key derived from the input files, choices and library version."""
        file_stats = None
        if self.paths:
            files_df = reduce(
                DataFrame.union, (list_data_files(spark, [path]) for path in self.paths)
            )
            checksum_expr = (
                "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(20)))"
            )
            file_stats = tuple(files_df.selectExpr("count(*)", checksum_expr).first())
        hash_input = repr(
            (__version__, list(self.paths), file_stats, list(self.choices))
        )
        return hashlib.sha256(hash_input.encode()).hexdigest()[:32]


@dataclass(frozen=True)
class StageCache:
    """An on-disk cache of named tables, each computed once. Supports one writer at a time."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, output: str, inputs: Inputs | None) -> Self:
        """Return the cache for this `output` and `inputs`, or a fresh one if `inputs` is None."""
        if inputs is None:
            return cls(spark, new_work_folder(spark, STAGES_DIR))
        return cls(spark, f"{output}/{STAGES_DIR}/{inputs.fingerprint(spark)}")

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached table, calling `compute` only if no earlier attempt completed."""
        attempt_store = VersionStore(self.spark, f"{self.folder}/{name}", "attempt")
        if completed_attempt := next(attempt_store.finished(), None):
            log.info("Resuming from %s", completed_attempt.path)
            return self.spark.read.parquet(completed_attempt.path)
        df = compute()
        with attempt_store.begin() as attempt:
            df.write.parquet(attempt.path)
        return self.spark.read.schema(df.schema).parquet(attempt.path)
