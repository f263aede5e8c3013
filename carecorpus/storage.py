"""Storage utilities for the cluster's shared directory, versioned outputs and file listing."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# A run's published outputs are in `CURRENT_DIR` under the output directory, or otherwise in the
# run's own `EXPORT_DIR`.
CURRENT_DIR = "current"
EXPORT_DIR = "export"

_FINISHED_MARKER = "_FINISHED"
_VERSION_DIGITS = 8


class Version(NamedTuple):
    """A version number and its directory path."""

    number: int
    path: str


@dataclass(frozen=True)
class VersionStore:
    """Numbered sub-folders, such as `run-00000001`, that count only once they are finished.

    Writing a version never touches an earlier one, so a failed write does not disturb readers.
    """

    spark: SparkSession
    folder: str
    prefix: str

    def finished(self) -> Iterator[Version]:
        """Return the committed versions, newest first."""
        markers = iter_matching_paths(
            self.spark, f"{self._pattern()}/{_FINISHED_MARKER}"
        )
        return (_parse_version(marker.rpartition("/")[0]) for marker in markers)

    @contextmanager
    def begin(self) -> Iterator[Version]:
        """Yield the next version and commit it if the block succeeds."""
        latest_path = next(iter_matching_paths(self.spark, self._pattern()), None)
        number = _parse_version(latest_path).number + 1 if latest_path else 1
        version = Version(
            number, f"{self.folder}/{self.prefix}-{number:0{_VERSION_DIGITS}d}"
        )
        yield version
        file_system, marker = _resolve_hadoop_path(
            self.spark, f"{version.path}/{_FINISHED_MARKER}"
        )
        file_system.create(marker, False).close()

    def _pattern(self) -> str:
        return f"{self.folder}/{self.prefix}-{'[0-9]' * _VERSION_DIGITS}"


def get_run_store(spark: SparkSession, output: str) -> VersionStore:
    """Return the version store for the job runs in an output directory."""
    return VersionStore(spark, output, "run")


def resolve_current_output(spark: SparkSession, location: str, name: str) -> str:
    """Return the path of the latest committed run's named output, or `location` if no such run."""
    run = next(get_run_store(spark, location).finished(), None)
    if run is None:
        return location
    candidates = (
        f"{run.path}/{name}",
        f"{run.path}/{EXPORT_DIR}/{name}",
        f"{location}/{CURRENT_DIR}/{name}",
    )
    return next((path for path in candidates if exists(spark, path)), candidates[0])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carecorpus-"))
    return sc.getCheckpointDir()


def get_persistent_folder(spark: SparkSession, name: str) -> str:
    """Return a path in the shared directory that is stable across runs."""
    return f"{get_shared_folder(spark)}/carecorpus/{name}"


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared directory."""
    return get_persistent_folder(spark, f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write an intermediate result as Parquet to the shared directory and read it back.

    Unlike a cache, the table survives executor loss, and readers benefit from column pruning.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` for data that must not be retained, e.g. unredacted text.

    Its tables are written to a new directory that is deleted when the block exits, even on error.
    """
    temp_dir = new_work_folder(spark, "temporary")

    def materialize_temp(df: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_temp
    finally:
        file_system, temp_path = _resolve_hadoop_path(spark, temp_dir)
        file_system.delete(temp_path, True)


@contextmanager
def local_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists a DataFrame on executor-local disk until the block exits.

    Like shuffle files, the cache uses no memory, is not written to the shared directory, and is
    recomputed if an executor is lost. The first scan populates it, so no other scan should run
    concurrently with that one.
    """
    cached_dfs = []

    def persist(df: DataFrame) -> DataFrame:
        cached_dfs.append(df.persist(StorageLevel.DISK_ONLY))
        return df

    try:
        yield persist
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()


def materialize_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, so a join on that key shuffles only the other side."""
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with temporary_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=new_work_folder(spark, name))
        return spark.table(table_name)


@contextmanager
def temporary_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table. On exit, drop the table but keep its files."""
    name = f"carecorpus_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def iter_matching_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the matches of a path or glob on any Hadoop file system, in descending name order."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(file_system.globStatus(path) or ())
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_data_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """List the `path`, `modificationTime` and `length` of the non-empty files Spark would read."""
    files_df = spark.read.load(list(patterns), "binaryFile")
    return files_df.select("path", "modificationTime", "length")


def make_file_head_reader(
    spark: SparkSession, num_bytes: int
) -> Callable[[str], bytes]:
    """Return a function that reads a file's first `num_bytes`, decompressed as Spark would."""
    factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec_factory = factory_cls(spark._jsc.hadoopConfiguration())

    def read_head(location: str) -> bytes:
        file_system, path = _resolve_hadoop_path(spark, location)
        codec = codec_factory.getCodec(path)
        raw_stream = file_system.open(path)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    return read_head


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not exist. Nothing is ever overwritten."""
    file_system, path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_or_create_file(spark: SparkSession, location: str, content: str) -> str:
    """Read a small text file, first creating it with `content` if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        with closing(file_system.create(path, False)) as stream:
            stream.write(content.encode())
    return read_text(spark, location)


def _parse_version(path: str) -> Version:
    return Version(int(path.rpartition("-")[2]), path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
