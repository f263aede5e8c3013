"""Shuffle many small records by batching them into a few compressed rows.

One Spark row per word would be ten times the size of the text. Instead, each task partitions its
records, a uint64 array indexed by (field, record), into shards and emits one compressed batch (a
"parcel") per shard. Spark shuffles and groups parcels like any other rows. `ShuffleRoute` keeps
parcels large regardless of the number of shards.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from carecorpus.frames import derive
from carecorpus.functions.sql import literal
from carecorpus.llm.arrays import KeyGroups, lengths_to_offsets
from carecorpus.llm.blocks import Columns, arrow_schema, make_record_batch
from carecorpus.llm.words import fingerprint, splitmix64
from carecorpus.storage import temporary_name

PARCELS = "shard int, parcel binary"
RECORDS_PER_SHARD = 1_000_000
MAX_SHARDS = 2**22
FAN_OUT = 256
# Chunk size, in records, for operations that allocate many temporary arrays.
SLICE_RECORDS = 2**17
# A stored parcel is megabytes of compressed data. With Parquet's defaults, writers and readers hold
# several copies of every parcel in a file, partly in native buffers that the codec never frees.
STORED_PARCELS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#parcel": "false",
    "parquet.block.row.count.limit": "1",
}

_HUGE = np.uint64(2**48)
_MAX_FIELDS = 128
_ADDRESS_ORIGIN = 2**31
_SHARDS_PER_BUCKET = 4
_MAX_BUCKETS = 100_000


def compute_num_shards(spark: SparkSession, records: int, records_per_shard: int) -> int:
    """Return a shard count that keeps shards small and uses all available cores."""
    min_shards = math.ceil(records / records_per_shard)
    return min(max(min_shards, spark.sparkContext.defaultParallelism), MAX_SHARDS)


def assign_shards(fingerprints: np.ndarray, shards: int) -> np.ndarray:
    """Map fingerprints uniformly to shard IDs."""
    return (((fingerprints >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).view(np.int64)


def stack_fields(*fields: np.ndarray) -> np.ndarray:
    """Stack 64-bit fields, or groups of fields, into an array of records."""
    return np.vstack([field.view(np.uint64) for field in fields])


def sum_by_key(records: np.ndarray, num_key_fields: int) -> np.ndarray:
    """Group records by their first `num_key_fields` fields and sum the remaining fields."""
    groups = KeyGroups(fingerprint(records[:num_key_fields]))
    keys = records[:num_key_fields].take(groups.firsts(), axis=1)
    return stack_fields(keys, *map(groups.sums, records[num_key_fields:]))


def pack_columns(
    columns: Iterable[np.ndarray], compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Serialize columns into a compressed parcel.

    Each byte plane of each column is compressed separately, and unused high bytes are omitted.
    Large outliers in a column of mostly small values are stored separately, with zeros as
    placeholders.
    """
    header, buffers = [], []
    for column in columns:
        is_outlier, outliers = column >= _HUGE, column[:0]
        if 0 < 2 * np.count_nonzero(is_outlier) < len(column):
            column, outliers = (column + 1) * ~is_outlier, column[is_outlier]
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        header += len(column), width, len(outliers)
        buffers += *column.view(np.uint8).reshape(-1, 8).T[:width].copy(), outliers.view(np.uint8)
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj(sum(map(len, buffers)))
    parts = [struct.pack(f"<B{len(header)}I", len(header), *header)]
    for buffer in filter(len, buffers):
        parts += stream.compress(buffer), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return b"".join([*parts, stream.flush()])


def unpack_columns(parcels: Iterable[pa.Scalar]) -> Iterator[list[np.ndarray]]:
    """Deserialize each parcel and yield its columns."""
    decompressor = zstandard.ZstdDecompressor()
    for parcel in parcels:
        view = memoryview(parcel.as_buffer()).cast("B")
        header = struct.unpack_from(f"<{view[0]}I", view, 1)
        data = np.frombuffer(decompressor.decompress(view[1 + 4 * len(header) :]), np.uint8)
        columns = []
        for length, width, num_outliers in zip(header[::3], header[1::3], header[2::3]):
            column = np.zeros(length, np.uint64)
            for byte_index in range(width):
                column.view(np.uint8)[byte_index::8], data = data[:length], data[length:]
            if num_outliers:
                is_outlier = column == 0
                column -= 1
                column[is_outlier], data = data[: 8 * num_outliers].view(np.uint64), data[8 * num_outliers :]
            columns.append(column)
        yield columns


def unpack_records(parcels: Sequence[pa.Scalar], fields: int) -> np.ndarray:
    """Deserialize all parcels into a single array of records."""
    offsets = lengths_to_offsets([_read_record_count(parcel) for parcel in parcels])
    records = np.empty((fields, offsets[-1]), np.uint64)
    for start, columns in zip(offsets.tolist(), unpack_columns(parcels)):
        for field, column in zip(records, columns):
            field[start : start + len(column)] = column
    return records


def concat_parcels(parcel_batches: Iterable[Columns]) -> Columns:
    """Concatenate the `(shard, parcel)` columns from several `ShuffleRoute.deal` calls."""
    rows = [row for columns in parcel_batches for row in zip(*columns)]
    return [int(shard) for shard, _ in rows], [parcel for _, parcel in rows]


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle plan for `shards` shards that limits each sender to about `fan_out` parcels.

    With more than `fan_out` shards, a direct shuffle would shrink parcels until each record cost a
    compression call. In that case records are first shuffled to intermediate partitions (relays),
    each covering a subset of the shards, and repacked there.
    """

    shards: int
    fan_out: int = FAN_OUT

    def deal(self, records: np.ndarray, shards: np.ndarray, hop: int = 0) -> Columns:
        """Partition records into `PARCELS` columns; `delivered` routes them to their shards."""
        if relay_counts := self._depots()[hop:]:
            records = stack_fields(records, shards + _ADDRESS_ORIGIN)
            relay_ids = (splitmix64(shards) % np.uint64(relay_counts[0])).view(np.int64)
            shards = relay_ids * _MAX_FIELDS + len(records)
        sorted_keys = np.sort(shards << 32 | np.arange(len(shards)))
        starts = np.flatnonzero(np.diff(sorted_keys >> 32, prepend=-_ADDRESS_ORIGIN))
        compressor = zstandard.ZstdCompressor(level=1)
        groups = np.split(sorted_keys & 0xFFFFFFFF, starts)[1:]
        return sorted_keys[starts] >> 32, [pack_columns(records.take(idx, axis=1), compressor) for idx in groups]

    def delivered(self, parcels: DataFrame) -> DataFrame:
        """Shuffle parcels through all intermediate hops so they are keyed by their final shard.

        Each relay is salted by `lane` into sub-partitions of about one shard's worth of records.
        """
        schema = arrow_schema(PARCELS)
        for hop, num_relays in enumerate(self._depots(), start=1):
            # A retried task emits the same records, though possibly in different parcels.
            salt_expr = f"spark_partition_id() % {math.ceil(self.shards / num_relays)}"
            salted_df = derive(parcels, lane=salt_expr).repartition("shard", "lane")
            sorted_df = salted_df.sortWithinPartitions("shard")
            parcels = sorted_df.mapInArrow(partial(self._repack, hop, schema), PARCELS)
        return parcels

    def _repack(
        self, hop: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def iter_keyed_parcels() -> Iterator[tuple[tuple[int, int], pa.Scalar]]:
            num_records = 0
            for batch in batches:
                for relay_key, parcel in zip(batch["shard"].to_pylist(), batch["parcel"]):
                    yield (relay_key, num_records // RECORDS_PER_SHARD), parcel
                    num_records += _read_record_count(parcel)

        for (relay_key, _), group in groupby(iter_keyed_parcels(), lambda item: item[0]):
            records = unpack_records([parcel for _, parcel in group], relay_key % _MAX_FIELDS)
            shards = records[-1].view(np.int64) - _ADDRESS_ORIGIN
            yield make_record_batch(self.deal(records[:-1], shards, hop), schema)

    def _depots(self) -> list[int]:
        """Return the number of relays at each hop. Each hop subdivides the previous one."""
        num_hops = max(math.ceil(math.log(self.shards, self.fan_out) - 1e-9), 1)
        return [math.ceil(self.shards ** (1 / num_hops)) ** hop for hop in range(1, num_hops)]


def combined(keys: np.ndarray, values: Sequence[np.ndarray]) -> np.ndarray:
    """Sum values by key as a map-side combine, grouping keys by sorting on a truncated hash.

    A hash collision can occasionally separate equal keys, so the reduce side must do the final sum.
    """
    index_bits = keys.shape[1].bit_length()
    order = fingerprint(keys).view(np.int64) << index_bits | np.arange(keys.shape[1])
    order.sort()
    order &= (1 << index_bits) - 1
    is_group_end = np.zeros(len(order), bool)
    for field in keys:
        is_group_end[:-1] |= np.diff(field.take(order)) != 0
    is_group_end[-1:] = True
    records = np.empty((len(keys) + len(values), np.count_nonzero(is_group_end)), np.uint64)
    keys.take(order[is_group_end], axis=1, out=records[: len(keys)], mode="clip")
    for field, column in zip(records[len(keys) :], values):
        field[:] = np.diff(column.take(order).cumsum()[is_group_end], prepend=np.uint64(0))
    return records


def compute_in_chunks(func: Callable[[np.ndarray], np.ndarray], records: np.ndarray) -> np.ndarray:
    """Apply `func` to records in chunks to keep its temporary arrays small."""
    starts = range(0, max(records.shape[1], 1), SLICE_RECORDS)
    return np.concatenate([func(records[:, i : i + SLICE_RECORDS]) for i in starts], axis=-1)


def map_shards(
    func: Callable[..., Columns], ddl: str, parcels: DataFrame, other: DataFrame | None = None
) -> DataFrame:
    """Apply `func` to each shard's ID and parcels, cogrouped with `other` if it is given."""
    schema = arrow_schema(ddl)

    def map_group(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(make_record_batch(func(key[0].as_py(), table["parcel"]), schema))

    def map_cogroup(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):
            return schema.empty_table()
        columns = func(key[0].as_py(), left["parcel"], right["parcel"])
        return pa.table(make_record_batch(columns, schema))

    grouped = parcels.select("shard", "parcel").groupBy("shard")
    if other is None:
        return grouped.applyInArrow(map_group, ddl)
    return grouped.cogroup(other.select("shard", "parcel").groupBy("shard")).applyInArrow(map_cogroup, ddl)


def bucket_count(shards: int) -> int:
    """Return the number of buckets for a stored table.

    Each task reads one bucket, and a single shard would be too little work for a task.
    """
    return min(math.ceil(shards / _SHARDS_PER_BUCKET), _MAX_BUCKETS)


def read_bucketed(spark: SparkSession, path: str, ddl: str, shards: int) -> DataFrame:
    """Read a table bucketed by `shard`, so that grouping by shard avoids a shuffle."""
    with temporary_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet CLUSTERED BY (shard)"
            f" INTO {bucket_count(shards)} BUCKETS LOCATION {literal(path)}"
        )
        return spark.table(name)


def _read_record_count(parcel: pa.Scalar) -> int:
    return struct.unpack_from("<I", parcel.as_buffer(), 1)[0]
