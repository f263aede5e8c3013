"""Compare the sets in skewed buckets within tasks, without materializing candidate pairs as rows.

Pages built from one template share most buckets, but few of them are similar enough to link. Each
skewed bucket is hash-partitioned into bands, and a task processes a *tile* (a pair of bands). A
bitmap filter (Sandes, Teodoro and Melo, 2020) computes upper bounds for all overlaps in a tile by
matrix multiplication, and the remaining candidate pairs are verified exactly.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carecorpus.frames import derive
from carecorpus.functions.sql import Sql
from carecorpus.llm.arrays import (
    KeyGroups,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    sum_per_list,
)
from carecorpus.llm.blocks import arrow_schema, make_record_batch

LINK_SCHEMA = "set_id bigint, other_id bigint, similarity double"
SETS_PER_BAND = 512

_SHINGLES_PER_BAND = 2**19
_BITMAP_BITS = 512


def required_bands_expr(sets_per_band: int) -> Sql:
    """Return a SQL aggregate for a bucket's band count, limiting both sets and shingles per band."""
    return (
        f"ceil(greatest(count(*) / {sets_per_band}, sum(size) / {_SHINGLES_PER_BAND}))"
    )


def find_similar_pairs_tiled(
    entries_df: DataFrame, sets_df: DataFrame, threshold_pct: int, all_links: bool
) -> DataFrame:
    """Return links between similar sets within each bucket, as `LINK_SCHEMA` rows.

    `entries_df` has the columns `(bucket, bands, set_id, component, probes)`. Two entries are
    compared if at least one has `probes` set and their components differ. Unless `all_links` is
    true, each tile emits only enough links to connect its sets. Different buckets may emit
    duplicate links.
    """
    schema = arrow_schema(LINK_SCHEMA)

    def compare_tile(tile_key: tuple, tile: pa.Table) -> pa.Table:
        _, low_band, high_band = (part.as_py() for part in tile_key)
        links = _find_tile_links(
            tile.sort_by("set_id"), low_band, high_band, threshold_pct, all_links
        )
        return pa.table(
            make_record_batch(list(zip(*links)) or [()] * len(schema), schema)
        )

    set_runs_df = sets_df.selectExpr(
        "set_id", "size", "runs.key AS keys", "runs.weight AS weights"
    )
    members_df = entries_df.select("bucket", "bands", "set_id", "component", "probes")
    banded_df = derive(
        members_df.join(set_runs_df, "set_id"), band="pmod(xxhash64(set_id), bands)"
    )
    tiled_df = derive(
        derive(banded_df, other="explode(sequence(0L, bands - 1))"),
        low_band="least(band, other)",
        high_band="greatest(band, other)",
    )
    return tiled_df.groupBy("bucket", "low_band", "high_band").applyInArrow(
        compare_tile, LINK_SCHEMA
    )


@dataclass(frozen=True)
class WeightedSets:
    """The weighted runs shared by at least two sets in a tile, with dense IDs starting at 0."""

    runs: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    distinct: int

    @classmethod
    def of(cls, keys: pa.ChunkedArray, weights: pa.ChunkedArray) -> Self:
        """Build from the per-set lists of run keys and weights."""
        all_runs = KeyGroups(pc.list_flatten(keys).to_numpy())
        shared_indices = np.flatnonzero(all_runs.sizes()[all_runs.of_item] > 1)
        shared_runs = KeyGroups(all_runs.of_item[shared_indices])
        offsets = np.searchsorted(
            shared_indices, lengths_to_offsets(pc.list_value_length(keys).to_numpy())
        )
        shared_weights = pc.list_flatten(weights).to_numpy()[shared_indices]
        return cls(shared_runs.of_item, shared_weights, offsets, len(shared_runs.keys))

    def bounds(self, left_indices: np.ndarray, right_indices: np.ndarray) -> np.ndarray:
        """Return a matrix of upper bounds on the overlap of each (left, right) pair.

        An overlap cannot exceed either set's total weight on the bits set in the other's bitmap.
        """
        num_sets = len(self.offsets) - 1
        num_bits = min(self.distinct + 1, _BITMAP_BITS)
        flat_indices = (
            offsets_to_parent_indices(self.offsets) * num_bits + self.runs % num_bits
        )
        bit_weights = np.bincount(
            flat_indices, self.weights, num_sets * num_bits
        ).reshape(num_sets, num_bits)
        left = bit_weights[left_indices]
        right = bit_weights[right_indices]
        return np.minimum(left @ np.sign(right).T, np.sign(left) @ right.T).astype(
            np.int64
        )

    def overlaps(self, probe_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact weighted overlap between the probe set and each candidate set."""
        in_probe = np.zeros(self.distinct, bool)
        in_probe[self.runs[self.offsets[probe_idx] : self.offsets[probe_idx + 1]]] = (
            True
        )
        lengths = self.offsets[candidates + 1] - self.offsets[candidates]
        indices = ranges(self.offsets[candidates], lengths)
        return sum_per_list(
            self.weights[indices] * in_probe[self.runs[indices]],
            lengths_to_offsets(lengths),
        )


def _find_tile_links(
    tile: pa.Table, low_band: int, high_band: int, threshold_pct: int, all_links: bool
) -> list[tuple[int, int, float]]:
    column_names = "set_id", "size", "band", "probes", "component"
    set_ids, sizes, bands, probes, components = (
        tile[name].to_numpy().copy() for name in column_names
    )
    sets = WeightedSets.of(tile["keys"], tile["weights"])

    def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= threshold_pct * (size_sums - overlaps)

    low_indices = np.flatnonzero(bands == low_band)
    high_indices = np.flatnonzero(bands == high_band)
    is_candidate = meets_threshold(
        sets.bounds(low_indices, high_indices),
        sizes[low_indices, None] + sizes[high_indices],
    )
    is_candidate &= probes[low_indices, None] | probes[high_indices]
    if low_band == high_band:
        is_candidate = np.triu(is_candidate, 1)

    links = []
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        set_idx = low_indices[row]
        candidates = high_indices[
            is_candidate[row] & (components[high_indices] != components[set_idx])
        ]
        overlaps, size_sums = (
            sets.overlaps(set_idx, candidates),
            sizes[set_idx] + sizes[candidates],
        )
        matched = np.flatnonzero(meets_threshold(overlaps, size_sums))
        if not all_links:
            matched_components, first_indices = np.unique(
                components[candidates[matched]], return_index=True
            )
            components[np.isin(components, matched_components)] = components[set_idx]
            matched = matched[first_indices]
        endpoints = np.maximum(
            set_ids[set_idx], set_ids[candidates[matched]]
        ), np.minimum(set_ids[set_idx], set_ids[candidates[matched]])
        similarities = overlaps[matched] / (size_sums - overlaps)[matched]
        links += zip(*(column.tolist() for column in (*endpoints, similarities)))
    return links
