"""Represent documents as word shingle sets, compressed without changing any overlap.

A shingle that occurs in only one document counts towards that set's size but no intersection.
Shingles that occur in exactly the same documents are always shared together, so they are merged
into one weighted *run*. Shingles and runs are identified by 64-bit fingerprints, and whole sets by
128-bit digests.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from carecorpus.frames import aggregate
from carecorpus.functions.batches import cache_per_worker
from carecorpus.llm.arrays import (
    KeyGroups,
    list_array,
    lengths_to_offsets,
    ranges,
    sum_per_list,
)
from carecorpus.llm.blocks import Columns, map_documents
from carecorpus.llm.parcels import (
    PARCELS,
    ShuffleRoute,
    map_shards,
    compute_num_shards,
    assign_shards,
    stack_fields,
    sum_by_key,
    unpack_records,
)
from carecorpus.llm.words import (
    fingerprint,
    is_duplicated,
    fingerprint_lowercase_words,
    splitmix64,
    salt_per_list,
    window_fingerprints,
)

MAX_HOT_SHINGLES = 2**20
DIGEST_COLUMNS = ("digest_high", "digest_low")
RUN_TYPE = "struct<key: bigint, holders: bigint, weight: bigint, rest: bigint>"

# A block reports exact counts for shingles that occur in at least this many of its sets.
_BLOCK_FREQUENCY_THRESHOLD = 4
# A shingle is a hot key if its postings would exceed this fraction of a shard.
_HOT_SHINGLE_FRACTION = 1 / 16
# Expected sampled postings per hot shingle. Sampling catches those not frequent in any one block.
_HOT_SHINGLE_SAMPLE_COUNT = 16


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a block."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build sets of ASCII-lowercased `width`-word shingles. Shorter texts yield one shingle."""
        shingles, offsets = _extract_shingles(texts, width)
        salted = salt_per_list(shingles, offsets)
        duplicate_indices = np.flatnonzero(is_duplicated(salted))
        drop_indices = np.delete(
            duplicate_indices, KeyGroups(salted[duplicate_indices]).firsts()
        )
        return cls(
            np.delete(shingles, drop_indices),
            offsets - np.searchsorted(drop_indices, offsets),
        )

    def digests(self) -> list[np.ndarray]:
        """Return the two 64-bit halves of each set's order-independent digest."""
        return [
            sum_per_list(hashes, self.offsets)
            for hashes in (self.shingles, splitmix64(self.shingles))
        ]

    def postings(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return shingles and their text indices, keeping the lowest ID among duplicate sets."""
        id_order = np.argsort(doc_ids)
        unique_indices = np.sort(
            id_order[KeyGroups(fingerprint(self.digests())[id_order]).firsts()]
        )
        sizes = np.diff(self.offsets)[unique_indices]
        return self.shingles[ranges(self.offsets[unique_indices], sizes)], np.repeat(
            unique_indices, sizes
        )


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles in order, with per-text offsets. Short texts are zero-padded."""
    words, offsets = fingerprint_lowercase_words(texts)
    word_counts = np.diff(offsets)
    padded_lengths = np.maximum(word_counts, width)
    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    words = np.insert(words, np.repeat(offsets[1:], padded_lengths - word_counts), 0)
    invalid_windows = ranges(
        lengths_to_offsets(padded_lengths)[:-1] + window_counts,
        padded_lengths - window_counts,
    )
    return np.delete(
        window_fingerprints(words, width), invalid_windows
    ), lengths_to_offsets(window_counts)


def summarise_shingle_sets(
    texts_df: DataFrame, width: int, shard_size: int
) -> DataFrame:
    """Return each document's `n_shingles` and set digest.

    The `crowded` column carries each block's hot shingle candidates, spread across its rows.
    """
    stride = max(
        int(_HOT_SHINGLE_FRACTION * shard_size) // _HOT_SHINGLE_SAMPLE_COUNT, 1
    )

    def summarise_block(doc_ids: np.ndarray, block: pa.Array) -> Columns:
        sets = ShingleSets.of(block, width)
        shingles, doc_indices = sets.postings(doc_ids)
        is_sampled = shingles + splitmix64(doc_ids)[doc_indices] <= np.uint64(
            (2**64 - 1) // stride
        )
        selected = np.flatnonzero(is_sampled | is_duplicated(shingles))
        groups = KeyGroups(shingles[selected])
        doc_indices = doc_indices[selected]
        is_sampled = is_sampled[selected]
        doc_freqs = groups.sizes()
        sample_counts = np.bincount(
            groups.of_item[is_sampled], minlength=len(doc_freqs)
        )
        doc_freqs = np.where(
            doc_freqs >= _BLOCK_FREQUENCY_THRESHOLD, doc_freqs, sample_counts * stride
        )
        is_candidate = doc_freqs > 0
        hot_candidates = pa.StructArray.from_arrays(
            [groups.keys[is_candidate].view(np.int64), doc_freqs[is_candidate]],
            ["shingle", "holders"],
        )
        offsets = np.searchsorted(
            doc_indices[groups.firsts()[is_candidate]], np.arange(len(block) + 1)
        )
        digests = [half.view(np.int64) for half in sets.digests()]
        return (
            doc_ids,
            np.diff(sets.offsets),
            *digests,
            list_array(hot_candidates, offsets),
        )

    ddl = (
        "doc_id bigint, n_shingles bigint, digest_high bigint, digest_low bigint,"
        " crowded array<struct<shingle: bigint, holders: bigint>>"
    )
    return map_documents(texts_df, summarise_block, ddl)


def find_shared_runs(
    texts_df: DataFrame,
    summary_df: DataFrame,
    width: int,
    shard_size: int,
    fan_out: int,
) -> DataFrame:
    """Return the shared `runs`, rarest first, for at least the lowest ID of each distinct set.

    Each run has a `key`, a `weight` (shingle count), `holders` (document frequency) and `rest`
    (the total weight of this run and all later runs in the set). All sets use the same global run
    order. Sets with no shared shingles are omitted.

    Postings are partitioned by shingle, except that hot shingles are partitioned by document to
    avoid skew. Each hot shingle forms its own run, and its document frequency is an estimate,
    which affects only the sort order.
    """
    total_shingles = summary_df.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
    num_shards = compute_num_shards(texts_df.sparkSession, total_shingles, shard_size)
    route = ShuffleRoute(num_shards, fan_out)
    # At most MAX_HOT_SHINGLES shingles can each exceed 1 / MAX_HOT_SHINGLES of the total.
    hot_threshold = max(
        int(_HOT_SHINGLE_FRACTION * shard_size), total_shingles // MAX_HOT_SHINGLES
    )
    hot_candidates_df = aggregate(
        summary_df.selectExpr("inline(crowded)"), ["shingle"], holders="sum(holders)"
    )
    hot_keys, hot_counts = (
        hot_candidates_df.where(f"holders > {hot_threshold}").toArrow().columns
    )
    hot_keys, hot_counts = hot_keys.to_numpy().view(np.uint64), np.append(
        hot_counts.to_numpy(), 0
    )
    get_hot_lookup = cache_per_worker(lambda: (pd.Index(hot_keys), hot_counts))

    def lookup_hot_freqs(shingles: np.ndarray) -> np.ndarray:
        index, doc_freqs = get_hot_lookup()
        return doc_freqs.take(index.get_indexer(shingles))

    def emit_postings(doc_ids: np.ndarray, block: pa.Array) -> Columns:
        shingles, doc_indices = ShingleSets.of(block, width).postings(doc_ids)
        shard_keys = np.where(
            lookup_hot_freqs(shingles) > 0, splitmix64(doc_ids)[doc_indices], shingles
        )
        return route.deal(
            stack_fields(shingles, doc_ids[doc_indices]),
            assign_shards(shard_keys, num_shards),
        )

    def merge_into_runs(_: int, parcels: pa.ChunkedArray) -> Columns:
        shingles, doc_ids = unpack_records(parcels, 2)
        posting_lists = KeyGroups(shingles)
        hot_freqs = lookup_hot_freqs(posting_lists.keys)
        run_keys = np.where(
            hot_freqs > 0, posting_lists.keys, posting_lists.sums(splitmix64(doc_ids))
        )
        doc_freqs = np.where(hot_freqs > 0, hot_freqs, posting_lists.sizes())
        shared_indices = np.flatnonzero(doc_freqs[posting_lists.of_item] > 1)
        list_indices = posting_lists.of_item[shared_indices]
        records = stack_fields(
            doc_ids[shared_indices],
            run_keys[list_indices],
            doc_freqs[list_indices],
            np.ones_like(list_indices),
        )
        weighted_runs = sum_by_key(records, 3)
        return route.deal(
            weighted_runs, assign_shards(splitmix64(weighted_runs[0]), num_shards)
        )

    postings_df = route.delivered(map_documents(texts_df, emit_postings, PARCELS))
    ddl = f"doc_id bigint, runs array<{RUN_TYPE}>"
    return map_shards(
        _sort_runs_by_rarity,
        ddl,
        route.delivered(map_shards(merge_into_runs, PARCELS, postings_df)),
    )


def _sort_runs_by_rarity(_: int, parcels: pa.ChunkedArray) -> Columns:
    records = sum_by_key(unpack_records(parcels, 4), 3).view(np.int64)
    doc_ids, keys, doc_freqs, weights = records.take(
        np.lexsort(records[[1, 2, 0]]), axis=1
    )
    unique_doc_ids, starts = np.unique(doc_ids, return_index=True)
    offsets = np.append(starts, len(doc_ids))
    prefix_sums = lengths_to_offsets(weights)
    suffix_sums = (
        np.repeat(prefix_sums[offsets[1:]], np.diff(offsets)) - prefix_sums[:-1]
    )
    field_names = ["key", "holders", "weight", "rest"]
    runs = pa.StructArray.from_arrays(
        [keys, doc_freqs, weights, suffix_sums], field_names
    )
    return unique_doc_ids, list_array(runs, offsets)
