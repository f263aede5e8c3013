"""Exact, size-aware Jaccard self-join of shingle sets, based on Deng, Tao and Li (2018).

Two similar sets share two of their few rarest shingles, their *prefix*. A small set, one up to the
size boundary, enumerates the two-element subsets of its prefix and is paired only with small sets
that share a subset. A large set would have too many subsets, so it scans the inverted lists of its
prefix. The boundary minimizes the combined estimated cost. Every candidate pair is verified.

The goal is connected components, so pairs that are already connected are never generated. Members
of a hot bucket are first compared with one pivot, which merges a large cluster of near-duplicates
in linear work. A bucket that stays hot is compared in tiles, inside tasks, without producing a row
per candidate pair.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecorpus.frames import (
    aggregate,
    with_columns_no_pushdown,
    derive,
    create_local_df,
)
from carecorpus.functions.sql import Sql
from carecorpus.llm.blocks import lean_actions
from carecorpus.llm.components import LINKS_PER_TASK, connected_components
from carecorpus.llm.documents import deduplicate_by_doc_id, select_deduplicated_texts
from carecorpus.llm.parcels import FAN_OUT, RECORDS_PER_SHARD
from carecorpus.llm.set_tiles import (
    LINK_SCHEMA,
    SETS_PER_BAND,
    required_bands_expr,
    find_similar_pairs_tiled,
)
from carecorpus.llm.shingles import (
    DIGEST_COLUMNS,
    find_shared_runs,
    summarise_shingle_sets,
)
from carecorpus.storage import materialize

# Pivoting stops once at most this many pairs per bucket entry remain, or after _PIVOT_STEPS steps.
_PAIRS_PER_ENTRY = 8
_PIVOT_STEPS = 4
_SIZE_CLASSES_PER_DOUBLING = 4
# Costs, in comparisons, of one entry (shuffled several times) and of pivoting a long inverted list.
_ENTRY_COST = 100
_PIVOTING_COST = _PIVOT_STEPS * _ENTRY_COST


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Sets of `shingle_words`-word shingles link at a similarity of `percent` or more.

    With `all_links`, every linked pair of distinct sets is returned, however large the component.
    The other settings only affect performance. If `boundary` is unset, a cost model chooses it. A
    bucket with more than `probes_per_bucket` sets left to compare is tiled in bands of `sets_per_band`.
    """

    shingle_words: int = 5
    percent: int = 80
    all_links: bool = False
    boundary: int | None = None
    postings_per_shard: int = RECORDS_PER_SHARD
    fan_out: int = FAN_OUT
    links_per_task: int = LINKS_PER_TASK
    probes_per_bucket: int = 16
    sets_per_band: int = SETS_PER_BAND

    def __post_init__(self):
        # A threshold above 50% guarantees that two distinct linked sets share at least two shingles.
        if not 50 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie in 51 to 100, and a shingle needs a word"
            )


class NearDuplicates(NamedTuple):
    """Result of near-duplicate detection.

    `members` is `(doc_id, n_shingles, component_id, set_id)`, where `set_id` is the smallest id with
    an identical set. `links` is `(set_id, other_id, similarity)` and holds either all links or
    enough to connect each component.
    """

    members: DataFrame
    links: DataFrame
    boundary: int


def find_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> NearDuplicates:
    """Corpus operator: label each document with the smallest `doc_id` in its connected component.

    A text shorter than a shingle counts as one shingle. A text that is null or has no words has the
    empty set and links to nothing, not even to other such texts. A task needs about 15 bytes per
    byte of its longest text.
    """
    texts = select_deduplicated_texts(documents)
    shingle_words = settings.shingle_words
    shard_size = settings.postings_per_shard
    with lean_actions(documents.sparkSession):
        summary = materialize(
            summarise_shingle_sets(texts, shingle_words, shard_size), "set-digests"
        )
        non_empty = summary.filter("n_shingles > 0")
        distinct_sets = aggregate(
            non_empty, DIGEST_COLUMNS, set_id="min(doc_id)", size="min(n_shingles)"
        )
        runs = find_shared_runs(
            texts, summary, shingle_words, shard_size, settings.fan_out
        )
        sets = distinct_sets.select("set_id", "size").join(
            runs.toDF("set_id", "runs"), "set_id"
        )
        sets = materialize(
            sets.filter(_may_hold_first_match("runs[0]", settings)), "sets"
        )
        if (boundary := settings.boundary) is None:
            boundary = choose_size_boundary(sets, settings)
        links, components = _find_links_and_components(
            sets, _build_bucket_entries(sets, boundary, settings), settings
        )
    set_components = distinct_sets.join(
        components.toDF("set_id", "component"), "set_id", "left"
    )
    # Materializing forces a new shuffle, which lets Spark split partitions skewed by exact duplicates.
    members = summary.join(
        materialize(set_components, "classes"), list(DIGEST_COLUMNS), "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, set_id, doc_id) AS component_id",
        "coalesce(set_id, doc_id) AS set_id",
    )
    return NearDuplicates(members, links, boundary)


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per component, the one with the smallest `doc_id`, preserving all columns."""
    unique_docs = deduplicate_by_doc_id(documents)
    members = find_near_duplicates(unique_docs, settings).members
    return unique_docs.join(
        members.filter("doc_id != component_id").select("doc_id"), "doc_id", "anti"
    )


def choose_size_boundary(sets: DataFrame, settings: JoinSettings) -> int:
    """Estimate the set size up to which enumerating subsets is cheaper than scanning inverted lists.

    A scan costs one entry plus the list length or the pivoting cost, whichever is lower. A subset
    costs one entry plus the expected number of sets containing it. Near-duplicates make runs highly
    correlated, so that number is the geometric mean of the independent and fully correlated cases.
    A subset within a single run costs the same as its list.
    """
    num_sets = max(sets.count(), 1)
    extended_length_expr = (
        f"size(filter(runs, run -> {_may_hold_second_match('run', settings)}))"
    )
    prefix_runs = with_columns_no_pushdown(
        sets, extended=extended_length_expr
    ).selectExpr(
        "size",
        "extended",
        f"posexplode(filter(runs, run -> {_may_hold_first_match('run', settings)})) AS (position, run)",
    )
    scan_cost = f"{_ENTRY_COST} + least(run.holders, {_PIVOTING_COST})"
    cost_per_subset = f"{_ENTRY_COST} + run.holders * sqrt(run.holders / {num_sets})"
    enumeration_cost = f"(extended - position - 1) * ({cost_per_subset})"
    size_classes = aggregate(
        derive(
            prefix_runs, size_class=f"ceil(log2(size) * {_SIZE_CLASSES_PER_DOUBLING})"
        ),
        ["size_class"],
        largest="max(size)",
        saving=f"sum(if(run.weight > 1, 0, {scan_cost} - {enumeration_cost}))",
    )
    _, sizes, savings = zip((-1, 0, 0.0), *sorted(size_classes.collect()))
    return max(zip(np.cumsum(savings).round(), sizes))[1]


def _may_hold_first_match(run: Sql, settings: JoinSettings) -> Sql:
    """Build the prefix filter: enough of the set remains for `run` to hold the first common shingle."""
    return f"(100 * {run}.rest >= {settings.percent} * size)"


def _may_hold_second_match(run: Sql, settings: JoinSettings) -> Sql:
    """Build the extended prefix filter: `run` may hold the second common shingle."""
    return f"(100 * ({run}.rest + 1) >= {settings.percent} * size)"


def _meets_threshold(
    overlap: Sql, settings: JoinSettings, other_size: Sql = "other_size"
) -> Sql:
    return f"100 * {overlap} >= {settings.percent} * (size + {other_size} - {overlap})"


def _build_bucket_entries(
    sets: DataFrame, boundary: int, settings: JoinSettings
) -> DataFrame:
    """Return `(bucket, set_id, size, rest, scans)`, where a bucket is a subset or an inverted list.

    Two entries in a bucket form a candidate pair if either has `scans` set. Small sets are added to
    the inverted lists only if they are big enough to link with a large set.
    """
    prefixes = derive(
        sets, runs=f"filter(runs, run -> {_may_hold_second_match('run', settings)})"
    )
    second_keys = (
        "if(run.weight > 1, array(run.key), slice(runs.key, at + 2, size(runs)))"
    )
    subset_entries = f"""if(size <= {boundary}, transform({second_keys}, second -> struct(
        xxhash64(run.key, second) AS bucket, run.rest AS rest, true AS scans)), array())"""
    list_entries = f"""if(100 * size > {settings.percent * boundary}, array(struct(
        run.key AS bucket, run.rest AS rest, size > {boundary} AS scans)), array())"""
    first_runs = f"filter(runs, run -> {_may_hold_first_match('run', settings)})"
    entries = f"flatten(transform({first_runs}, (run, at) -> concat({subset_entries}, {list_entries})))"
    return prefixes.selectExpr("set_id", "size", f"inline({entries})")


def _find_links_and_components(
    sets: DataFrame, entries: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links and their connected components."""
    links = create_local_df(sets.sparkSession, [], LINK_SCHEMA)
    components = links.select("set_id", "other_id")
    entries = materialize(derive(entries, component="set_id"), "entries")
    if settings.all_links:
        new_links = _verify_remaining_candidates(
            entries, derive(entries, probes="scans"), sets, settings
        )
        return _merge_links(links, new_links, settings)
    pair_budget = _PAIRS_PER_ENTRY * entries.count()
    for step in range(_PIVOT_STEPS + 1):
        buckets = materialize(_find_multi_component_buckets(entries, step), "buckets")
        remaining_pairs = buckets.selectExpr(
            "sum(double(members) * outsiders)"
        ).first()[0]
        if not remaining_pairs:
            break
        # Prune the many sets that share a passage but cannot reach the similarity threshold.
        undecided = entries.join(buckets, "bucket").filter(
            _meets_threshold("rest", settings, "smallest")
        )
        if remaining_pairs <= pair_budget or step == _PIVOT_STEPS:
            flagged = derive(undecided, probes="component != largest")
            return _merge_links(
                links,
                _verify_remaining_candidates(entries, flagged, sets, settings),
                settings,
            )
        pairs = _candidates(entries, undecided.filter("set_id = pivot"), settings)
        links, components = _merge_links(
            links, _verify(pairs, sets, settings), settings
        )
        merged = undecided.join(components.toDF("set_id", "merged"), "set_id", "left")
        relabelled = derive(merged, component="coalesce(merged, set_id)")
        entries = materialize(relabelled.select(entries.columns), "entries")
    return links, components


def _verify_remaining_candidates(
    entries: DataFrame, undecided: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find the links of undecided entries with `probes` set: pairwise, or in tiles for hot buckets."""
    bands_expr = required_bands_expr(settings.sets_per_band)
    bucket_loads = aggregate(
        undecided, ["bucket"], probing="count_if(probes)", bands=bands_expr
    )
    hot_buckets = materialize(
        bucket_loads.filter(f"probing > {settings.probes_per_bucket}"), "crowded"
    )
    probes = undecided.filter("probes").join(hot_buckets, "bucket", "anti")
    pairwise_links = _verify(_candidates(entries, probes, settings), sets, settings)
    if hot_buckets.isEmpty():
        return pairwise_links
    hot_entries = undecided.join(hot_buckets, "bucket")
    tiled_links = find_similar_pairs_tiled(
        hot_entries, sets, settings.percent, settings.all_links
    )
    return pairwise_links.union(tiled_links).distinct()


def _merge_links(
    links: DataFrame, found: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    links = links.union(materialize(found, "links"))
    return links, connected_components(
        links.drop("similarity"), settings.links_per_task
    )


def _find_multi_component_buckets(entries: DataFrame, step: int) -> DataFrame:
    """Return multi-component buckets with their `largest` component, `pivot` and `smallest` set size.

    The first pivot is the set with the least weight in rarer runs; later pivots are chosen by hash.
    """
    pivot_priority = "rest / size" if step == 0 else f"xxhash64(set_id, {step})"
    component_stats = aggregate(
        entries,
        ["bucket", "component"],
        n="count(*)",
        size="min(size)",
        scans="any(scans)",
        best=f"max(struct({pivot_priority}, set_id))",
    )
    buckets = aggregate(
        component_stats,
        ["bucket"],
        members="sum(n)",
        outsiders="sum(n) - max(n)",
        largest="max(struct(n, component)).component",
        smallest="min(size)",
        pivot="max(best).set_id",
        is_scanned="any(scans)",
    )
    return buckets.filter("outsiders > 0 AND is_scanned")


def _candidates(
    entries: DataFrame, probes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return cross-component pairs that could link if their overlap starts in the shared bucket."""
    columns = "set_id", "size", "rest", "scans", "component"
    probe_side = probes.selectExpr(
        "bucket", *(f"{name} AS other_{name}" for name in columns)
    )
    is_candidate = (
        "component != other_component AND (scans OR other_scans) AND"
        f" {_meets_threshold('least(rest, other_rest)', settings)}"
    )
    # Materialize first so both join sides are plain shuffles and Spark can split skewed buckets.
    pairs = entries.join(materialize(probe_side, "probes"), "bucket").filter(
        is_candidate
    )
    ordered_ids = (
        "greatest(set_id, other_set_id) AS set_id",
        "least(set_id, other_set_id) AS other_id",
    )
    return pairs.selectExpr(*ordered_ids).distinct()


def _verify(pairs: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    weights = sets.select(
        "set_id", "size", F.map_from_arrays("runs.key", "runs.weight")
    )
    joined = pairs.join(weights.toDF("set_id", "size", "own"), "set_id").join(
        weights.toDF("other_id", "other_size", "other"), "other_id"
    )
    shared_weights = "map_zip_with(own, other, (key, a, b) -> if(a = b, a, 0L))"
    overlap = f"aggregate(map_values({shared_weights}), 0L, (total, weight) -> total + weight)"
    similar_pairs = with_columns_no_pushdown(joined, overlap=overlap).filter(
        _meets_threshold("overlap", settings)
    )
    return similar_pairs.selectExpr(
        "set_id", "other_id", "overlap / (size + other_size - overlap) AS similarity"
    )
