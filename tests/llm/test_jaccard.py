"""Test the Jaccard join against a brute-force all-pairs reference. All texts are synthetic."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from carecorpus.llm import jaccard, queries, queries_sql
from carecorpus.llm.components import connected_components
from carecorpus.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from carecorpus.llm.set_tiles import WeightedSets
from carecorpus.llm.shingles import RUN_TYPE, summarise_shingle_sets
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose, split_words
from tests.support import assert_rows_equal, assert_dataframes_equal, run_sql


def reference_similarity_join(texts, shingle_size=5, threshold_percent=80):
    sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(text, lower=True) for text in texts)
    ]
    component_ids, similarities = list(range(len(texts))), {}
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if overlap and 100 * overlap >= threshold_percent * union_size:
            similarities[b, a] = overlap / union_size
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(sets[i]), component_ids[i]) for i in range(len(texts))
    ], similarities


def make_near_duplicate_texts(seed):
    """Generate chains of small edits so that many pairs fall on each side of the threshold."""
    rng, texts = random.Random(seed), []
    for group in range(30):
        words = prose(rng.choice([6, 8, 12, 25, 50, 120]), group, vocabulary=40).split()
        words += prose(12, -1).split() * (group % 2)
        for _ in range(8):
            texts.append(" ".join(words))
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            words[pos : pos + rng.randrange(2)] = prose(
                rng.randrange(3), len(texts)
            ).split()
    rng.shuffle(texts)
    return texts


def make_template_pages(count):
    """Fill a 12-slot template with one of three words per slot: all pages overlap, few match."""
    rng = random.Random(0)
    return [
        " ".join(f"{prose(8, slot)} gap{slot}-{rng.randrange(3)}" for slot in range(12))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(boundary=0),
        JoinSettings(boundary=10**6, postings_per_shard=300, fan_out=8),
        JoinSettings(shingle_words=2, percent=60, boundary=24),
    ],
    ids=["by cost", "all heavy", "all light with hot shingles", "mixed"],
)
def test_components_match_brute_force(documents_of, settings):
    texts = [
        *make_near_duplicate_texts(0),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
    ]
    members, similarities = reference_similarity_join(
        texts, settings.shingle_words, settings.percent
    )
    result = find_near_duplicates(documents_of(texts), settings)
    assert_rows_equal(result.members.drop("set_id"), members)
    assert all(
        link.similarity == similarities[link[:2]] for link in result.links.collect()
    )


@pytest.mark.parametrize("boundary", [0, 20, 10**6])
def test_finds_all_links_between_distinct_sets(documents_of, boundary):
    texts = make_near_duplicate_texts(1)
    result = find_near_duplicates(
        documents_of(texts), JoinSettings(all_links=True, boundary=boundary)
    )
    set_ids = {row.set_id for row in result.members.collect()}
    expected = [
        (*ids, value)
        for ids, value in reference_similarity_join(texts)[1].items()
        if {*ids} <= set_ids
    ]
    assert len(expected) > 100
    assert_rows_equal(result.links, expected)


def test_large_near_duplicate_cluster_verifies_linear_number_of_pairs(
    documents_of, monkeypatch
):
    words, pair_counts = prose(200, 0).split(), []
    texts = [
        " ".join([*words[: n % 200], f"new{n}", *words[n % 200 + 1 :]])
        for n in range(1_500)
    ]
    long_text = prose(150_000, 1)
    original_verify = jaccard._verify

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", spy_verify)
    members = find_near_duplicates(
        documents_of([*texts, *texts[:1] * 500, long_text, f"{long_text} x"])
    ).members
    assert_rows_equal(members.groupBy("component_id").count(), [(0, 2_000), (2_000, 2)])
    assert sum(pair_counts) < 20 * len(texts)


def test_template_pages_generate_few_candidate_pairs(documents_of, monkeypatch):
    texts = make_template_pages(600)
    pair_counts = []
    original_verify = jaccard._verify

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", spy_verify)
    members, similarities = reference_similarity_join(texts)
    result = find_near_duplicates(documents_of(texts), JoinSettings(sets_per_band=50))
    assert len(similarities) > 100
    assert_rows_equal(result.members.drop("set_id"), members)
    assert all(
        link.similarity == similarities[link[:2]] for link in result.links.collect()
    )
    assert sum(pair_counts) < 20 * len(texts)


def test_tile_only_join_finds_all_links(documents_of):
    texts = [*make_near_duplicate_texts(2), *make_template_pages(200), *EDGE_CASE_TEXTS]
    settings = JoinSettings(
        all_links=True, boundary=20, probes_per_bucket=0, sets_per_band=7
    )
    result = find_near_duplicates(documents_of(texts), settings)
    set_ids = {row.set_id for row in result.members.collect()}
    expected = [
        (*ids, value)
        for ids, value in reference_similarity_join(texts)[1].items()
        if {*ids} <= set_ids
    ]
    assert_rows_equal(result.links, expected)


def test_bitmap_upper_bound_holds_under_bit_collisions():
    rng = random.Random(0)
    keys = [rng.sample(range(3_000), rng.randrange(400)) for _ in range(40)] + [[]]
    weights = [[key % 7 + 1 for key in set_keys] for set_keys in keys]
    sets = WeightedSets.of(pa.array(keys), pa.array(weights))
    indices = np.arange(len(keys))
    bounds = sets.bounds(indices, indices)
    for i in indices:
        exact_overlaps = [
            sum(key % 7 + 1 for key in {*keys[i]} & {*set_keys})
            for set_keys in keys[:i]
        ]
        assert sets.overlaps(i, indices[:i]).tolist() == exact_overlaps
        assert (bounds[i, :i] >= exact_overlaps).all()


def test_sets_sharing_only_one_passage_generate_no_probes(documents_of, monkeypatch):
    texts = [f"{prose(100, 0)} {prose(20, seed, 10**9)}" for seed in range(1, 401)]
    original_candidates = jaccard._candidates

    def spy_candidates(entries, probes, settings):
        assert probes.isEmpty() and not entries.isEmpty()
        return original_candidates(entries, probes, settings)

    monkeypatch.setattr(jaccard, "_candidates", spy_candidates)
    assert find_near_duplicates(documents_of(texts)).links.isEmpty()


def test_finds_link_when_overlap_starts_late_in_prefix(documents_of):
    shared_text = prose(400, 0)
    fragments = [prose(5, seed) for seed in range(1, 9)]
    texts = [
        " ".join([shared_text, *fragments]),
        shared_text,
        f"{shared_text} {prose(400, 9)}",
        *fragments,
    ]
    assert_rows_equal(
        find_near_duplicates(documents_of(texts)).links.drop("similarity"), [(1, 0)]
    )


def test_size_boundary_is_where_subset_enumeration_stops_being_cheaper(table):
    def make_sets(size, doc_freq):
        runs = [(key, doc_freq, 1, size - key) for key in range(size)]
        return [(size, runs)] * 50

    schema = f"size bigint, runs array<{RUN_TYPE}>"
    other_sets = [(6, [(0, 2, 6, 6)])] * 5_000
    sets_df = table(
        make_sets(5, 200) + make_sets(10, 400) + make_sets(300, 200) + other_sets,
        schema,
    )
    assert jaccard.choose_size_boundary(sets_df, JoinSettings()) == 10


def test_connected_components_of_chain_and_star_across_partitions(table):
    chain = random.Random(0).sample(range(100), 100)
    links = [*pairwise(chain), *((999, leaf) for leaf in range(200, 260)), (500, 500)]
    links_df = table(links, "a bigint, b bigint").repartition(4)
    components_df = connected_components(links_df, links_per_task=60)
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 260), 999)
    ]
    assert_rows_equal(components_df, expected)


def test_deduplication_keeps_one_row_per_component(table):
    rows = [(3, "a b"), (1, "A  b"), (1, "A  b"), (2, None), (4, None), (None, "c")]
    rows += [(5, "d"), (5, "e")]
    documents = table(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "7 AS component_id", "8 AS row"
    )
    expected = [(1, "A  b"), (2, None), (4, None), (5, "e")]
    assert_rows_equal(
        drop_near_duplicates(documents), [(*row, 7, 8) for row in expected]
    )
    assert drop_near_duplicates(table([], DOCUMENT_SCHEMA)).isEmpty()


def test_near_duplicate_components_query_matches_sql(spark, data_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)
    assert_dataframes_equal(
        queries.near_duplicate_components(spark, data_dir), expected
    )


def test_detects_hot_shingle_that_is_not_frequent_in_any_single_batch(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    documents = session.range(0, 1_000, 1, 2).selectExpr(
        "id AS doc_id", "'a b c d e ' || id AS text"
    )
    hot_candidates = summarise_shingle_sets(documents, 5, shard_size=2_048).selectExpr(
        "inline(crowded)"
    )
    doc_freqs = sorted(
        row[1] for row in hot_candidates.groupBy("shingle").sum("holders").collect()
    )
    assert 700 < doc_freqs[-1] < 1_300 and doc_freqs[-2] < 128 and len(doc_freqs) < 200
