"""Tests for cover-tree vector search, using brute-force search as the reference."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from carecorpus.llm import queries, queries_sql
from carecorpus.llm.cover_tree import CoverTree, find_candidate_pairs
from carecorpus.llm.vector_search import CellIndex, quantize, top_inner_products
from tests.support import assert_rows_equal, assert_dataframes_equal, run_sql

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def make_clustered_vectors(count, seed):
    centres = np.random.default_rng(0).integers(-1_000, 1_000, size=(30, 6))
    rng = np.random.default_rng(seed)
    return centres[rng.integers(30, size=count)] + rng.integers(
        -20, 20, size=(count, 6)
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.vstack([make_clustered_vectors(400, 1), np.zeros((40, 6), int)])
    tree = CoverTree(points, leaf_points=1)
    for node in range(len(tree.radius)):
        members, children = tree.members(np.array([node])), tree.children(
            np.array([node])
        )
        max_distance = np.linalg.norm(points[members] - tree.centre[node], axis=1).max()
        assert math.isclose(max_distance, tree.radius[node])
        if len(children):
            assert sorted(tree.members(children)) == sorted(members)
            assert (tree.centre[children[0]] == tree.centre[node]).all()
            centre_distances = [
                math.dist(*pair) for pair in combinations(tree.centre[children], 2)
            ]
            assert min(centre_distances) > tree.radius[children].max()


def test_pruning_skips_most_pairs_and_preserves_top_k():
    query_vectors = make_clustered_vectors(300, 1)
    data_vectors = make_clustered_vectors(3_000, 2)
    groups = list(
        find_candidate_pairs(CoverTree(query_vectors), CoverTree(data_vectors), 5)
    )
    assert sorted(np.concatenate([query_ids for query_ids, _ in groups])) == list(
        range(300)
    )
    assert (
        sum(len(query_ids) * len(candidate_ids) for query_ids, candidate_ids in groups)
        < 0.1 * 300 * 3_000
    )
    for query_ids, candidate_ids in groups:
        for scores in query_vectors[query_ids] @ data_vectors.T:
            assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(
                candidate_ids
            )


def test_results_match_brute_force_across_blocks_with_ties(table):
    points = np.random.default_rng(0).integers(-2, 3, size=(400, 3))
    points[::3], points[1] = points[0], 10**9 + 7
    vectors_df = table(
        list(enumerate(points.tolist())), "vec_id bigint, vector array<bigint>"
    )
    expected = []
    for query_id in range(0, 400, 5):
        ranked = sorted(
            (-int(points[query_id] @ p), vec_id)
            for vec_id, p in enumerate(points)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:10], 1)
        ]
    assert_rows_equal(
        top_inner_products(vectors_df.filter("vec_id % 5 = 0"), vectors_df, 10, 60),
        expected,
    )


def test_clustered_queries_probe_few_blocks(table, monkeypatch):
    points = make_clustered_vectors(3_000, 1)
    probes_per_block = []
    original_search = CellIndex.search

    def search_spy(index, probes_df, k):
        probes_per_block.append(probes_df.count() / index.first_blocks[-1])
        return original_search(index, probes_df, k, batch_queries=20)

    monkeypatch.setattr(CellIndex, "search", search_spy)
    vectors_df = table(
        list(enumerate(points.tolist())), "vec_id bigint, vector array<bigint>"
    )
    expected = []
    for query_id in range(0, 3_000, 10):
        scores = enumerate(points @ points[query_id])
        ranked = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:10], 1)
        ]
    assert_rows_equal(
        top_inner_products(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 10, 50),
        expected,
    )
    assert sum(probes_per_block) < 300 / 5


def test_large_components_raise_only_when_returned_score_overflows(table):
    rows = [(0, [1, 0]), (1, [3e6, 0]), (2, [2, 1e30]), (3, [-1e30, 0])]
    vectors_df = quantize(table(rows, EMBEDDING_SCHEMA))
    top_k_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=2)
    assert_rows_equal(top_k_df, [(0, 1, 1, 3_000_000 * 2**20), (0, 2, 2, 2**21)])
    with pytest.raises(PySparkException, match="does not fit a bigint"):
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df).collect()


def test_handles_edge_case_vectors(table):
    invalid_vectors = [None, [1, None], [math.nan, 0], [-math.inf, 0]]
    rows = [
        (0, [1, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0, 1]),
        (None, [1, 1]),
    ]
    rows += list(enumerate(invalid_vectors, 10))
    vectors_df = quantize(
        table(rows, EMBEDDING_SCHEMA).selectExpr("*", "1 AS vector", "2 AS score")
    )
    assert_rows_equal(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df),
        [(0, 1, 1, 1_024 * 512), (0, 2, 2, 0), (0, 3, 3, -1_024)],
    )
    empty_df = quantize(table([], EMBEDDING_SCHEMA))
    assert top_inner_products(vectors_df, empty_df).isEmpty()
    assert top_inner_products(empty_df, vectors_df).isEmpty()


def test_stored_embedding_results_match_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.NEAREST_VECTORS, data_dir)
    assert_dataframes_equal(queries.nearest_vectors(spark, data_dir), expected)
