"""Exact top-k search by integer inner product.

The top levels of a cover tree partition the data into cells, and large cells are split into blocks
of bounded size. Each query first searches its home cell, the one with the highest-scoring centre,
to get a lower bound on its kth score. It is then routed only to the cells whose covering radius
allows them to reach that score. Within each block, the routed queries are matched against the data
with a dual cover tree search.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.functions.batches import map_batches, cache_per_worker
from carecorpus.functions.sql import literal
from carecorpus.llm.arrays import list_array, lengths_to_offsets, ranges
from carecorpus.llm.cover_tree import PRUNING_TOLERANCE, CoverTree, find_candidate_pairs
from carecorpus.llm.embeddings import (
    EXACT_FLOAT_LIMIT,
    as_integers,
    to_padded_matrix,
    is_valid_embedding,
    clamp_score,
    fail_on_score_overflow,
)
from carecorpus.storage import materialize

BLOCK_VECTORS = 4_096
SAMPLE_VECTORS = 4_096

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_SAMPLE_PER_CELL = 16


def quantize(embeddings: DataFrame, scale: int = 1_024) -> DataFrame:
    """Return `(vec_id, vector)`, mapping each `embedding` component x to floor(scale * x).

    Components are stored as doubles. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Duplicate ids are resolved by keeping the greatest vector.
    """
    scaled = f"{scale} * double(x)"
    # Larger doubles are already integral and may overflow the bigint that `floor` returns.
    floored = f"if(abs({scaled}) < {literal(EXACT_FLOAT_LIMIT)}, double(floor({scaled})), {scaled})"
    vectors = embeddings.filter(is_valid_embedding(scale)).selectExpr(
        "bigint(vec_id) AS vec_id", f"transform(embedding, x -> {floored}) AS vector"
    )
    return aggregate(vectors, ["vec_id"], vector="max(vector)")


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    block_vectors: int = BLOCK_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """Return the k highest-scoring data rows for each query, or all rows if there are fewer.

    Both inputs must be outputs of `quantize`. Returns `(query_id, rank, vec_id, score)`, ranked
    from 1 with ties broken by the smaller `vec_id`. The row with a query's own id is excluded, and
    shorter vectors are zero-padded. If either input is empty, so is the result. Components may be
    of any magnitude, but the job fails if a reported score overflows a bigint.

    At most `sample_vectors` rows are sampled to choose the cell centres; the sample does not affect
    the result. `data` is scanned three times, so pass a materialized table.
    """
    if k < 1:
        raise ValueError("k must be positive")
    index = CellIndex.of(data, block_vectors, sample_vectors)
    assigned_queries = materialize(index.with_homes(queries), "queries")
    home_hits = materialize(
        _rank_top_k(index.search(index.home_visits(assigned_queries), k), k),
        "home-hits",
    )
    min_scores = home_hits.filter(f"rank = {k}").selectExpr(
        "query_id", "double(score) AS floor"
    )
    other_hits = index.search(
        index.other_visits(assigned_queries.join(min_scores, "query_id", "left")), k
    )
    return derive(
        _rank_top_k(home_hits.drop("rank").union(other_hits), k),
        score=fail_on_score_overflow("score"),
    )


@dataclass(frozen=True)
class CellIndex:
    """Data rows with their assigned `block`, plus each cell's centre, radius and first block."""

    rows: DataFrame
    centres: Callable[[], np.ndarray]
    radii: np.ndarray
    first_blocks: np.ndarray

    @classmethod
    def of(cls, data: DataFrame, block_vectors: int, sample_vectors: int) -> Self:
        """Assign rows to their nearest centre and hash-partition large cells into blocks by id."""
        target_cells = max(math.ceil(data.count() / block_vectors), 1)
        shuffled = data.selectExpr("xxhash64(vec_id) AS draw", "vector").orderBy("draw")
        sample = shuffled.limit(
            min(target_cells * _SAMPLE_PER_CELL, sample_vectors)
        ).toArrow()["vector"]
        centres = (
            CoverTree(to_padded_matrix(sample), 1).top(target_cells)
            if len(sample)
            else np.zeros((1, 0))
        )
        get_centres = cache_per_worker(lambda: centres)

        def find_nearest_centre(vectors: pa.Array) -> pa.Array:
            points, centre_matrix = _pad_to_same_width(
                to_padded_matrix(vectors), get_centres()
            )
            cells = (
                np.square(centre_matrix).sum(axis=1) - 2 * points @ centre_matrix.T
            ).argmin(axis=1)
            distances = np.linalg.norm(points - centre_matrix[cells], axis=1)
            return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

        nearest = map_batches(
            find_nearest_centre, "cell bigint, distance double", "vector"
        )
        assigned = data.withColumn("nearest", nearest).select(
            "vec_id", "vector", "nearest.*"
        )
        assigned = materialize(assigned, "cells")
        sizes = np.zeros(len(centres), np.int64)
        radii = np.zeros(len(centres))
        cell_stats = aggregate(
            assigned, ["cell"], size="count(*)", radius="max(distance)"
        )
        for cell, *stats in cell_stats.collect():
            sizes[cell], radii[cell] = stats
        first_blocks = lengths_to_offsets(-(-sizes // block_vectors))
        start, end = (
            f"{literal(first_blocks.tolist())}[cell + {step}]" for step in (0, 1)
        )
        rows = derive(
            assigned, block=f"{start} + pmod(xxhash64(vec_id), {end} - {start})"
        )
        return cls(
            rows.select("block", "vec_id", "vector"), get_centres, radii, first_blocks
        )

    def with_homes(self, queries: DataFrame) -> DataFrame:
        """Return `(query_id, query, home)`; `home` is the cell with the highest-scoring centre."""
        get_centres = self.centres

        def find_best_centre(vectors: pa.Array) -> pa.Array:
            points, centre_matrix = _pad_to_same_width(
                to_padded_matrix(vectors), get_centres()
            )
            return pa.array((points @ centre_matrix.T).argmax(axis=1))

        renamed = queries.selectExpr("vec_id AS query_id", "vector AS query")
        return renamed.withColumn(
            "home", map_batches(find_best_centre, "bigint", "query")
        )

    def home_visits(self, queries: DataFrame) -> DataFrame:
        """Explode each query to one row per block of its home cell, with the block id in `place`."""
        start, end = (
            f"bigint({literal(self.first_blocks.tolist())}[home + {n}])" for n in (0, 1)
        )
        blocks = f"explode(array_remove(sequence({start}, {end}), {end}))"
        return derive(queries, floor="double(NULL)", place=blocks)

    def other_visits(self, queries: DataFrame) -> DataFrame:
        """Explode each query to one row per block of each non-home cell that can reach `floor`."""
        get_centres = self.centres
        radii = self.radii
        first_blocks = self.first_blocks

        def find_candidate_blocks(
            vectors: pa.Array, home_cells: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            points, centre_matrix = _pad_to_same_width(
                to_padded_matrix(vectors), get_centres()
            )
            padded_radii = radii + PRUNING_TOLERANCE * (
                radii + np.linalg.norm(centre_matrix, axis=1)
            )
            upper_bounds = points @ centre_matrix.T + np.outer(
                np.linalg.norm(points, axis=1), padded_radii
            )
            is_candidate = (
                upper_bounds >= min_scores.fill_null(-np.inf).to_numpy()[:, None]
            )
            is_candidate[np.arange(len(points)), home_cells.to_numpy()] = False
            cells = np.nonzero(is_candidate)[1]
            block_counts = np.diff(first_blocks)
            blocks = ranges(first_blocks[cells], block_counts[cells])
            return list_array(blocks, lengths_to_offsets(is_candidate @ block_counts))

        blocks = map_batches(
            find_candidate_blocks,
            "array<bigint>",
            "query",
            "home",
            "floor",
            deterministic=False,
        )
        return derive(queries.withColumn("place", blocks), place="explode(place)")

    def search(
        self, probes: DataFrame, k: int, batch_queries: int = BLOCK_VECTORS
    ) -> DataFrame:
        """Return the top k hits per (query, block). Each block is shuffled once per query batch."""
        batch_counts = aggregate(
            probes, ["place"], batches=f"ceil(count(*) / {batch_queries})"
        )
        block_loads = materialize(batch_counts, "block-loads")
        salted_probes = derive(
            probes.join(block_loads, "place"), batch="pmod(xxhash64(query_id), batches)"
        )
        replicas = self.rows.join(block_loads.toDF("block", "copies"), "block")
        replicas = derive(replicas, copy="explode(sequence(0L, copies - 1))")
        cogrouped = salted_probes.groupBy("place", "batch").cogroup(
            replicas.groupBy("block", "copy")
        )
        return cogrouped.applyInArrow(
            lambda batch, block: _search_block(batch, block, k), _HITS_SCHEMA
        )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits.selectExpr("query_id", rank, "vec_id", "score").filter(f"rank <= {k}")


def _search_block(batch: pa.Table, block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("vec_id")
    query_ids = batch["query_id"].to_numpy()
    data_ids = block["vec_id"].to_numpy()
    queries, data = _pad_to_same_width(
        to_padded_matrix(batch["query"]), to_padded_matrix(block["vector"])
    )
    min_scores = batch["floor"].fill_null(-np.inf).to_numpy()
    hits = [np.zeros((3, 0), np.int64)]
    # Keep k + 1 candidates, since one of them may be the query itself.
    pairs = (
        find_candidate_pairs(CoverTree(queries), CoverTree(data), k + 1, min_scores)
        if len(data)
        else ()
    )
    for query_indices, candidates in pairs:
        left = queries[query_indices]
        right = data.take(candidates, axis=0)
        if np.abs(left).max(axis=0) @ np.abs(right).max(axis=0) >= EXACT_FLOAT_LIMIT:
            left = as_integers(left)
            right = as_integers(right)
        for query_index, scores in zip(query_indices, left @ right.T):
            limit = min(k + 1, len(scores))
            top = np.flatnonzero(scores >= np.partition(scores, -limit)[-limit])
            top = top[data_ids[candidates[top]] != query_ids[query_index]]
            top = top[np.argsort(candidates[top])]
            top = top[np.argsort(-scores[top], kind="stable")[:k]]
            top_scores = [clamp_score(int(score)) for score in scores[top]]
            query_hits = (
                [query_ids[query_index]] * len(top),
                data_ids[candidates[top]],
                top_scores,
            )
            hits.append(np.array(query_hits, np.int64))
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]
