"""Mine (anchor, positive, hard negative) triplets for training an embedding model.

A hard negative has a different label from its anchor but scores almost as high as a positive. One
that scores even higher is probably mislabelled, so negatives come from a score window below each
positive.

Vectors are stored once, in dimension-major blocks of bounded size. Each label spans as few blocks
as its size allows. Positives are searched in those blocks only, then negatives in all blocks.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import Sql
from carecorpus.llm.column_scan import ColumnBlock, ScoreWindow
from carecorpus.llm.documents import deduplicate_by_key
from carecorpus.llm.embeddings import (
    to_padded_matrix,
    is_valid_embedding,
    clamp_score,
    fail_on_score_overflow,
)
from carecorpus.storage import materialize

_BLOCKS_SCHEMA = "block int, ids array<bigint>, labels array<string>, columns binary"
_HITS_SCHEMA = "anchor_id bigint, window bigint, vec_id bigint, score bigint"
# To balance the blocks, each label is split into parts of at most block size / _PARTS_PER_BLOCK.
_PARTS_PER_BLOCK = 4


@dataclass(frozen=True)
class MiningSettings:
    """Numbers of positives and negatives to mine, and the window in percent of a positive's score.

    Each block and each anchor batch holds about `block_components` values, regardless of the
    embedding dimension. That setting does not affect the results.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256
    block_components: int = 2**20

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.block_components) < 1:
            raise ValueError(f"The counts and the scale must be positive: {self}")

    def window(self, positive_score: int) -> ScoreWindow:
        """Return the integer score range for negatives, which is empty if `positive_score` < 0."""
        lower = self.least_percent * positive_score
        upper = self.most_percent * positive_score
        return -(-lower // 100), upper // 100


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Sql, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine hard negatives by exact search.

    Returns `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`.

    Input rows have a `vec_id`, an `embedding` and a `label`; `is_anchor` is a predicate on them.
    Each component x is quantized to floor(`scale` * x), and a score is the inner product with the
    anchor. Positives are the top-scoring other rows with the anchor's label. For each positive, the
    top-scoring rows in its window that have a different label are ranked from 1. Ties are broken by
    the smaller id.

    A row is dropped if its id, label, vector or any component is null, or if a component is not
    finite. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded, and other columns are ignored. An anchor without a positive, an empty window and an
    empty table all produce no rows. Components may have any magnitude, but the job fails if the
    score of a selected row overflows a bigint.
    """
    valid_df = embeddings.filter(
        f"label IS NOT NULL AND {is_valid_embedding(settings.scale)}"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        "string(label) AS label",
        "embedding",
        f"({is_anchor}) AS is_anchor",
    )
    assigned_df, num_blocks = _place(
        deduplicate_by_key(valid_df, ["vec_id"], "embedding"), settings
    )
    by_block = assigned_df.select("block", "vec_id", "label", "embedding").groupBy(
        "block"
    )
    blocks = by_block.applyInArrow(
        lambda rows: _pack_block(rows, settings.scale), _BLOCKS_SCHEMA
    )
    search = partial(_search_blocks, materialize(blocks, "column-blocks"), settings)
    anchor_rows = assigned_df.filter("is_anchor").withColumnRenamed(
        "vec_id", "anchor_id"
    )
    anchors = materialize(anchor_rows.drop("block", "is_anchor"), "anchors")

    label_blocks_expr = (
        f"transform(sequence(0, spread - 1), n -> (first_block + n) % {num_blocks})"
    )
    positive_hits = search(anchors, label_blocks_expr, settings.positives)
    positive_expr = f"struct(vec_id AS id, {fail_on_score_overflow('score')} AS score)"
    positives = aggregate(
        positive_hits,
        ["anchor_id"],
        positives=f"sort_array(collect_list({positive_expr}))",
    )
    anchors = materialize(anchors.join(positives, "anchor_id"), "anchor-positives")

    negatives = search(
        anchors, f"sequence(0, {num_blocks - 1})", settings.negatives, "positives.score"
    )
    return negatives.join(
        anchors.select("anchor_id", "positives"), "anchor_id"
    ).selectExpr(
        "anchor_id",
        "positives[window].id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[window].score AS positive_score",
        f"{fail_on_score_overflow('score')} AS negative_score",
    )


def _place(vectors: DataFrame, settings: MiningSettings) -> tuple[DataFrame, int]:
    """Assign each row a `block`, and return the rows and the number of blocks.

    A label's rows are hashed into `spread` consecutive blocks, starting at `first_block`.
    """
    label_stats = aggregate(
        vectors, ["label"], rows="count(*)", width="max(size(embedding))"
    )
    labels = materialize(label_stats, "label-sizes")
    num_rows, max_dim = labels.selectExpr(
        "nvl(sum(rows), 1)", "greatest(max(width), 1)"
    ).first()
    rows_per_block = math.ceil(settings.block_components / max_dim)
    num_blocks = math.ceil(num_rows / rows_per_block)
    spread_expr = f"int(least(ceil(rows * {_PARTS_PER_BLOCK} / {rows_per_block}), {num_blocks})) AS spread"
    assigned_df = derive(
        vectors.join(labels.selectExpr("label", spread_expr), "label"),
        first_block=f"int(pmod(xxhash64(label), {num_blocks}))",
        block=f"int((first_block + pmod(xxhash64(vec_id), spread)) % {num_blocks})",
    )
    return assigned_df, num_blocks


def _pack_block(rows: pa.Table, scale: int) -> pa.Table:
    """Pack a block into a single row. Vectors are sorted by id so that position breaks ties."""
    rows = rows.sort_by("vec_id")
    columns = ColumnBlock(np.floor(scale * to_padded_matrix(rows["embedding"])).T)
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "labels": [rows["label"].to_pylist()],
            "columns": [columns.to_bytes()],
        }
    )


def _search_blocks(
    blocks: DataFrame,
    settings: MiningSettings,
    anchors: DataFrame,
    visited: Sql,
    k: int,
    positive_scores: Sql = "NULL",
) -> DataFrame:
    """Return each anchor's top-k hits per window, with their `rank`, from the `visited` blocks.

    A block queried by many anchors is replicated, so a task has one block and one anchor batch.
    """
    queries = anchors.selectExpr(
        f"explode({visited}) AS place",
        "anchor_id",
        "label",
        "embedding",
        f"CAST({positive_scores} AS array<bigint>) AS positive_scores",
    )
    num_batches_expr = (
        f"int(ceil(sum(size(embedding) + 1) / {settings.block_components}))"
    )
    batch_counts = aggregate(queries, ["place"], batches=num_batches_expr)
    block_loads = materialize(
        batch_counts.join(blocks.selectExpr("block AS place"), "place"), "block-loads"
    )
    salted_queries = derive(
        queries.join(block_loads, "place"),
        batch="int(pmod(xxhash64(anchor_id), batches))",
    )
    replicas = blocks.join(block_loads.withColumnRenamed("place", "block"), "block")
    replicas = derive(replicas, copy="explode(sequence(0, batches - 1))").drop(
        "batches"
    )
    cogrouped = salted_queries.groupBy("place", "batch").cogroup(
        replicas.groupBy("block", "copy")
    )
    hits = cogrouped.applyInArrow(
        lambda batch, block: _scan_block(batch, block, k, settings), _HITS_SCHEMA
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY anchor_id, window ORDER BY score DESC, vec_id)"
    )
    return derive(hits, rank=rank_expr).filter(f"rank <= {k}")


def _scan_block(
    anchors: pa.Table, block: pa.Table, k: int, settings: MiningSettings
) -> pa.Table:
    """Search one block for each anchor's positives, or for negatives if it already has positives."""
    columns = ColumnBlock.from_bytes(block["columns"][0].as_py())
    ids = block["ids"][0].values.to_numpy()
    labels = block["labels"][0].values.dictionary_encode()
    row_labels = labels.indices.to_numpy()
    hits = [np.zeros((0, 4), np.int64)]
    for anchor_id, label, vector, positive_scores in zip(
        anchors["anchor_id"].to_pylist(),
        pc.index_in(anchors["label"], labels.dictionary).fill_null(-1).to_pylist(),
        np.floor(settings.scale * to_padded_matrix(anchors["embedding"])),
        anchors["positive_scores"].to_pylist(),
    ):
        if positive_scores is None:
            eligible, windows = (row_labels == label) & (ids != anchor_id), [
                (-math.inf, math.inf)
            ]
        else:
            eligible, windows = row_labels != label, list(
                map(settings.window, positive_scores)
            )
        anchor_hits = [
            (anchor_id, window, ids[position], clamp_score(score))
            for window, top_k in enumerate(
                columns.search(vector, eligible, windows, k).best
            )
            for position, score in top_k
        ]
        hits.append(np.array(anchor_hits, np.int64).reshape(-1, 4))
    return pa.table(
        list(np.concatenate(hits).T), ["anchor_id", "window", "vec_id", "score"]
    )
