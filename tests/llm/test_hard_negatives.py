"""Test hard negative mining against a brute-force all-pairs reference."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from carecorpus.llm.column_scan import ColumnBlock
from carecorpus.llm.documents import read_table
from carecorpus.llm.hard_negatives import MiningSettings, _place, mine_hard_negatives
from tests.support import assert_rows_equal, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"
UNIT_SCALE_SETTINGS = MiningSettings(scale=1)


def reference_hard_negatives(rows, anchor_modulus, settings):
    valid = {
        vec_id: ([math.floor(settings.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    expected = []
    for anchor in (vec_id for vec_id in valid if vec_id % anchor_modulus == 0):
        anchor_vector, anchor_label = valid[anchor]
        scores = {
            key: sum(a * b for a, b in zip(anchor_vector, other))
            for key, (other, _) in valid.items()
        }
        ranked = sorted(valid.keys() - {anchor}, key=lambda key: (-scores[key], key))
        positives = [key for key in ranked if valid[key][1] == anchor_label]
        negatives = [key for key in ranked if valid[key][1] != anchor_label]
        for positive in positives[: settings.positives]:
            lower, upper = 30 * scores[positive], 90 * scores[positive]
            hard_negatives = [
                key for key in negatives if lower <= 100 * scores[key] <= upper
            ]
            expected += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(hard_negatives[: settings.negatives], 1)
            ]
    return expected


@pytest.mark.parametrize("block_components", [2**20, 600])
def test_mining_matches_brute_force(table, block_components):
    rng = random.Random(0)
    rows = [
        (
            n,
            [rng.gauss(0, 0.01) for _ in range(20)],
            rng.choice([0, 0, 0, 1, 2, n // 3]),
        )
        for n in range(-50, 300)
    ]
    rows += [(n, rows[50][1], n % 3) for n in range(300, 450)]
    rows += [
        (450, [], 0),
        (455, [0.0] * 20, 1),
        (460, [0.02], 0),
        (465, [0.01] * 25, 2),
    ]
    rows += [
        (470, None, 0),
        (475, [None], 0),
        (480, [math.nan], 0),
        (485, [-math.inf], 0),
    ]
    rows += [(490, [1.0], None), (None, [1.0], 0), (495, [0.01], 999)]
    embeddings = table(rows + rows[:60], EMBEDDING_SCHEMA).repartition(3)
    with_conflicting_columns = embeddings.selectExpr(
        "*", "1 AS block", "2 AS score", "false AS is_anchor"
    )
    settings = MiningSettings(block_components=block_components)
    expected = reference_hard_negatives(rows, 5, settings)
    assert len(expected) > 2_000
    assert_rows_equal(
        mine_hard_negatives(with_conflicting_columns, "vec_id % 5 = 0", settings),
        expected,
    )


def test_score_windows_are_inclusive_and_empty_for_scores_below_zero(table):
    positives = [
        (0, [1.0], 0),
        (1, [100.0], 0),
        (2, [0.0], 0),
        (3, [-10.0], 0),
        (3, [-20.0], 0),
    ]
    negatives = [
        (n, [float(x)], 1)
        for n, x in enumerate([91, 90, 30, 29, 0, -3, -5, -9], start=11)
    ]
    mined_df = mine_hard_negatives(
        table(positives + negatives, EMBEDDING_SCHEMA),
        "vec_id = 0",
        UNIT_SCALE_SETTINGS,
    )
    assert collect_sorted_rows(mined_df) == [
        (0, 1, 1, 12, 100, 90),
        (0, 1, 2, 13, 100, 30),
        (0, 2, 1, 15, 0, 0),
    ]


def test_large_components_raise_only_when_a_selected_score_overflows(table):
    large_value = float(2**30 + 1)
    rows = [
        (0, [large_value, 1.0], 0),
        (1, [large_value, 1.0], 0),
        (2, [-1e30, 0.0], 0),
        (3, [1e30, 0.0], 1),
    ]
    rows += [(4, [2.0**29, 1.0], 1), (5, [2.0**29, 2.0, 1e38], 1)]
    settings = replace(UNIT_SCALE_SETTINGS, positives=1, block_components=3)
    expected = reference_hard_negatives(rows, 100, settings)
    assert [row[3] for row in expected] == [5, 4]
    assert_rows_equal(
        mine_hard_negatives(table(rows, EMBEDDING_SCHEMA), "vec_id = 0", settings),
        expected,
    )
    with pytest.raises(PySparkException, match="does not fit a bigint"):
        mine_hard_negatives(
            table(rows, EMBEDDING_SCHEMA), "vec_id = 0", UNIT_SCALE_SETTINGS
        ).collect()


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [0.5], 1)]])
def test_returns_empty_without_rows_anchors_or_positives(table, rows):
    assert mine_hard_negatives(table(rows, EMBEDDING_SCHEMA), "vec_id = 0").isEmpty()


def test_only_skewed_labels_are_split_across_blocks(spark):
    label_expr = "string(if(id % 3 = 0, -1, id div 10)) AS label"
    vectors = spark.range(30_000).selectExpr(
        "id AS vec_id", "array(1D) AS embedding", label_expr
    )
    assigned_df, num_blocks = _place(vectors, MiningSettings(block_components=1_000))
    assert num_blocks == 30
    assert (
        max(
            row_count for _, row_count in assigned_df.groupBy("block").count().collect()
        )
        < 1_500
    )
    assert collect_sorted_rows(
        assigned_df.filter("spread > 1").select("label").distinct()
    ) == [("-1",)]


def test_bounds_prune_most_components_when_few_dimensions_dominate():
    rng = np.random.default_rng(0)
    scales = rng.permutation(1_000 * 0.8 ** np.arange(64) + 2)
    vectors = np.floor(rng.normal(size=(4_000, 64)) * scales)
    block = ColumnBlock.from_bytes(ColumnBlock(vectors.T).to_bytes())
    for anchor in vectors[:20]:
        scores = (vectors @ anchor).astype(np.int64)
        windows = [(-math.inf, math.inf), MiningSettings().window(int(scores.max()))]
        result = block.search(anchor, np.ones(len(vectors), bool), windows, 10)
        for (lower, upper), top_hits in zip(windows, result.best):
            in_window = [
                (i, score) for i, score in enumerate(scores) if lower <= score <= upper
            ]
            assert top_hits == sorted(in_window, key=lambda hit: -hit[1])[:10]
        assert result.components_read < vectors.size / 3


def test_mining_matches_brute_force_on_stored_embeddings(spark, data_dir):
    arrow_table = pq.read_table(f"{data_dir}/embeddings.parquet")
    expected = reference_hard_negatives(
        collect_sorted_rows(arrow_table, "vec_id", "embedding", "label"),
        50,
        MiningSettings(),
    )
    assert expected
    embeddings = read_table(spark, data_dir, "embeddings")
    assert_rows_equal(mine_hard_negatives(embeddings, "vec_id % 50 = 0"), expected)
