"""Tests for grouped splitting, which assigns identical questions to the same split."""

from collections import Counter
from statistics import correlation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carecorpus.constants import SPLITS
from carecorpus.functions.quotas import plan_quotas
from carecorpus.operators import grouped_split
from carecorpus.operators.grouped_split import split_by_group
from carecorpus.operators.sampling import SplitRatios
from carecorpus.queries import corpus, corpus_sql
from tests.support import read_json_lines, collect_sorted_rows, run_sql, split_sizes

INPUT_SCHEMA = "id int, source string, question string"
GROUP_SHAPES = st.dictionaries(
    st.sampled_from("ab"), st.integers(1, 12), min_size=1
).map(lambda row_counts: tuple(sorted(row_counts.items())))


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(GROUP_SHAPES, st.sampled_from([1, 1, 2, 7, 10**11]), max_size=12)
)
def test_split_size_error_is_bounded_by_largest_group(group_counts):
    stratum_sizes = Counter()
    for shape, num_groups in group_counts.items():
        stratum_sizes.update(
            {stratum: num_rows * num_groups for stratum, num_rows in shape}
        )
    targets = SplitRatios().targets(stratum_sizes)
    quotas = plan_quotas(group_counts, targets)
    assert all(
        min(quotas[shape]) >= 0 and sum(quotas[shape]) == group_counts[shape]
        for shape in group_counts
    )
    assert plan_quotas(dict(reversed(group_counts.items())), targets) == quotas
    for stratum, target_sizes in targets.items():
        rows_per_group = {shape: dict(shape).get(stratum, 0) for shape in group_counts}
        for split_index, target in enumerate(target_sizes):
            actual = sum(
                rows_per_group[shape] * quotas[shape][split_index]
                for shape in group_counts
            )
            assert abs(actual - target) <= max(rows_per_group.values())


@pytest.fixture(scope="module")
def questions():
    rows = [("a", "hot")] * 1_500 + [("b", "hot")] * 200
    rows += [
        (source, text)
        for source in ("a", "b", None)
        for text in (None, "", "Q", "q", "q ")
    ]
    rows += [
        (s, f"shared {n}") for n in range(200) for s in "a" * (n % 3) + "b" * (n % 5)
    ]
    rows += [(("a", "b", None)[n % 3], f"single {n:04}") for n in range(3_000)]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.mark.parametrize("planned_shapes", [1_000, 6])
def test_split_preserves_groups_and_matches_target_sizes(
    table, questions, planned_shapes
):
    name_collision_df = (
        table(questions, INPUT_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS split", "2 AS rows")
    )
    split_df = split_by_group(
        name_collision_df, planned_shapes=planned_shapes, rows_per_salt=100
    )
    rows = collect_sorted_rows(
        split_df, "id", "source", "question", "group_rows", "split"
    )

    group_sizes = Counter(question for _, _, question in questions)
    assert [row[:4] for row in rows] == [
        (*row, group_sizes[row[2]]) for row in questions
    ]
    assert len({(row[2], row[4]) for row in rows}) == len(group_sizes)
    assert Counter((row[4], row[1]) for row in rows) == split_sizes(
        row[1] for row in rows
    )
    singleton_splits = [SPLITS.index(row[4]) for row in rows[-3_000:]]
    assert abs(correlation(singleton_splits, range(3_000))) < 0.1
    assert {row[4] for row in rows if 1 < row[3] < 10} == set(SPLITS)


def test_handles_empty_input_and_single_group(table):
    assert grouped_split.split_sizes(split_by_group(table([], INPUT_SCHEMA))).isEmpty()
    split_df = split_by_group(
        table([(n, "a", "same") for n in range(10)], INPUT_SCHEMA)
    )
    assert collect_sorted_rows(grouped_split.split_sizes(split_df)) == [
        ("a", "test", 1, 0, -1),
        ("a", "train", 8, 10, 2),
        ("a", "validation", 1, 0, -1),
    ]


def test_split_by_question_is_independent_of_input_order(spark, data_dir, tmp_path):
    split_df = corpus.split_by_question(spark, data_dir, str(tmp_path))
    rows = collect_sorted_rows(split_df)
    assert [row[:4] for row in rows] == collect_sorted_rows(
        run_sql(corpus_sql.QUESTION_GROUPS, data_dir)
    )
    assert len({(row[2], row[4]) for row in rows}) == len({row[2] for row in rows})
    report = {(row["split"], row["source"]): row for row in read_json_lines(tmp_path)}
    assert {key: row["target"] for key, row in report.items()} == split_sizes(
        r[0] for r in rows
    )
    assert {key: row["actual"] for key, row in report.items()} == Counter(
        r[::-4] for r in rows
    )
    assert {row["difference"] for row in report.values()} == {0}
    assert (
        collect_sorted_rows(split_by_group(split_df.orderBy("question").repartition(5)))
        == rows
    )
