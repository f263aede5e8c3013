"""Tests for stratified splits, class balancing and shuffling."""

from collections import Counter
from itertools import accumulate, groupby
from statistics import correlation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carecorpus.operators import sampling
from carecorpus.operators.numbering import with_offsets
from carecorpus.operators.sampling import (
    RandomOrder,
    SplitRatios,
    balance_classes,
    shuffle_rows,
    stratified_split,
    take_first,
)
from carecorpus.queries import corpus, corpus_sql, training, training_sql
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql, split_sizes

RANDOM_ORDER_BY_ID = RandomOrder(["id"])


@pytest.fixture
def grouped(table):
    def build(sizes):
        names = [name for name, size in sizes.items() for _ in range(size)]
        return table(list(enumerate(names)), "id bigint, name string")

    return build


def test_split_sizes_use_largest_remainder_method():
    assert SplitRatios().cuts({"a": 15_977, "b": 16_358}) == {
        "a": (12_782, 12_782 + 1_597),
        "b": (13_086, 13_086 + 1_636),
    }
    assert SplitRatios().cuts({"b": 1, "a": 1}) == {"a": (1, 1), "b": (0, 0)}
    with pytest.raises(ValueError):
        SplitRatios(0.8, 0.3)


@settings(database=None)
@given(st.dictionaries(st.text(max_size=2), st.integers(1, 10**13)))
def test_split_sizes_are_exact_at_any_scale(sizes):
    cuts = SplitRatios().cuts(sizes)
    total = sum(sizes.values())
    train_size = total * 4 // 5
    assert sum(train_end for train_end, _ in cuts.values()) == train_size
    assert (
        sum(val_end for _, val_end in cuts.values())
        == train_size + (total - train_size) // 2
    )
    assert all(
        0 <= train_end <= val_end <= sizes[name]
        for name, (train_end, val_end) in cuts.items()
    )


@pytest.mark.parametrize("bucket_bits", [1, 12])
def test_stratified_split_matches_full_sort(grouped, bucket_bits):
    sizes = {"hot": 2000, "small": 37, "one": 1, None: 5}
    df = grouped(sizes)
    order = RandomOrder(["id"], bucket_bits=bucket_bits)
    cuts = SplitRatios().cuts(sizes)
    sorted_rows = order.place(df, "split").orderBy("name", "_place").collect()
    expected = [
        (
            row.id,
            name,
            ("train", "validation", "test")[sum(rank >= cut for cut in cuts[name])],
        )
        for name, stratum in groupby(sorted_rows, lambda row: row.name)
        for rank, row in enumerate(stratum)
    ]
    assert_rows_equal(stratified_split(df.repartition(5), "name", order), expected)


def test_high_cardinality_split_matches_full_sort(grouped, monkeypatch, no_broadcasts):
    sizes = {f"topic {n}": 1 + n % 7 for n in range(10_000)} | {"hot": 20_000, None: 5}
    df = grouped(sizes).repartition(5)
    cuts = SplitRatios().cuts(sizes)
    sorted_rows = (
        RANDOM_ORDER_BY_ID.place(df, "split")
        .orderBy("name", "_place")
        .select("id", "name")
        .collect()
    )
    expected = [
        (
            row.id,
            name,
            ("train", "validation", "test")[sum(rank >= cut for cut in cuts[name])],
        )
        for name, stratum in groupby(sorted_rows, lambda row: row.name)
        for rank, row in enumerate(stratum)
    ]
    collected, original_collect = [], type(df).collect

    def spy_collect(self):
        collected.append(original_collect(self))
        return collected[-1]

    monkeypatch.setattr(type(df), "collect", spy_collect)
    assert_rows_equal(stratified_split(df, "name", RANDOM_ORDER_BY_ID), expected)
    assert sum(map(len, collected)) < 2 * sampling.FEW_STRATA


@pytest.mark.parametrize(
    ("classes", "cap", "quota"),
    [(None, None, 3), (["a", None], 4, 4), (["a", "absent"], None, 0)],
)
def test_balancing_with_threshold_table_selects_same_rows(
    grouped, monkeypatch, classes, cap, quota
):
    df = grouped({"a": 500, "b": 3, None: 7})
    expected = collect_sorted_rows(
        balance_classes(df, RANDOM_ORDER_BY_ID, "name", classes, cap)
    )
    assert {row[2] for row in expected} == {quota}
    monkeypatch.setattr(sampling, "FEW_STRATA", 0)
    assert (
        collect_sorted_rows(
            balance_classes(df, RANDOM_ORDER_BY_ID, "name", classes, cap)
        )
        == expected
    )


def test_balances_high_cardinality_classes(spark):
    df = spark.range(75_000).selectExpr("id", "if(id < 45000, id % 10000, 0) AS name")
    sampled_df = balance_classes(df, RANDOM_ORDER_BY_ID, "name", classes=None).filter(
        "chosen"
    )
    assert Counter(collect_sorted_rows(sampled_df, "name")) == {
        (name,): 4 for name in range(10_000)
    }


def test_offsets_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("id", "id % 3 AS size").repartition(4)
    offsets = collect_sorted_rows(
        with_offsets(df, ["id"], "offset", "size"), "id", "offset"
    )
    assert offsets == list(
        zip(range(500), accumulate((n % 3 for n in range(500)), initial=0))
    )


def test_stored_topic_and_question_type_counts_match_sql(spark, data_dir):
    by_topic = corpus.split_by_topic(spark, data_dir).groupBy("question_focus")
    split_counts_df = (
        by_topic.pivot("split", ["train", "validation", "test"]).count().fillna(0)
    )
    assert_rows_equal(
        split_counts_df,
        collect_sorted_rows(run_sql(corpus_sql.TOPIC_SPLIT_SIZES, data_dir)),
    )
    sampled_df = corpus.balance_question_types(spark, data_dir).filter("chosen")
    quotas = run_sql(corpus_sql.QUESTION_TYPE_QUOTAS, data_dir)
    assert_rows_equal(
        sampled_df.groupBy("question_type").count(), collect_sorted_rows(quotas)
    )


def test_stratified_split_handles_empty_input(grouped):
    assert stratified_split(grouped({}), "name", RANDOM_ORDER_BY_ID).count() == 0


@pytest.mark.parametrize(
    ("sizes", "cap", "quota"),
    [
        ({"a": 5, "b": 9, "other": 7}, None, 5),
        ({"a": 50, "b": 90}, 20, 20),
        ({"a": 5}, 20, 0),
    ],
)
def test_each_class_gets_the_same_quota(grouped, sizes, cap, quota):
    rows = balance_classes(
        grouped(sizes), RANDOM_ORDER_BY_ID, "name", ["a", "b"], cap
    ).collect()
    assert [row.quota for row in rows] == [quota] * sum(sizes.values())
    assert Counter(row.name for row in rows if row.chosen) == +Counter(a=quota, b=quota)


def test_balancing_has_no_cap_by_default(grouped):
    balanced_df = balance_classes(
        grouped({"a": 8_000, "b": 9_000}), RANDOM_ORDER_BY_ID, "name", ["a", "b"]
    )
    assert balanced_df.filter("chosen").count() == 16_000


def test_tiebreak_orders_rows_with_duplicate_keys(grouped):
    order = RandomOrder(["name"], tiebreak=["id"])
    balanced_df = balance_classes(grouped({"a": 3, "b": 9}), order, "name", ["a", "b"])
    assert balanced_df.filter("chosen").count() == 6


def test_shuffle_order_depends_only_on_seed(grouped):
    input_df = grouped({"a": 3000})

    def get_positions(df, order):
        return [
            position
            for _, position in collect_sorted_rows(
                shuffle_rows(df, order), "id", "position"
            )
        ]

    positions = get_positions(input_df, RANDOM_ORDER_BY_ID)
    assert sorted(positions) == list(range(1, 3001))
    assert abs(correlation(positions, range(3000))) < 0.1
    assert (
        get_positions(input_df.repartition(3), RandomOrder(["id"], bucket_bits=3))
        == positions
    )
    assert (
        abs(
            correlation(positions, get_positions(input_df, RandomOrder(["id"], seed=7)))
        )
        < 0.1
    )


def test_take_first_globally_and_per_group(grouped):
    df = grouped({"a": 3, "b": 1}).repartition(3)
    assert_rows_equal(take_first(df, "id", 2), [(0, "a", 0), (1, "a", 1)])
    assert_rows_equal(
        take_first(df, "id", 2, ["name"]), [(0, "a", 0), (1, "a", 1), (3, "b", 0)]
    )
    large_sample_df = take_first(
        grouped({"a": 4_000, None: 10}).repartition(3), "id", 3_000, ["name"]
    )
    assert collect_sorted_rows(large_sample_df, "id", "sample_index") == [
        *((n, n) for n in range(3_000)),
        *((4_000 + n, n) for n in range(10)),
    ]


def test_stored_pairs_have_exact_split_sizes(spark, data_dir):
    keys = collect_sorted_rows(
        run_sql(corpus_sql.COMPLETE_PAIRS, data_dir), "source", "row_id"
    )
    rows = collect_sorted_rows(corpus.stratified_split(spark, data_dir))
    assert [row[:2] for row in rows] == keys
    assert Counter((split, source) for source, _, split in rows) == split_sizes(
        s for s, _ in keys
    )


def test_stored_train_pairs_are_balanced_and_shuffled(spark, data_dir):
    pairs = collect_sorted_rows(
        run_sql(training_sql.RECOVER_PAIRS, data_dir), "line_id", "domain", "split"
    )
    train_pairs = [pair[:2] for pair in pairs if pair[2] == "train"]
    quota = min(Counter(domain for _, domain in train_pairs).values())
    balanced_rows = collect_sorted_rows(training.balance_domains(spark, data_dir))
    assert [row[:2] for row in balanced_rows] == train_pairs
    sampled_counts = Counter(
        domain for _, domain, _, is_chosen in balanced_rows if is_chosen
    )
    assert sampled_counts == {"mental_health": quota, "medical": quota}
    shuffled_rows = collect_sorted_rows(training.shuffle_training_rows(spark, data_dir))
    assert [row[:2] for row in shuffled_rows] == train_pairs
    assert sorted(row[2] for row in shuffled_rows) == list(
        range(1, len(train_pairs) + 1)
    )
