"""Tests that skew handling distributes hot keys across tasks without losing rows."""

from carecorpus.frames import aggregate, derive
from carecorpus.operators.skew import (
    deduplicate_by_key,
    keep_latest_version,
    salted_join,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(3000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 7 ELSE id END AS key"
    )
    lookup_df = session.range(2500).selectExpr("id AS key", "-id AS value")

    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", rows_per_salt=20)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key")
    )
    partition_sizes_df = aggregate(
        derive(joined_df, task="spark_partition_id()"), ["task"], rows="count(*)"
    )
    assert (
        max(row_count for _, row_count in collect_sorted_rows(partition_sizes_df)) < 700
    )


def test_keeps_latest_version_even_with_null_values(table):
    df = table(
        [(1, 1, "old"), (1, 2, None), (2, 1, "only")],
        "id int, version int, value string",
    )
    assert_rows_equal(
        keep_latest_version(df, ["id"], "version"), [(1, 2, None), (2, 1, "only")]
    )


def test_stream_is_partially_deduplicated_before_shuffle(spark, table, tmp_path):
    schema = "id bigint, text string"
    distinct_rows = [(None, "none"), (1, "hot"), (2, None)]
    input_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "output")
    table([(1, "hot")] * 5_000 + distinct_rows * 2, schema).repartition(
        2
    ).write.parquet(input_dir)
    writer = deduplicate_by_key(
        spark.readStream.schema(schema).parquet(input_dir), "id"
    ).writeStream
    stream = writer.trigger(availableNow=True).start(
        output_dir, checkpointLocation=f"{output_dir}-state"
    )
    stream.awaitTermination()

    assert spark.read.parquet(output_dir).orderBy("id").collect() == distinct_rows
    (state_operator,) = stream.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] <= len(distinct_rows)
