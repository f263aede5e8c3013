"""Input tables, holdout splits, deduplication and bounded sampling for classifier training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import Sql

# Predicates for the holdout sets, which are excluded from training.
IS_CLASSIFIER_HOLDOUT = "(crc32(binary(string(doc_id))) % 5 = 0)"
IS_LANGUAGE_MODEL_HOLDOUT = "(crc32(binary(string(doc_id))) % 10 = 0)"

_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from a data directory."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the row with the highest `order_by` value per key, breaking ties by row hash.

    Rows with a null in any key column are dropped. The keys are checked for duplicates first, so
    full rows are not shuffled when the keys are already unique.
    """
    valid_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))
    if (
        not aggregate(valid_df, key_cols, copies="count(*)")
        .filter("copies > 1")
        .count()
    ):
        return valid_df
    sort_key = f"struct({order_by}, xxhash64(string(struct(*))))"
    return aggregate(valid_df, key_cols, row=f"max_by(struct(*), {sort_key})").select(
        "row.*"
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest `text` for each non-null `doc_id`."""
    return deduplicate_by_key(documents, ["doc_id"], "text")


def select_deduplicated_texts(documents: DataFrame) -> DataFrame:
    """Return `(doc_id, text)`, deduplicated by `doc_id`."""
    return deduplicate_by_doc_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    )


def sample_per_class(
    df: DataFrame,
    label_col: str,
    value_col: str,
    sample_size: int,
    is_low_priority: Sql = "false",
) -> DataFrame:
    """Sample up to `sample_size` distinct values per label, as `(label_col, slot, value_col)`.

    Values are hashed into `sample_size` slots, and one is kept per slot. This allows map-side
    aggregation, stops duplicates from dominating the sample, and is independent of row order.
    """
    hashed_df = df.selectExpr(label_col, value_col, f"xxhash64({value_col}) AS draw")
    bucketed_df = hashed_df.withColumn("slot", F.pmod("draw", F.lit(sample_size)))
    sample_expr = f"min_by({value_col}, struct({is_low_priority}, draw))"
    return aggregate(bucketed_df, [label_col, "slot"], **{value_col: sample_expr})


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample up to `per_class` whole documents each of quality 0 and 1, as `(quality, slot, text)`.

    Null and other labels are ignored. A document with both labels is treated as 0.
    """
    texts = documents.select("doc_id", "text")
    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    matched_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "semi"
    )
    deduplicated_labels = aggregate(matched_labels, ["doc_id"], quality="min(quality)")
    sampled_ids = F.broadcast(
        sample_per_class(deduplicated_labels, "quality", "doc_id", per_class)
    )
    return aggregate(
        texts.join(sampled_ids, "doc_id"), ["quality", "slot"], text="max(text)"
    )


def is_oversized(budget_bytes: int) -> Sql:
    """Return a SQL predicate for texts that use enough of the byte budget to be deprioritised."""
    return f"(octet_length(text) > {budget_bytes // 16})"


def limit_to_byte_budget(
    sample: DataFrame, group_cols: Sequence[str], budget_bytes: int
) -> DataFrame:
    """Keep whole, non-empty texts up to each group's budget, in `slot` order with oversized last."""
    order_by = f"{is_oversized(budget_bytes)}, slot"
    cumulative_bytes = f"sum(octet_length(text)) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    eligible_df = sample.filter(f"octet_length(text) BETWEEN 1 AND {budget_bytes}")
    return (
        derive(eligible_df, _used=cumulative_bytes)
        .filter(f"_used <= {budget_bytes}")
        .drop("_used")
    )
