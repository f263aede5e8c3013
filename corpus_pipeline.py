"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the columns of `documents`.

Every stage reads texts of any length without truncation, drops extra columns regardless of name,
and returns no rows for empty input. A null `lang`, `source` or `n_chars` never removes a document.
The two classifiers and the secret scan evaluate each row independently, so duplicate rows and rows
with a null ID get no special handling. Deduplication and packing keep one row per `doc_id`, the one
with the maximum `text` value, and drop rows with a null ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecorpus.functions.tokens import resolve_tokenizer_path
from carecorpus.llm.compression_quality import fit_compression_classifier, score_quality
from carecorpus.llm.documents import IS_CLASSIFIER_HOLDOUT, read_table
from carecorpus.llm.jaccard import drop_near_duplicates
from carecorpus.llm.language import (
    UNDETERMINED_LANGUAGE,
    identify_languages,
    sample_languages,
)
from carecorpus.llm.packing import WORD_TOKENIZER, tokenize_and_chunk, pack_pieces
from carecorpus.llm.secret_scan import redact_secrets
from carecorpus.storage import materialize, temporary_tables

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty texts."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    labels_df = read_table(spark, sf_dir, "labels").filter(
        f"NOT {IS_CLASSIFIER_HOLDOUT}"
    )
    scored_df = score_quality(docs, fit_compression_classifier(docs, labels_df))
    return scored_df.filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or no confident language prediction, and fill in null `lang`."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    samples = sample_languages(docs.filter(f"NOT {IS_CLASSIFIER_HOLDOUT}"))
    known_df = identify_languages(docs, samples).filter(
        f"lang_pred != '{UNDETERMINED_LANGUAGE}' AND score >= {MIN_LANGUAGE_SCORE}"
    )
    return known_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest `doc_id` in each cluster.

    Texts that are null or contain no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. Null texts stay null."""
    return redact_secrets(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence.

    A null or empty text produces a single chunk containing only the EOS token ID.
    """
    packed_df = pack_pieces(
        tokenize_and_chunk(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    )
    chunk_cols = "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    return packed_df.selectExpr(*chunk_cols, "sequence_id", "offset", "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing results between stages.

    Intermediate results that still contain secrets are deleted once the redacted one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (redact_stage_name, redact), (_, pack) = STAGES
    with temporary_tables(spark) as materialize_temp:
        for _, stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        docs = materialize(redact(spark, docs, sf_dir), redact_stage_name)
    return pack(spark, docs, sf_dir)
