"""Queries that run each operator with production settings on a full table in a data folder.

Models are trained without a holdout fold of the documents, flagged `held_out`, which can be used
for evaluation. Large outputs are reported as digests.
"""

from pyspark.sql import DataFrame, SparkSession

from carecorpus.functions.sql import is_in
from carecorpus.functions.tokens import resolve_tokenizer_path
from carecorpus.llm.byte_bpe import ByteBpe, encode_and_decode
from carecorpus.llm.compression_quality import fit_compression_classifier, score_quality
from carecorpus.llm.divergence import audit_sources
from carecorpus.llm.documents import (
    IS_CLASSIFIER_HOLDOUT,
    IS_LANGUAGE_MODEL_HOLDOUT,
    read_table,
)
from carecorpus.llm.jaccard import find_near_duplicates
from carecorpus.llm.katz import KatzModel
from carecorpus.llm.language import identify_languages, sample_languages
from carecorpus.llm.licenses import find_licenses
from carecorpus.llm.line_quality import fit_line_crf, label_lines
from carecorpus.llm.packing import WORD_TOKENIZER, tokenize_and_chunk, pack_pieces
from carecorpus.llm.secret_scan import BASE_RULES, find_secrets
from carecorpus.llm.token_counts import TokenCounter
from carecorpus.llm.vector_search import quantize, top_inner_products
from carecorpus.llm.vocabulary import score_unigrams
from carecorpus.storage import materialize


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, boilerplate lines and retention."""
    texts = _read_texts(spark, folder)
    train_labels = read_table(spark, folder, "labels").filter(
        f"NOT {IS_CLASSIFIER_HOLDOUT}"
    )
    return label_lines(texts, fit_line_crf(texts, train_labels)).drop("text")


def byte_bpe_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return per-document token and covered-character counts, plus ID and decoded-text digests."""
    bpe = ByteBpe.from_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    )
    return encode_and_decode(_read_texts(spark, folder), bpe).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "coalesce(try_element_at(ends, -1), 0) AS covered_chars",
    )


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    texts = _read_texts(spark, folder)
    train_labels = read_table(spark, folder, "labels").filter(
        f"NOT {IS_CLASSIFIER_HOLDOUT}"
    )
    return score_quality(
        texts, fit_compression_classifier(texts, train_labels)
    ).selectExpr(
        "doc_id",
        f"{IS_CLASSIFIER_HOLDOUT} AS held_out",
        "score",
        "predicted",
        "advantage",
    )


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model and a unigram baseline."""
    texts = _read_texts(spark, folder)
    model = KatzModel.fit(texts.filter(f"NOT {IS_LANGUAGE_MODEL_HOLDOUT}"))
    scores = model.score(texts).join(score_unigrams(texts, model.vocabulary), "doc_id")
    return scores.selectExpr(
        "doc_id",
        f"{IS_LANGUAGE_MODEL_HOLDOUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language."""
    documents = read_table(spark, folder, "documents")
    samples = sample_languages(documents.filter(f"NOT {IS_CLASSIFIER_HOLDOUT}"))
    return identify_languages(documents.select("doc_id", "text"), samples).selectExpr(
        "doc_id",
        f"{IS_CLASSIFIER_HOLDOUT} AS held_out",
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component in the near-duplicate graph."""
    return find_near_duplicates(_read_texts(spark, folder)).members


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus base-rule counts and a digest."""
    kinds = [rule.kind for rule in BASE_RULES]
    base_secrets_expr = f"filter(secrets, s -> {is_in('s.kind', kinds)})"
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return find_secrets(_read_texts(spark, folder)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(base_secrets_expr)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return find_licenses(_read_texts(spark, folder))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    pieces = tokenize_and_chunk(
        _read_texts(spark, folder), resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    )
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding."""
    vectors = materialize(quantize(read_table(spark, folder, "embeddings")), "vectors")
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its overrepresented terms."""
    return audit_sources(read_table(spark, folder, "documents"))


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds one training sequence."""
    texts = _read_texts(spark, folder)
    counter = TokenCounter.prepare(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizers), texts
    )
    return counter.count(texts).drop("text")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
