"""Tests for the compression classifier. Texts generated here are synthetic."""

import zlib

import numpy as np
import zstandard

from carecorpus.llm import queries
from carecorpus.llm.compression_quality import fit_compression_classifier, score_quality
from carecorpus.llm.documents import sample_labelled_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_is_row_operator,
    prose,
    read_column_by_doc_id,
)
from tests.support import assert_rows_equal, random_texts, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
SPAM_TEXTS = [
    f"{t}BUY!!"
    for t in random_texts(["BUY!! ", "NOW$$ ", "FREE## ", "WIN** "], 41, 200)
]


def test_holdout_predictions_are_accurate_and_calibrated(spark, data_dir):
    quality_by_id = read_column_by_doc_id(data_dir, "labels", "quality")
    rows = queries.compression_quality(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in quality_by_id]
    outcomes = [
        (quality_by_id[row.doc_id], row.predicted, row.score) for row in holdout_rows
    ]
    labels, predicted, scores = np.array(outcomes).T
    assert predicted[labels == 1].mean() > 0.97
    assert predicted[labels == 0].mean() < 0.25
    assert np.mean((scores - labels) ** 2) < 0.03


def test_scoring_uses_full_text_and_fit_ignores_row_order(table, documents_of):
    train_df = documents_of(
        [*(prose(150, seed, 300) for seed in range(40)), *SPAM_TEXTS[:40], None]
    )
    labels_df = table(
        [(doc_id, int(doc_id < 40)) for doc_id in range(81)], LABEL_SCHEMA
    )
    classifier = fit_compression_classifier(train_df, labels_df)
    assert (
        fit_compression_classifier(train_df.repartition(3), labels_df.repartition(2))
        == classifier
    )

    good_text = prose(200, 99, 300)
    texts = [good_text, f"{good_text} {SPAM_TEXTS[40] * 3_000}", *EDGE_CASE_TEXTS]
    rows = collect_sorted_rows(
        score_quality(documents_of(texts), classifier), "doc_id", "predicted", "score"
    )
    assert [predicted for _, predicted, _ in rows[:4]] == [1, 0, 0, 0]
    assert all(0 <= score <= 1 for *_, score in rows)
    assert_is_row_operator(table, lambda df: score_quality(df, classifier))


def reference_score(text, classifier):
    def compressed_size(dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False).compress
        return sum(
            len(compress(data[start : start + 256]))
            for start in range(0, len(data), 256)
        )

    data = (text or "").encode()
    bad_size, good_size = np.mean(
        [list(map(compressed_size, pair)) for pair in classifier.dictionaries], axis=0
    )
    smoothed_len = len(data) + 100
    features = (
        1,
        np.asinh(100 * (bad_size - good_size) / smoothed_len),
        100 / smoothed_len,
    )
    log_odds = np.dot(
        classifier.weights,
        [*features, np.log((bad_size + good_size + 100) / smoothed_len)],
    )
    return 1 / (1 + np.exp(-log_odds)) if data else 0.0


def test_learns_from_text_suffixes_and_scores_match_reference(table, documents_of):
    suffixes = [prose(60, seed, 10**9) for seed in (-1, -2)]
    texts = [f"{prose(500, n // 2, 30)} {suffixes[n % 2]}" for n in range(64)]
    labels_df = table([(n, n % 2) for n in range(60)], LABEL_SCHEMA)
    classifier = fit_compression_classifier(documents_of(texts), labels_df)

    texts = [*texts[60:], *EDGE_CASE_TEXTS]
    expected_scores = [reference_score(text, classifier) for text in texts]
    assert [score > 0.5 for score in expected_scores[:4]] == [False, True] * 2
    scored_df = score_quality(documents_of(texts), classifier).select("doc_id", "score")
    assert_rows_equal(scored_df, list(enumerate(expected_scores)))
    boundary_score = scored_df.filter("doc_id = 0").first().score
    for threshold, expected_label in (
        (boundary_score, 1),
        (np.nextafter(boundary_score, 1), 0),
    ):
        predictions_df = score_quality(documents_of(texts[:1]), classifier, threshold)
        assert predictions_df.first().predicted == expected_label


def test_fits_on_texts_of_one_repeated_character(table, documents_of):
    docs_df = documents_of(["a" * 3_000, "b" * 3_000] * 10)
    labels_df = table([(n, n % 2) for n in range(20)], LABEL_SCHEMA)
    assert (
        score_quality(docs_df, fit_compression_classifier(docs_df, labels_df)).count()
        == 20
    )


def test_fits_with_one_label_or_no_labels(table, documents_of):
    docs_df = documents_of(["a few words", "some more"])

    def fit_and_score(label_rows):
        classifier = fit_compression_classifier(
            docs_df, table(label_rows, LABEL_SCHEMA)
        )
        return [row.score for row in score_quality(docs_df, classifier).collect()]

    assert fit_and_score([]) == [0.5, 0.5]
    assert min(fit_and_score([(0, 1), (1, None), (None, 0)])) > 0.5


def test_sample_is_bounded_and_ignores_duplicates(table):
    docs_df = table(
        [(doc_id, "t") for doc_id in range(200)] + [(0, "t")] * 50, DOCUMENT_SCHEMA
    )
    labels_df = table(
        [(doc_id, 1) for doc_id in range(200)] + [(0, 0), (0, 0), (999, 0), (5, 7)],
        LABEL_SCHEMA,
    )
    assert (
        collect_sorted_rows(sample_labelled_documents(docs_df, labels_df, 8), "quality")
        == [(0,)] + [(1,)] * 8
    )
