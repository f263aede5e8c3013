"""Test line quality labelling. All texts are synthetic."""

from collections import Counter
from itertools import pairwise, product

import numpy as np

from carecorpus.llm import queries
from carecorpus.llm.documents import read_table
from carecorpus.llm.line_quality import LineCrf, fit_line_crf, label_lines
from carecorpus.llm.line_signals import FEATURE_NAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_is_row_operator,
    prose,
    read_column_by_doc_id,
    split_words,
)
from tests.support import assert_rows_equal, random_texts, collect_sorted_rows

ZERO_WEIGHT_CHAIN = LineCrf(np.zeros((len(FEATURE_NAMES), 2)), np.zeros((2, 2)))
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def score_all_label_sequences(crf, features):
    emission_scores = features @ crf.emission
    return {
        path: emission_scores[range(len(path)), path].sum()
        + sum(crf.transition[p] for p in pairwise(path))
        for path in product((0, 1), repeat=len(features))
    }


def test_counts_match_reference(documents_of):
    fragments = [
        "a ",
        "a b ",
        "A ",
        "é#",
        "😀",
        "\n",
        "\n",
        "\r",
        "\xa0",
        "<|>",
        "z" * 17,
        "z" * 9,
    ]
    ngram = "1 2 3 4 5 6 7 8"
    texts = [*EDGE_CASE_TEXTS, ngram, ngram, f"{ngram}\n{ngram}", "a " * 8, "a " * 9]
    texts += [*random_texts(fragments, 300, 60), *random_texts(["a ", "b "], 100, 50)]
    texts.append(prose(300_000, 0))
    labelled_df = label_lines(documents_of(texts), ZERO_WEIGHT_CHAIN).select(
        "doc_id", *COUNT_COLUMNS, "kept"
    )
    expected = [
        (i, *counts, not counts[-1])
        for i, counts in enumerate(map(plain_counts, texts))
    ]
    assert_rows_equal(labelled_df, expected)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 7] * 10:
        crf = LineCrf(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)) * 2)
        features = rng.normal(size=(length, 3))
        scores = score_all_label_sequences(crf, features)
        decoded = crf.decode(
            np.vstack([features] * 2), np.array([0, length, length, 2 * length])
        )
        assert tuple(decoded) == max(scores, key=scores.get) * 2

        probs = np.exp(list(scores.values())) / np.exp(list(scores.values())).sum()
        node_marginals, transition_counts = crf.marginals(features[None])
        assert np.allclose(node_marginals[0, :, 1], probs @ np.array(list(scores)))
        assert np.isclose(
            transition_counts[0, 1],
            probs @ [list(pairwise(p)).count((0, 1)) for p in scores],
        )


def test_ambiguous_line_takes_label_of_neighbours():
    labels = np.repeat(np.random.default_rng(0).integers(2, size=(40, 2)), 6, axis=1)
    crf = LineCrf.fit(2.0 * labels[..., None] - 1, labels)
    for sign in (1.0, -1.0):
        features = np.array([[sign], [-sign / 10], [sign]])
        assert crf.decode(features, np.array([0, 3])).tolist() == [sign > 0] * 3


def test_content_share_determines_whether_document_is_kept(documents_of):
    emission = ZERO_WEIGHT_CHAIN.emission.copy()
    emission[
        [FEATURE_NAMES.index("bias"), FEATURE_NAMES.index("symbols per word")], 1
    ] = (1, -5)
    content = " ".join(f"word{n}" for n in range(10, 40))
    menu = "ab| cd| ef|"
    long_menu = " ".join(f"{n}|" for n in range(100, 235))
    texts = [f"{menu}\n\n{content}\n{menu}", f"{content}\n{long_menu}"]
    labelled_df = label_lines(
        documents_of(texts), LineCrf(emission, ZERO_WEIGHT_CHAIN.transition)
    )
    assert_rows_equal(
        labelled_df.select("doc_id", "kept", "content_share", "boilerplate_lines"),
        [(0, True, 180 / 198, [0, 3]), (1, False, 0.25, [1])],
    )


def test_all_lines_are_content_without_training_labels(table, documents_of):
    labels = table([(0, None), (None, 1), (1, 1)], "doc_id bigint, quality int")
    crf = fit_line_crf(documents_of(["text", None]), labels)
    assert not crf.emission.any()
    assert_is_row_operator(table, lambda documents: label_lines(documents, crf))


def test_learns_header_and_footer_boilerplate(table, documents_of):
    def make_text(doc_id):
        body = [f"{prose(12, 10 * doc_id + line)}." for line in range(6)]
        menus = [f"HOME | SHOP | {doc_id} | {line} |" for line in range(6)]
        return "\n".join(body if doc_id % 2 else [*menus[:3], *body, *menus[3:]])

    labels = table([(n, n % 2) for n in range(60)], "doc_id bigint, quality int")
    crf = fit_line_crf(documents_of(list(map(make_text, range(60)))), labels)
    assert np.diff(crf.emission[FEATURE_NAMES.index("symbols per word")]) < -0.1


def test_line_quality_query_drops_low_quality_and_keeps_high_quality(spark, data_dir):
    quality = read_column_by_doc_id(data_dir, "labels", "quality")
    rows = collect_sorted_rows(
        queries.line_quality(spark, data_dir), "doc_id", "base_failed", "kept"
    )
    for label in (0, 1):
        kept_flags = [
            kept
            for doc_id, failed, kept in rows
            if not failed and quality.get(doc_id) == label
        ]
        assert abs(np.mean(kept_flags) - label) < 0.04


def test_keeps_long_prose_without_terminal_punctuation(spark, data_dir):
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = documents.join(labels.filter("quality = 1"), "doc_id")
    unterminated_df = high_quality_df.selectExpr(
        "replace(text, '\\n', ' ') || ' and' AS text"
    )
    labelled_df = label_lines(unterminated_df, fit_line_crf(documents, labels))
    assert labelled_df.filter("NOT base_failed AND NOT kept").count() <= 2
