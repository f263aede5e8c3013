"""Tests for gazetteers, taggers, encoders and context classification. All data is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from carecorpus.models import CUE_TAGGER, Model
from carecorpus.operators import context, gazetteer
from carecorpus.operators.gazetteer import attach_gazetteer_entities
from carecorpus.operators.redaction import deidentify, explode_spans
from carecorpus.operators.tagging import attach_tagged_entities, tag_entities
from carecorpus.policy import Prototype
from carecorpus.queries import deidentification, deidentification_sql
from carecorpus.sources.tables import Tables
from tests.support import assert_rows_equal, random_texts, collect_sorted_rows, run_sql

PROTOTYPES = (
    Prototype("medical", "clinical trial", (1.0, 0.0, 0.0)),
    Prototype("personal", "my dear friend", (0.0, 2.0, 0.0)),
)


@pytest.mark.parametrize("method", gazetteer.METHODS)
def test_gazetteer_spans_match_brute_force_search(table, pairs_of, method):
    terms = [
        ("ab", "X"),
        ("AB", "X"),
        ("ab", "Y"),
        ("ab ab", "X"),
        ("ab+c", "X"),
        ("(ab)", "X"),
        ("c.", "X"),
        ("++", "X"),
        (" c", "X"),
        ("iğ", "X"),
        ("é", "X"),
        ("", "X"),
        ("absent", "X"),
    ]
    fragments = [
        "ab",
        "Ab",
        " ",
        " ",
        "+",
        "c",
        ".",
        "(",
        ")",
        "İĞ",
        "É",
        "😀",
        "𝒜",
        "_",
        "²",
        "\n",
    ]
    texts = random_texts(fragments, count=1500, longest=10)
    expected = {
        (row_id, *match.span(1), label)
        for row_id, text in enumerate(texts)
        for term, label in terms
        for match in re.finditer(rf"(?i)(?<!\w)(?=({re.escape(term)})(?!\w))", text)
        if term
    }
    pairs = pairs_of([("s", row_id, None, text) for row_id, text in enumerate(texts)])
    tagged = attach_gazetteer_entities(pairs, table(terms, "gazetteer"), method)
    actual = explode_spans(tagged, "entities").select(
        "row_id", "start_char", "end_char", "label"
    )
    assert_rows_equal(actual, list(expected))


def test_gazetteer_over_broadcast_limit_raises(table, pairs_of, monkeypatch):
    monkeypatch.setattr(gazetteer, "MAX_BROADCAST_CHARS", 3)
    with pytest.raises(ValueError, match="join it"):
        attach_gazetteer_entities(pairs_of([]), table([("term", "X")], "gazetteer"))


def test_pattern_redaction_applies_with_empty_gazetteer(table, pairs_of):
    tagged = attach_gazetteer_entities(
        pairs_of([("s", 1, "a@b.co", None)]), table([], "gazetteer")
    )
    assert_rows_equal(deidentify(tagged), [("s", 1, "[EMAIL]", None, 1)])


def test_classifies_context_by_vector(table):
    sqrt_half = 0.5**0.5
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, 0],
        [1, None, 0],
        [1, np.nan, 0],
        [np.inf, 0, 0],
    ]
    cases = [
        ([3, 3, 0], (sqrt_half, sqrt_half, "medical")),
        ([3e30, 4e30, 0], (0.6, 0.8, "personal")),
        ([1, 1, 7], (51**-0.5, 51**-0.5, "neutral")),
        *((vector, (None, None, "neutral")) for vector in invalid_vectors),
    ]
    vectors = table(
        [(n, case[0]) for n, case in enumerate(cases)], "n int, v array<float>"
    )
    classified = context.classify_context(vectors, PROTOTYPES, "v").drop("v")
    assert_rows_equal(classified, [(n, *case[1]) for n, case in enumerate(cases)])


def test_classifies_context_by_words(table):
    cases = {
        "TRIAL, trial": (0.5**0.5, 0.0, "medical"),
        "friend x x": (0.0, 15**-0.5, "personal"),
        "other": (0.0, 0.0, "neutral"),
        "...": (0.0, 0.0, "neutral"),
    }
    windows = table([(text,) for text in cases], "window_text string")
    expected = [(text, *result) for text, result in cases.items()]
    assert_rows_equal(context.classify_context_by_words(windows, PROTOTYPES), expected)


def test_hashed_vectors_have_unit_norm_despite_hash_collisions(table):
    texts = [f"a w{i}" for i in range(3000)]
    windows = table([(text,) for text in [*texts, "W7, A", "?!"]], "text string")
    embedded = context.embed_text(windows, "text").toArrow()
    assert Counter(embedded["words"].to_pylist()) == {2: len(texts) + 1, 0: 1}
    vectors = dict(collect_sorted_rows(embedded, "text", "vector"))
    assert np.allclose(np.linalg.norm([vectors[text] for text in texts], axis=1), 1)
    assert vectors["W7, A"] == vectors["a w7"]
    assert vectors["?!"] == [0] * context.HASHED_DIMENSIONS


def test_hashed_vectors_approximate_bag_of_words_cosine_similarity(spark, data_dir):
    windows = run_sql(deidentification_sql.MENTION_WINDOWS, data_dir)
    texts = collect_sorted_rows(windows, "mention_id", "window_text")
    word_counts = [Counter(re.findall(r"\w+", text.lower())) for _, text in texts]
    rows = collect_sorted_rows(deidentification.embed_windows(spark, data_dir))
    assert [num_words for _, num_words, _ in rows] == [
        counts.total() for counts in word_counts
    ]

    def cosine_error(i, j):
        norms = [np.linalg.norm(list(word_counts[index].values())) for index in (i, j)]
        dot_product = sum(
            count * word_counts[j][word] for word, count in word_counts[i].items()
        )
        return abs(dot_product / np.prod(norms) - np.dot(rows[i][2], rows[j][2]))

    rng = random.Random(0)
    assert (
        np.mean([cosine_error(*rng.sample(range(len(rows)), 2)) for _ in range(2000)])
        < 0.06
    )


def test_tags_and_redacts_with_custom_models(pairs_of):
    def load_tagger():
        return lambda texts: [
            [(t.find("Kim"), t.find("Kim") + 3, "PERSON")] for t in texts
        ]

    def load_encoder():
        return lambda texts: [
            [text.count("trial"), text.count("friend"), 0.5] for text in texts
        ]

    pairs = pairs_of(
        [("s", 1, "😀 my friend Kim", "the Kim trial"), ("s", 2, "nobody", None)]
    )
    tagger = Model(load_tagger, batch_size=2)
    encoder = Model(load_encoder)
    assert_rows_equal(
        tag_entities(pairs, tagger, PROTOTYPES, encoder, ["s"]),
        [
            (1, "s", 1, "question", 12, 15, "PERSON", [0.0, 1.0, 0.5], "personal"),
            (2, "s", 1, "answer", 4, 7, "PERSON", [1.0, 0.0, 0.5], "medical"),
        ],
    )
    hashing_result = tag_entities(pairs, tagger, PROTOTYPES, sources=["s"])
    assert collect_sorted_rows(hashing_result, "start_char", "context") == [
        (4, "medical"),
        (12, "personal"),
    ]
    for encoder_option in (encoder, None):
        tagged = attach_tagged_entities(
            pairs.coalesce(1), tagger, PROTOTYPES, encoder_option
        )
        assert_rows_equal(
            deidentify(tagged),
            [
                ("s", 1, "😀 my friend [ANONYMIZED]", "the Kim trial", 1),
                ("s", 2, "nobody", None, 0),
            ],
        )


def test_mention_ids_are_sequential_regardless_of_row_ids(pairs_of):
    row_ids = [-(2**63), -1, *range(40), 2**41, 2**63 - 1]
    keys = [
        (source, row_id) for source in ("mentalchat", "medquad") for row_id in row_ids
    ]
    pairs = pairs_of(
        [(*key, "Mr Lee in Oslo, Mr Kim", "Dr Roe") for key in reversed(keys)]
    )
    mentions = tag_entities(pairs.repartition(3), CUE_TAGGER, PROTOTYPES)
    detection_order = [
        ("question", 3),
        ("question", 19),
        ("question", 10),
        ("answer", 3),
    ]
    expected = [(*key, *position) for key in keys for position in detection_order]
    columns = "mention_id", "source", "row_id", "field", "start_char"
    assert collect_sorted_rows(mentions, *columns) == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]


def test_inconsistent_embedding_dimensions_raise_shape_error(pairs_of):
    tagger = Model(lambda: lambda texts: [[(0, 3, "PERSON")] for _ in texts])
    encoder = Model(
        lambda: lambda texts: [[1.0] * (2 + ("Kim" in text)) for text in texts]
    )
    tagged = attach_tagged_entities(
        pairs_of([("s", 1, "Kim", "")]), tagger, PROTOTYPES, encoder
    )
    with pytest.raises(PythonException, match=r"shape \(1, 3\), not \(1, 2\)"):
        tagged.collect()


@pytest.mark.parametrize(
    "tag", [lambda texts: 1 / 0, lambda texts: []], ids=["error", "no answer"]
)
def test_tagger_failure_fails_job(pairs_of, tag):
    pairs = pairs_of([("medquad", 1, "Kim", "")])
    with pytest.raises(PythonException):
        tag_entities(pairs, Model(lambda: tag), PROTOTYPES).collect()


def test_cue_tagger_runs_on_every_stored_text(spark, data_dir):
    tag = CUE_TAGGER.load()
    expected = [
        (pair.source, pair.row_id, field, *span)
        for pair in Tables(spark, data_dir).pairs().collect()
        for field in ("question", "answer")
        for span in tag([pair[field] or ""])[0]
    ]
    mentions = deidentification.tag_entities_with_model(spark, data_dir)
    assert_rows_equal(
        mentions.drop("mention_id", "context_vector", "context"), expected
    )
    ids, contexts = zip(*collect_sorted_rows(mentions, "mention_id", "context"))
    assert len(set(ids)) == len(expected)
    assert set(contexts) == {"medical", "personal", "neutral"}
    assert {row[-1] for row in expected} == {"PERSON", "ORG", "GPE"}


def test_pattern_redaction_applies_when_tagger_finds_no_entities(spark, data_dir):
    noop_tagger = Model(lambda: lambda texts: [[] for _ in texts])
    redacted = deidentification.deidentify_with_model(spark, data_dir, noop_tagger)
    assert_rows_equal(
        redacted,
        collect_sorted_rows(run_sql(deidentification_sql.REDACT_IDENTIFIERS, data_dir)),
    )
