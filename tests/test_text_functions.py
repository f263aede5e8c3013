"""Tests for text expressions. All inputs are synthetic, and many are deliberately malformed."""

import re
import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from carecorpus.functions import cleanup, templates, text
from carecorpus.functions.porter import stem
from carecorpus.functions.sql import literal
from carecorpus.functions.words import WordwiseTokenizer, words_in
from carecorpus.lexicons import PROMOTION_PATTERNS
from tests.support import random_texts, evaluate_expression

ALL_CHARACTERS = "".join(
    chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF
)


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1))
@example(
    [
        "it's",
        "\\",
        "\\'",
        "\\u0041 \\n \\%",
        "${spark.app.name}",
        "/* -- ;",
        "\0\r\n",
        "😀",
    ]
)
def test_sql_literals_round_trip(spark, values):
    assert evaluate_expression(spark, literal(values), [""]) == [values]


def test_whitespace_matches_unicode_property():
    assert set(text.WHITESPACE) == set(
        regex.findall(r"\p{White_Space}", ALL_CHARACTERS)
    )


def test_case_folding_preserves_length(spark):
    assert evaluate_expression(
        spark, f"length({text.fold_case('text')})", [ALL_CHARACTERS]
    ) == [len(ALL_CHARACTERS)]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.strip, {"\xa0\t a b　\n": "a b", "": "", None: None}),
        (text.collapse_space, {" a \t b\nc ": "a b c", "\n": ""}),
        (text.fold_case, {"İĞNE": "iğne", "ΟΔΟΣ": "οδοσ", "µG": "μg"}),
        (
            text.normalize,
            {"It's OK & fine!!!": "its ok  fine!", "😀 A.'. b?!?": " a. b?!?"},
        ),
        (
            templates.record_question,
            {"Question: QuesQuestion:tion: a?\nAnswer: b": "Question: a?"},
        ),
        (
            templates.record_answer,
            {"Question: a?\nAnswer: b Answer: c": "b", "no marker": ""},
        ),
        (
            templates.reply_of,
            {"[INST] a [/INST] b [/INST]\n c ": "c", "[/inst] d": "[/inst] d"},
        ),
        (
            cleanup.strip_promotions,
            {
                "Rest. Click here to learn more. Drink water.": "Rest. Drink water.",
                None: None,
            },
        ),
        (
            cleanup.dedup_sentences,
            {
                "Rest. Rest. Walk.": "Rest. Walk.",
                "Rest. Walk. Rest.": "Rest. Walk. Rest.",
                "": "",
            },
        ),
        (
            cleanup.repair_ending,
            {
                "Rest. Then you": "Rest.",
                "Take 2.5 mg": "Take 2.",
                "Rest": "Rest.",
                ".a": ".a.",
            },
        ),
        (
            cleanup.format_lists,
            {"Tips: Try 1. Sleep 2. Walk": "Tips:\n\nTry \n\n1. Sleep \n\n2. Walk"},
        ),
        (
            cleanup.clean_reply,
            {
                "Go.\nGo. Do - this. Contact us to discuss it. And": "Go. Do\n\n- this.",
                " ": "",
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_functions_return_expected_output(spark, function, cases):
    assert evaluate_expression(spark, function("text"), list(cases)) == list(
        cases.values()
    )


def test_wordwise_tokenization_matches_full_text_tokenization():
    fragments = [
        "Don't",
        "_",
        " ",
        " ",
        "\n",
        "m²",
        "İ",
        "ΟΣ",
        "\N{COMBINING ACUTE ACCENT}",
        "😀",
    ]
    texts = [None, *random_texts(fragments, count=2000, longest=8)]
    tokenize = WordwiseTokenizer(words_in, max_cached=50)
    for batch in (pa.array(texts), pa.array(texts).slice(1000)):
        assert tokenize(batch).to_pylist() == [
            words_in(value or "") for value in batch.to_pylist()
        ]
    assert words_in("Don't_ m² İa") == ["don", "t_", "m²", "i", "a"]


def test_phrase_matching_respects_unicode_word_boundaries(spark):
    cases = {
        "self-harm": True,
        "harmless": False,
        "harm²": False,
        "𝒜harm": False,
        "😀harm": True,
    }
    actual = evaluate_expression(
        spark, text.contains_whole_phrase("text", ["harm"]), list(cases)
    )
    assert actual == list(cases.values())


def test_render_template_does_not_substitute_recursively(spark):
    expression = templates.render_template("{a} 100% {b} {c}", a="text", b="'x'")
    assert evaluate_expression(spark, expression, ["{b} $1 \\"]) == [
        "{b} $1 \\ 100% x {c}"
    ]


def test_strip_promotions_matches_reference_implementation(spark):
    phrases = {
        phrase for p in PROMOTION_PATTERNS for phrase in re.findall("[A-Za-z ]{4,}", p)
    }
    fragments = [*sorted(phrases), "VİSİT", "webſite", ".", ". ", "\n", " x "]
    texts = random_texts(fragments, count=3000, longest=14)

    def reference_strip(value: str) -> str:
        for pattern in PROMOTION_PATTERNS:
            value = re.sub(f"(?is){pattern}", "", value)
        return " ".join(value.split())

    assert evaluate_expression(spark, cleanup.strip_promotions("text"), texts) == list(
        map(reference_strip, texts)
    )


def test_strip_promotions_avoids_catastrophic_backtracking(spark):
    repetitive_text = "for more information " + "visit website " * 20_000
    assert evaluate_expression(
        spark, cleanup.strip_promotions("text"), [repetitive_text]
    ) == [repetitive_text.strip()]


def test_strip_promotions_applies_custom_patterns(spark):
    expression = cleanup.strip_promotions(
        "text", [r"Buy now|Order today", r"Coupons?\d"]
    )
    assert evaluate_expression(spark, expression, ["a order today b", "coupon1 c"]) == [
        "a b",
        "c",
    ]


def test_stem_matches_published_porter_algorithm():
    expected = {
        "caresses": "caress",
        "ponies": "poni",
        "cats": "cat",
        "feed": "feed",
        "agreed": "agre",
        "bled": "bled",
        "motoring": "motor",
        "sing": "sing",
        "conflated": "conflat",
        "sized": "size",
        "hopping": "hop",
        "falling": "fall",
        "filing": "file",
        "happy": "happi",
        "sky": "sky",
        "relational": "relat",
        "rational": "ration",
        "adoption": "adopt",
        "opinion": "opinion",
        "replacement": "replac",
        "element": "element",
        "rate": "rate",
        "cease": "ceas",
        "controlling": "control",
        "generalizations": "gener",
        "oscillators": "oscil",
        "possibly": "possibli",
        "analogy": "analogi",
        "dying": "dy",
    }
    assert {word: stem(word) for word in expected} == expected
