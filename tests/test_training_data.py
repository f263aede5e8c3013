"""Tests for style prefixes, guidance and tokenization. All QA pairs built here are synthetic."""

from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from carecorpus.functions.tokens import (
    DEFAULT_VOCABULARY,
    Tokenizer,
    default_tokenizer,
    resolve_tokenizer_path,
)
from carecorpus.operators import augmentation, tokenization
from carecorpus.queries import routing_sql, training, training_sql
from tests.support import assert_rows_equal, random_texts, collect_sorted_rows, run_sql

# Encodes each character as one token ID.
CHAR_TOKENIZER = Tokenizer(
    lambda: lambda texts: [[ord(char) for char in text] for text in texts]
)


@pytest.fixture(scope="module")
def encode():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(DEFAULT_VOCABULARY))
    ).encode


def pad_or_truncate(values, length, pad_value):
    return (values + [pad_value] * length)[:length]


def test_append_guidance_uses_substring_matching(table, policy):
    cases = [
        (
            "mental_health",
            "Is my DIET fine?",
            "Yes.",
            "referral",
            "Yes. Talk to someone.",
        ),
        ("mental_health", "Fine?", "Yes.", None, "Yes."),
        ("medical", "Will I die?", "Ask your Doctor.", None, "Ask your Doctor."),
        ("medical", "Doctor?", "No.", "reminder", "No. Ask a clinician."),
    ]
    pairs_df = table(
        [case[:3] for case in cases], "domain string, question string, answer string"
    )
    assert_rows_equal(augmentation.append_guidance(pairs_df, policy), cases)


def test_style_prefixes_match_configured_rates_regardless_of_partitioning(
    spark, policy
):
    pairs_df = spark.range(20_000).selectExpr(
        "id AS line_id",
        "if(id < 10000, 'mental_health', 'medical') AS domain",
        "'a' AS answer",
    )
    rows = collect_sorted_rows(augmentation.add_style_prefix(pairs_df, policy))
    assert rows == collect_sorted_rows(
        augmentation.add_style_prefix(pairs_df.repartition(3), policy)
    )
    expected = {
        ("mental_health", "Hm. a"): 2000,
        ("mental_health", "Oh. a"): 2000,
        ("mental_health", "a"): 6000,
        ("medical", "So: a"): 5000,
        ("medical", "a"): 5000,
    }
    assert Counter((row[1], row[-1]) for row in rows) == pytest.approx(
        expected, abs=200
    )


def test_add_style_prefix_covers_all_stored_train_and_validation_answers(
    spark, data_dir
):
    rows = collect_sorted_rows(training.add_style_prefix(spark, data_dir))
    keys = collect_sorted_rows(
        run_sql(training_sql.APPEND_GUIDANCE, data_dir), "line_id", "domain"
    )
    assert [row[:2] for row in rows] == keys
    assert all(output == prefix + answer for _, _, answer, prefix, output in rows)


def test_wordwise_encoding_matches_full_text_encoding(encode):
    fragments = [" ", " ", "  ", "\n", "\t", "▁", "\xa0"]
    fragments += ["rest", "The", "12", ".", "é", "😀", "</s>", "猫"]
    texts = random_texts(fragments, count=20_000, longest=12)
    assert default_tokenizer().load()(texts).to_pylist() == encode(texts)


@pytest.mark.parametrize(
    ("content", "learn_end", "expected"),
    [
        ("a", False, ([1, 97, 2, 2], [1, 1, 1, 0], [1, 97, -100, -100])),
        ("a", True, ([1, 97, 2, 2], [1, 1, 1, 0], [1, 97, 2, -100])),
        ("ab", False, ([1, 97, 98, 2], [1, 1, 1, 1], [1, 97, 98, -100])),
        ("abcd", True, ([1, 97, 98, 99], [1, 1, 1, 1], [1, 97, 98, 99])),
    ],
)
def test_tokenize_causal_truncates_pads_and_masks(table, content, learn_end, expected):
    chats_df = table([(f"<s>{content}</s>",)], "text string")
    tokens_df = tokenization.tokenize_causal(
        chats_df, CHAR_TOKENIZER, length=4, learn_end=learn_end
    )
    assert_rows_equal(tokens_df.drop("text"), [expected])


def test_stored_chat_tokens_and_budget_match_full_text_encoding(
    spark, data_dir, encode
):
    expected_rows = []
    lengths_by_group = defaultdict(list)
    for chat in run_sql(training_sql.RENDER_CHAT, data_dir).to_pylist():
        tokens = [1, *encode(chat["text"].removeprefix("<s>").removesuffix("</s>")), 2]
        lengths_by_group[chat["split"], chat["domain"]].append(len(tokens))
        ids, mask = pad_or_truncate(tokens, 1024, 2), pad_or_truncate(
            [1] * len(tokens), 1024, 0
        )
        labels = [-100 if token == 2 else token for token in ids]
        if chat["split"] != "test":
            expected_rows.append(
                (chat["line_id"], chat["split"], ids, mask, labels, chat["label"])
            )
    assert_rows_equal(training.tokenize_causal(spark, data_dir), expected_rows)

    def compute_budget_stats(lengths):
        overflows = [length - 1024 for length in lengths if length > 1024]
        padding = sum(1024 - length for length in lengths if length < 1024)
        return (
            len(lengths),
            len(overflows),
            sum(lengths),
            max(lengths),
            sum(overflows),
            padding,
        )

    expected_report = [
        (*group, *compute_budget_stats(lengths))
        for group, lengths in lengths_by_group.items()
    ]
    assert_rows_equal(training.token_budget_report(spark, data_dir), expected_report)


def test_questions_are_padded_to_longest_sequence_per_split(table):
    examples_df = table(
        [("a", "ABCD"), ("a", ""), ("b", "x")], "split string, question string"
    )
    assert_rows_equal(
        tokenization.tokenize_labeled(examples_df, CHAR_TOKENIZER, max_length=4),
        [
            ("a", [1, 97, 98, 2], [1, 1, 1, 1]),
            ("a", [1, 2, 0, 0], [1, 1, 0, 0]),
            ("b", [1, 120, 2], [1, 1, 1]),
        ],
    )


def test_stored_questions_are_lowercased_before_tokenization(spark, data_dir, encode):
    examples = collect_sorted_rows(run_sql(routing_sql.ROUTING_EXAMPLES, data_dir))
    rows = collect_sorted_rows(training.tokenize_labeled(spark, data_dir))
    assert [
        (line_id, split, ids[: sum(mask)], label)
        for line_id, split, ids, mask, label in rows
    ] == [
        (line_id, split, [1, *encode(question.lower())[:126], 2], label)
        for line_id, split, question, label in examples
    ]
