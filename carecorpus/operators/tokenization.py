"""Tokenize datasets. Only encoding runs in Python; the JVM truncates, pads and masks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, collect_bounded, derive
from carecorpus.functions.sql import Sql, literal
from carecorpus.functions.templates import strip_chat_markers
from carecorpus.functions.tokens import Tokenizer
from carecorpus.storage import materialize

CAUSAL_LENGTH = 1024
LABELED_LENGTH = 128
# Label for positions excluded from the training loss.
IGNORED_LABEL = -100
MAX_SPLITS = 100


def tokenize_causal(
    chats: DataFrame,
    tokenizer: Tokenizer,
    length: int = CAUSAL_LENGTH,
    learn_end: bool = False,
) -> DataFrame:
    """Add `input_ids`, `attention_mask` and `labels` of exactly `length` for each rendered `text`.

    The EOS token is also the padding token, and by default it is masked everywhere in the labels.
    With `learn_end`, only padding is masked, so the model learns when to stop.
    """
    tokens_without_eos = f"concat(array({tokenizer.start_id}), _ids)"
    tokens = f"concat({tokens_without_eos}, array({tokenizer.end_id}))"
    return derive(
        _with_content_ids(chats, tokenizer),
        input_ids=_pad_or_truncate(tokens, length, tokenizer.end_id),
        attention_mask=_build_attention_mask("size(_ids) + 2", length),
        labels=_pad_or_truncate(
            tokens if learn_end else tokens_without_eos, length, IGNORED_LABEL
        ),
    ).drop("_ids")


def tokenize_labeled(
    examples: DataFrame, tokenizer: Tokenizer, max_length: int = LABELED_LENGTH
) -> DataFrame:
    """Replace `question` with `input_ids` and `attention_mask`, padded to the split's max length.

    Tokens are materialized between the two passes, so each question is encoded only once.
    """
    with_ids = examples.withColumn("_ids", tokenizer.encode("lower(question)"))
    content_ids = f"slice(_ids, 1, {max_length - 2})"
    tokens = (
        f"concat(array({tokenizer.start_id}), {content_ids}, array({tokenizer.end_id}))"
    )
    encoded_df = materialize(
        derive(with_ids, _tokens=tokens).drop("question", "_ids"), "tokens"
    )
    widths_df = aggregate(encoded_df, ["split"], width="max(size(_tokens))")
    widths = collect_bounded(widths_df, MAX_SPLITS, "The list of splits")
    cases = " ".join(
        f"WHEN split <=> {literal(split)} THEN {width}" for split, width in widths
    )
    return derive(
        derive(encoded_df, _width=f"CASE {cases} END" if cases else "0"),
        input_ids=_pad_or_truncate("_tokens", "_width", tokenizer.pad_id),
        attention_mask=_build_attention_mask("size(_tokens)", "_width"),
    ).drop("_tokens", "_width")


def compute_token_budget(
    chats: DataFrame,
    tokenizer: Tokenizer,
    by: Sequence[str] = ("split", "domain"),
    length: int = CAUSAL_LENGTH,
) -> DataFrame:
    """Summarize, per group, the truncation and padding that `tokenize_causal` would apply."""
    encoded_df = _with_content_ids(chats, tokenizer)
    return aggregate(
        derive(encoded_df, _count="size(_ids) + 2", _excess=f"_count - {length}"),
        by,
        examples="count(*)",
        truncated="count_if(_excess > 0)",
        tokens="sum(_count)",
        longest="max(_count)",
        tokens_lost="sum(greatest(_excess, 0))",
        padding="sum(greatest(-_excess, 0))",
    )


def _with_content_ids(chats: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return chats.withColumn("_ids", tokenizer.encode(strip_chat_markers("text")))


def _pad_or_truncate(values: Sql, width: Sql | int, pad_id: int) -> Sql:
    """Truncate or right-pad the array to `width`."""
    return f"concat(slice({values}, 1, {width}), array_repeat({pad_id}, {width} - size({values})))"


def _build_attention_mask(count: Sql, width: Sql | int) -> Sql:
    return f"concat(array_repeat(1, least({count}, {width})), array_repeat(0, {width} - ({count})))"
