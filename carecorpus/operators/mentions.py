"""Join tagged entity mentions to the texts they reference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from carecorpus.constants import PAIR_KEY
from carecorpus.frames import derive
from carecorpus.functions.entity_rules import EntityRules
from carecorpus.functions.spans import (
    CONTEXT_RADIUS,
    make_span,
    slice_text_blocks,
    split_text_blocks,
    window_start,
    window_text,
)
from carecorpus.functions.sql import is_in
from carecorpus.lexicons import CLINICAL_LABELS
from carecorpus.operators.cleaning import drop_incomplete, with_lengths
from carecorpus.operators.redaction import attach_entities, explode_texts
from carecorpus.operators.skew import keep_latest_version, salted_join
from carecorpus.protected_names import LISTED_FLAG_COLUMN, ProtectedNameSource

_TEXT_KEY = [*PAIR_KEY, "field"]
_IS_VALID_SPAN = "start_char >= 0 AND start_char < end_char"

# Among mentions with the same start offset, each disease or chemical replaces the previously kept
# mention, so the last of them in precedence order wins. If there is none, the first mention wins.
_MENTION_PRIORITY = f"""if(
    {is_in("label", CLINICAL_LABELS)},
    array(1, -end_char, mention_id),
    array(0, end_char, ~mention_id)
)"""


def filter_valid_mentions(mentions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep mentions within the bounds of an existing text. Only lengths are shuffled, not texts."""
    return _filter_in_bounds(mentions, with_lengths(pairs))


def split_text_into_blocks(texts: DataFrame) -> DataFrame:
    """Replace `text` with `blocks` and `text_length`, computed once per text, not per mention."""
    return derive(
        texts, blocks=split_text_blocks("text"), text_length="length(text)"
    ).drop("text")


def extract_windows(mentions: DataFrame, radius: int = CONTEXT_RADIUS) -> DataFrame:
    """Keep mentions within `text_length` and replace `blocks` with the span and context window."""
    return derive(
        mentions.filter(f"{_IS_VALID_SPAN} AND end_char <= text_length"),
        span_text=slice_text_blocks("blocks", "start_char", "end_char"),
        window_start=window_start("start_char", radius),
        window_text=window_text("blocks", "start_char", "end_char", radius),
    ).drop("blocks", "text_length")


def build_mention_windows(
    mentions: DataFrame, pairs: DataFrame, radius: int = CONTEXT_RADIUS
) -> DataFrame:
    """Return the valid mentions with their `span_text`, `window_start` and `window_text`."""
    texts = split_text_into_blocks(explode_texts(pairs))
    return extract_windows(salted_join(mentions, texts, _TEXT_KEY, "struct(*)"), radius)


def flag_mentions(
    windows: DataFrame, protected_names: ProtectedNameSource
) -> DataFrame:
    """Add the redaction rule flags to windows that have a `context`, regardless of their label."""
    rules = EntityRules("span_text", "window_text", "context", protected_names)
    return derive(
        protected_names.look_up(windows, "array(span_text)", ["mention_id"]),
        protected_term=rules.is_medical_term(),
        protected_org=rules.is_medical_organization(),
        protected_place=rules.is_place_of_care(),
        is_name=rules.is_person_name(),
    ).drop(LISTED_FLAG_COLUMN)


@dataclass(frozen=True)
class StoredMentions:
    """Entity source backed by a table of mentions, each with its `context`."""

    mentions: DataFrame

    def __call__(self, pairs: DataFrame) -> DataFrame:
        return attach_mentions(pairs, self.mentions)

    def on_first_copies(
        self, pairs: DataFrame, first_occurrences: DataFrame
    ) -> DataFrame:
        """Return the pairs listed in the stored `first_occurrences` table, with their `entities`.

        Deduplication and mention selection use only keys and lengths, so the texts are shuffled
        once, in the final join.
        """
        tagged = attach_entities(
            first_occurrences.select(*PAIR_KEY),
            _select_candidate_spans(self.mentions, first_occurrences),
        )
        return drop_incomplete(pairs).join(tagged, list(PAIR_KEY))


def attach_mentions(pairs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add `entities`: the valid candidate mentions for overlap resolution, with their `context`."""
    return attach_entities(
        pairs, _select_candidate_spans(mentions, with_lengths(pairs))
    )


def _filter_in_bounds(mentions: DataFrame, pair_lengths: DataFrame) -> DataFrame:
    lengths = pair_lengths.selectExpr(
        *PAIR_KEY, "question_length _question", "answer_length _answer"
    )
    text_length = (
        "CASE field WHEN 'question' THEN _question WHEN 'answer' THEN _answer END"
    )
    joined = mentions.join(lengths, list(PAIR_KEY))
    return joined.filter(f"{_IS_VALID_SPAN} AND end_char <= {text_length}").drop(
        "_question", "_answer"
    )


def _select_candidate_spans(mentions: DataFrame, pair_lengths: DataFrame) -> DataFrame:
    """Return the valid candidate mentions for overlap resolution, each with a `span` column.

    Only one mention per start offset can affect the result. Selecting it before collecting mentions
    into an array bounds the array size by the text length, regardless of the number of mentions.
    Identical spans are deduplicated first, on a key that spreads a hot text across many tasks.
    """
    projected = mentions.filter(_IS_VALID_SPAN).select(
        *_TEXT_KEY, "start_char", "end_char", "label", "mention_id", "context"
    )
    deduplicated = keep_latest_version(
        projected, [*_TEXT_KEY, "start_char", "end_char"], _MENTION_PRIORITY
    )
    in_bounds = _filter_in_bounds(deduplicated, pair_lengths)
    candidates = keep_latest_version(
        in_bounds, [*_TEXT_KEY, "start_char"], _MENTION_PRIORITY
    )
    span = make_span(
        "start_char", "end_char", "label", mention_id="mention_id", context="context"
    )
    return derive(candidates, span=span)
