"""Tag entities from a `(term, label)` table.

Matching is case-insensitive and requires that no word character directly precedes or follows the
term. Nested and overlapping matches are all returned.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import ahocorasick
from pyspark.sql import DataFrame

from carecorpus.constants import PAIR_KEY
from carecorpus.frames import with_columns_no_pushdown, derive
from carecorpus.functions.batches import DEFAULT_BATCH_ROWS
from carecorpus.functions.regex import NON_WORD_CHAR, WORD_CHAR
from carecorpus.functions.spans import make_span, slice_text_blocks
from carecorpus.functions.sql import is_in, literal
from carecorpus.functions.text import fold_case, has_match
from carecorpus.lexicons import CLINICAL_LABELS
from carecorpus.models import Model, Tagger
from carecorpus.operators.mentions import split_text_into_blocks
from carecorpus.operators.redaction import attach_entities, explode_texts
from carecorpus.operators.tagging import with_tags
from carecorpus.protected_names import TERM, normalize_name

# An Aho-Corasick automaton built from this many characters uses about 200 MB per Python worker.
MAX_BROADCAST_CHARS = 4_000_000
METHODS = ("broadcast", "join")

_TEXT_KEY = [*PAIR_KEY, "field"]


def attach_gazetteer_entities(
    pairs: DataFrame, gazetteer: DataFrame, method: str = "broadcast"
) -> DataFrame:
    """Add `entities` with every term match in the question and the answer, once per label.

    The `broadcast` method scans the texts without a shuffle and raises if the gazetteer is too large.
    The `join` method gives the same result for any size by joining the terms to the texts' words.
    """
    if method not in METHODS:
        raise ValueError(f"Unknown method {method!r}; expected one of {METHODS}")
    terms = gazetteer.filter("term != ''").selectExpr(
        f"{fold_case('term')} AS term", "label"
    )
    if method == "join":
        return attach_entities(pairs, _join_terms(pairs, terms.distinct()))
    if (
        terms.selectExpr("sum(length(term || label))").first()[0] or 0
    ) > MAX_BROADCAST_CHARS:
        raise ValueError(
            f"The gazetteer has over {MAX_BROADCAST_CHARS:,} characters; join it"
        )

    labels_by_term = defaultdict(set)
    for term, label in terms.collect():
        labels_by_term[term].add(label)
    tagger = Model(partial(_load_term_tagger, labels_by_term), DEFAULT_BATCH_ROWS)
    span = make_span("tag.start_char", "tag.end_char", "tag.label")
    entities = (
        f"transform_values(tags, (field, found) -> transform(found, tag -> {span}))"
    )
    return with_columns_no_pushdown(
        with_tags(pairs, tagger, fold_case), entities=entities
    ).drop("tags")


def get_clinical_terms(gazetteer: DataFrame) -> DataFrame:
    """Return the disease and chemical terms as `(kind, content)` rows for a `ProtectedNamesTable`.

    This prevents their redaction even when a tagger mislabels a drug as a person or a product.
    """
    clinical = gazetteer.filter(is_in("label", CLINICAL_LABELS))
    terms = clinical.selectExpr(
        f"{literal(TERM)} AS kind", f"{normalize_name('term')} AS content"
    )
    return terms.filter("content != ''")


def _load_term_tagger(labels_by_term: Mapping[str, Sequence[str]]) -> Tagger:
    automaton = ahocorasick.Automaton()
    for term, labels in labels_by_term.items():
        automaton.add_word(term, (len(term), sorted(labels)))
    automaton.make_automaton()

    def is_word_char(char: str) -> bool:
        return char.isalnum() or char == "_"

    def find_matches(text: str) -> Iterator[tuple[int, int, str]]:
        for last_index, (length, labels) in (
            automaton.iter(text) if labels_by_term else ()
        ):
            start, end = last_index + 1 - length, last_index + 1
            if not is_word_char(text[max(start - 1, 0) : start]) and not is_word_char(
                text[end : end + 1]
            ):
                yield from ((start, end, label) for label in labels)

    return lambda texts: [find_matches(text) for text in texts]


def _join_terms(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """Find term matches using equi-joins.

    The first join matches each word to the distinct lengths of the terms that start with it, so a
    word shared by many terms yields a few candidates rather than one per term. Only those candidate
    phrases are then extracted from the texts and joined to the terms.
    """
    texts = derive(explode_texts(pairs).repartition(*_TEXT_KEY), text=fold_case("text"))
    first_word = f"regexp_extract(term, {literal(f'^{WORD_CHAR}*')}, 0)"
    term_lengths = terms.selectExpr(
        f"{first_word} AS word", "length(term) AS size"
    ).distinct()
    candidates = _find_candidate_starts(texts).join(term_lengths, "word")
    spans = candidates.selectExpr(
        *_TEXT_KEY, "start_char", "start_char + size AS end_char"
    )
    next_is_word_char = has_match(
        slice_text_blocks("blocks", "end_char", "end_char + 1"), WORD_CHAR
    )
    spans_with_text = spans.join(split_text_into_blocks(texts), _TEXT_KEY)
    valid_spans = spans_with_text.filter(
        f"end_char <= text_length AND NOT {next_is_word_char}"
    )
    phrases = derive(
        valid_spans, term=slice_text_blocks("blocks", "start_char", "end_char")
    ).drop("blocks")
    return derive(
        phrases.join(terms, "term"), span=make_span("start_char", "end_char", "label")
    )


def _find_candidate_starts(texts: DataFrame) -> DataFrame:
    """Return each offset not preceded by a word character, with its (possibly empty) `word`."""
    words = texts.selectExpr(
        *_TEXT_KEY, f"posexplode(split(text, {literal(NON_WORD_CHAR)})) (at, word)"
    )
    cumulative_length = (
        f"sum(length(word) + 1) OVER (PARTITION BY {', '.join(_TEXT_KEY)} ORDER BY at)"
    )
    return derive(words, start_char=f"int({cumulative_length} - length(word) - 1)")
