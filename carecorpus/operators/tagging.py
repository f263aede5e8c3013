"""Tag entities with a user-supplied model. Text is tagged per partition, without a shuffle."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carecorpus.constants import PAIR_KEY, SOURCES, TEXT_FIELDS
from carecorpus.frames import aggregate, with_columns_no_pushdown, derive
from carecorpus.functions.batches import map_batches, cache_per_worker
from carecorpus.functions.spans import CONTEXT_RADIUS, make_span
from carecorpus.functions.sql import Sql, identifier, literal
from carecorpus.functions.vectors import SimilarityFunction
from carecorpus.models import Encoder, Model, Tagger
from carecorpus.operators import context
from carecorpus.operators.cleaning import source_rank
from carecorpus.operators.mentions import extract_windows, split_text_into_blocks
from carecorpus.operators.numbering import with_offsets
from carecorpus.operators.redaction import build_field_map
from carecorpus.policy import Prototype
from carecorpus.storage import materialize

_TEXT_KEY = [*PAIR_KEY, "field"]
_TAGS_TYPE = "array<array<struct<start_char:int, end_char:int, label:string, best:array<double>>>>"
_ARROW_TAGS_TYPE = pa.list_(
    pa.struct(
        {
            "start_char": pa.int32(),
            "end_char": pa.int32(),
            "label": pa.string(),
            "best": pa.list_(pa.float64()),
        }
    )
)


def with_tags(
    pairs: DataFrame,
    tagger: Model[Tagger],
    prepare: Callable[[str], Sql] = identifier,
    comparison: Callable[[], SimilarityFunction] | None = None,
) -> DataFrame:
    """Add `tags`, a map from each field to its detected `(start_char, end_char, label)` spans.

    The tagger receives `prepare(field)`, with nulls replaced by empty strings. Out-of-bounds spans
    are dropped. If `comparison` is given, `best` holds the top similarity scores of each tag's
    context window.
    """
    load_tagger = cache_per_worker(tagger.load)

    def tag_texts(rows: pa.Array) -> pa.Array:
        batch = rows.flatten().fill_null("").to_pylist()
        valid_tags = [
            [
                (start, end, label)
                for start, end, label in tags
                if 0 <= start < end <= len(text)
            ]
            for text, tags in zip(batch, load_tagger()(batch), strict=True)
        ]
        best_scores = iter(
            _compare_windows(batch, valid_tags, comparison()) if comparison else ()
        )
        scored_tags = [
            [(*tag, next(best_scores, None)) for tag in tags] for tags in valid_tags
        ]
        per_text = pa.array(scored_tags, _ARROW_TAGS_TYPE)
        return pa.ListArray.from_arrays(
            pc.subtract(rows.offsets, rows.offsets[0]), per_text
        )

    batch_rows = max(tagger.batch_size // len(TEXT_FIELDS), 1)
    texts_expr = f"array({', '.join(map(prepare, TEXT_FIELDS))})"
    tags = map_batches(tag_texts, _TAGS_TYPE, texts_expr, batch_rows=batch_rows)
    tagged = pairs.withColumn("tags", tags)
    return with_columns_no_pushdown(
        tagged, tags=f"map_from_arrays({literal(TEXT_FIELDS)}, tags)"
    )


def tag_entities(
    pairs: DataFrame,
    tagger: Model[Tagger],
    prototypes: Sequence[Prototype],
    encoder: Model[Encoder] | None = None,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Build a mention table for all questions and answers, with window embeddings and `context`.

    Windows and prototypes use the same encoder, which defaults to hashed word counts. `mention_id`
    is consecutive from 1, ordered by source, row, field and detection, whatever the row ID values.
    Both models run once, eagerly. An error in either fails the job, because untagged text would be
    left unredacted.
    """
    per_text = with_tags(pairs, tagger).selectExpr(
        "*", f"explode({build_field_map()}) AS (field, text)"
    )
    text_columns = [*_TEXT_KEY, "blocks", "text_length"]
    per_tag = split_text_into_blocks(per_text).selectExpr(
        *text_columns, "posexplode(tags[field])"
    )
    mentions = per_tag.selectExpr(*text_columns, "pos", "col.*")
    embedded = context.embed_text(
        extract_windows(mentions), "window_text", "context_vector", encoder
    )
    prototypes_df = context.embed_prototypes(pairs.sparkSession, prototypes, encoder)
    classified = context.classify_context(
        embedded, prototypes_df, threshold=_get_context_threshold(encoder)
    )
    columns = *_TEXT_KEY, "start_char", "end_char", "label", "context_vector", "context"
    stored_mentions = materialize(classified.select(*columns, "pos"), "mentions")
    joined_df = stored_mentions.join(
        _compute_mention_offsets(stored_mentions, sources), _TEXT_KEY
    )
    return joined_df.selectExpr("earlier + pos + 1 AS mention_id", *columns)


def attach_tagged_entities(
    pairs: DataFrame,
    tagger: Model[Tagger],
    prototypes: Sequence[Prototype],
    encoder: Model[Encoder] | None = None,
) -> DataFrame:
    """Add `entities` from a tagger, classifying context with `encoder` or else word counts."""
    tagged = with_tags(
        pairs, tagger, comparison=context.make_window_comparator(prototypes, encoder)
    )
    class_expr = context.context_class(
        "tag.best[0]", "tag.best[1]", _get_context_threshold(encoder)
    )
    span = make_span(
        "tag.start_char",
        "tag.end_char",
        "tag.label",
        mention_id="at",
        context=class_expr,
    )
    entities = f"transform_values(tags, (field, found) -> transform(found, (tag, at) -> {span}))"
    return with_columns_no_pushdown(tagged, entities=entities).drop("tags")


def _compare_windows(
    texts: list[str], tags_per_text: list[list[tuple]], compare: SimilarityFunction
) -> list:
    windows = [
        text[max(start - CONTEXT_RADIUS, 0) : end + CONTEXT_RADIUS]
        for text, tags in zip(texts, tags_per_text)
        for start, end, _ in tags
    ]
    return compare(pa.array(windows)).to_pylist() if windows else []


def _get_context_threshold(encoder: Model[Encoder] | None) -> float:
    return context.ENCODER_THRESHOLD if encoder else context.WORD_COUNT_THRESHOLD


def _compute_mention_offsets(mentions: DataFrame, sources: Sequence[str]) -> DataFrame:
    """For each text with mentions, compute `earlier`, the mention count of all preceding texts."""
    counts = aggregate(mentions, _TEXT_KEY, mentions="max(pos) + 1")
    ranked = derive(
        counts, source_rank=source_rank(sources), is_answer="field = 'answer'"
    )
    return with_offsets(
        ranked, ["source_rank", "row_id", "is_answer"], "earlier", "mentions"
    )
