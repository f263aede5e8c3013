"""Classify the context around an entity as medical, personal or neutral."""

from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carecorpus.frames import derive, create_local_df
from carecorpus.functions.batches import map_batches, cache_per_worker
from carecorpus.functions.sql import Sql, literal
from carecorpus.functions.vectors import (
    SimilarityFunction,
    make_vector_similarity,
    make_word_similarity,
    hash_vectorize,
    matrix_to_list_array,
)
from carecorpus.models import Encoder, Model
from carecorpus.policy import Prototype

CONTEXT_CLASSES = ("medical", "personal")
HASHED_DIMENSIONS = 384
# Word-count vectors give lower cosine similarities than sentence embeddings.
ENCODER_THRESHOLD = 0.4
WORD_COUNT_THRESHOLD = 0.2


def embed_text(
    df: DataFrame,
    text: str,
    output: str = "vector",
    encoder: Model[Encoder] | None = None,
) -> DataFrame:
    """Add a `words` count and an embedding, using hashed word counts if no encoder is given."""
    hashed = df.withColumn("_hashed", hash_vectorize(text, HASHED_DIMENSIONS))
    embedded = derive(hashed, words="_hashed.words", **{output: "_hashed.vector"}).drop(
        "_hashed"
    )
    if encoder is None:
        return embedded
    load_encoder = cache_per_worker(encoder.load)

    def encode(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            _encode(load_encoder(), texts.fill_null("").to_pylist())
        )

    vectors = map_batches(encode, "array<float>", text, batch_rows=encoder.batch_size)
    return embedded.withColumn(output, vectors)


def embed_prototypes(
    spark: SparkSession,
    prototypes: Sequence[Prototype],
    encoder: Model[Encoder] | None = None,
) -> list[Prototype]:
    """Return the prototypes with their sentence embeddings computed by `embed_text`."""
    sentences = create_local_df(
        spark, [(p.sentence,) for p in prototypes], "sentence string"
    )
    embedded = embed_text(sentences.coalesce(1), "sentence", encoder=encoder)
    vectors = dict(embedded.select("sentence", "vector").collect())
    return [replace(p, embedding=tuple(vectors[p.sentence])) for p in prototypes]


def make_window_comparator(
    prototypes: Sequence[Prototype], encoder: Model[Encoder] | None = None
) -> Callable[[], SimilarityFunction]:
    """Return a per-worker loader for a function that scores texts against both classes.

    Similarity uses word counts unless an encoder is given. The encoder also embeds the prototype
    sentences, so texts and prototypes always share the same vector space.
    """
    sentences = [[p.sentence for p in group] for group in _group_by_class(prototypes)]

    def load() -> SimilarityFunction:
        if encoder is None:
            return make_word_similarity(sentences)
        model = encoder.load()
        embeddings = [
            [_encode(model, [sentence])[0] for sentence in group] for group in sentences
        ]
        similarity_fn = make_vector_similarity(embeddings)
        dim = len(embeddings[0][0])

        def compute_similarity(texts: pa.Array) -> pa.Array:
            starts = range(0, len(texts), encoder.batch_size)
            batches = (
                texts.slice(start, encoder.batch_size).to_pylist() for start in starts
            )
            return similarity_fn(
                matrix_to_list_array(
                    np.vstack([_encode(model, b, dim) for b in batches])
                )
            )

        return compute_similarity

    return cache_per_worker(load)


def context_class(medical: Sql, personal: Sql, threshold: float) -> Sql:
    """Return the most similar class, or neutral if neither exceeds `threshold`. Ties are medical."""
    return f"""CASE
        WHEN greatest({medical}, {personal}) > {literal(threshold)}
            THEN if({medical} >= {personal}, 'medical', 'personal')
        ELSE 'neutral'
    END"""


def classify_context(
    df: DataFrame,
    prototypes: Sequence[Prototype],
    vector: str = "context_vector",
    threshold: float = ENCODER_THRESHOLD,
) -> DataFrame:
    """Add each vector's maximum similarity to each prototype class and the resulting `context`.

    Invalid vectors get null similarities and are classified as neutral.
    """
    embeddings = [[p.embedding for p in group] for group in _group_by_class(prototypes)]
    return _classify_by_similarity(
        df, vector, make_vector_similarity(embeddings), threshold
    )


def classify_context_by_words(
    df: DataFrame,
    prototypes: Sequence[Prototype],
    text: str = "window_text",
    threshold: float = WORD_COUNT_THRESHOLD,
) -> DataFrame:
    """Classify like `classify_context`, using word overlap with the prototype sentences."""
    sentences = [[p.sentence for p in group] for group in _group_by_class(prototypes)]
    return _classify_by_similarity(df, text, make_word_similarity(sentences), threshold)


def _group_by_class(prototypes: Sequence[Prototype]) -> list[list[Prototype]]:
    groups = [
        [p for p in prototypes if p.context_class == name] for name in CONTEXT_CLASSES
    ]
    if not all(groups):
        raise ValueError(f"Each of the classes {CONTEXT_CLASSES} needs a prototype")
    return groups


def _classify_by_similarity(
    df: DataFrame, column: Sql, similarity_fn: SimilarityFunction, threshold: float
) -> DataFrame:
    return derive(
        df.withColumn("_best", map_batches(similarity_fn, "array<double>", column)),
        medical_similarity="_best[0]",
        personal_similarity="_best[1]",
        context=context_class("_best[0]", "_best[1]", threshold),
    ).drop("_best")


def _encode(encoder: Encoder, texts: list[str], dim: int | None = None) -> np.ndarray:
    vectors = np.asarray(encoder(texts), np.float32)
    expected_shape = len(texts), dim or vectors.shape[-1]
    if vectors.shape != expected_shape:
        raise ValueError(
            f"The encoder gave vectors of shape {vectors.shape}, not {expected_shape}"
        )
    return vectors
