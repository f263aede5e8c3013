"""Cosine similarity and feature hashing, implemented as matrix operations on Arrow batches."""

from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from carecorpus.functions.batches import map_batches
from carecorpus.functions.sql import Sql
from carecorpus.functions.words import (
    WordwiseTokenizer,
    count_tokens,
    word_hashes,
    words_in,
)

# Round similarities so that values differing only by floating-point error compare as equal.
_SIMILARITY_DECIMALS = 12

SimilarityFunction = Callable[[pa.Array], pa.Array]
"""Maps each item in a batch to its maximum cosine similarity with each group of examples."""


def make_vector_similarity(
    example_groups: Sequence[Sequence[Sequence[float]]],
) -> SimilarityFunction:
    """Build a function that scores vectors against groups of example vectors.

    The result is null if a vector is null, all zeros, of the wrong dimension, or has a non-finite
    element.
    """
    examples = _normalize_rows(
        np.array([example for group in example_groups for example in group], float)
    )
    group_sizes = [len(group) for group in example_groups]
    dimensions = examples.shape[1]

    def score_vectors(vectors: pa.Array) -> pa.Array:
        has_valid_length = vectors.value_lengths().fill_null(0).to_numpy() == dimensions
        matrix = np.zeros((len(vectors), dimensions))
        elements = (
            vectors.filter(has_valid_length).flatten().to_numpy(zero_copy_only=False)
        )
        matrix[has_valid_length] = elements.reshape(-1, dimensions)
        matrix[~np.isfinite(matrix).all(axis=1)] = 0
        return _max_similarity_per_group(
            _normalize_rows(matrix) @ examples.T,
            group_sizes,
            missing=~matrix.any(axis=1),
        )

    return score_vectors


def make_word_similarity(example_groups: Sequence[Sequence[str]]) -> SimilarityFunction:
    """Build a function that scores texts against groups of sentences by bag-of-words similarity.

    Word counts are exact rather than hashed. A text with no words scores 0.
    """
    word_counts = [
        Counter(words_in(sentence)) for group in example_groups for sentence in group
    ]
    vocabulary = sorted(set().union(*word_counts))
    examples = _normalize_rows(
        np.array(
            [[counter[word] for word in vocabulary] for counter in word_counts], float
        )
    )
    group_sizes = [len(group) for group in example_groups]
    tokenize = WordwiseTokenizer(words_in)

    def score_texts(texts: pa.Array) -> pa.Array:
        rows, codes, counts, unique_tokens = count_tokens(tokenize(texts))
        norms = np.sqrt(np.bincount(rows, counts**2, len(texts)))
        vocab_indices = pc.index_in(
            unique_tokens, pa.array(vocabulary, pa.string())
        ).fill_null(-1)
        columns = vocab_indices.to_numpy()[codes]
        in_vocab = columns >= 0
        rows, columns, weights = (
            rows[in_vocab],
            columns[in_vocab],
            counts[in_vocab] / norms[rows[in_vocab]],
        )
        similarities = [
            np.bincount(rows, weights * example[columns], len(texts))
            for example in examples
        ]
        return _max_similarity_per_group(np.column_stack(similarities), group_sizes)

    return score_texts


def hash_vectorize(text: Sql, dimensions: int) -> Column:
    """Return a text's word count (`words`) and its L2-normalized hashed term counts (`vector`).

    A text with no words gets a zero vector. Signed hashing makes collisions cancel on average, so
    cosine similarities stay unbiased (Weinberger et al., "Feature hashing for large scale
    multitask learning", 2009).
    """
    tokenize = WordwiseTokenizer(word_hashes, pa.int64())

    def hash_words(texts: pa.Array) -> pa.Array:
        hash_lists = tokenize(texts)
        hashes = hash_lists.flatten().to_numpy()
        flat_indices = (
            hash_lists.value_parent_indices().to_numpy() * dimensions
            + hashes % dimensions
        )

        def scatter_add(weights: np.ndarray | None) -> np.ndarray:
            return np.bincount(flat_indices, weights, len(texts) * dimensions).reshape(
                -1, dimensions
            )

        matrix = scatter_add(1 - 2 * (hashes >> 31))
        is_zero_row = ~matrix.any(axis=1)
        if is_zero_row.any():
            matrix[is_zero_row] = scatter_add(None)[is_zero_row]
        vectors = matrix_to_list_array(_normalize_rows(matrix).astype(np.float32))
        return pa.StructArray.from_arrays(
            [hash_lists.value_lengths(), vectors], ["words", "vector"]
        )

    return map_batches(hash_words, "words int, vector array<float>", text)


def matrix_to_list_array(
    matrix: np.ndarray, missing: np.ndarray | None = None
) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row, null where `missing` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _max_similarity_per_group(
    similarities: np.ndarray,
    group_sizes: Sequence[int],
    missing: np.ndarray | None = None,
) -> pa.Array:
    group_max = np.maximum.reduceat(
        similarities, np.cumsum([0, *group_sizes[:-1]]), axis=1
    )
    return matrix_to_list_array(
        group_max.astype(float).round(_SIMILARITY_DECIMALS), missing
    )
