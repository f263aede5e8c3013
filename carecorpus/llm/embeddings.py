"""Helpers for integer-valued embedding matrices and their exact bigint scores."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carecorpus.functions.sql import Sql, is_finite

# Integer sums and products below this limit are exact in floating point.
EXACT_FLOAT_LIMIT = 2.0**52

_MAX_SCORE = 2**63 - 1


def is_valid_embedding(scale: int) -> Sql:
    """Return a SQL predicate for a non-null `vec_id` and an `embedding` that is finite when scaled."""
    return f"(vec_id IS NOT NULL AND forall(embedding, x -> {is_finite(f'{scale} * double(x)')}))"


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row each, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def as_integers(values: np.ndarray) -> np.ndarray:
    """Convert integer values to Python ints, which are slow but have arbitrary precision."""
    return np.frompyfunc(int, 1, 1)(values)


def clamp_score(score: int) -> int:
    """Clamp a score to the bigint range, preserving its rank relative to in-range scores."""
    return max(-_MAX_SCORE, min(score, _MAX_SCORE))


def fail_on_score_overflow(score: Sql) -> Sql:
    """Wrap an output score expression so that the job fails if the score overflowed a bigint."""
    error_expr = (
        "raise_error('A reported score does not fit a bigint; lower the scale')"
    )
    return f"if(abs({score}) < {_MAX_SCORE}, {score}, {error_expr})"
