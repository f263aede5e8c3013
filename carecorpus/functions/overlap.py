"""Clipped n-gram overlap between two texts, as used by BLEU and ROUGE.

Spark has no multiset intersection. Exploding and grouping would shuffle four rows per word for a
result that depends on one row only, so the counting is done with NumPy on each Arrow batch.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from carecorpus.functions.batches import map_batches
from carecorpus.functions.sql import Sql
from carecorpus.functions.words import WordwiseTokenizer, factorize_tokens


def ngram_overlap(
    left: Sql,
    right: Sql,
    max_n: int = 1,
    tokens_of: Callable[[str], list[str]] = str.split,
) -> Column:
    """Count the n-grams shared by two texts of space-separated words, treating null as empty.

    Returns a struct of both token counts (`left`, `right`) and `shared_1` to `shared_<max_n>`:
    the sum over distinct n-grams of the smaller of their two counts. Each word is one token, unless
    `tokens_of` splits or stems it.
    """
    field_names = ["left", "right", *(f"shared_{n}" for n in range(1, max_n + 1))]
    tokenize = WordwiseTokenizer(tokens_of)

    def count_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        text_ids, token_ids, _ = factorize_tokens(
            tokenize(pa.concat_arrays([left_texts, right_texts]))
        )
        token_counts = np.bincount(text_ids, minlength=2 * len(left_texts)).reshape(
            2, -1
        )
        shared_counts = _count_shared_ngrams(
            text_ids, token_ids, len(left_texts), max_n
        )
        return pa.StructArray.from_arrays([*token_counts, *shared_counts], field_names)

    return map_batches(
        count_overlap, ", ".join(f"`{name}` long" for name in field_names), left, right
    )


def _count_shared_ngrams(
    text_ids: np.ndarray, token_ids: np.ndarray, num_rows: int, max_n: int
) -> list[np.ndarray]:
    """Return the clipped match count of each row, for each n up to `max_n`.

    Row `i` has left text ID `i` and right text ID `num_rows + i`. An n-gram is encoded as the ID of
    its (n - 1)-gram prefix plus one token ID. Only n-grams found on both sides are extended, so the
    work shrinks as n grows.
    """
    has_next_token = np.append(text_ids[1:] == text_ids[:-1], False)
    end_positions = np.arange(len(token_ids))
    prefix_ids = text_ids % num_rows
    shared_counts_by_n = []
    for _ in range(max_n):
        unique_ngrams, ngram_ids = np.unique(
            prefix_ids << 32 | token_ids[end_positions], return_inverse=True
        )
        side, row_ids = np.divmod(text_ids[end_positions], num_rows)
        counts = np.bincount(2 * ngram_ids + side, minlength=2 * len(unique_ngrams))
        clipped_counts = np.minimum(counts[0::2], counts[1::2])
        row_id_by_ngram = np.zeros(len(unique_ngrams), np.int64)
        row_id_by_ngram[ngram_ids] = row_ids
        shared_counts_by_n.append(
            np.bincount(row_id_by_ngram, clipped_counts, num_rows).astype(np.int64)
        )
        extend_mask = (clipped_counts[ngram_ids] > 0) & has_next_token[end_positions]
        end_positions = end_positions[extend_mask] + 1
        prefix_ids = ngram_ids[extend_mask]
    return shared_counts_by_n
