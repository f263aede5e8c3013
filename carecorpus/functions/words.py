"""Cut the texts of an Arrow batch into tokens and count them, inside a task."""

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class WordwiseTokenizer:
    """Turns texts into lists of tokens, given the tokens of one space-separated word.

    Arrow does the cutting and joining. Python sees only words that it has not seen before, which
    in natural text soon are few.
    """

    tokens_of: Callable[[str], list]
    token_type: pa.DataType = field(default_factory=pa.string)
    max_cached: int = 2**18
    _cache: dict[str, list] = field(default_factory=dict, init=False)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        cut = pc.split_pattern(texts.fill_null(""), " ")
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._cache) > self.max_cached:
            self._cache.clear()
        self._cache |= {
            word: self.tokens_of(word) for word in distinct if word not in self._cache
        }
        per_word = pa.array(
            list(map(self._cache.get, distinct)), pa.list_(self.token_type)
        )
        in_order = per_word.take(words.indices)
        return pa.ListArray.from_arrays(
            in_order.offsets.take(cut.offsets), in_order.flatten()
        )


def words_in(text: str) -> list[str]:
    """The runs of letters, numbers and underscore in the lower-cased text."""
    return re.findall(r"\w+", text.lower())


def word_hashes(text: str) -> list[int]:
    """A 32-bit hash of each of the text's words, the same in every process."""
    return [zlib.crc32(word.encode()) for word in words_in(text)]


def factorize_tokens(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each token's row and number in reading order, and the distinct tokens by number."""
    encoded = lists.flatten().dictionary_encode()
    return (
        lists.value_parent_indices().to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def count_tokens(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Sparse counts as parallel arrays of row, number and count, and the tokens by number."""
    rows, numbers, distinct = factorize_tokens(lists)
    cells, counts = np.unique(rows << 32 | numbers, return_counts=True)
    return cells >> 32, cells & 0xFFFFFFFF, counts, distinct
