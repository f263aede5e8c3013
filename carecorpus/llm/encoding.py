"""Run a Hugging Face `tokenizers` tokenizer over Arrow arrays.

Token ids are stored as binary: little-endian unsigned 32-bit integers, as in training files.
"""

import os
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from carecorpus.functions.batches import map_batches, cache_per_worker
from carecorpus.functions.sql import Sql
from carecorpus.llm.arrays import binary_array, flatten_bytes, list_array
from carecorpus.llm.long_texts import WINDOW_CHARS, encode_in_windows
from carecorpus.llm.words import is_byte_in

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
# Limit the batch size: the tokenizer's output takes about 1 KB per word.
_WORDS_PER_CALL = 1_024
_PUNCTUATION = b".,;:!?#$%&*"


class WordwiseEncoder:
    """Encoder that splits texts at word boundaries and tokenizes each distinct segment once.

    The result matches tokenizing the whole text if the tokenizer always splits before a space and
    between a letter and a punctuation mark. Other tokenizers are rejected. Very long segments are
    tokenized in windows, so a task needs about 15 bytes per byte of a text, even without spaces.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._remembered_words = remembered_words
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def per_worker(cls, tokenizer_json: str) -> Callable[[], "WordwiseEncoder"]:
        """Validate the tokenizer and return a getter for the worker's cached encoder, for use in tasks."""
        if not cls(tokenizer_json)._splits_at_word_ends():
            raise ValueError(
                "The tokenizer does not split texts before spaces and punctuation"
            )

        def load_encoder() -> WordwiseEncoder:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            return cls(tokenizer_json)

        return cache_per_worker(load_encoder)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, without adding special tokens."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        distinct_word_ids = pa.array(
            self._ids_of(words.dictionary.to_numpy(False)), pa.large_binary()
        )
        ids, id_offsets = flatten_bytes(distinct_word_ids.take(words.indices))
        return binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _splits_at_word_ends(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        samples = (f"a{separator}b" for separator in " " + _PUNCTUATION.decode())
        if not pre_tokenizer or any(
            pre_tokenizer.pre_tokenize_str(text)[0][1] != (0, 1) for text in samples
        ):
            return False
        test_text = " ".join(
            ["One  of the words,\n 2 more.", *map(str, added_tokens.values())]
        )
        return self.encode(pa.array([test_text])).to_pylist() == self._tokenize(
            [test_text.encode()]
        )

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        if len(self._known) > self._remembered_words:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        word_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(word_ids) if ids is None]
        for i, word, ids in zip(
            cache_misses, words[cache_misses], self._tokenize(words[cache_misses])
        ):
            word_ids[i] = ids
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                self._known[word] = ids
        return word_ids

    def _tokenize(self, texts: np.ndarray | list[bytes]) -> list[bytes]:
        strings = [text.decode() for text in texts]
        batches = (
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(strings), _WORDS_PER_CALL)
        )
        return [ids for batch in batches for ids in self._in_bounded_calls(batch)]

    def _in_bounded_calls(self, texts: list[str]) -> list[bytes]:
        if sum(map(len, texts)) <= WINDOW_CHARS:
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            return [
                struct.pack(f"<{len(encoding)}I", *encoding.ids)
                for encoding in encodings
            ]
        if mid := len(texts) // 2:
            return self._in_bounded_calls(texts[:mid]) + self._in_bounded_calls(
                texts[mid:]
            )
        id_chunks = encode_in_windows(self._tokenizer, texts[0])
        return [b"".join(np.array(ids, ID_TYPE).tobytes() for ids in id_chunks)]


def unpack_token_ids(ids: Sql) -> Column:
    """Convert a binary column of token ids to `array<int>`. Null becomes an empty array."""

    def unpack_ids(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed.fill_null(b""))
        return list_array(data.view(ID_TYPE).astype(np.int32), offsets // ID_BYTES)

    return map_batches(unpack_ids, "array<int>", ids)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    A boundary is a space after printable ASCII or U+00C0 to U+07FF, or a punctuation mark after an
    ASCII letter.
    """
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    spaces = spaces[
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    ]
    punctuation = np.flatnonzero(is_byte_in(data[1:], _PUNCTUATION)) + 1
    prev_lower = data[punctuation - 1] | 0x20
    return np.append(
        spaces, punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    )
