"""Split batches of texts into pre-tokens with vectorized operations and look up their lengths.

A pre-token is a span of text, such as a word, that a tokenizer encodes independently. Texts are
split only where the tokenizer is guaranteed to split as well. Around rare characters, such as
combining marks, a few pre-tokens stay merged; the tokenizer splits them when it computes their
length.
"""

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from carecorpus.llm.arrays import binary_array, flatten_bytes
from carecorpus.llm.words import is_utf8_continuation, span_fingerprints

WINDOW_BYTES = 2**21

_OTHER, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _SPACE = _KINDS = range(6)
_EXAMPLE_CHARS_BY_CLASS = {
    _LETTER: "asZéя中",
    _DIGIT: "07",
    _MARK: string.punctuation + "—。",
    _APOSTROPHE: "'",
    _SPACE: " \t\r\n",
}
_MAX_BMP_CODE_POINT = 0xFFFF
_MAX_UTF8_CHAR_BYTES = 4


@dataclass(frozen=True)
class PretokenSplitter:
    """Lookup tables of character classes and the class pairs that a tokenizer always splits."""

    kinds: np.ndarray
    splits: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> Self:
        """Build a splitter by probing the tokenizer with examples of each character class pair.

        Added tokens are never split.
        """
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        char_classes = np.zeros(_MAX_BMP_CODE_POINT + 1, np.uint8)
        for code_point, character in enumerate(map(chr, range(_MAX_BMP_CODE_POINT))):
            char_class = _classify_char(character)
            if char_class != _OTHER and set(
                map(_classify_char, normalize(character))
            ) == {char_class}:
                char_classes[code_point] = char_class
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        for character in {
            c
            for token in added_tokens
            for c in token.content
            if _classify_char(c) != _LETTER
        }:
            char_classes[min(ord(character), _MAX_BMP_CODE_POINT)] = _OTHER

        @cache
        def pretokenize(text: str) -> list[str]:
            return [
                part
                for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
            ]

        def always_splits(left: int, right: int) -> bool:
            left_chars, right_chars = (
                [c for c in _EXAMPLE_CHARS_BY_CLASS[k] if char_classes[ord(c)] == k]
                for k in (left, right)
            )
            return all(
                pretokenize(prefix + suffix)
                == pretokenize(prefix) + pretokenize(suffix)
                for a, b in product(left_chars, right_chars)
                for prefix, suffix in [
                    (a + a, b + b),
                    *((c + a, b + c) for c in ("", "x", " ")),
                ]
            )

        splits = np.zeros((len(_KINDS), len(_KINDS)), bool)
        is_context_sensitive = any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        if tokenizer.pre_tokenizer and not is_context_sensitive:
            for left, right in set(product(_EXAMPLE_CHARS_BY_CLASS, repeat=2)) - {
                (_LETTER, _LETTER)
            }:
                splits[left, right] = always_splits(left, right)
        return cls(char_classes, splits)

    def cut(
        self, texts: pa.Array, window_bytes: int = WINDOW_BYTES
    ) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
        """Yield the pre-tokens that end in each byte window and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        boundaries = offsets[:1]
        for start in range(0, len(data), window_bytes):
            context_start = max(start - _MAX_UTF8_CHAR_BYTES, 0)
            end = start + window_bytes
            is_last_byte = self._last_bytes(
                data[context_start : end + _MAX_UTF8_CHAR_BYTES]
            )
            is_last_byte = is_last_byte[start - context_start : end - context_start]
            is_last_byte[offsets[(offsets > start) & (offsets <= end)] - start - 1] = (
                True
            )
            boundaries = np.append(
                boundaries[-1], np.flatnonzero(is_last_byte) + (start + 1)
            )
            yield binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
                boundaries[:-1], offsets
            )

    def _last_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that end a pre-token."""
        class_by_byte = self.kinds[:0x80].tobytes() + bytes([_OTHER] * 0x80)
        char_classes = np.frombuffer(bytearray(data).translate(class_by_byte), np.uint8)
        lead_indices = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
        lead, second, third = (
            data.take(lead_indices + n, mode="clip").astype(np.int32) for n in range(3)
        )
        is_three_byte = lead >= 0xE0
        code_points = (lead & 0x1F) << 6 | second & 0x3F
        code_points = np.where(
            is_three_byte, code_points << 6 | third & 0x3F, code_points
        )
        for byte_indices in (lead_indices + 1 + is_three_byte, lead_indices):
            char_classes.put(byte_indices, self.kinds.take(code_points), mode="clip")
        class_pairs = bytearray(char_classes[:-1] * len(_KINDS) + char_classes[1:])
        is_split = np.frombuffer(
            class_pairs.translate(self.splits.tobytes().ljust(256, b"\0")), bool
        )
        return np.append(is_split & ~is_utf8_continuation(data[1:]), False)


class TokenLengthTable:
    """A read-only hash table from distinct pre-tokens to their lengths in tokens.

    Uses open addressing over three flat arrays, with about 16 bytes of overhead per entry. Lookups
    are vectorized, and every match is verified byte for byte.
    """

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray):
        self._pretokens = pretokens.cast(pa.binary())
        self._lengths = lengths.astype(np.int32)
        self._slots = np.full(2 * len(pretokens) + 1, -1, np.int32)
        pending = np.arange(len(pretokens))
        slots = self._homes(pretokens)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            has_collision = self._slots[slots] != pending
            pending = pending[has_collision]
            slots = (slots[has_collision] + 1) % len(self._slots)

    def __len__(self) -> int:
        return len(self._pretokens)

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's length in tokens, or -1 if it is not in the table."""
        lengths = np.full(len(pretokens), -1)
        pending = np.arange(len(pretokens))
        slots = self._homes(pretokens)
        while (is_occupied := self._slots[slots] >= 0).any():
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            entries = self._slots[slots]
            is_hit = np.asarray(
                pc.equal(self._pretokens.take(entries), pretokens.take(pending))
            )
            lengths[pending[is_hit]] = self._lengths[entries[is_hit]]
            pending = pending[~is_hit]
            slots = (slots[~is_hit] + 1) % len(self._slots)
        return lengths

    def _homes(self, pretokens: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(pretokens)
        hashes = span_fingerprints(data, offsets[:-1], offsets[1:])
        return (hashes % np.uint64(len(self._slots))).view(np.int64)


def _classify_char(character: str) -> int:
    """Return the character's class, or `_OTHER` if old and new Unicode versions disagree on it.

    Regex engines differ in which Unicode version they use.
    """
    if character in string.digits:
        return _DIGIT
    for char_class in (_APOSTROPHE, _SPACE):
        if character in _EXAMPLE_CHARS_BY_CLASS[char_class]:
            return char_class
    categories = (
        unicodedata.ucd_3_2_0.category(character)[0]
        + unicodedata.category(character)[0]
    )
    return {"LL": _LETTER, "PP": _MARK, "SS": _MARK}.get(categories, _OTHER)
