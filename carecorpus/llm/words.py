"""Word tokenization for blocks of texts, and 64-bit fingerprints of words and word sequences.

A word is a maximal run of characters other than ASCII whitespace.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carecorpus.llm.arrays import flatten_bytes, iter_chunk_slices

WINDOW_BYTES = 2**18

_WHITESPACE_RE = re.compile(rb"[\x20\x09-\x0D]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 16


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def fingerprint(fields: Iterable[np.ndarray]) -> np.ndarray:
    """Return one fingerprint per tuple of 64-bit integers, given one array per field."""
    first, *rest = fields
    combined = splitmix64(first)
    for field in rest:
        combined = splitmix64(combined ^ field.view(np.uint64))
    return combined


def window_fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint the sliding window of `width` hashes that starts at each position."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined[:-shift] += hashes[shift:]
    for chunk in iter_chunk_slices(len(combined)):
        combined[chunk] = splitmix64(combined[chunk])
    return combined


def salt_per_list(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt fingerprints with their list index, so equal values match only within the same list."""
    salted = np.repeat(splitmix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    for chunk in iter_chunk_slices(len(salted)):
        salted[chunk] = splitmix64(salted[chunk] ^ hashes[chunk])
    return salted


def is_duplicated(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate fingerprints. Sorting uses far less memory than a full table."""
    sorted_hashes = np.sort(hashes)
    duplicates = pd.Index(
        pd.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    del sorted_hashes
    return duplicates.get_indexer(hashes) >= 0


def span_fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one fingerprint per byte span. Short spans are read as two integers to avoid a loop."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(_SHORT_SPAN_BYTES, np.uint8)])
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    low = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = splitmix64(low + lengths.view(np.uint64) * _HASH_MULTIPLIER)
    wide_idx = np.flatnonzero(lengths > 8)
    high = uint64_view[starts[wide_idx] + 8] & _LOW_BYTE_MASKS.take(
        lengths[wide_idx] - 8, mode="clip"
    )
    hashes[wide_idx] = splitmix64(hashes[wide_idx] ^ high)
    long_idx = wide_idx[lengths[wide_idx] > _SHORT_SPAN_BYTES]
    view = memoryview(padded)
    spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = [
        xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans
    ]
    return hashes


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one buffer, each terminated by a line feed, and their byte offsets."""
    empty = pa.scalar("", texts.type)
    line_feed = pa.scalar("\n", texts.type)
    return flatten_bytes(pc.binary_join_element_wise(texts, empty, line_feed))


def is_byte_in(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in `values`, which should be a small set."""
    mask = np.zeros(data.shape, bool)
    for byte in values:
        mask |= data == byte
    return mask


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def fingerprint_lowercase_words(
    texts: pa.Array, window_bytes: int = WINDOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint of every ASCII-lowercased word and the word offsets of each text.

    Bytes are processed in windows that end at whitespace, so only the output grows with text size.
    """
    data, byte_offsets = to_terminated_bytes(pc.ascii_lower(texts))
    hashes = [np.zeros(0, np.uint64)]
    offsets = np.zeros_like(byte_offsets)
    start = 0
    while start < len(data):
        end = _WHITESPACE_RE.search(
            data.data, min(start + window_bytes, len(data) - 1)
        ).end()
        starts, ends = _find_word_spans(data[start:end])
        hashes.append(span_fingerprints(data[start:end], starts, ends))
        offsets += np.searchsorted(starts, byte_offsets - start)
        start = end
    return np.concatenate(hashes), offsets


def _find_word_spans(data: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of the words in `data`, which must end with whitespace."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()


@dataclass(frozen=True)
class WordSpans:
    """The words of a block of texts, as spans into the buffer from `to_terminated_bytes`."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words."""
        data, byte_offsets = to_terminated_bytes(texts)
        starts, ends = _find_word_spans(data)
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def fingerprints(self) -> np.ndarray:
        """Return one fingerprint per word."""
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk in iter_chunk_slices(len(hashes)):
            starts = self.starts[chunk]
            ends = self.ends[chunk]
            first, last = starts[0], ends[-1]
            hashes[chunk] = span_fingerprints(
                self.data[first:last], starts - first, ends - first
            )
        return hashes
