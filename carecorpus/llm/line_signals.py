"""Compute per-line text statistics and the features derived from them."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from carecorpus.llm.arrays import (
    KeyGroups,
    count_per_list,
    offsets_to_parent_indices,
    sum_per_list,
)
from carecorpus.llm.words import (
    WordSpans,
    fingerprint,
    is_byte_in,
    is_utf8_continuation,
    is_duplicated,
    salt_per_list,
    span_fingerprints,
    window_fingerprints,
)

SYMBOLS = b"#*$%&|<>"
SENTENCE_TERMINATORS = b".?!\"')"
REPEAT_WINDOW_WORDS = 8
SHORT_WORD_BYTES = 3

FEATURE_NAMES = (
    "bias",
    "shortness",
    "symbols per word",
    "exclamation marks per word",
    "share of capitals",
    "share of digits",
    "share of short words",
    "share of words equal to the one before",
    "share of words in repeated windows",
    "mean word length",
    "equals an earlier line",
    "shortness, if it does not end like a sentence",
)


@dataclass(frozen=True)
class LineStats:
    """Statistics with one entry per non-blank line; `offsets` delimits the lines of each text."""

    offsets: np.ndarray
    number: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    exclamations: np.ndarray
    capitals: np.ndarray
    digits: np.ndarray
    short_words: np.ndarray
    echoed_words: np.ndarray
    repeated_words: np.ndarray
    is_duplicate: np.ndarray
    ends_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split a batch of texts on line feeds and compute statistics for each non-blank line."""
        words = WordSpans.of(texts)
        data, (equals_previous, in_repeated_ngram) = words.data, _find_repetitions(
            words
        )
        word_bytes = words.ends - words.starts
        line_starts = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        nonblank_lines = np.flatnonzero(
            np.diff(np.searchsorted(words.starts, line_starts))
        )
        starts = line_starts[nonblank_lines]
        ends = line_starts[nonblank_lines + 1] - 1
        # Only whitespace separates non-blank lines, so each range can extend to the next start.
        byte_bounds = np.append(starts, len(data))
        word_bounds = np.searchsorted(words.starts, byte_bounds)
        offsets = np.searchsorted(starts, words.byte_offsets)
        text_indices = offsets_to_parent_indices(offsets)

        is_duplicate = np.ones(len(starts), bool)
        line_groups = KeyGroups(
            fingerprint([text_indices, span_fingerprints(data, starts, ends)])
        )
        is_duplicate[line_groups.firsts()] = False
        continuation_bytes = count_per_list(is_utf8_continuation(data), byte_bounds)
        return cls(
            offsets=offsets,
            number=nonblank_lines
            - np.searchsorted(line_starts, words.byte_offsets)[text_indices],
            words=np.diff(word_bounds),
            chars=sum_per_list(word_bytes, word_bounds) - continuation_bytes,
            symbols=count_per_list(is_byte_in(data, SYMBOLS), byte_bounds),
            exclamations=count_per_list(data == ord("!"), byte_bounds),
            capitals=count_per_list(
                (data >= ord("A")) & (data <= ord("Z")), byte_bounds
            ),
            digits=count_per_list((data >= ord("0")) & (data <= ord("9")), byte_bounds),
            short_words=count_per_list(word_bytes <= SHORT_WORD_BYTES, word_bounds),
            echoed_words=count_per_list(equals_previous, word_bounds),
            repeated_words=count_per_list(in_repeated_ngram, word_bounds),
            is_duplicate=is_duplicate,
            ends_sentence=is_byte_in(
                data[words.ends[word_bounds[1:] - 1] - 1], SENTENCE_TERMINATORS
            ),
        )

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-line counts for each text."""
        return sum_per_list(counts.astype(np.int64), self.offsets)

    def features(self) -> np.ndarray:
        """Return one feature row per line, in `FEATURE_NAMES` order, with values in [0, 1]."""
        columns = [
            np.ones(len(self.words)),
            self.words**-0.5,
            self.symbols / self.words,
            self.exclamations / self.words,
            self.capitals / self.chars,
            self.digits / self.chars,
            self.short_words / self.words,
            self.echoed_words / self.words,
            self.repeated_words / self.words,
            self.chars / self.words / 20,
            self.is_duplicate,
            ~self.ends_sentence * self.words**-0.5,
        ]
        return np.minimum(np.column_stack(columns), 1)


def _find_repetitions(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of words that equal the previous word and of words in a repeated n-gram.

    Fingerprints are salted per text, so an n-gram that crosses a text boundary never repeats.
    """
    word_hashes = salt_per_list(words.fingerprints(), words.offsets)
    is_repeat_start = is_duplicated(
        window_fingerprints(word_hashes, REPEAT_WINDOW_WORDS)
    )
    in_repeated_ngram = is_repeat_start.copy()
    for shift in range(1, REPEAT_WINDOW_WORDS):
        in_repeated_ngram[shift:] |= is_repeat_start[:-shift]
    return np.append(False, word_hashes[1:] == word_hashes[:-1]), in_repeated_ngram
