"""Tests for windowed word, shingle and line processing, including peak memory on long texts."""

import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from carecorpus.llm.line_signals import LineStats
from carecorpus.llm.shingles import ShingleSets
from carecorpus.llm.vocabulary import TokenCodes
from carecorpus.llm.words import WordSpans, fingerprint_lowercase_words
from tests.llm.support import EDGE_CASE_TEXTS, prose, split_words
from tests.support import random_texts

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + random_texts(
    ["a ", "A ", "b\n", "é", " "], 200, 40
)
EMPTY_VOCAB_CODES = TokenCodes(np.arange(3, dtype=np.uint64), np.zeros(3, np.uint64))


@pytest.mark.parametrize("window_bytes", [0, 1, 7, 100, 10**6])
def test_word_fingerprints_are_independent_of_window_size(window_bytes):
    fingerprints, offsets = fingerprint_lowercase_words(pa.array(TEXTS), window_bytes)
    reference_spans = WordSpans.of(
        pa.array([" ".join(split_words(text, lower=True)) for text in TEXTS])
    )
    assert fingerprints.tolist() == reference_spans.fingerprints().tolist()
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in TEXTS]


@pytest.mark.parametrize("width", [1, 2, 5])
@pytest.mark.parametrize(
    "texts", [TEXTS, [""], ["one"]], ids=["many", "empty", "one word"]
)
def test_shingles_are_deduplicated_per_text(texts, width):
    shingle_sets = ShingleSets.of(pa.array(texts), width)
    for text, (start, end) in zip(texts, pairwise(shingle_sets.offsets), strict=True):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        distinct_count = len({tuple(words[i : i + width]) for i in starts})
        assert (
            end - start == len(set(shingle_sets.shingles[start:end])) == distinct_count
        )


@pytest.mark.parametrize(
    ("measure", "bytes_per_byte"),
    [
        (LineStats.of, 9),
        (lambda texts: ShingleSets.of(texts, 5), 5),
        (EMPTY_VOCAB_CODES.encode, 4),
    ],
    ids=["lines", "shingles", "tokens"],
)
@pytest.mark.parametrize("space", [" ", ""], ids=["prose", "no spaces"])
def test_peak_memory_is_a_small_multiple_of_text_size(measure, bytes_per_byte, space):
    texts = pa.array([prose(600_000, 0).replace(" ", space)])
    tracemalloc.start()
    try:
        measure(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < bytes_per_byte * texts.nbytes
