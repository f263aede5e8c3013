"""Corpus token counts, dictionary encoding of frequent words, and a unigram baseline.

A text is tokenized into its words, with ASCII letters lowercased, followed by an end-of-text token.
Each word is identified by a 63-bit fingerprint.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carecorpus.frames import aggregate
from carecorpus.functions.batches import cache_per_worker
from carecorpus.functions.sql import literal
from carecorpus.llm.arrays import (
    KeyGroups,
    count_per_list,
    list_array,
    lengths_to_offsets,
    ranges,
    iter_chunk_slices,
    sum_per_list,
)
from carecorpus.llm.blocks import Columns, lean_actions, map_documents
from carecorpus.llm.documents import select_deduplicated_texts
from carecorpus.llm.words import fingerprint_lowercase_words
from carecorpus.storage import materialize

NO_WORD, START, END = range(3)
FREQUENT_WORDS = 2**20
STRETCH_TOKENS = 2**20
# Logarithms are summed in fixed point (units of 1 / LOG_UNIT) so sums do not depend on row order.
LOG_UNIT = 2**32

_WORD_BIT = np.uint64(2**63)
_COUNTS = "token bigint, count bigint"


class TokenCodes:
    """Encodes special tokens and frequent words as dense ids from 0, other words as fingerprints.

    Ids are looked up in an open-addressing hash table. `NO_WORD`, which never occurs in a text,
    marks an empty slot.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        self._tokens, self.counts = tokens, counts
        self._slots = np.zeros(2 << len(tokens).bit_length(), np.int32)
        # Insert the most frequent tokens first so they are found on the first probe.
        for pending in np.array_split(np.arange(NO_WORD + 1, len(tokens)), 64):
            probe = 0
            while len(pending):
                slots = self._slot(tokens[pending], probe)
                is_free = self._slots[slots] == NO_WORD
                self._slots[slots[is_free]] = pending[is_free]
                pending = pending[self._slots[slots] != pending]
                probe = probe + 1

    def is_frequent(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the codes that are dense ids rather than fingerprints."""
        return codes < len(self.counts)

    def overlay(
        self, codes: np.ndarray, values_by_id: np.ndarray, defaults: np.ndarray
    ) -> np.ndarray:
        """Look up dense ids in `values_by_id`, falling back to `defaults` for all other codes."""
        values = values_by_id.take(codes.view(np.int64), mode="clip")
        return np.where(self.is_frequent(codes), values, defaults)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes of all tokens and the token offsets of each text."""
        tokens, offsets = _tokens(texts)
        for chunk in iter_chunk_slices(len(tokens)):
            tokens[chunk] = self._codes_of(tokens[chunk])
        return tokens, offsets

    def ngrams(
        self, texts: pa.Array, order: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram ending at each token, indexed by (position, token), and counts per text.

        N-grams are yielded in chunks of bounded size, so a very long text spans several chunks.
        """
        codes, offsets = self.encode(texts)
        codes = np.pad(codes, (order - 1, 0))
        for start in range(0, offsets[-1], STRETCH_TOKENS):
            end = min(start + STRETCH_TOKENS, offsets[-1])
            grams = np.stack(
                [codes[start + position : end + position] for position in range(order)]
            )
            for lag in range(1, order):
                leading = ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))
                grams[
                    -1 - lag, leading[(leading >= start) & (leading < end)] - start
                ] = START
            yield grams, np.diff(offsets.clip(start, end))

    def _codes_of(self, tokens: np.ndarray) -> np.ndarray:
        ids = self._slots.take(self._slot(tokens, 0))
        probe = 0
        pending = np.flatnonzero(self._is_another(ids, tokens))
        while len(pending):
            probe += 1
            ids[pending] = self._slots.take(self._slot(tokens[pending], probe))
            pending = pending[self._is_another(ids[pending], tokens[pending])]
        return np.where(ids == NO_WORD, tokens, ids.view(np.uint32))

    def _slot(self, tokens: np.ndarray, probe: int) -> np.ndarray:
        return (tokens.view(np.int64) + probe) & (len(self._slots) - 1)

    def _is_another(self, ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (ids != NO_WORD) & (self._tokens.take(ids) != tokens)


@dataclass(frozen=True)
class Vocabulary:
    """The full `(token, count)` table, plus the bounded subset that is shipped to every task."""

    table: DataFrame
    count_of_counts: dict[int, int]
    numbered: int
    codes: Callable[[], TokenCodes]

    @classmethod
    def count(
        cls, texts: DataFrame, path: str, frequent_words: int = FREQUENT_WORDS
    ) -> Self:
        """Count the tokens of all `(doc_id, text)` rows and write them to a new table at `path`."""

        def count_block(_: np.ndarray, block: pa.Array) -> Columns:
            groups = KeyGroups(_tokens(block)[0])
            return groups.keys.view(np.int64), groups.sizes()

        partial_counts = map_documents(texts, count_block, _COUNTS)
        aggregate(partial_counts, ["token"], count="sum(count)").write.parquet(path)
        return cls.load(texts.sparkSession, path, frequent_words)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, frequent_words: int = FREQUENT_WORDS
    ) -> Self:
        """Read a stored table and assign dense ids to at most `frequent_words` of its top words."""
        table = spark.read.schema(_COUNTS).parquet(path)
        # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
        histogram = dict(aggregate(table, ["count"], tokens="count(*)").collect())
        counts = sorted(histogram, reverse=True)
        cumulative_words = np.cumsum([histogram[count] for count in counts])
        cutoff = next(
            (
                c
                for c, num_words in zip(counts, cumulative_words)
                if num_words > frequent_words
            ),
            0,
        )
        top = table.filter(f"count > {cutoff} OR token = {END}").toArrow()
        top = top.sort_by([("count", "descending"), ("token", "ascending")])
        tokens, counts = (column.to_numpy().view(np.uint64) for column in top.columns)
        num_texts = int(counts[tokens == END].sum())
        counts = np.append(
            np.array([0, num_texts, num_texts], np.uint64), counts[tokens != END]
        )
        tokens = np.append(
            np.array([NO_WORD, START, END], np.uint64), tokens[tokens != END]
        )
        get_codes = cache_per_worker(lambda: TokenCodes(tokens, counts))
        return cls(table, histogram, len(tokens), get_codes)

    @property
    def tokens(self) -> int:
        """The total number of tokens in the corpus."""
        return sum(
            count * num_tokens for count, num_tokens in self.count_of_counts.items()
        )

    @property
    def distinct_tokens(self) -> int:
        """The number of distinct tokens in the corpus."""
        return sum(self.count_of_counts.values())


def to_log_units(logarithms: np.ndarray) -> np.ndarray:
    """Convert logarithms to fixed-point integers in units of 1 / `LOG_UNIT`."""
    return np.rint(logarithms * LOG_UNIT).astype(np.int64)


def score_unigrams(
    documents: DataFrame, vocabulary: Vocabulary, alpha: float = 0.1
) -> DataFrame:
    """Corpus operator: return `(doc_id, n_tokens, n_known, base_score)` with additive smoothing.

    A token with count c adds log10((c + alpha) / (N + alpha * (V + 1))) to `base_score`, given
    N total and V distinct tokens. A null or empty text consists of only the end-of-text token.
    """
    get_codes = vocabulary.codes
    denominator = vocabulary.tokens + alpha * (vocabulary.distinct_tokens + 1)

    def score_frequent_tokens(doc_ids: np.ndarray, texts: pa.Array) -> Columns:
        tokens, offsets = get_codes().encode(texts)
        is_rare = ~get_codes().is_frequent(tokens)
        counts = get_codes().overlay(tokens, get_codes().counts, 0)
        scores = to_log_units(np.log10((counts + alpha) / denominator)) * ~is_rare
        rare_offsets = lengths_to_offsets(count_per_list(is_rare, offsets))
        rare_tokens = list_array(tokens[is_rare].view(np.int64), rare_offsets)
        known_counts = count_per_list(counts > 0, offsets)
        return (
            doc_ids,
            np.diff(offsets),
            known_counts,
            sum_per_list(scores, offsets),
            rare_tokens,
        )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, score bigint, rare array<bigint>"
    texts = select_deduplicated_texts(documents)
    with lean_actions(documents.sparkSession):
        frequent_scores = materialize(
            map_documents(texts, score_frequent_tokens, schema), "unigram-scores"
        )
    rare_tokens = frequent_scores.selectExpr("doc_id", "explode(rare) AS token")
    probability = f"(coalesce(count, 0) + {literal(alpha)}) / {literal(denominator)}"
    score = f"bigint(rint(log10({probability}) * {LOG_UNIT}))"
    rare_scores = rare_tokens.join(vocabulary.table, "token", "left").selectExpr(
        "doc_id", "0L AS n_tokens", "bigint(count IS NOT NULL) AS n_known", score
    )
    return aggregate(
        frequent_scores.drop("rare").union(rare_scores),
        ["doc_id"],
        n_tokens="sum(n_tokens)",
        n_known="sum(n_known)",
        base_score=f"sum(score) / {LOG_UNIT}",
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = fingerprint_lowercase_words(texts)
    words |= _WORD_BIT
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))
