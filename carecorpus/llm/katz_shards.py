"""Per-task computations for a Katz backoff model (Katz, 1987). `katz` runs these steps in Spark.

N-grams and histories are arrays indexed by (position, item), earliest word first. Shorter histories
are left-padded with `NO_WORD`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carecorpus.llm.blocks import Columns
from carecorpus.llm.parcels import (
    ShuffleRoute,
    unpack_columns,
    combined,
    compute_in_chunks,
    pack_columns,
    assign_shards,
    stack_fields,
    sum_by_key,
    concat_parcels,
    unpack_records,
)
from carecorpus.llm.tries import SuffixTrie
from carecorpus.llm.vocabulary import (
    END,
    LOG_UNIT,
    NO_WORD,
    START,
    TokenCodes,
    to_log_units,
)
from carecorpus.llm.words import splitmix64

# Discounted counts are fixed-point multiples of 1 / COUNT_SCALE, so that their sums are exact.
COUNT_SCALE = 2**16
# Deducted even from counts above k; otherwise a history with only such counts could not back off.
RESERVED_MASS = 1 / 64

# A shard emits its sums in this many chunks, each for a subset of the destination shards.
_NUM_SEND_CHUNKS = 4


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[int]:
    """Return the scaled deductions for counts 0 to k and above k, given n(0) to n(k + 1).

    Katz's discount rescales the Good-Turing estimates so that counts above k need no discounting.
    If the counts are too sparse or irregular to give a valid discount, 0.5 is deducted instead.
    """
    n, k = count_of_counts, len(count_of_counts) - 2
    correction = (k + 1) * n[k + 1] / n[1] if n[1] else 1
    deductions = [0.0]
    for r in range(1, k + 1):
        is_defined = n[r] and correction < 1
        ratio = (
            ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
            if is_defined
            else 0
        )
        deduction = r * (1 - ratio)
        deductions.append(
            deduction if RESERVED_MASS <= deduction <= r - RESERVED_MASS else 0.5
        )
    return [
        round(deduction * COUNT_SCALE) for deduction in [*deductions, RESERVED_MASS]
    ]


@dataclass(frozen=True)
class ShardLayout:
    """Partitions n-grams and histories by their last two words, or by the last if it is rare.

    All suffixes of an item therefore share its shard, except for a single frequent word, whose
    count is available to every task. Two codes below `hot_words` form a hot pair, such as "of the".
    To avoid skew, n-grams that end in a hot pair are partitioned by their last three words, and the
    pair's count is also available to every task.
    """

    order: int
    route: ShuffleRoute
    codes: Callable[[], TokenCodes]
    hot_words: int

    @property
    def shards(self) -> int:
        """The number of shards per table, excluding replicas."""
        return self.route.shards

    def home(self, words: np.ndarray) -> np.ndarray:
        """Return the home shard of each n-gram or history."""
        last = words[-1]
        previous = (
            words[-2] * self.codes().is_frequent(last)
            if len(words) > 1
            else np.uint64(0)
        )
        keys = splitmix64(last ^ previous << np.uint64(32))
        if len(words) == self.order > 2:
            hot_indices, _ = self.hot_cells(words[-2:])
            keys[hot_indices] = splitmix64(keys[hot_indices] ^ words[-3, hot_indices])
        return assign_shards(keys, self.shards)

    def hot_cells(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot pairs and their cells in the flattened hot-pair matrix."""
        hot_indices = np.flatnonzero(np.maximum(*pairs) < self.hot_words)
        first_words, second_words = pairs.take(hot_indices, axis=1).view(np.int64)
        return hot_indices, first_words * self.hot_words + second_words

    def add_up(
        self, parcels: pa.ChunkedArray, num_words: int, num_values: int
    ) -> tuple[SuffixTrie, list[np.ndarray]]:
        """Group records by word sequence, returning a trie and the sums of each value field.

        The parcels are read twice, so that their values use no memory while the trie is built.
        """
        trie, nodes = SuffixTrie.build(
            unpack_records(parcels, num_words), len(self.codes().counts)
        )
        sums = np.zeros((num_values, len(trie.levels[-1])), np.uint64)
        for columns in unpack_columns(parcels):
            for total, field in zip(sums, columns[num_words:]):
                np.add.at(total, nodes[: len(field)], field)
            nodes = nodes[len(columns[0]) :]
        return trie, list(sums)

    def read(
        self, shard_data: pa.ChunkedArray, num_levels: int
    ) -> tuple[SuffixTrie, list[np.ndarray]]:
        """Deserialise a stored shard's trie and value columns; all are empty if it has no row."""
        empty_columns = [np.zeros(0, np.uint64)] * (2 * self.order + 1)
        columns = next(unpack_columns(shard_data), empty_columns)
        trie = SuffixTrie.from_columns(
            columns[: num_levels + 1], len(self.codes().counts)
        )
        return trie, columns[num_levels + 1 :]

    def count_block(self, _: np.ndarray, texts: pa.Array) -> Columns:
        """Count the distinct n-grams in a block of texts and route them to their home shards."""
        ngram_chunks = (ngrams for ngrams, _ in self.codes().ngrams(texts, self.order))
        counted = (
            combined(ngrams, [np.ones(ngrams.shape[1], np.uint8)])
            for ngrams in ngram_chunks
        )
        return concat_parcels(
            self.route.deal(chunk, compute_in_chunks(self.home, chunk[:-1]))
            for chunk in counted
        )

    def merge_counts(
        self, discount_threshold: int, shard: int, parcels: pa.ChunkedArray
    ) -> Columns:
        """Build a shard's row of the n-gram table, with n(0) to n(k + 1) for each order from 2.

        A shard has only partial counts for hot pairs, so these are excluded from the histograms and
        returned separately.
        """
        codes, (trie, counts) = self.codes(), self.add_up(parcels, self.order, 1)
        for order in range(self.order, 1, -1):
            counts.insert(0, trie.sums(order - 1, trie.parents(order), counts[0]))
        counts[0] = codes.overlay(trie.sequences(1)[0], codes.counts, counts[0])
        hot_indices, cells = self.hot_cells(trie.sequences(2))
        num_bins = discount_threshold + 2
        complete_counts = [np.delete(counts[1], hot_indices), *counts[2:]]
        histograms = [
            np.bincount(c[c < num_bins].view(np.int64), minlength=num_bins)
            for c in complete_counts
        ]
        parcel = pack_columns([*trie.columns(), *counts])
        load = int(counts[-1].sum())
        partial_counts = counts[1][hot_indices].view(np.int64)
        return (
            [shard],
            [parcel],
            [load],
            [np.concatenate(histograms)],
            [cells],
            [partial_counts],
        )


class HotPairs(NamedTuple):
    """Each hot pair's total count and the first shard with a partial count, indexed by cell."""

    counts: np.ndarray
    first_shards: np.ndarray


@dataclass(frozen=True)
class KatzEstimator:
    """Estimates backoff weights from corpus totals and deductions indexed by (order - 1, count)."""

    layout: ShardLayout
    tokens: int
    distinct_tokens: int
    deductions: np.ndarray
    unseen_mass: float
    hot_pairs: Callable[[], HotPairs]

    def deduction(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the amount deducted from each count, scaled by `COUNT_SCALE`."""
        return self.deductions[order - 1].take(counts.view(np.int64), mode="clip")

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts, scaled by `COUNT_SCALE`."""
        return counts * np.uint64(COUNT_SCALE) - self.deduction(order, counts)

    def sum_by_history(self, shard: int, parcels: pa.ChunkedArray) -> Columns:
        """Aggregate an n-gram shard by history and route the sums to each history's home shard.

        The sums cover the next words' counts, deductions, and discounted counts one order lower.
        """
        layout = self.layout
        trie, counts_by_order = layout.read(parcels, layout.order)
        hot_indices, cells = layout.hot_cells(trie.sequences(2))
        counts_by_order[1][hot_indices] = self.hot_pairs().counts[cells]
        owned_by_other_shard = hot_indices[
            self.hot_pairs().first_shards[cells] != shard
        ]

        def route_sums(order: int) -> Iterator[Columns]:
            padding = (layout.order - order, 0), (0, 0)
            histories = np.pad(trie.sequences(order, order - 1), padding)
            chunk_ids = compute_in_chunks(
                lambda words: np.int8(layout.home(words) % _NUM_SEND_CHUNKS), histories
            )
            if order == 2:
                chunk_ids[owned_by_other_shard] = -1
            for chunk_id in range(_NUM_SEND_CHUNKS):
                nodes = np.flatnonzero(chunk_ids == chunk_id)
                counts = counts_by_order[order - 1].take(nodes)
                lower_counts = counts_by_order[order - 2].take(
                    trie.parents(order).take(nodes)
                )
                values = (
                    counts,
                    self.deduction(order, counts),
                    self.discounted(order - 1, lower_counts),
                )
                sums = combined(histories.take(nodes, axis=1), values)
                yield layout.route.deal(sums, layout.home(sums[: len(histories)]))

        return concat_parcels(
            routed
            for order in range(2, layout.order + 1)
            for routed in route_sums(order)
        )

    def weigh_histories(self, shard: int, parcels: pa.ChunkedArray) -> Columns:
        """Build a shard's row of the history table: each history's count and backoff weight.

        The weight is the probability mass freed by discounting, divided by the mass that the next
        shorter history assigns to words not seen after this one. This makes the probabilities sum
        to one.
        """
        max_length = self.layout.order - 1
        codes = self.layout.codes()
        trie, (totals, freed_mass, lower_seen_mass) = self.layout.add_up(
            parcels, max_length, 3
        )
        histories = trie.sequences(max_length)
        lengths = (histories != NO_WORD).sum(axis=0, dtype=np.int8)

        def lookup_lower_totals(words: np.ndarray) -> np.ndarray:
            suffix_lengths = (words != NO_WORD).sum(axis=0) - 1
            counts = codes.overlay(words[-1], codes.counts, 0)
            local_indices = np.flatnonzero(
                (suffix_lengths > 1) | ~codes.is_frequent(words[-1])
            )
            *_, (found, nodes) = trie.find(
                _truncate_histories(
                    words[:, local_indices], suffix_lengths[local_indices]
                )
            )
            counts[local_indices[found]] = totals[nodes]
            counts[suffix_lengths == 0] = self.tokens
            return counts

        lower_totals = compute_in_chunks(lookup_lower_totals, histories)
        lower_unseen_mass = lower_totals * np.uint64(COUNT_SCALE) - lower_seen_mass
        weights = _zigzag_encode(
            to_log_units(
                np.log10(freed_mass / totals * lower_totals / lower_unseen_mass)
            )
        )
        is_frequent = (lengths == 1) & codes.is_frequent(histories[-1])
        frequent_columns = histories[-1][is_frequent], weights[is_frequent]
        load = int(totals[lengths == max_length].sum())
        return (
            [shard],
            [pack_columns([*trie.columns(), totals, weights])],
            [load],
            [pack_columns(frequent_columns)],
        )


@dataclass(frozen=True)
class ShardReplicas:
    """The replica count of each shard of a table. Replica c of shard s has id s + c * shards.

    For large inputs, replica n is repeated under `repeats` consecutive ids from n * `repeats`.
    """

    copies: Callable[[], np.ndarray]
    repeats: int
    route: ShuffleRoute

    def choose(self, home_shards: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Select a replica of each home shard by hashing the document id."""
        replica_counts = self.copies()
        hashes = (splitmix64(doc_ids) >> np.uint64(33)).view(np.int64)
        replica_ids = home_shards + len(replica_counts) * (
            (hashes * replica_counts.take(home_shards)) >> 31
        )
        return (
            replica_ids * self.repeats + hashes % self.repeats
            if self.repeats > 1
            else replica_ids
        )


@dataclass(frozen=True)
class KatzScorer:
    """Scores each token on its n-gram's shard and, if it must back off, on its history's shard.

    Without backoff, a token's probability is its discounted count divided by its history's count.
    That history is a suffix of the previous token's n-gram, so each token applies the next token's
    denominator in advance, and the end marker applies the first token's. A token that backs off
    reverses that division.
    """

    estimator: KatzEstimator
    gram_replicas: ShardReplicas
    history_replicas: ShardReplicas
    frequent_weights: Callable[[], np.ndarray]
    to_documents: ShuffleRoute

    def send_tokens(self, doc_ids: np.ndarray, texts: pa.Array) -> Columns:
        """Route each token to the n-gram table as an (n-gram, document id) record."""
        layout = self.estimator.layout
        return concat_parcels(
            self._send(
                stack_fields(ngrams, np.repeat(doc_ids, sizes)),
                layout.order,
                self.gram_replicas,
            )
            for ngrams, sizes in layout.codes().ngrams(texts, layout.order)
        )

    def match(
        self, _: int, parcels: pa.ChunkedArray, shard_data: pa.ChunkedArray
    ) -> Columns:
        """Find each token's longest observed n-gram, and forward the tokens that must back off as
        (history, order, count, document id). Per-document sums are forwarded on negative shard ids.
        """
        estimator = self.estimator
        layout = self.estimator.layout
        codes, (trie, counts_by_order) = layout.codes(), layout.read(
            shard_data, layout.order
        )

        def find_longest_match(tokens: np.ndarray) -> np.ndarray:
            words = tokens[-2]
            counts = np.zeros((layout.order, len(words)), np.uint64)
            for level, (found, nodes) in enumerate(trie.find(tokens[:-1])):
                counts[level, found] = counts_by_order[level].take(nodes)
            counts[0] = codes.overlay(words, codes.counts, counts[0])
            hot_indices, cells = layout.hot_cells(tokens[-3:-1])
            counts[1, hot_indices] = estimator.hot_pairs().counts[cells]
            discounted = np.where(
                counts[-1], estimator.discounted(layout.order, counts[-1]), COUNT_SCALE
            )
            next_history_counts = np.where(
                words == END, codes.counts[START], counts[-2]
            )
            costs = _log_count(next_history_counts) - to_log_units(
                np.log10(discounted / COUNT_SCALE)
            )
            orders = (counts > 0).sum(axis=0)
            return stack_fields(
                orders, counts[orders - 1, np.arange(len(orders))], costs
            )

        tokens = unpack_records(parcels, layout.order + 1)
        orders, match_counts, costs = compute_in_chunks(find_longest_match, tokens)
        sums, shards = self._by_document(tokens[-1], costs)
        fields = (*tokens[:-2], orders, match_counts, tokens[-1])
        needs_backoff = orders < layout.order
        backoff_tokens = stack_fields(*(field[needs_backoff] for field in fields))
        replicas = self.history_replicas
        routed = replicas.route.deal(sums, ~shards), self._send(
            backoff_tokens, layout.order - 1, replicas
        )
        return concat_parcels(routed)

    def evaluate(
        self, shard: int, parcels: pa.ChunkedArray, shard_data: pa.ChunkedArray
    ) -> Columns:
        """Apply the backoff recursion to each token, and route the summed costs by document."""
        if shard < 0:
            return self.to_documents.deal(*self._by_document(*_unpack_costs(parcels)))
        layout = self.estimator.layout
        codes = layout.codes()
        max_length = layout.order - 1
        trie, columns = layout.read(shard_data, max_length)

        def lookup_history(
            tokens: np.ndarray, length: int
        ) -> tuple[np.ndarray, np.ndarray]:
            *_, (found, nodes) = trie.find(
                _truncate_histories(tokens[:max_length], length)
            )
            totals, weights = np.zeros((2, tokens.shape[1]), np.uint64)
            totals[found], weights[found] = columns[0].take(nodes), columns[1].take(
                nodes
            )
            if length == 1:
                totals = codes.overlay(tokens[max_length - 1], codes.counts, totals)
                weights = codes.overlay(
                    tokens[max_length - 1], self.frequent_weights(), weights
                )
            return totals, _zigzag_decode(weights) / LOG_UNIT

        def compute_costs(tokens: np.ndarray) -> np.ndarray:
            preapplied_costs = _log_count(lookup_history(tokens, max_length)[0])
            return (
                -to_log_units(self._log_chance(lookup_history, tokens, layout.order))
                - preapplied_costs
            )

        tokens = unpack_records(parcels, max_length + 3)
        return self.to_documents.deal(
            *self._by_document(tokens[-1], compute_in_chunks(compute_costs, tokens))
        )

    @staticmethod
    def total_scores(_: int, parcels: pa.ChunkedArray) -> Columns:
        """Return each document's id and total log probability."""
        doc_ids, costs = sum_by_key(stack_fields(*_unpack_costs(parcels)), 1).view(
            np.int64
        )
        return doc_ids, -costs / LOG_UNIT

    def _log_chance(
        self, lookup_history: Callable, tokens: np.ndarray, order: int
    ) -> np.ndarray:
        """Compute log probabilities with Katz's backoff recursion.

        As a nested function, this would form a reference cycle that keeps the shard in memory.
        """
        estimator = self.estimator
        is_seen = tokens[-3] == order
        counts = tokens[-2]
        if order == 1:
            totals = np.full(len(counts), estimator.tokens)
            unseen_prob = estimator.unseen_mass / max(estimator.distinct_tokens, 1)
            log_probs = np.full(len(counts), np.log10(unseen_prob))
        else:
            totals, log_probs = lookup_history(tokens, order - 1)
            backoff_tokens = tokens.compress(~is_seen, axis=1)
            log_probs[~is_seen] += self._log_chance(
                lookup_history, backoff_tokens, order - 1
            )
        discounted = estimator.discounted(order, counts[is_seen]) / COUNT_SCALE
        log_probs[is_seen] = np.log10(discounted / totals[is_seen])
        return log_probs

    def _send(
        self, tokens: np.ndarray, num_words: int, replicas: ShardReplicas
    ) -> Columns:
        get_home_shards = self.estimator.layout.home
        shards = compute_in_chunks(
            lambda chunk: replicas.choose(
                get_home_shards(chunk[:num_words]), chunk[-1]
            ),
            tokens,
        )
        return replicas.route.deal(tokens, shards)

    def _by_document(
        self, doc_ids: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_ids, sums = sum_by_key(stack_fields(doc_ids, costs), 1).view(np.int64)
        return stack_fields(doc_ids, _zigzag_encode(sums)), assign_shards(
            splitmix64(doc_ids), self.to_documents.shards
        )


def _unpack_costs(parcels: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, costs = unpack_records(parcels, 2)
    return doc_ids, _zigzag_decode(costs)


def _log_count(counts: np.ndarray) -> np.ndarray:
    return to_log_units(np.log10(np.maximum(counts, 1)))


def _truncate_histories(histories: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return histories * (np.arange(len(histories), 0, -1)[:, None] <= lengths)


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Zigzag-encode signed integers so that small negative values stay compact."""
    return ((values << 1) ^ (values >> 63)).view(np.uint64)


def _zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(1)).view(np.int64) ^ -(values & np.uint64(1)).view(
        np.int64
    )
