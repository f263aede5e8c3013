"""A sorted-array trie of one shard's distinct word sequences, traversed from last word to first."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class SuffixTrie:
    """A trie whose level n stores distinct n-word suffixes as packed (parent node, word) keys.

    Sequences are token code arrays indexed by (position, sequence), earliest word first. Codes
    below `numbered` are stored directly in a key; the rest are encoded by their index in `rare`.
    """

    numbered: int
    rare: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def build(cls, sequences: np.ndarray, vocab_size: int) -> tuple[Self, np.ndarray]:
        """Build the trie and return it with the leaf node index of each sequence."""
        rare_codes = np.sort(sequences[sequences >= vocab_size])
        trie = cls(vocab_size, rare_codes[_is_first_occurrence(rare_codes)], [])
        nodes = np.zeros(sequences.shape[1], np.int64)
        for words in sequences[::-1]:
            keys, order = _sort_with_indices(trie._keys(nodes, words))
            is_first = _is_first_occurrence(keys)
            trie.levels.append(keys[is_first])
            nodes[order] = np.cumsum(is_first) - 1
        return trie, nodes

    @classmethod
    def from_columns(cls, columns: Sequence[np.ndarray], vocab_size: int) -> Self:
        """Deserialize a trie from the output of `columns`."""
        trie = cls(vocab_size, columns[0], [])
        for column in columns[1:]:
            column = column.view(np.int64)
            trie.levels.append(
                (np.cumsum(column & 1) - 1) << trie._word_bits | column >> 1
            )
        return trie

    def columns(self) -> list[np.ndarray]:
        """Serialize the trie, encoding each node as its word plus a first-child flag bit."""
        return [self.rare] + [
            (self._words(n) << 1 | np.diff(self.parents(n), prepend=-1)).view(np.uint64)
            for n in range(1, len(self.levels) + 1)
        ]

    def parents(self, level: int) -> np.ndarray:
        """Return the index of each node's parent, which is its suffix without the first word."""
        return self.levels[level - 1] >> self._word_bits

    def sequences(self, level: int, num_words: int | None = None) -> np.ndarray:
        """Return the sequence of each node at `level`, or only its first `num_words` words."""
        num_words = num_words or level
        words = self._words(level).view(np.uint64)
        is_rare = words >= self.numbered
        words[is_rare] = self.rare[words[is_rare] - self.numbered]
        if num_words == 1:
            return words[None]
        parent_sequences = self.sequences(level - 1, num_words - 1)
        return np.vstack([words, parent_sequences.take(self.parents(level), axis=1)])

    def sums(self, level: int, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum `values` grouped by `nodes`, returning one total for each node at `level`."""
        sums = np.zeros(len(self.levels[level - 1]), values.dtype)
        np.add.at(sums, nodes, values)
        return sums

    def find(self, sequences: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, yield the indices of sequences with a matching suffix, and their nodes."""
        matched_indices = np.arange(sequences.shape[1])
        nodes = np.zeros(sequences.shape[1], np.int64)
        for words, level_keys in zip(sequences[::-1], self.levels):
            keys, order = _sort_with_indices(
                self._keys(nodes, words.take(matched_indices))
            )
            nodes = np.searchsorted(level_keys, keys)
            is_match = np.append(level_keys, -1).take(nodes) == keys
            matched_indices = matched_indices.take(order[is_match])
            nodes = nodes[is_match]
            yield matched_indices, nodes

    @property
    def _word_bits(self) -> int:
        return (self.numbered + len(self.rare)).bit_length()

    def _words(self, level: int) -> np.ndarray:
        return self.levels[level - 1] & ((1 << self._word_bits) - 1)

    def _keys(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = codes.astype(np.int64)
        rare_positions = np.flatnonzero(codes >= self.numbered)
        rare_ids = np.searchsorted(self.rare, codes[rare_positions])
        is_known = np.append(self.rare, np.uint64(0))[rare_ids] == codes[rare_positions]
        keys[rare_positions] = self.numbered + np.where(
            is_known, rare_ids, len(self.rare)
        )
        keys |= parents << self._word_bits
        return keys


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Packs each key and index into one integer when they fit, which is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _is_first_occurrence(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]
