"""Document quality filtering based on line labels.

A linear-chain conditional random field (CRF; Lafferty et al., 2001) labels each line as content or
boilerplate, and a document is kept if enough of it is content. Unlike per-line rules, the CRF uses
neighbouring lines to label ambiguous ones.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carecorpus.llm.arrays import count_per_list, list_array, lengths_to_offsets
from carecorpus.llm.blocks import Columns, add_columns
from carecorpus.llm.documents import sample_labelled_documents, limit_to_byte_budget
from carecorpus.llm.line_signals import FEATURE_NAMES, LineStats
from carecorpus.llm.words import splitmix64

BOILERPLATE, CONTENT = 0, 1

_RUN_LINES = 4
_SEQUENCE_LINES = 16
_GRADIENT_STEPS = 600
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class RetentionRules:
    """Thresholds that a document must meet to be kept."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


@dataclass(frozen=True)
class LineCrf:
    """A CRF with emission weights (feature, label) and transition weights (previous label, label)."""

    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Maximise the L2-regularised likelihood of `labels` (sequence, line) given `features`."""
        weights = np.zeros((features.shape[-1] + 2, 2))
        velocity = np.zeros_like(weights)
        observed = np.eye(2)[labels]
        observed_pairs = np.einsum("sli,slj->ij", observed[:, :-1], observed[:, 1:])
        for _ in range(_GRADIENT_STEPS if labels.size else 0):
            expected, expected_pairs = cls(weights[:-2], weights[-2:]).marginals(
                features
            )
            emission_gradient = np.tensordot(
                features, observed - expected, axes=([0, 1], [0, 1])
            )
            gradient = (
                np.vstack([emission_gradient, observed_pairs - expected_pairs])
                / labels.size
            )
            velocity = _MOMENTUM * velocity + gradient - _L2_PENALTY * weights
            weights = weights + _LEARNING_RATE * velocity
        return cls(weights[:-2], weights[-2:])

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-line label probabilities and expected transition counts by forward-backward."""
        node_potentials = np.exp(features @ self.emission)
        edge_potentials = np.exp(self.transition)
        forward = node_potentials.copy()
        backward = np.ones_like(node_potentials)
        for line in range(1, node_potentials.shape[1]):
            forward[:, line] *= _normalise_weights(
                forward[:, line - 1] @ edge_potentials
            )
            backward[:, -line - 1] = _normalise_weights(
                (node_potentials[:, -line] * backward[:, -line]) @ edge_potentials.T
            )
        left = forward[:, :-1].reshape(-1, 2)
        right = (node_potentials * backward)[:, 1:].reshape(-1, 2)
        totals = (left @ edge_potentials * right).sum(axis=-1, keepdims=True)
        return _normalise_weights(forward * backward), edge_potentials * (
            left.T @ (right / totals)
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence and return a mask of the content lines.

        Ties are broken in favour of content.
        """
        scores = (features @ self.emission).tolist()
        paths = [
            self._best_path(scores[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return np.array([label for path in paths for label in path], bool)

    def _best_path(self, scores: list[list[float]]) -> list[bool]:
        if not scores:
            return []
        (stay_boilerplate, enter_content), (leave_content, stay_content) = (
            self.transition.tolist()
        )
        boilerplate_score, content_score = scores[0]
        backpointers = []
        for boilerplate_emission, content_emission in scores[1:]:
            to_boilerplate = (
                boilerplate_score + stay_boilerplate,
                content_score + leave_content,
            )
            to_content = boilerplate_score + enter_content, content_score + stay_content
            backpointers.append(
                (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
            )
            boilerplate_score = max(to_boilerplate) + boilerplate_emission
            content_score = max(to_content) + content_emission
        path = [content_score >= boilerplate_score]
        for backpointer in reversed(backpointers):
            path.append(backpointer[path[-1]])
        return path[::-1]


def fit_line_crf(
    documents: DataFrame,
    labels: DataFrame,
    per_class: int = 1_000,
    bytes_per_class: int = 2**20,
) -> LineCrf:
    """Train the CRF on all lines of a document sample, stratified by `quality` in `labels`.

    The sample has at most `per_class` whole documents and `bytes_per_class` bytes per label. Lines
    inherit their document's label, except that duplicate lines are boilerplate. Short runs of lines
    are shuffled into mixed sequences so that the model learns label transitions. Without labelled
    lines, all weights are 0 and every line is classified as content.
    """
    sample_df = limit_to_byte_budget(
        sample_labelled_documents(documents, labels, per_class),
        ["quality"],
        bytes_per_class,
    )
    schema = "features array<double>, is_duplicate array<boolean>"
    rows = (
        add_columns(sample_df, "text", _extract_line_features, schema)
        .drop("text")
        .collect()
    )
    rows.sort(key=lambda row: (row.slot, row.quality))
    targets = [
        BOILERPLATE if is_duplicate else row.quality
        for row in rows
        for is_duplicate in row.is_duplicate
    ]
    permutation = np.argsort(
        splitmix64(np.arange(len(targets)) // _RUN_LINES), kind="stable"
    )
    features = np.array([value for row in rows for value in row.features])
    features = features.reshape(-1, len(FEATURE_NAMES))[permutation]
    targets = np.array(targets, int)[permutation]
    shape = (-(-len(targets) // _SEQUENCE_LINES), _SEQUENCE_LINES)
    return LineCrf.fit(
        np.resize(features, (*shape, len(FEATURE_NAMES))), np.resize(targets, shape)
    )


def label_lines(
    documents: DataFrame, crf: LineCrf, rules: RetentionRules = RetentionRules()
) -> DataFrame:
    """Label the lines of each `text`, apply the retention rules, and add these columns to its row:

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and `#*$%&|<>`.
    - `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: the number of words in eight-word windows that occur more than once.
    - `base_failed`: whether there are too few words or too many repeated words.
    - `kept`: whether the document is not `base_failed` and has enough content.
    - `content_share`: the fraction of `word_chars` in content lines.
    - `boilerplate_lines`: zero-based numbers of the boilerplate lines.

    A null, empty or blank text has all-zero metrics and is not kept. A task needs about 12 bytes of
    memory per byte of its longest text.
    """

    def label_batch(texts: pa.Array) -> Columns:
        stats = LineStats.of(texts)
        is_content = crf.decode(stats.features(), stats.offsets)
        counts = (
            stats.words,
            stats.chars,
            stats.symbols,
            stats.is_duplicate,
            stats.repeated_words,
        )
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = map(
            stats.per_text, counts
        )
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        content_share = stats.per_text(stats.chars * is_content) / np.maximum(
            word_chars, 1
        )
        is_kept = ~base_failed & (content_share >= rules.min_content_share)
        offsets = lengths_to_offsets(count_per_list(~is_content, stats.offsets))
        boilerplate_lines = list_array(stats.number[~is_content], offsets)
        return (
            n_words,
            word_chars,
            n_symbols,
            n_dup_lines,
            n_repeat_words,
            base_failed,
            is_kept,
            content_share,
            boilerplate_lines,
        )

    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, content_share double,"
        " boilerplate_lines array<int>"
    )
    return add_columns(documents, "text", label_batch, schema)


def _extract_line_features(texts: pa.Array) -> Columns:
    stats = LineStats.of(texts)
    return (
        list_array(stats.features().ravel(), stats.offsets * len(FEATURE_NAMES)),
        list_array(stats.is_duplicate, stats.offsets),
    )


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
