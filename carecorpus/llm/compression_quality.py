"""A text quality classifier based on compression dictionaries.

Text compresses better with a Zstandard dictionary trained on similar text. The bytes saved by the
good dictionaries relative to the bad ones, per input byte, are converted to a probability by
logistic calibration (Platt, 1999). The calibration controls for text length and overall
compressibility, since both limit how much any dictionary can save.

Each text is compressed in full as a series of short frames. In a single long frame, most matches
would be back-references into the text itself, so the dictionaries would only affect its beginning.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.functions.batches import cache_per_worker
from carecorpus.functions.sql import Sql, literal
from carecorpus.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    ranges,
    sum_per_list,
)
from carecorpus.llm.blocks import Columns, add_columns
from carecorpus.llm.documents import sample_labelled_documents, limit_to_byte_budget
from carecorpus.storage import temporary_tables

log = logging.getLogger(__name__)

# Added to the text length so that a single chance match cannot dominate a short text's score.
_DAMPING_BYTES = 100
# Minimum input that Zstandard needs to train a dictionary.
_MIN_TRAINING_FRAMES = 16
_MIN_TRAINING_BYTES = 4_096
_NEWTON_STEPS = 40
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class CompressionSettings:
    """Size settings for the model and its training sample.

    Up to `per_class` documents per label are sampled and split into `folds`. Each fold trains one
    dictionary per label on whole documents totalling at most `training_bytes`. The per-fold
    dictionaries are used for calibration; the pair used for scoring is trained on all folds.
    """

    per_class: int = 4_000
    folds: int = 2
    training_bytes: int = 2 * 2**20
    dictionary_bytes: int = 128 * 1_024
    frame_bytes: int = 256
    level: int = 3

    def __post_init__(self):
        if self.folds < 2:
            raise ValueError("Calibration needs at least two folds")


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model: (bad, good) dictionary pairs and calibration weights."""

    dictionaries: tuple[tuple[bytes, bytes], ...]
    settings: CompressionSettings
    weights: tuple[float, ...]


def fit_compression_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: CompressionSettings = CompressionSettings(),
) -> CompressionClassifier:
    """Fit the classifier on a bounded sample of documents whose `quality` in `labels` is 0 or 1.

    Calibration uses whole texts compressed with out-of-fold dictionaries, weighted to match the
    true class proportions. With no labels, every score is 0.5; with a single class, scores are
    biased towards that class.
    """
    sample = sample_labelled_documents(documents, labels, settings.per_class)
    with temporary_tables(documents.sparkSession) as materialize_temp:
        sample = materialize_temp(derive(sample, fold=f"slot % {settings.folds}"))
        *fold_pairs, final_pair = _build_dictionaries(sample, settings)
        sizes_df = _with_compressed_sizes(sample, fold_pairs, settings, "sizes")
        out_of_fold_df = derive(
            sizes_df, sizes="filter(sizes, (pair, position) -> position != fold)"
        )
        rows = out_of_fold_df.selectExpr(
            "quality", "slot", *_calibration_features("sizes")
        ).collect()
    class_counts = dict(
        aggregate(
            labels.filter("quality IN (0, 1)"), ["quality"], n="count(*)"
        ).collect()
    )
    examples = np.array(sorted(rows), float).reshape(
        len(rows), 2 + len(_calibration_features("sizes"))
    )
    weights = _fit_calibration(
        examples[:, 2:], examples[:, 0].astype(int), class_counts
    )
    return CompressionClassifier((final_pair,), settings, tuple(weights.tolist()))


def score_quality(
    documents: DataFrame, classifier: CompressionClassifier, threshold: float = 0.3
) -> DataFrame:
    """Score each row, adding `advantage` (the normalised size difference), `score` and `predicted`.

    `score` is the probability of quality 1, and `predicted` is 1 when `score >= threshold`. Only
    `text` is read. Null or empty text has no training value and scores 0.
    """
    # Stage the sizes in the `advantage` output column to avoid colliding with an input column.
    sizes_df = _with_compressed_sizes(
        documents, classifier.dictionaries, classifier.settings, "advantage"
    )
    terms = zip(classifier.weights, _calibration_features("advantage"), strict=True)
    log_odds = " + ".join(f"{literal(weight)} * {feature}" for weight, feature in terms)
    score = f"if(text != '', 1 / (1 + exp(-({log_odds}))), 0D)"
    columns = {"advantage": _compression_advantage("advantage"), "score": score}
    scored_df = derive(sizes_df.drop("score", "predicted"), **columns)
    return derive(scored_df, predicted=f"int(score >= {literal(float(threshold))})")


def _build_dictionaries(
    sample: DataFrame, settings: CompressionSettings
) -> tuple[tuple[bytes, bytes], ...]:
    folds = [([], []) for _ in range(settings.folds + 1)]
    training_df = limit_to_byte_budget(
        sample, ["quality", "fold"], settings.training_bytes
    )
    columns = "slot", "quality", "fold", "binary(text)"
    for _, quality, fold, text in sorted(training_df.selectExpr(*columns).collect()):
        for texts in (folds[fold], folds[-1]):
            texts[quality].append(bytes(text))
    pairs = []
    for bad, good in folds:
        # Use one size for both dictionaries; a larger one would compress better whatever its content.
        available_bytes = min(sum(map(len, bad)), sum(map(len, good)))
        pairs.append(
            tuple(
                _train_dictionary(texts, available_bytes, settings)
                for texts in (bad, good)
            )
        )
    return tuple(pairs)


def _train_dictionary(
    texts: list[bytes], available_bytes: int, settings: CompressionSettings
) -> bytes:
    if available_bytes < _MIN_TRAINING_BYTES:
        log.warning(
            "A label has only %d bytes, so texts serve as the dictionaries",
            available_bytes,
        )
        end_offsets = accumulate(map(len, texts))
        return b"".join(
            text for text, end in zip(texts, end_offsets) if end <= available_bytes
        )
    # Training works best on whole texts, so split them only to reach the minimum frame count.
    step = available_bytes // _MIN_TRAINING_FRAMES
    frames = [
        text[start : start + step]
        for text in texts
        for start in range(0, len(text), step)
    ]
    dict_size = min(settings.dictionary_bytes, available_bytes // 2)
    return zstandard.train_dictionary(
        dict_size, frames, k=256, d=6, level=settings.level
    ).as_bytes()


def _with_compressed_sizes(
    df: DataFrame,
    dictionaries: Sequence[tuple[bytes, bytes]],
    settings: CompressionSettings,
    output_col: str,
) -> DataFrame:
    """Add the compressed size of `text` under the `bad` and `good` dictionary of each pair."""

    def make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(
            level=settings.level, dict_data=dict_data, write_dict_id=False
        )

    get_compressors = cache_per_worker(
        lambda: [make_compressor(d) for pair in dictionaries for d in pair]
    )

    def compute_sizes(texts: pa.Array) -> Columns:
        data, offsets = flatten_bytes(texts)
        frame_counts = -(-np.diff(offsets) // settings.frame_bytes)
        relative_offsets = (
            ranges(np.zeros_like(frame_counts), frame_counts) * settings.frame_bytes
        )
        frame_offsets = np.append(
            np.repeat(offsets[:-1], frame_counts) + relative_offsets, len(data)
        )
        frames = binary_array(data, frame_offsets).to_numpy(False)
        frame_sizes = [
            np.fromiter(map(len, map(c.compress, frames)), np.int64)
            for c in get_compressors()
        ]
        sizes = np.column_stack(
            [sum_per_list(s, lengths_to_offsets(frame_counts)) for s in frame_sizes]
        )
        pairs = pa.StructArray.from_arrays(
            list(sizes.reshape(-1, 2).T), ["bad", "good"]
        )
        return [list_array(pairs, np.arange(len(texts) + 1) * len(dictionaries))]

    return add_columns(
        df,
        "text",
        compute_sizes,
        f"{output_col} array<struct<bad: bigint, good: bigint>>",
    )


def _mean_per_byte(sizes: Sql, value: Sql) -> Sql:
    """Return SQL for the mean of `value` over each `pair` in `sizes`, divided by damped text length."""
    total = f"aggregate({sizes}, 0L, (total, pair) -> total + {value})"
    return f"{total} / size({sizes}) / (coalesce(octet_length(text), 0) + {_DAMPING_BYTES})"


def _compression_advantage(sizes: Sql) -> Sql:
    return _mean_per_byte(sizes, "pair.bad - pair.good")


def _calibration_features(sizes: Sql) -> tuple[Sql, ...]:
    """Return SQL for the features: intercept, advantage, inverse length and log compression ratio."""
    return (
        "1D",
        f"asinh(100 * {_compression_advantage(sizes)})",
        _mean_per_byte(sizes, str(_DAMPING_BYTES)),
        f"ln({_mean_per_byte(sizes, f'pair.bad + pair.good + {_DAMPING_BYTES}')})",
    )


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, class_counts: dict[int, int]
) -> np.ndarray:
    """Fit a weighted logistic regression on Platt's smoothed targets using Newton's method."""
    sample_counts = np.bincount(labels, minlength=2)
    sample_weights = (
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)])[labels]
        / sample_counts[labels]
    )
    sample_weights *= len(labels) / max(sample_weights.sum(), 1)
    targets = np.where(
        labels,
        (sample_counts[1] + 1) / (sample_counts[1] + 2),
        1 / (sample_counts[0] + 2),
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_losses = np.logaddexp(0, log_odds) - targets * log_odds
        return sample_weights @ log_losses + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (sample_weights * (probabilities - targets))
            + _L2_PENALTY * weights
        )
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
        )
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights
