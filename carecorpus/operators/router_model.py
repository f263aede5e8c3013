"""Router model: logistic regression on a question's hashed bag-of-words features.

Training runs in epochs, so the model can be saved, validated and resumed after each one. MLlib's
logistic regression has no warm start and scans the data on every step, so each epoch here is one
pass of iterative parameter mixing (McDonald, Hall and Mann, 2010): every shard runs AdaGrad from
the current weights, and Spark averages the shards' weight updates.

Word features are either binary or weighted by inverse document frequency (IDF). Which performs
better depends on the questions, so one model per weighting is trained in the same passes.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecorpus.constants import DEFAULT_SEED
from carecorpus.frames import aggregate
from carecorpus.functions.batches import map_batches
from carecorpus.functions.draws import random_bits
from carecorpus.functions.sql import Sql
from carecorpus.functions.words import WordwiseTokenizer, word_hashes
from carecorpus.storage import resolve_current_output

log = logging.getLogger(__name__)

# Feature hashing fixes the model at 2 MB for any vocabulary. The last feature is the intercept.
WORD_FEATURES = 2**18
FEATURES = WORD_FEATURES + 1

MODEL_OUTPUT = "model"
# Order matters: the first weighting is selected when accuracy is tied.
IDF, PLAIN = WEIGHTINGS = "idf", "plain"

_WEIGHTS_SCHEMA = "feature bigint, weight double, idf double"


@dataclass(frozen=True)
class RouterTraining:
    """Training hyperparameters.

    Sharding depends only on the data, so training is reproducible on any cluster.
    """

    epochs: int = 3
    learning_rate: float = 0.2
    batch_size: int = 32
    rows_per_shard: int = 500_000
    min_shards: int = 8
    seed: int = DEFAULT_SEED


@dataclass(frozen=True, eq=False)
class Router:
    """Per-feature weights and IDF values. Defaults to an untrained model with binary features."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    idf: np.ndarray = field(default_factory=lambda: np.ones(FEATURES))

    def margin(self, features: Sql) -> Column:
        """Return the log-odds of the medical domain, given a text's feature indices."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(
            self.weights * self.idf
        )

        def router_margin(feature_lists: pa.Array) -> pa.Array:
            row_indices = np.repeat(
                np.arange(len(feature_lists)), feature_lists.value_lengths()
            )
            return pa.array(
                np.bincount(
                    row_indices,
                    broadcast_weights.value[feature_lists.flatten()],
                    len(feature_lists),
                )
            )

        return map_batches(router_margin, "double", features)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and non-zero weights in the schema `load` reads from Parquet."""
        indices = np.union1d(np.flatnonzero(self.weights), [WORD_FEATURES])
        columns = {
            "feature": indices,
            "weight": self.weights[indices],
            "idf": self.idf[indices],
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved router, or the best router from a training output directory."""
        model_path = resolve_current_output(spark, path, MODEL_OUTPUT)
        table = (
            spark.read.schema(_WEIGHTS_SCHEMA)
            .parquet(model_path)
            .limit(FEATURES + 1)
            .toArrow()
        )
        if len(table) > FEATURES or table["feature"].index(WORD_FEATURES).as_py() < 0:
            raise ValueError(f"{path} holds no router")
        return cls(_to_dense(table, "weight"), _to_dense(table, "idf", absent=1))


def try_load_router(spark: SparkSession, path: str | None) -> Router | None:
    """Load the saved router, or return None so that routing falls back to keywords."""
    if path is None:
        return None
    try:
        return Router.load(spark, path)
    except (PySparkException, Py4JJavaError, ValueError) as error:
        log.warning(
            "Routing by keywords: no router loads from %s (%s)",
            path,
            type(error).__name__,
        )
        return None


def with_features(df: DataFrame, text: Sql) -> DataFrame:
    """Add `features`: the hashed index of each distinct word, plus the intercept index."""
    tokenize = WordwiseTokenizer(word_hashes, pa.int64())

    def word_features(texts: pa.Array) -> pa.Array:
        hashes = tokenize(texts)
        row_starts = np.arange(len(texts) + 1) * FEATURES
        word_indices = (
            row_starts[hashes.value_parent_indices()]
            + hashes.flatten().to_numpy() % WORD_FEATURES
        )
        flat_indices = np.sort(
            pc.unique(np.append(word_indices, row_starts[:-1] + WORD_FEATURES))
        )
        offsets = np.searchsorted(flat_indices, row_starts).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, (flat_indices % FEATURES).astype(np.int32)
        )

    return df.withColumn("features", map_batches(word_features, "array<int>", text))


def inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF, 1 + ln((1 + n) / (1 + d)), of a word found in d of n examples.

    Reads the `features` column. Values are normalized to a mean of 1 over all occurrences, so
    that one learning rate suits both weightings. The intercept's value stays 1.
    """
    features_df = examples.selectExpr("explode(features) AS feature")
    doc_freqs = _to_dense(
        aggregate(features_df, ["feature"], examples="count(*)").toArrow(), "examples"
    )
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
    mean_idf = np.average(idf, weights=doc_freqs[:-1]) if doc_freqs[:-1].any() else 1
    return np.append(idf / mean_idf, 1)


def train_epochs(
    examples: DataFrame, key: Sequence[str], settings: RouterTraining = RouterTraining()
) -> Iterator[dict[str, Router]]:
    """Train on `features` and `label`, yielding one router per weighting after each epoch.

    `key` uniquely identifies a row. Examples are randomly partitioned into shards of bounded size
    and randomly ordered within each shard.
    """
    count = examples.count()
    if not count:
        raise ValueError("No example to train the router on")
    shuffle_key = F.expr(random_bits(key, settings.seed, "router"))
    shards = (
        examples.repartition(
            max(settings.min_shards, ceil(count / settings.rows_per_shard)), shuffle_key
        )
        .sortWithinPartitions(shuffle_key, *key)
        .select("features", "label")
        .persist()
    )
    try:
        routers = {
            IDF: Router(idf=inverse_document_frequencies(examples)),
            PLAIN: Router(),
        }
        for epoch in range(1, settings.epochs + 1):
            routers = _train_epoch(routers, shards, count, epoch, settings)
            yield routers
    finally:
        shards.unpersist()


def _train_epoch(
    routers: dict[str, Router],
    shards: DataFrame,
    count: int,
    epoch: int,
    settings: RouterTraining,
) -> dict[str, Router]:
    """Return the routers updated by one pass over all `count` examples; `epoch` is 1-based."""
    names = list(routers)
    params = np.array([(router.weights, router.idf) for router in routers.values()])
    broadcast_params = shards.sparkSession.sparkContext.broadcast(params.swapaxes(0, 1))
    learning_rate = settings.learning_rate / epoch
    batch_size = settings.batch_size

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_weights, idf = broadcast_params.value
        weights = initial_weights.copy()
        grad_sq_sums = np.ones_like(initial_weights)
        num_rows = 0
        for batch in batches:
            num_rows += len(batch)
            for offset in range(0, len(batch), batch_size):
                features, gradients = _compute_gradients(
                    weights, idf, batch.slice(offset, batch_size)
                )
                grad_sq_sums[:, features] += gradients**2
                weights[:, features] -= (
                    learning_rate * gradients / np.sqrt(grad_sq_sums[:, features])
                )
        shard_deltas = (weights - initial_weights) * num_rows / count
        updated_features = np.flatnonzero(shard_deltas.any(axis=0))
        yield pa.record_batch(
            {
                "feature": updated_features,
                **dict(zip(names, shard_deltas[:, updated_features])),
            }
        )

    schema = ", ".join(["feature bigint", *(f"{name} double" for name in names)])
    sum_aggs = {name: f"sum({name})" for name in names}
    deltas = aggregate(
        shards.mapInArrow(train_shard, schema), ["feature"], **sum_aggs
    ).toArrow()
    broadcast_params.unpersist()
    return {
        name: Router(router.weights + _to_dense(deltas, name), router.idf)
        for name, router in routers.items()
    }


def _compute_gradients(
    weights: np.ndarray, idf: np.ndarray, examples: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mini-batch's unique features and summed log loss gradients by (router, feature)."""
    feature_lists = examples["features"]
    labels = examples["label"].to_numpy()
    row_indices = np.repeat(
        np.arange(len(feature_lists)), feature_lists.value_lengths()
    )
    features = feature_lists.flatten().to_numpy()
    unique_features, inverse_indices = np.unique(features, return_inverse=True)
    gradients = []
    for feature_weights, feature_values in zip(weights[:, features], idf[:, features]):
        margins = np.bincount(
            row_indices, feature_weights * feature_values, len(feature_lists)
        )
        errors = 0.5 * (1 + np.tanh(margins / 2)) - labels
        gradients.append(
            np.bincount(inverse_indices, errors[row_indices] * feature_values)
        )
    return unique_features, np.array(gradients)


def _to_dense(table: pa.Table, column: str, absent: float = 0) -> np.ndarray:
    values = np.full(FEATURES, absent, float)
    values[table["feature"].to_numpy()] = table[column].fill_null(absent).to_numpy()
    return values
