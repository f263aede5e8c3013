"""Score texts with a Katz backoff language model without shuffling its count tables.

Every n-gram in the training texts is counted and kept, with no cutoff. A model directory contains:

- `vocabulary`: the count of every token.
- `ngrams`: the count of every n-gram of every order.
- `histories`: the count and backoff weight of every history of every order.
- `settings`, which is written last.

The two large tables are bucketed by shard, and tokens are shuffled to them. A shard that is hot due
to frequent n-grams is replicated, and its tokens are split across the replicas. The many distinct
n-grams that end in the same pair of very frequent words are spread across all shards.
"""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from carecorpus.frames import aggregate, derive, create_local_df
from carecorpus.functions.batches import cache_per_worker
from carecorpus.llm.blocks import lean_actions, map_documents
from carecorpus.llm.documents import select_deduplicated_texts
from carecorpus.llm.katz_shards import (
    COUNT_SCALE,
    KatzEstimator,
    HotPairs,
    ShardLayout,
    ShardReplicas,
    KatzScorer,
    good_turing_discounts,
)
from carecorpus.llm.parcels import (
    FAN_OUT,
    PARCELS,
    RECORDS_PER_SHARD,
    STORED_PARCELS,
    ShuffleRoute,
    bucket_count,
    map_shards,
    read_bucketed,
    compute_num_shards,
    unpack_records,
)
from carecorpus.llm.vocabulary import END, FREQUENT_WORDS, Vocabulary
from carecorpus.storage import materialize, temporary_name, new_work_folder

# Each task receives 12 bytes per pair of hot words, so this caps the total at 13 MB.
MAX_HOT_WORDS = 1_024

_NGRAMS = (
    f"{PARCELS}, load bigint, count_of_counts array<bigint>,"
    " hot_cell array<bigint>, hot_count array<bigint>"
)
_HISTORIES = f"{PARCELS}, load bigint, frequent binary"
_SCORES = "doc_id bigint, score double"
_SETTINGS = "settings string, shards int"
_TYPICAL_TOKEN_BYTES = 6


@dataclass(frozen=True)
class KatzSettings:
    """Model settings. Counts up to `trusted_above` are discounted; sizing options never affect scores."""

    order: int = 3
    trusted_above: int = 5
    frequent_words: int = FREQUENT_WORDS
    tokens_per_shard: int = RECORDS_PER_SHARD
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.order < 2 or self.trusted_above < 1:
            raise ValueError(
                "The order must be at least 2, and some counts must be discounted"
            )


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model.

    Out-of-vocabulary words share the probability mass freed by unigram discounting, assuming as many
    unseen words as seen ones. A model fitted on an empty corpus gives every text log probability 0.
    """

    settings: KatzSettings
    vocabulary: Vocabulary
    ngrams: DataFrame
    histories: DataFrame
    estimator: KatzEstimator

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        path: str | None = None,
        settings: KatzSettings = KatzSettings(),
    ) -> Self:
        """Fit on all documents and save to a new directory, by default under the shared folder."""
        spark = documents.sparkSession
        path = path or new_work_folder(spark, "katz")
        texts = select_deduplicated_texts(documents)
        with lean_actions(spark):
            vocabulary = Vocabulary.count(
                texts, f"{path}/vocabulary", settings.frequent_words
            )
            num_shards = compute_num_shards(
                spark, vocabulary.tokens, settings.tokens_per_shard
            )
            route = ShuffleRoute(num_shards, settings.fan_out)
            layout = _build_layout(route, settings, vocabulary)
            write_table = partial(
                _write_shards, route=route, busy_above=2 * settings.tokens_per_shard
            )

            counts = map_documents(texts, layout.count_block, PARCELS)
            merge = partial(layout.merge_counts, settings.trusted_above)
            ngrams = write_table(counts, merge, _NGRAMS, f"{path}/ngrams")

            estimator = _build_estimator(layout, settings, vocabulary, ngrams)
            history_sums = map_shards(
                estimator.sum_by_history,
                PARCELS,
                ngrams.filter(f"shard < {num_shards}"),
            )
            histories = write_table(
                history_sums, estimator.weigh_histories, _HISTORIES, f"{path}/histories"
            )
        metadata = [(json.dumps(asdict(settings)), num_shards)]
        create_local_df(spark, metadata, _SETTINGS).write.json(f"{path}/settings")
        return cls(settings, vocabulary, ngrams, histories, estimator)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model that `fit` saved to `path`."""
        metadata = spark.read.schema(_SETTINGS).json(f"{path}/settings").first()
        settings = KatzSettings(**json.loads(metadata.settings))
        num_shards = metadata.shards
        vocabulary = Vocabulary.load(
            spark, f"{path}/vocabulary", settings.frequent_words
        )
        ngrams = read_bucketed(spark, f"{path}/ngrams", _NGRAMS, num_shards)
        histories = read_bucketed(spark, f"{path}/histories", _HISTORIES, num_shards)
        layout = _build_layout(
            ShuffleRoute(num_shards, settings.fan_out), settings, vocabulary
        )
        estimator = _build_estimator(layout, settings, vocabulary, ngrams)
        return cls(settings, vocabulary, ngrams, histories, estimator)

    def score(self, documents: DataFrame, batch_share: float = 0.3) -> DataFrame:
        """Corpus operator: return `(doc_id, score)`, the log10 probability of each text and its end token.

        A null or empty text is scored as the end token alone. A task needs about 12 bytes per byte
        of its longest text. All documents are scored, in at most about 1 / `batch_share` batches,
        which bounds the shuffle files on disk. If a batch far exceeds that fraction of the training
        text, the model's shards are replicated for it so that task memory stays bounded too.
        """
        texts = select_deduplicated_texts(documents)
        route = self.estimator.layout.route
        total_bytes = texts.selectExpr(
            "coalesce(sum(octet_length(text)), 0) + count(*)"
        ).first()[0]
        batch_tokens = batch_share * route.shards * self.settings.tokens_per_shard
        required_batches = max(
            1, math.ceil(total_bytes / _TYPICAL_TOKEN_BYTES / batch_tokens)
        )
        num_batches = min(required_batches, math.ceil(1 / batch_share))
        replication_factor = round(required_batches / num_batches)
        ngrams, ngram_replicas = _replicate_table(
            self.ngrams, route, replication_factor
        )
        histories, history_replicas = _replicate_table(
            self.histories, route, replication_factor
        )
        document_route = ShuffleRoute(
            math.ceil(batch_share * route.shards) * replication_factor, route.fan_out
        )
        frequent_weights = self._frequent_weights()
        get_weights = cache_per_worker(lambda: frequent_weights)
        scorer = KatzScorer(
            self.estimator,
            ngram_replicas,
            history_replicas,
            get_weights,
            document_route,
        )

        def score_batch(batch_index: int) -> DataFrame:
            batch = texts.filter(
                f"pmod(xxhash64(doc_id), {num_batches}) = {batch_index}"
            )
            ngram_lookups = map_documents(batch, scorer.send_tokens, PARCELS)
            matched = map_shards(
                scorer.match,
                PARCELS,
                ngram_replicas.route.delivered(ngram_lookups),
                ngrams,
            )
            history_lookups = history_replicas.route.delivered(matched)
            costs = map_shards(scorer.evaluate, PARCELS, history_lookups, histories)
            scores = map_shards(
                scorer.total_scores, _SCORES, document_route.delivered(costs)
            )
            return materialize(scores, "katz-scores")

        with lean_actions(documents.sparkSession):
            return reduce(DataFrame.union, map(score_batch, range(num_batches)))

    def _frequent_weights(self) -> np.ndarray:
        primary_shards = self.histories.filter(
            f"shard < {self.estimator.layout.shards}"
        )
        word_ids, stored_weights = unpack_records(
            primary_shards.select("frequent").toArrow()["frequent"], 2
        )
        weights = np.zeros(self.vocabulary.numbered, np.uint64)
        weights[word_ids] = stored_weights
        return weights


def _write_shards(
    parcels: DataFrame,
    merge: Callable,
    ddl: str,
    path: str,
    route: ShuffleRoute,
    busy_above: int,
) -> DataFrame:
    """Merge each shard's packed records into one row, and write one copy per `busy_above` of load."""
    spark = parcels.sparkSession
    num_shards = route.shards
    num_buckets = bucket_count(route.shards)
    merged_df = map_shards(
        merge, ddl, route.delivered(parcels).repartition(num_buckets, "shard")
    )
    with temporary_name(spark) as table_name:
        writer = merged_df.write.options(**STORED_PARCELS).bucketBy(
            num_buckets, "shard"
        )
        writer.saveAsTable(table_name, "parquet", path=path)
        hot_shards = spark.table(table_name).filter(f"load > {busy_above}")
        replica_indices = f"sequence(1, int(ceil(load / {busy_above})) - 1)"
        replicas = derive(
            hot_shards,
            shard=f"explode(transform({replica_indices}, c -> shard + c * {num_shards}))",
        )
        replicas.select(merged_df.columns).write.insertInto(table_name)
    return read_bucketed(spark, path, ddl, num_shards)


def _replicate_table(
    table: DataFrame, route: ShuffleRoute, replication_factor: int
) -> tuple[DataFrame, ShardReplicas]:
    """Return the table with every row replicated, and the routing to its replicas.

    With a replication factor of 1, the table is never shuffled.
    """
    stored_replicas = table.filter(f"shard >= {route.shards}").selectExpr(
        f"shard % {route.shards} AS home"
    )
    replica_counts = np.ones(route.shards, np.int64)
    for primary_shard, num_extra in aggregate(
        stored_replicas, ["home"], more="count(*)"
    ).collect():
        replica_counts[primary_shard] += num_extra
    if replication_factor > 1:
        shard_ids = f"sequence(shard * {replication_factor}, shard * {replication_factor} + {replication_factor - 1})"
        table = derive(table, shard=f"explode({shard_ids})")
    replica_route = ShuffleRoute(
        int(replica_counts.sum()) * replication_factor, route.fan_out
    )
    return table, ShardReplicas(
        cache_per_worker(lambda: replica_counts), replication_factor, replica_route
    )


def _build_layout(
    route: ShuffleRoute, settings: KatzSettings, vocabulary: Vocabulary
) -> ShardLayout:
    """Build the shard layout, treating a word as hot if it could fill a quarter of a shard.

    The codes of hot words come directly after those of the special tokens.
    """
    count_histogram = vocabulary.count_of_counts.items()
    num_hot = sum(
        num_words
        for count, num_words in count_histogram
        if 4 * count > settings.tokens_per_shard
    )
    hot_words = min(END + 1 + num_hot, vocabulary.numbered, MAX_HOT_WORDS)
    return ShardLayout(settings.order, route, vocabulary.codes, hot_words)


def _aggregate_hot_pairs(layout: ShardLayout, primary_shards: DataFrame) -> HotPairs:
    """Sum the partial counts of each hot pair across shards."""
    partial_counts = primary_shards.selectExpr(
        "shard", "inline(arrays_zip(hot_cell, hot_count))"
    )
    totals = aggregate(
        partial_counts, ["hot_cell"], count="sum(hot_count)", first_shard="min(shard)"
    )
    cells, counts, first_shards = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    num_cells = layout.hot_words**2
    hot_pairs = HotPairs(np.zeros(num_cells, np.uint64), np.zeros(num_cells, np.int32))
    hot_pairs.counts[cells], hot_pairs.first_shards[cells] = counts, first_shards
    return hot_pairs


def _build_estimator(
    layout: ShardLayout,
    settings: KatzSettings,
    vocabulary: Vocabulary,
    ngrams: DataFrame,
) -> KatzEstimator:
    counts = range(settings.trusted_above + 2)
    histograms = np.zeros((settings.order, len(counts)), np.int64)
    histograms[0] = [vocabulary.count_of_counts.get(count, 0) for count in counts]
    primary_shards = ngrams.filter(f"shard < {layout.shards}")
    cells = primary_shards.selectExpr("posexplode(count_of_counts)")
    for cell, total in aggregate(cells, ["pos"], total="sum(col)").collect():
        histograms[1:].flat[cell] = total
    hot_pairs = _aggregate_hot_pairs(layout, primary_shards)
    histograms[1, 1:] += [
        np.count_nonzero(hot_pairs.counts == count) for count in counts[1:]
    ]
    discounts = [good_turing_discounts(histogram) for histogram in histograms.tolist()]
    total_discount = sum(
        num_words * discounts[0][min(count, counts[-1])]
        for count, num_words in vocabulary.count_of_counts.items()
    )
    unseen_mass = (
        total_discount / COUNT_SCALE / vocabulary.tokens if vocabulary.tokens else 1.0
    )
    discount_table = np.array(discounts, np.uint64)
    get_hot_pairs = cache_per_worker(lambda: hot_pairs)
    total_tokens = vocabulary.tokens
    distinct_tokens = vocabulary.distinct_tokens
    return KatzEstimator(
        layout,
        total_tokens,
        distinct_tokens,
        discount_table,
        unseen_mass,
        get_hot_pairs,
    )
