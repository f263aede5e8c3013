"""Count the tokens in each text map-side, without materializing token IDs.

A text's token count is the sum of its pre-tokens' encoded lengths, which come from two cache tiers:

1. a broadcast table of frequent pre-tokens, with vectorized lookups;
2. a local cache in each Python worker for the rest, which falls back to the tokenizer on a miss.

Pre-tokens are never shuffled. Cache contents affect only performance, never the counts.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from carecorpus.frames import derive
from carecorpus.functions.batches import cache_per_worker
from carecorpus.llm.arrays import sum_per_list
from carecorpus.llm.blocks import (
    CORPUS_BLOCK_BYTES,
    Columns,
    add_columns,
    arrow_schema,
    split_batches_by_bytes,
)
from carecorpus.llm.long_texts import WINDOW_CHARS, encode_in_windows
from carecorpus.llm.pretokens import PretokenSplitter, TokenLengthTable

TOKEN_LIMIT = 2_048

_LONGEST_REMEMBERED_BYTES = 48
# Limit the batch size, since `tokenizers` allocates about 1 KB per encoded pre-token.
_CALL_PRETOKENS = 1_024
_CALL_CHARS = 2**17
_SAMPLE_TASKS = 4
_TALLY = "pretoken binary, occurrences bigint"


@dataclass(frozen=True)
class CacheSizes:
    """Size limits for both cache tiers, and the approximate number of documents to sample.

    Cached pre-tokens are at most 48 bytes, so by default the broadcast table stays under 17 MB and
    each worker cache under 70 MB.
    """

    table_entries: int = 2**18
    cache_entries: int = 2**19
    sample_documents: int = 10_000


@dataclass(frozen=True)
class TokenCounter:
    """A byte-pair tokenizer of the `tokenizers` library, with its table of frequent pre-tokens."""

    definition: str
    cutter: PretokenSplitter
    frequent: TokenLengthTable
    cache_entries: int

    @classmethod
    def prepare(
        cls,
        tokenizer_path: str | Path,
        documents: DataFrame,
        sizes: CacheSizes = CacheSizes(),
    ) -> Self:
        """Build a counter from a random sample of `documents`. It is reusable on similar corpora."""
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(tokenizer_json)
        if not isinstance(tokenizer.model, models.BPE) or tokenizer.model.dropout:
            raise ValueError(
                f"{tokenizer_path} is no byte-pair tokenizer without dropout"
            )
        splitter = PretokenSplitter.of(tokenizer)
        pretokens = _find_frequent_pretokens(documents, splitter, sizes)
        lengths = np.fromiter(
            _encoded_lengths(tokenizer, pretokens.to_pylist()), np.int64
        )
        return cls(
            tokenizer_json,
            splitter,
            TokenLengthTable(pretokens, lengths),
            sizes.cache_entries,
        )

    def count(self, documents: DataFrame, limit: int = TOKEN_LIMIT) -> DataFrame:
        """Row operator: add `n_bytes`, `n_tokens` and `over_limit` (`n_tokens > limit`).

        No special tokens are added, and there is no truncation or padding. A special token that
        appears literally in the text counts as that token. Null or empty text has zero bytes and
        zero tokens. Memory overhead is about 150 MB on top of the text itself, regardless of its
        length or whether it contains spaces.
        """
        get_cache = cache_per_worker(lambda: _TieredCache(self))

        def count_block(texts: pa.Array) -> Columns:
            return pc.binary_length(texts), get_cache().count(texts)

        input_df = documents.drop("over_limit")
        counted_df = add_columns(
            input_df, "text", count_block, "n_bytes bigint, n_tokens bigint"
        )
        return derive(counted_df, over_limit=f"n_tokens > {limit}")


class _TieredCache:
    """Per-worker lookup state. The local cache has two generations and promotes entries on use."""

    def __init__(self, counter: TokenCounter):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._counter = counter
        self._tokenizer = _load_tokenizer(counter.definition)
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for pretokens, offsets in self._counter.cutter.cut(texts):
            lengths = self._counter.frequent.look_up(pretokens.dictionary)
            misses = np.flatnonzero(lengths < 0)
            lengths[misses] = self._through_cache(
                pretokens.dictionary.take(misses).to_numpy(False)
            )
            counts += sum_per_list(lengths.take(pretokens.indices.to_numpy()), offsets)
        return counts

    def _through_cache(self, pretokens: np.ndarray) -> list[int]:
        lengths = list(map(self._recent.get, pretokens))
        miss_indices = [i for i, length in enumerate(lengths) if length is None]
        uncached = [
            pretoken
            for pretoken in pretokens[miss_indices]
            if pretoken not in self._older
        ]
        new_lengths = dict(
            zip(uncached, _encoded_lengths(self._tokenizer, uncached), strict=True)
        )
        old_generation = self._older
        for i, pretoken in zip(miss_indices, pretokens[miss_indices]):
            lengths[i] = (
                new_lengths[pretoken]
                if pretoken in new_lengths
                else old_generation[pretoken]
            )
            if len(pretoken) <= _LONGEST_REMEMBERED_BYTES:
                if 2 * len(self._recent) >= self._counter.cache_entries:
                    self._older, self._recent = self._recent, {}
                self._recent[pretoken] = lengths[i]
        return lengths


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _encoded_lengths(tokenizer: Tokenizer, pretokens: list[bytes]) -> Iterator[int]:
    """Yield the token count of each pre-token, encoding in batches of bounded size."""

    def count_batch(texts: list[str]) -> Iterator[int]:
        if len(texts) == 1 and len(texts[0]) > WINDOW_CHARS:
            yield sum(map(len, encode_in_windows(tokenizer, texts[0])))
        elif sum(map(len, texts)) > _CALL_CHARS:
            yield from count_batch(texts[: len(texts) // 2])
            yield from count_batch(texts[len(texts) // 2 :])
        else:
            yield from map(
                len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            )

    for start in range(0, len(pretokens), _CALL_PRETOKENS):
        yield from count_batch(
            list(map(bytes.decode, pretokens[start : start + _CALL_PRETOKENS]))
        )


def _find_frequent_pretokens(
    documents: DataFrame, splitter: PretokenSplitter, sizes: CacheSizes
) -> pa.Array:
    """Return approximately the most frequent pre-tokens in a sample of `documents`.

    A few tasks each count one partition of the sample and emit at most `sizes.table_entries` rows.
    """
    schema = arrow_schema(_TALLY)

    def merge_top_k(*partial_counts: pa.Table) -> pa.Table:
        groups = pa.concat_tables(partial_counts).group_by(
            "pretoken", use_threads=False
        )
        totals = groups.aggregate([("occurrences", "sum")]).rename_columns(schema.names)
        order = pc.sort_indices(totals, [("occurrences", "descending")])
        return totals.take(order[: sizes.table_entries])

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_counts = schema.empty_table()
        for block in split_batches_by_bytes(batches, 0, CORPUS_BLOCK_BYTES):
            for pretokens, _ in splitter.cut(block["text"]):
                counts = pa.table(
                    [pretokens.dictionary, np.bincount(pretokens.indices)],
                    schema=schema,
                )
                byte_lengths = pc.binary_length(pretokens.dictionary).to_numpy()
                top_counts = merge_top_k(
                    top_counts, counts.filter(byte_lengths <= _LONGEST_REMEMBERED_BYTES)
                )
        yield from top_counts.to_batches()

    fraction = min(sizes.sample_documents / max(documents.count(), 1), 1.0)
    sample_df = (
        documents.select("text").sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    )
    texts = sample_df.selectExpr("make_valid_utf8(nvl(string(text), '')) AS text")
    return merge_top_k(texts.mapInArrow(count_pretokens, _TALLY).toArrow())[
        0
    ].combine_chunks()
