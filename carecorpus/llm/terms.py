"""Count terms by language and source, keyed by 64-bit digests instead of strings.

A term is a sequence of ASCII letters (lowercased) and non-ASCII characters.

1. The first scan counts digests. Only digests and their counts are shuffled.
2. The second scan finds the min and max string for each sufficiently frequent digest.
   Hash collisions can only increase a digest's count, so no frequent term is missed.
3. If the two strings differ, a third scan counts each colliding term as a separate `variant`.

Counts are therefore exact despite collisions, and the long tail of rare strings is not shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, derive
from carecorpus.functions.batches import cache_per_worker
from carecorpus.llm.arrays import (
    KeyGroups,
    binary_array,
    count_per_list,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from carecorpus.llm.blocks import (
    CORPUS_BLOCK_BYTES,
    split_batches_by_bytes,
    lean_actions,
)
from carecorpus.llm.words import span_fingerprints, to_terminated_bytes
from carecorpus.storage import materialize

GROUP = ["lang", "source"]
TERM_KEY = ["digest", "variant"]

# Maximum size, in 64-bit words (32 MB), of the bitmap that selects digests to resolve to strings.
MAX_SIEVE_WORDS = 2**22

_TALLIES = "lang string, source string, digest bigint, count bigint, documents bigint"
_REMEMBERED_BYTES = 2**22

DigestFilter = Callable[[np.ndarray], np.ndarray]
"""An approximate membership test for digests: allows false positives but no false negatives."""


class TermCounts(NamedTuple):
    """Counts of the terms retained for each language, keyed by `(digest, variant)`."""

    groups: DataFrame
    """Every distinct `(lang, source)` in the input, including those with no retained terms."""
    counts: DataFrame
    """Each retained term's nonzero `count` per group, and its language-wide `lang_count`."""
    spellings: DataFrame
    """Lookup table from each key to its `term` string."""


def count_terms(
    documents: DataFrame, min_documents: int, digest_bits: int = 64
) -> TermCounts:
    """Count the terms that occur in at least `min_documents` rows of their language.

    A null `text`, `lang` or `source` is treated as an empty string. Every row counts as a document,
    including duplicates. Lowering `digest_bits` causes more collisions but gives the same counts.
    """
    input_cols = *GROUP, "text"
    texts = documents.selectExpr(
        *(f"make_valid_utf8(nvl(string({c}), '')) {c}" for c in input_cols)
    )
    with lean_actions(documents.sparkSession):
        frequent_df = _aggregate_term_counts(
            _count_block_terms(texts, digest_bits), ["digest"], min_documents
        )
        digest_counts_df = materialize(derive(frequent_df, variant="0"), "term-counts")
        resolved_df = _resolve_term_strings(
            texts, digest_bits, _build_digest_filter(digest_counts_df)
        )
        digest_terms_df = aggregate(
            resolved_df, ["digest"], term="min(term)", clash="min(term) != max(term)"
        )
        vocab_df = materialize(derive(digest_terms_df, variant="0"), "term-spellings")

        counts_df, collisions_df = digest_counts_df, vocab_df.filter("clash").select(
            "digest"
        )
        vocab_df = vocab_df.filter("NOT clash").drop("clash")
        if not collisions_df.isEmpty():
            colliding_terms_df = _count_block_terms(
                texts, digest_bits, _build_digest_filter(collisions_df)
            ).join(collisions_df, "digest", "semi")
            variants_df = _aggregate_term_counts(
                colliding_terms_df, ["digest", "term"], min_documents
            )
            variant_expr = "dense_rank() OVER (PARTITION BY digest ORDER BY term)"
            variants_df = materialize(
                derive(variants_df, variant=variant_expr), "term-variants"
            )
            counts_df = digest_counts_df.join(
                collisions_df, "digest", "anti"
            ).unionByName(variants_df.drop("term"))
            vocab_df = vocab_df.union(variants_df.select(vocab_df.columns).distinct())
    return TermCounts(texts.select(GROUP).distinct(), counts_df, vocab_df)


@dataclass(frozen=True)
class _BlockTerms:
    """A block's distinct terms and their digests, with each text's dictionary-encoded terms."""

    strings: pa.Array
    digests: np.ndarray
    occurrences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, digest_bits: int) -> Self:
        data, byte_offsets = to_terminated_bytes(pc.ascii_lower(texts))
        is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        encoded = binary_array(
            data[is_letter], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        term_bytes, term_offsets = flatten_bytes(encoded.dictionary)
        digests = span_fingerprints(
            term_bytes, term_offsets[:-1], term_offsets[1:]
        ) >> np.uint64(64 - digest_bits)
        return cls(
            encoded.dictionary.cast(pa.string()),
            digests.view(np.int64),
            encoded.indices.to_numpy(),
            np.searchsorted(starts, byte_offsets),
        )


def _count_block_terms(
    texts: DataFrame, digest_bits: int, digest_filter: DigestFilter | None = None
) -> DataFrame:
    """Return partial counts by group and term for each block.

    If `digest_filter` is given, keep only the terms that pass it and include their strings.
    """

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        terms = _BlockTerms.of(block["text"], digest_bits)
        lang_codes, source_codes = (
            block[name].dictionary_encode().indices.to_numpy() for name in GROUP
        )
        groups = KeyGroups(lang_codes.astype(np.int64) << 32 | source_codes)
        num_terms = max(len(terms.strings), 1)
        doc_indices = offsets_to_parent_indices(terms.offsets)
        sort_keys = (groups.of_item[doc_indices] * num_terms + terms.occurrences) * len(
            block
        ) + doc_indices
        sort_keys.sort()
        group_term_keys = sort_keys // len(block)
        run_offsets = np.flatnonzero(np.diff(group_term_keys, prepend=-1, append=-2))
        group_indices, term_indices = np.divmod(
            group_term_keys[run_offsets[:-1]], num_terms
        )
        columns = {
            name: block[name].take(groups.firsts()[group_indices]) for name in GROUP
        } | {
            "digest": terms.digests[term_indices],
            "count": np.diff(run_offsets),
            "documents": count_per_list(
                np.diff(sort_keys, prepend=-1) > 0, run_offsets
            ),
        }
        if digest_filter is None:
            return pa.record_batch(columns)
        with_strings = pa.record_batch(
            columns | {"term": terms.strings.take(term_indices)}
        )
        return with_strings.filter(digest_filter(columns["digest"]))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            count_block, split_batches_by_bytes(batches, len(GROUP), CORPUS_BLOCK_BYTES)
        )

    return texts.mapInArrow(
        count_partition, f"{_TALLIES}, term string" if digest_filter else _TALLIES
    )


def _aggregate_term_counts(
    partial_counts_df: DataFrame, key: list[str], min_documents: int
) -> DataFrame:
    """Sum partial counts by group, keeping keys that reach `min_documents` in their language."""
    totals_df = aggregate(
        partial_counts_df,
        [*GROUP, *key],
        count="sum(count)",
        documents="sum(documents)",
    )
    lang_window = f"OVER (PARTITION BY lang, {', '.join(key)})"
    lang_totals_df = derive(
        totals_df,
        lang_count=f"sum(count) {lang_window}",
        reach=f"sum(documents) {lang_window}",
    )
    return lang_totals_df.filter(f"reach >= {min_documents}").drop("documents", "reach")


def _resolve_term_strings(
    texts: DataFrame, digest_bits: int, digest_filter: DigestFilter
) -> DataFrame:
    """Return each `(digest, term)` that passes the filter, deduplicated best-effort per task."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_terms = pa.array([], pa.string())
        for block in split_batches_by_bytes(batches, 0, CORPUS_BLOCK_BYTES):
            terms = _BlockTerms.of(block["text"], digest_bits)
            is_new = digest_filter(terms.digests) & ~np.asarray(
                pc.is_in(terms.strings, seen_terms)
            )
            new_terms = terms.strings.filter(is_new)
            if seen_terms.nbytes < _REMEMBERED_BYTES:
                seen_terms = pa.concat_arrays([seen_terms, new_terms])
            yield pa.record_batch({"digest": terms.digests[is_new], "term": new_terms})

    return texts.select("text").mapInArrow(
        resolve_partition, "digest bigint, term string"
    )


def _build_digest_filter(digests_df: DataFrame) -> DigestFilter:
    """Build a bitmap filter on the digests' low bits. Overfilling it only adds false positives."""
    num_digests = digests_df.selectExpr("approx_count_distinct(digest)").first()[0]
    word_mask = min(2 ** num_digests.bit_length(), MAX_SIEVE_WORDS) - 1
    indexed_df = derive(digests_df, word=f"shiftright(digest, 6) & {word_mask}")
    nonzero_words = aggregate(
        indexed_df, ["word"], bits="bit_or(shiftleft(1L, int(digest & 63)))"
    ).toArrow()
    bitmap = np.zeros(word_mask + 1, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    get_bitmap = cache_per_worker(lambda: bitmap)
    return (
        lambda digests: (get_bitmap()[(digests >> 6) & word_mask] >> (digests & 63)) & 1
        == 1
    )
