"""Pack tokenized documents into fixed-length training sequences without unnecessary splits.

Only documents longer than a sequence are split (Ding et al., 2024). The resulting pieces are
hash-partitioned into streams of bounded size, and each stream is packed with bounded-space best fit
(Csirik and Johnson, 2001).
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecorpus.frames import aggregate
from carecorpus.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)
from carecorpus.llm.blocks import Columns, lean_actions, map_documents
from carecorpus.llm.documents import deduplicate_by_key, select_deduplicated_texts
from carecorpus.llm.encoding import ID_BYTES, ID_TYPE, WordwiseEncoder
from carecorpus.llm.words import fingerprint
from carecorpus.storage import materialize

WORD_TOKENIZER = "word_bpe_49k.json"

_PIECE_KEY = ["doc_id", "piece"]


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    A sequence holds `capacity` tokens, and a packer keeps at most `open_bins` sequences open. Each
    packer receives about `stream_pieces` pieces, in runs of `run_pieces` sorted by descending
    length, so that short pieces arrive when there are gaps to fill.
    """

    capacity: int = 2_048
    open_bins: int = 4_096
    run_pieces: int = 8_192
    stream_pieces: int = 65_536

    def __post_init__(self):
        if min(self.capacity, self.open_bins, self.run_pieces, self.stream_pieces) < 1:
            raise ValueError("All packing settings must be positive")


class BestFitPacker:
    """Online best-fit bin packer.

    Free space is indexed by a bitmask: bit f is set if an open bin has exactly f units free.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins_with = defaultdict(list)
        self._open = self._begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin with enough space and return (bin ID, offset).

        If no bin has enough space, open a new one. If that would exceed the open-bin limit,
        permanently close the fullest of the other bins.
        """
        if candidate_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._begun
            self._begun += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._free_spaces))
            self._bins_with[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_with[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = PackingSettings.capacity,
    end_id: int = 0,
) -> DataFrame:
    """Corpus operator: tokenize each text, append `end_id`, and split it every `capacity` tokens.

    Returns `(doc_id, piece, start, length, ids)`, where `start` is the piece's token offset in the
    document. A null or empty text produces a single piece containing only `end_id`.
    """
    get_encoder = WordwiseEncoder.per_worker(Path(tokenizer_path).read_text("utf-8"))

    def chunk_batch(doc_ids: np.ndarray, texts: pa.Array) -> Columns:
        data, offsets = flatten_bytes(get_encoder().encode(texts))
        ids = np.insert(data.view(ID_TYPE), offsets[1:] // ID_BYTES, end_id)
        token_counts = np.diff(offsets) // ID_BYTES + 1
        piece_counts = -(-token_counts // capacity)
        piece = ranges(np.zeros_like(piece_counts), piece_counts)
        length = np.minimum(
            np.repeat(token_counts, piece_counts) - piece * capacity, capacity
        )
        packed_ids = binary_array(ids, lengths_to_offsets(length) * ID_BYTES)
        return (
            np.repeat(doc_ids, piece_counts),
            piece,
            piece * capacity,
            length,
            packed_ids,
        )

    ddl = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_documents(select_deduplicated_texts(documents), chunk_batch, ddl)


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`, leaving no gaps between pieces.

    Packing uses only `doc_id`, `piece` and `length`, as produced by `tokenize_and_chunk`; other
    columns pass through. Ties are broken by a hash of `(doc_id, piece)`, so the result does not
    depend on row order.

    Rows with a null in any of the three columns are dropped, and duplicate pieces are deduplicated
    by keeping the longest. Empty input returns no rows. A length outside [1, capacity] raises an
    error.
    """
    with lean_actions(pieces.sparkSession):
        pieces_df = materialize(pieces.drop("sequence_id", "offset"), "pieces")
        pieces_df = deduplicate_by_key(pieces_df, _PIECE_KEY, "length").filter(
            "length IS NOT NULL"
        )
    num_streams = max(1, math.ceil(pieces_df.count() / settings.stream_pieces))

    def pack_stream(stream: pa.Table) -> pa.Table:
        doc_id, piece, length, stream_id = (
            column.to_numpy() for column in stream.columns
        )
        if length.min() < 1 or length.max() > settings.capacity:
            raise ValueError(f"Pieces must have 1 to {settings.capacity} tokens")
        hash_order = np.argsort(fingerprint([doc_id, piece]))
        run_ids = np.arange(len(length)) // settings.run_pieces
        packing_order = hash_order[np.lexsort([-length[hash_order], run_ids])]
        packer = BestFitPacker(settings.capacity, settings.open_bins)
        placements = np.empty((len(length), 2), np.int64)
        placements[packing_order] = [
            packer.place(size) for size in length[packing_order].tolist()
        ]
        columns = (
            doc_id,
            piece,
            placements[:, 0] * num_streams + stream_id,
            placements[:, 1],
        )
        return pa.table(columns, names=[*_PIECE_KEY, "sequence_id", "offset"])

    lengths_df = pieces_df.selectExpr(
        *(f"bigint({name}) AS {name}" for name in (*_PIECE_KEY, "length"))
    )
    streams_df = lengths_df.withColumn(
        "stream", F.pmod(F.xxhash64(*_PIECE_KEY), F.lit(num_streams))
    )
    ddl = "doc_id bigint, piece bigint, sequence_id bigint, offset bigint"
    return pieces_df.join(
        streams_df.groupBy("stream").applyInArrow(pack_stream, ddl), _PIECE_KEY
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids`/`lengths`."""
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return aggregate(packed_df, ["sequence_id"], pieces=sorted_pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
