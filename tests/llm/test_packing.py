"""Tests for document chunking and sequence packing. All texts are synthetic."""

import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from carecorpus.functions.tokens import resolve_tokenizer_path
from carecorpus.llm import queries
from carecorpus.llm.packing import (
    WORD_TOKENIZER,
    BestFitPacker,
    PackingSettings,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ids_of,
    prose,
    read_column_by_doc_id,
)
from tests.support import random_texts, collect_sorted_rows


def reference_pieces(texts, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


def assert_contiguous_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_linear_scan(limit):
    packer, fill_levels, rng = BestFitPacker(100, limit), [], random.Random(limit)
    for length in (rng.randint(1, 100) for _ in range(3_000)):
        best_level = max(
            (level for level in fill_levels if level + length <= 100), default=0
        )
        assert packer.place(length)[1] == best_level
        if best_level:
            fill_levels.remove(best_level)
        if best_level + length < 100:
            fill_levels = [*sorted(fill_levels)[: limit - 1], best_level + length]


def test_sequences_contain_every_token_exactly_once(documents_of):
    fragments = [
        " ",
        " ",
        "\n",
        "\xa0",
        "The",
        "İ",
        "ΟΣ",
        "é",
        "́",
        "'s",
        "12",
        "<|endoftext|>",
        *".,!*",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(fragments, 600, 25),
        "a " * 31,
        "a " * 32,
        prose(20_000, 0),
    ]
    pieces_df = tokenize_and_chunk(
        documents_of(texts), resolve_tokenizer_path(WORD_TOKENIZER), 32
    )
    settings = PackingSettings(32, open_bins=8, run_pieces=100, stream_pieces=1_000)
    packed_df = pack_pieces(pieces_df, settings)

    rows = sorted(packed_df.collect())
    assert [row[:5] for row in rows] == list(reference_pieces(enumerate(texts), 32))
    assert sorted(pack_pieces(packed_df.repartition(3), settings).collect()) == rows
    assert dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    ) == {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in assert_contiguous_sequences(rows, 32).items()
    }


def test_handles_duplicate_rows_and_empty_input(table):
    def pack_rows(rows):
        documents_df = table(rows, DOCUMENT_SCHEMA).selectExpr(
            "*", "'x' AS length", "'y' AS piece"
        )
        return pack_pieces(
            tokenize_and_chunk(documents_df, resolve_tokenizer_path(WORD_TOKENIZER))
        ).collect()

    assert pack_rows([]) == []
    (piece,) = pack_rows([(1, None), (1, None), (None, "a")])
    assert (piece.doc_id, ids_of(piece.ids), piece.offset) == (1, [0], 0)


def test_duplicate_and_incomplete_pieces_leave_no_gaps(table):
    rows = [
        (1, 0, 6, "a"),
        (1, 0, 6, "b"),
        (1, 0, 2, "c"),
        (2, 0, 4, None),
        (2, 0, None, "d"),
    ]
    rows += [(None, 0, 1, "e"), (3, None, 1, "f"), (4, 0, None, "g")]

    def pack_rows(rows):
        pieces_df = table(
            rows, "doc_id bigint, piece int, length bigint, stream string"
        )
        return sorted(pack_pieces(pieces_df.coalesce(1), PackingSettings(10)).collect())

    result = pack_rows(rows)
    assert [(row.doc_id, row.sequence_id, row.offset) for row in result] == [
        (1, 0, 0),
        (2, 0, 6),
    ]
    assert pack_rows(rows[::-1]) == result


def test_packs_stored_documents_near_optimally(spark, data_dir):
    expected = list(
        reference_pieces(
            read_column_by_doc_id(data_dir, "documents", "text").items(), 2_048
        )
    )
    rows = sorted(queries.packed_pieces(spark, data_dir).collect())
    assert [row[:5] for row in rows] == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    min_sequences = math.ceil(sum(row.length for row in rows) / 2_048)
    assert len(assert_contiguous_sequences(rows, 2_048)) <= 1.005 * min_sequences
