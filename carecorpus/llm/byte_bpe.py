"""Byte-level BPE encoding, with character offsets, and decoding.

The `tokenizers` library merges characters, so each byte is mapped to a printable character
(Radford et al., 2019). Decoding inverts that mapping. A token may end in the middle of a multi-byte
character, so token bytes are concatenated before being decoded as UTF-8.
"""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from carecorpus.functions.batches import cache_per_worker
from carecorpus.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from carecorpus.llm.blocks import Columns, add_columns
from carecorpus.llm.encoding import ID_BYTES, ID_TYPE, WordwiseEncoder
from carecorpus.llm.words import is_utf8_continuation

# Pre-tokenization pattern: a token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "ids binary, n_tokens bigint, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary"
_REPLACEMENT_BYTES = "�".encode()


def bytes_to_unicode() -> dict[int, int]:
    """Map visible bytes to their own code points, and the rest to consecutive ones from 256."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return {
        byte: 256 + remapped.index(byte) if byte in remapped else byte
        for byte in range(256)
    }


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level tokenizer's JSON definition and its token bytes, indexed by token id."""

    definition: str
    token_bytes: tuple[bytes, ...]

    @classmethod
    def from_ranks(cls, path: str | Path) -> Self:
        """Load a rank file. Each line has a Base64 token and its id, which is also its merge rank."""
        byte_to_char = bytes_to_unicode()
        vocabulary = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in map(
                bytes.split, filter(None, Path(path).read_bytes().splitlines())
            )
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split in range(1, len(token))
            if token[:split] in vocabulary and token[split:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str(), _build_id_to_bytes(vocabulary))


def encode_texts(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Tokenize the `text` of each row. Special token strings are treated as ordinary text.

    Adds `ids` (binary, see `encoding.unpack_token_ids`), `n_tokens`, and each token's code point
    offsets as `starts` (inclusive) and `ends` (exclusive). A character split across tokens is
    included in each of their spans. Null or empty text produces no tokens.
    """
    return add_columns(documents, "text", _make_encoder(bpe), _ENCODED_SCHEMA)


def decode_ids(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode the `ids` of each row, adding the raw `decoded_bytes` and the `decoded` text.

    Out-of-vocabulary ids become U+FFFD, as do truncated characters in `decoded`. Null decodes to
    an empty string, and an incomplete trailing id is ignored.
    """
    return _with_decoded_text(
        add_columns(encoded_df, "ids", _make_decoder(bpe), _DECODED_SCHEMA)
    )


def encode_and_decode(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Apply `encode_texts` then `decode_ids`, using one Python worker per task instead of two."""
    encode = _make_encoder(bpe)
    decode = _make_decoder(bpe)

    def round_trip(texts: pa.Array) -> Columns:
        ids, *other_columns = encode(texts)
        return ids, *other_columns, *decode(ids)

    ddl = f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}"
    return _with_decoded_text(add_columns(documents, "text", round_trip, ddl))


def _make_encoder(bpe: ByteBpe) -> Callable[[pa.Array], Columns]:
    get_encoder = WordwiseEncoder.per_worker(bpe.definition)
    data, offsets = flatten_bytes(pa.array(bpe.token_bytes))
    char_start_counts = np.diff(
        lengths_to_offsets(~is_utf8_continuation(data))[offsets]
    ).astype(np.int32)
    span_lengths = char_start_counts + is_utf8_continuation(data[offsets[:-1]])

    def encode(texts: pa.Array) -> Columns:
        packed_ids = get_encoder().encode(texts)
        ids, row_offsets = _flatten_ids(packed_ids)
        token_counts = np.diff(row_offsets)
        char_offsets = lengths_to_offsets(char_start_counts.take(ids))
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[row_offsets[:-1]], token_counts)
        ).astype(np.int32)
        starts = ends - span_lengths.take(ids)
        return (
            packed_ids,
            token_counts,
            list_array(starts, row_offsets),
            list_array(ends, row_offsets),
        )

    return encode


def _make_decoder(bpe: ByteBpe) -> Callable[[pa.Array], Columns]:
    tokens = (*bpe.token_bytes, _REPLACEMENT_BYTES)
    get_lookup = cache_per_worker(lambda: pa.array(tokens, pa.large_binary()))

    def decode(packed_ids: pa.Array) -> Columns:
        ids, row_offsets = _flatten_ids(packed_ids)
        data, offsets = flatten_bytes(
            get_lookup().take(np.minimum(ids, len(get_lookup()) - 1))
        )
        return [binary_array(data, offsets[row_offsets])]

    return decode


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _build_id_to_bytes(vocabulary: dict[str, int]) -> tuple[bytes, ...]:
    char_to_byte = {character: byte for byte, character in bytes_to_unicode().items()}
    tokens = {
        id_: token.translate(char_to_byte).encode("latin-1")
        for token, id_ in vocabulary.items()
    }
    return tuple(tokens.get(id_, _REPLACEMENT_BYTES) for id_ in range(max(tokens) + 1))


def _flatten_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed_ids)
    if (offsets % ID_BYTES).any():
        aligned_ids = [
            ids[: len(ids) // ID_BYTES * ID_BYTES] for ids in packed_ids.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(aligned_ids))
    return data.view(ID_TYPE), offsets // ID_BYTES
