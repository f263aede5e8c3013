"""Encode text as token IDs with a SentencePiece model or a custom tokenizer."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from carecorpus.functions.batches import map_batches, cache_per_worker
from carecorpus.functions.sql import Sql
from carecorpus.functions.words import WordwiseTokenizer

TokenEncoder = Callable[[list[str]], Sequence[Sequence[int]] | pa.Array]

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

_SPACE_PIECE = "▁"
_PROBE_TEXT = f" A  ﬁne\t line,\n \xa0 {_SPACE_PIECE} in 2 parts. "


@dataclass(frozen=True)
class Tokenizer:
    """Holds the special token IDs and an encoder factory, `load`, called once per Python worker.

    The loaded encoder adds no special tokens and treats markers such as "</s>" as ordinary text.
    """

    load: Callable[[], TokenEncoder]
    start_id: int = 1
    end_id: int = 2
    pad_id: int = 0

    def encode(self, text: Sql) -> Column:
        """Encode the text as token IDs without truncation, treating null as an empty string."""
        get_encoder = cache_per_worker(self.load)

        def encode_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                get_encoder()(texts.fill_null("").to_pylist()), pa.list_(pa.int32())
            )

        return map_batches(encode_batch, "array<int>", text)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Give the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory, filename)


def load_sentencepiece_tokenizer(model_file: str | Path) -> Tokenizer:
    """Load a tokenizer from a SentencePiece model file, which executors do not need access to."""
    model = Path(model_file).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    load = partial(_load_encoder, model, by_word=_can_encode_by_word(processor))
    return Tokenizer(
        load, processor.bos_id(), processor.eos_id(), max(processor.pad_id(), 0)
    )


@cache
def default_tokenizer() -> Tokenizer:
    """Load the default tokenizer, with a 32,000-token vocabulary, from `$TOKENIZER_DIR`."""
    return load_sentencepiece_tokenizer(resolve_tokenizer_path(DEFAULT_VOCABULARY))


def _load_encoder(model: bytes, by_word: bool) -> TokenEncoder:
    processor = SentencePieceProcessor(model_proto=model)
    return (
        _make_word_encoder(processor)
        if by_word
        else partial(processor.encode, num_threads=1)
    )


def _make_word_encoder(processor: SentencePieceProcessor) -> TokenEncoder:
    """Build an encoder that caches token IDs per word, which is much faster on natural text."""
    tokenize = WordwiseTokenizer(processor.encode, pa.int32())

    def encode(texts: list[str]) -> pa.Array:
        # SentencePiece's dummy prefix restores the space that each word was split on. Escape all
        # other spaces with the whitespace symbol so that they stay attached to their word.
        escaped = pc.replace_substring_regex(
            pa.array(texts, pa.string()), "^ | $", _SPACE_PIECE
        )
        for prefix in (" ", _SPACE_PIECE):
            escaped = pc.replace_substring(escaped, f"{prefix} ", prefix + _SPACE_PIECE)
        return tokenize(escaped)

    return encode


def _can_encode_by_word(processor: SentencePieceProcessor) -> bool:
    """Check whether per-word encoding produces the same IDs as encoding the full text.

    This requires that no piece spans a word boundary and that spaces are preserved.
    """
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(_SPACE_PIECE in piece.lstrip(_SPACE_PIECE) for piece in pieces):
        return False
    return _make_word_encoder(processor)([_PROBE_TEXT]).to_pylist() == processor.encode(
        [_PROBE_TEXT]
    )
