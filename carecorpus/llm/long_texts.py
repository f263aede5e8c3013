"""Tokenize text of any length in bounded memory, even if it contains no whitespace."""

from collections.abc import Iterator

from tokenizers import Encoding, Tokenizer

WINDOW_CHARS = 2**15


def encode_in_windows(
    tokenizer: Tokenizer, text: str, window_chars: int = WINDOW_CHARS
) -> Iterator[list[int]]:
    """The ids that a byte-pair tokenizer gives the whole text, one stretch after the other.

    The library takes over 100 bytes per byte of text, so it is given overlapping windows. Tokens
    are the encoding of their text exactly if every two neighbours are the encoding of theirs. So
    two windows can be joined at a token from which they agree. If they do not, the first grows.
    """

    def encode(start: int, size: int) -> Encoding:
        return tokenizer.encode(text[start : start + size], add_special_tokens=False)

    start, size = 0, window_chars
    window = encode(start, size)
    while start + size < len(text):
        ids = window.ids
        split_index, offset = _find_last_token_boundary(
            window, size - window_chars // 16
        )
        overlap_ids = ids[split_index : (split_index + len(ids)) // 2]
        next_window = encode(start + offset, window_chars)
        if (
            offset
            and overlap_ids
            and next_window.ids[: len(overlap_ids)] == overlap_ids
        ):
            yield ids[:split_index]
            start, size, window = start + offset, window_chars, next_window
        else:
            size += size // 2 + 1
            window = encode(start, size)
    yield window.ids


def _find_last_token_boundary(window: Encoding, max_offset: int) -> tuple[int, int]:
    """Return (index, offset) of the last token starting on a character boundary <= `max_offset`."""
    for token_index in range(len(window) - 1, 0, -1):
        offset = window.token_to_chars(token_index)[0]
        if window.token_to_chars(token_index - 1)[1] <= offset <= max_offset:
            return token_index, offset
    return 0, 0
