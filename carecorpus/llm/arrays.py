"""Array helpers for tasks. Many short lists are held as one flat array and its offsets."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

_CHUNK_SIZE = 2**15


def iter_chunk_slices(length: int) -> Iterator[slice]:
    """An array's positions in parts whose temporary arrays fit a CPU cache."""
    return (
        slice(start, start + _CHUNK_SIZE) for start in range(0, length, _CHUNK_SIZE)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts, and lastly where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_list(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many items of each list are flagged. Counted as bits, many flags take no more room."""
    bits = np.append(np.packbits(flags, bitorder="little"), np.uint8(0))
    whole = offsets >> 3
    in_part = np.bitwise_count(bits[whole] & ((1 << (offsets & 7)) - 1))
    return np.diff(lengths_to_offsets(np.bitwise_count(bits))[whole] + in_part)


def sum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets of its values."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes cut at the offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The values cut at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class KeyGroups:
    """Items grouped by a 64-bit key. Groups are numbered in order of first appearance."""

    def __init__(self, keys: np.ndarray):
        self.of_item, self.keys = pd.factorize(keys)

    def sizes(self) -> np.ndarray:
        """The number of items in each group."""
        return np.bincount(self.of_item, minlength=len(self.keys))

    def firsts(self) -> np.ndarray:
        """The position of each group's first item, ascending."""
        return np.flatnonzero(np.diff(np.maximum.accumulate(self.of_item), prepend=-1))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the items' values in each group."""
        sums = np.zeros(len(self.keys), values.dtype)
        np.add.at(sums, self.of_item, values)
        return sums
