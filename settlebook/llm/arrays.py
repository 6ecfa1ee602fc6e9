"""Vectorised word splitting and hashing of words and word sequences, using flat arrays.

`bounds` always refers to the n + 1 offsets that delimit n consecutive slices.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_MULTIPLIER = 0x9E3779B97F4A7C15
_LONGEST_VECTORISED_WORD = 32
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class WordSpans(NamedTuple):
    """Byte offsets of each word in `data`, with `bounds` delimiting the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the bounds of non-null string or binary values."""
    binaries = texts.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split `data` into an Arrow binary array at `bounds`, given in rows rather than bytes."""
    data = np.ascontiguousarray(data)
    offsets = bounds.astype(np.int64) * data.itemsize * int(np.prod(data.shape[1:]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow list array at `bounds`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers beginning at `starts[i]`."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(texts: pa.Array, punctuation_apart: bool = False) -> WordSpans:
    """Split on ASCII whitespace and, optionally, on both sides of each ASCII punctuation mark."""
    data, text_bounds = utf8_bytes(texts)
    in_word = ~is_white_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_bounds] = True
    if punctuation_apart:
        punctuation_offsets = np.flatnonzero(_IS_PUNCTUATION[data])
        is_boundary[punctuation_offsets] = is_boundary[punctuation_offsets + 1] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_bounds))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash per word in vectorised 8-byte blocks, using XXH3 for long words."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    hashes = lengths.astype(np.uint64) * np.uint64(_MULTIPLIER)
    pending = np.arange(len(lengths))
    for offset in range(0, _LONGEST_VECTORISED_WORD, 8):
        bytes_left = lengths[pending] - offset
        block = (
            uint64_view[words.starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        hashes[pending] = splitmix64_finalise(hashes[pending] ^ block)
        pending = pending[bytes_left > 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(words.data[words.starts[i] : words.ends[i]])
    return hashes


def hash_slices(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit rolling hash of each `hashes[start:end]`, in constant time per slice."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes * powers(_MULTIPLIER))]
    )
    return splitmix64_finalise(
        (sums[ends] - sums[starts]) * powers(pow(_MULTIPLIER, -1, 2**64))[starts]
    )


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
