"""Shared helpers for byte-level BPE operators: tokenizer file loading and per-segment caching.

A byte-level BPE tokenizer never merges whitespace with the preceding text. Texts can therefore be
split at those boundaries, each distinct segment processed once, and the results concatenated.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlebook.llm.arrays import (
    WordSpans,
    to_binary_array,
    hash_words,
    is_white_space,
    utf8_bytes,
)
from settlebook.llm.tasks import SMALL_CHUNK, iter_chunks

_MEMO_BYTES, _MEMO_SLOTS = 2**25, 2**22


class Segments(NamedTuple):
    """Dictionary-encoded texts: `codes` index `distinct`, and `bounds` are per-text code offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class ArrayMemo:
    """Memoize a function over an Arrow array of segments, using a bounded cache.

    Common words tend to appear first, so a full cache stops growing instead of evicting. Entries
    are stored in Arrow arrays, which use a fifth of the memory of a dict. Each segment hashes to a
    single candidate row, so lookup cost is independent of the cache size.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], kind: pa.DataType
    ) -> None:
        self._compute, self._kind = compute, kind
        self._known = self._work_out(pa.array([], pa.string()))
        self._rows = np.full(_MEMO_SLOTS, -1, np.int32)

    def __call__(self, segments: pa.Array) -> pa.Array:
        """Return the result for each segment. Segments must be distinct and non-empty."""
        data, offsets = utf8_bytes(segments)
        words = WordSpans(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))
        slots = hash_words(words) % len(self._rows)
        row_indices = self._rows[slots]
        cached = self._known.take(pa.array(row_indices, mask=row_indices < 0))
        is_miss = np.array(
            pc.not_equal(cached["segment"], segments).fill_null(True), bool
        )
        computed = self._work_out(segments.filter(is_miss))
        self._remember(
            computed.filter(row_indices[is_miss] < 0), slots[row_indices < 0]
        )
        cached_results, new_results = (
            table["result"].combine_chunks() for table in (cached, computed)
        )
        return pc.replace_with_mask(cached_results, is_miss, new_results)

    def _remember(self, entries: pa.Table, slots: np.ndarray) -> None:
        if len(entries) and self._known.nbytes + entries.nbytes <= _MEMO_BYTES:
            self._rows[slots] = len(self._known) + np.arange(len(entries))
            self._known = pa.concat_tables([self._known, entries]).combine_chunks()

    def _work_out(self, segments: pa.Array) -> pa.Table:
        results = map_slices(segments, self._compute, self._kind, SMALL_CHUNK)
        return pa.table({"segment": segments, "result": results})


class Memo(ArrayMemo):
    """An `ArrayMemo` for functions that take a Python list of segments."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], kind: pa.DataType
    ) -> None:
        super().__init__(
            lambda segments: compute(segments.to_numpy(False).tolist()), kind
        )


def map_slices(
    segments: pa.Array,
    compute: Callable[[pa.Array], pa.Array],
    kind: pa.DataType,
    size: int,
) -> pa.Array:
    """Apply `compute` in chunks of at most `size` bytes, or to a single segment if it is larger."""
    chunks = iter_chunks([pa.record_batch({"segment": segments})], size)
    results = [compute(chunk["segment"]).cast(kind) for chunk in chunks]
    return pa.chunked_array(results, kind).combine_chunks()


def split_segments(texts: pa.Array) -> Segments:
    """Split texts before each ASCII whitespace that follows a known non-whitespace character."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.append(is_white_space(data), True)
    is_boundary[1:] &= data > 0x20
    # Non-ASCII whitespace is two UTF-8 bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    return Segments(
        distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, text_offsets)
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_byte_level_bpe(path: str) -> str:
    """Read a `tokenizers` JSON file as text, validating that it supports per-segment encoding."""
    text = Path(path).read_text(encoding="utf-8")
    spec = json.loads(text)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(name) for name in unsupported)
        and not any(spec[name] for name in ("normalizer", "truncation", "padding"))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_plain_token, spec["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def _is_plain_token(token: dict) -> bool:
    content = token["content"]
    has_no_flags = not any(token[name] for name in ("single_word", "lstrip", "rstrip"))
    return has_no_flags and content.isascii() and content.split() == [content]
