"""Vectorised byte-level BPE encoding that exactly matches the output of the `tokenizers` library.

The library takes about ten microseconds per word, and a large corpus keeps producing unseen words,
so merges are applied to many words at once in arrays. Segments fall back to the library if they
contain a contraction, an added token, a very long word or an out-of-vocabulary byte.
"""

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from settlebook.llm.arrays import to_binary_array, utf8_bytes
from settlebook.llm.tokenizing import map_slices

# Vectorised merging is quadratic in a word's byte length, so longer words fall back to the library.
_MAX_WORD_LENGTH = 64
_BYTES_PER_LIBRARY_CALL = 2**13
_CONTRACTION = "'(s|t|re|ve|m|ll|d)"
# One representative per character class (letter, digit, symbol); anything else is whitespace.
_CHAR_CLASSES = "a1!"
_NO_TOKEN = 2**31 - 1


class SegmentEncoder:
    """Encodes text segments as binary values of little-endian token ids with dtype `id_type`."""

    def __init__(self, tokenizer_json: str, id_type: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        config = json.loads(tokenizer_json)
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._irregular = "|".join([_CONTRACTION, *added_token_patterns])
        self._kinds = np.full(0x110000, -1, np.int8)

        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        rules = [
            (vocabulary[a] << 32 | vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        pair_keys, merged_ids = np.array(rules, np.int64).reshape(-1, 2).T
        is_last = ~pd.Index(pair_keys).duplicated(keep="last")
        self._pairs = pd.Index(pair_keys[is_last])
        self._merged = merged_ids[is_last]
        self._byte_ids = np.array(
            [vocabulary.get(symbol, _NO_TOKEN) for symbol in _byte_symbols()]
        )
        self._byte_cells = self._cells(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    def __call__(self, segments: pa.Array) -> pa.Array:
        """Encode each segment as token ids. Segments must be non-empty."""
        data, bounds = utf8_bytes(segments)
        word_bounds = self._word_bounds(data, bounds)
        starts = word_bounds[:-1]
        lengths = np.diff(word_bounds)
        ids = self._merge(data, starts, lengths)
        positions = np.flatnonzero(ids != _NO_TOKEN)
        encoded = to_binary_array(
            ids[positions].astype(self._id_type), np.searchsorted(positions, bounds)
        )

        needs_fallback = np.array(pc.match_substring_regex(segments, self._irregular))
        oov_offsets = np.flatnonzero(
            np.isin(data, np.flatnonzero(self._byte_ids == _NO_TOKEN))
        )
        fallback_offsets = np.append(starts[lengths > _MAX_WORD_LENGTH], oov_offsets)
        needs_fallback[np.searchsorted(bounds, fallback_offsets, "right") - 1] = True
        fallback_segments = segments.filter(needs_fallback)
        fallback_ids = map_slices(
            fallback_segments, self._ask_library, encoded.type, _BYTES_PER_LIBRARY_CALL
        )
        return pc.replace_with_mask(encoded, needs_fallback, fallback_ids)

    def _ask_library(self, segments: pa.Array) -> pa.Array:
        words = segments.to_pylist()
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(np.array(encoding.ids, self._id_type), bounds)

    def _word_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return word bounds, where a word is a run of one character class with an optional leading space."""
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        for code_point in np.unique(code_points[self._kinds.take(code_points) < 0]):
            self._kinds[code_point] = self._kind_of(chr(code_point))
        char_classes = self._kinds.take(code_points)
        is_first_byte = np.append(data & 0xC0 != 0x80, True)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        is_word_start = is_boundary[is_first_byte]
        class_changes = char_classes[1:] != char_classes[:-1]
        # Split before the last character of a whitespace run unless the run ends the segment.
        is_word_start[:-2] |= (
            class_changes
            & (char_classes[:-1] == len(_CHAR_CLASSES))
            & ~is_word_start[1:-1]
        )
        is_word_start[1:-1] |= class_changes & (code_points[:-1] != 0x20)
        is_boundary[is_first_byte] = is_word_start
        return np.flatnonzero(is_boundary)

    def _kind_of(self, character: str) -> int:
        """Classify a character using the library, whose Unicode version may differ from Python's."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return [
            *(len(pre_tokenize(sample + character)) for sample in _CHAR_CLASSES),
            1,
        ].index(1)

    def _merge(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges, returning each word's ids at its first byte offsets and `_NO_TOKEN` elsewhere.

        Words with the same symbol count form a matrix whose rows end in a `_NO_TOKEN` sentinel. Each
        row merges its leftmost lowest-rank pair, then moves to the matrix of words one symbol shorter.
        """
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        no_merge_rank = len(self._merged)
        word_starts = cells = np.empty(0, np.int64)
        for length in range(lengths[lengths <= _MAX_WORD_LENGTH].max(initial=0), 0, -1):
            new_starts = starts[lengths == length]
            offsets = np.arange(length)
            word_bytes = data.take(new_starts[:, None] + offsets).astype(np.uint16)
            rows = np.full(
                (len(new_starts), length + 1), no_merge_rank << 32 | _NO_TOKEN
            )
            rows[:, :-2] = self._byte_cells.take(
                word_bytes[:, :-1] << 8 | word_bytes[:, 1:]
            )
            rows[:, -2] = no_merge_rank << 32 | self._byte_ids[word_bytes[:, -1]]
            word_starts = np.append(word_starts, new_starts)
            cells = np.append(cells, rows)

            rows = cells.reshape(-1, length + 1)
            merge_pos = rows.argmin(axis=1) + np.arange(0, len(cells), length + 1)
            ranks = cells[merge_pos] >> 32
            can_merge = ranks < no_merge_rank
            done = np.flatnonzero(~can_merge)
            active = np.flatnonzero(can_merge)
            ids[word_starts[done, None] + offsets] = (
                rows.take(done, axis=0)[:, :-1] & _NO_TOKEN
            )

            word_starts = word_starts[active]
            merge_pos = merge_pos[active]
            merged = self._merged[ranks[active]]
            cells[merge_pos] = self._cells(merged, cells[merge_pos + 2] & _NO_TOKEN)
            cells[merge_pos - 1] = self._cells(cells[merge_pos - 1] & _NO_TOKEN, merged)
            keep_mask = np.repeat(can_merge, length + 1)
            keep_mask[merge_pos + 1] = False
            cells = cells[keep_mask]
        return ids

    def _cells(self, ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Pack each id (low 32 bits) with the rank of its merge with the next id (high 32 bits).

        Pairs without a merge rule rank last.
        """
        ranks = self._pairs.get_indexer(ids << 32 | next_ids)
        return np.minimum(ranks & _NO_TOKEN, len(self._merged)) << 32 | ids


def narrowest_id_type(tokenizer_json: str, *extra_ids: int) -> str:
    """Return the smallest NumPy dtype (16 or 32 bits) that fits the tokenizer's ids and `extra_ids`."""
    max_id = max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), *extra_ids)
    return "<u2" if max_id < 2**16 else "<u4"


def _byte_symbols() -> list[str]:
    """Return the byte-level vocabulary symbol for each byte; printable bytes map to themselves."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]
