"""Per-chunk steps of `substrings`: build blocks, factorise them, and remove duplicate spans.

Positions are zero-based word offsets within a document, and end offsets are exclusive.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlebook.llm.arrays import (
    counts_to_bounds,
    find_words,
    hash_slices,
    hash_words,
    concat_ranges,
    find_run_bounds,
    splitmix64_finalise,
)
from settlebook.llm.documents import WORD

# Shorter anchors give longer blocks, but are more likely to be shared by unrelated documents.
_ANCHOR_WORDS = 8
_WORD = re.compile(WORD)


def cut_blocks(chunk: pa.RecordBatch, window: int) -> list:
    """Group each text's windows into blocks: `doc_id`, `start`, `end`, `anchor` and `digest`.

    A window's anchor is the minimum hash of its word n-grams, so identical windows have the same
    anchor. A block contains up to `window` consecutive windows that share an anchor.
    """
    words = find_words(chunk["text"])
    hashes = hash_words(words)
    ngram_size = min(_ANCHOR_WORDS, window)
    row_indices, positions = _locate_windows(words.bounds, window)
    ngram_starts = np.arange(max(len(hashes) - ngram_size + 1, 0))
    ngram_hashes = hash_slices(hashes, ngram_starts, ngram_starts + ngram_size)
    anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[positions]

    run_lengths = np.diff(find_run_bounds(row_indices, anchors))
    first_idx = np.flatnonzero(
        concat_ranges(np.zeros_like(run_lengths), run_lengths) % window == 0
    )
    starts = positions[first_idx]
    ends = starts + np.diff(first_idx, append=len(positions)) + window - 1
    offsets = words.bounds[row_indices[first_idx]]
    keys = anchors[first_idx].view(np.int64), hash_slices(hashes, starts, ends).view(
        np.int64
    )
    return [
        chunk["doc_id"].take(row_indices[first_idx]),
        starts - offsets,
        ends - offsets,
        *keys,
    ]


def quote_blocks(chunk: pa.RecordBatch) -> list:
    """Extract the text of all `blocks`: `anchor`, `doc_id`, `start` and space-joined `words`."""
    block_texts = []
    for text, blocks in zip(chunk["text"], chunk["blocks"].to_pylist()):
        words = text.as_buffer().to_pybytes().split()
        block_texts += [
            b" ".join(words[block["start"] : block["end"]]) for block in blocks
        ]
    blocks, rows = chunk["blocks"].flatten(), _parent_indices(chunk["blocks"])
    return [
        blocks.field("anchor"),
        chunk["doc_id"].take(rows),
        blocks.field("start"),
        block_texts,
    ]


def split_blocks(chunk: pa.RecordBatch, window: int) -> list:
    """Split extracted blocks into one block per window, with the same columns as `cut_blocks`."""
    words = find_words(chunk["words"])
    row_indices, positions = _locate_windows(words.bounds, window)
    starts = (
        chunk["start"].to_numpy()[row_indices] + positions - words.bounds[row_indices]
    )
    digests = hash_slices(hash_words(words), positions, positions + window).view(
        np.int64
    )
    doc_ids = chunk["doc_id"].take(row_indices)
    anchors = chunk["anchor"].take(row_indices)
    return [doc_ids, starts, starts + window, anchors, digests]


def parse_blocks(chunk: pa.RecordBatch, window: int) -> list:
    """Find factors, the spans that also occur in an earlier document: `doc_id`, `start` and `end`.

    Each row contains the extracted `blocks` for one anchor, sorted by `doc_id`, so a window's
    first occurrence is in the earliest document.
    """
    blocks = chunk["blocks"].flatten()
    doc_ids = blocks.field("doc_id").to_numpy()
    words = pc.split_pattern(blocks.field("words"), " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    bounds = counts_to_bounds(words.value_lengths().to_numpy())

    block_ids, positions = _locate_windows(bounds, window)
    hashes = hash_slices(
        splitmix64_finalise(word_ids.astype(np.uint64)), positions, positions + window
    )
    _, first_idx, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    seeds = np.flatnonzero(doc_ids[block_ids[first_idx[inverse]]] < doc_ids[block_ids])
    sources = first_idx[inverse[seeds]]
    remaining_words = bounds[block_ids + 1] - positions
    limits = np.minimum(remaining_words[seeds], remaining_words[sources])

    factors = _greedy_factors(
        word_ids, positions[seeds], positions[sources], limits, window
    )
    seed_idx, lengths = np.array(list(factors), np.int64).reshape(-1, 2).T
    matched = block_ids[seeds[seed_idx]]
    starts = (
        blocks.field("start").to_numpy()[matched]
        + positions[seeds[seed_idx]]
        - bounds[matched]
    )
    return [doc_ids[matched], starts, starts + lengths]


def _greedy_factors(
    word_ids: np.ndarray,
    seeds: np.ndarray,
    sources: np.ndarray,
    limits: np.ndarray,
    window: int,
) -> Iterator[tuple[int, int]]:
    """Greedily extend each seed match, yielding the seed index and the factor length."""
    seed_idx = 0
    while seed_idx < len(seeds):
        start = seeds[seed_idx]
        source = sources[seed_idx]
        limit = limits[seed_idx]
        diffs = np.flatnonzero(
            word_ids[start : start + limit] != word_ids[source : source + limit]
        )
        length = diffs[0] if len(diffs) else limit
        if length >= window:
            yield seed_idx, length
        # A window that crosses the end of the factor may match another source, so resume at the
        # first such window rather than after the factor.
        seed_idx = np.searchsorted(seeds, start + max(length - window, 0), side="right")


def cut_spans(chunk: pa.RecordBatch) -> list:
    """Remove each text's sorted `factors`: `doc_id`, `n_words`, `n_removed`, `spans`, `text`."""
    spans = [_merge(factors or []) for factors in chunk["factors"].to_pylist()]
    texts = [
        _remove_spans(text, ranges)
        for text, ranges in zip(chunk["text"].to_pylist(), spans)
    ]
    cleaned = pa.array(texts, pa.string())
    n_before, n_after = (
        np.diff(find_words(column).bounds) for column in (chunk["text"], cleaned)
    )
    return [chunk["doc_id"], n_before, n_before - n_after, spans, cleaned]


def _merge(factors: Iterable[dict]) -> list[dict]:
    spans = []
    for factor in factors:
        if spans and factor["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], factor["end"])
        else:
            spans.append(factor)
    return spans


def _remove_spans(text: str, spans: list[dict]) -> str:
    """Remove the words in each span from the text, along with their trailing whitespace."""
    if not spans:
        return text
    offsets = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    span_offsets = [
        offsets[min(pos, len(offsets) - 1)] for span in spans for pos in span.values()
    ]
    bounds = [0, *span_offsets, len(text)]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _locate_windows(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and start position of every full window."""
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(bounds[:-1], counts)


def _parent_indices(list_array: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
