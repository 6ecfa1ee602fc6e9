"""Count byte-level BPE tokens without materializing them.

Each word starts as a linked list with one symbol per byte. A heap yields the adjacent pair with the
lowest merge rank until none is left. The token count is the initial symbol count minus the merges.
"""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from settlebook.llm.arrays import counts_to_bounds
from settlebook.llm.documents import read_documents, select_texts
from settlebook.llm.tasks import LARGE_CHUNK, map_chunks, cache_per_worker
from settlebook.llm.tokenizing import (
    Memo,
    split_segments,
    read_byte_level_bpe,
    resolve_tokenizer_path,
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each input row, without a shuffle.

    Counts match the `tokenizers` library: no tokens are added or truncated, and a special token in
    the text counts as one. Null is treated as empty. Duplicate rows and null ids are preserved.
    """
    spec = read_byte_level_bpe(tokenizer_path)
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: _build_segment_counter(json.loads(spec))
    )

    def count_chunk(chunk: pa.RecordBatch) -> list:
        segments = split_segments(chunk["text"])
        segment_counts = get_counter()(segments.distinct).to_numpy()
        tokens_per_doc = np.diff(
            counts_to_bounds(segment_counts[segments.codes])[segments.bounds]
        )
        return [chunk["doc_id"], pc.binary_length(chunk["text"]), tokens_per_doc]

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_chunks(select_texts(docs), count_chunk, schema, LARGE_CHUNK)


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word. Pairs of equal rank are merged left to right.

    The heap uses lazy deletion: entries invalidated by an adjacent merge are skipped when popped.
    """
    # One empty sentinel serves both ends: it follows the last symbol and is also at index -1.
    symbols = [*word, ""]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    heap = [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, pos = heappop(heap)
        right_pos = next_pos[pos]
        if ranks.get((symbols[pos], symbols[right_pos])) != rank:
            continue
        num_merges += 1
        symbols[pos], symbols[right_pos] = symbols[pos] + symbols[right_pos], ""
        next_pos[pos] = successor = next_pos[right_pos]
        prev_pos[successor] = pos
        for left, right in (prev_pos[pos], pos), (pos, successor):
            rank = ranks.get((symbols[left], symbols[right]))
            if rank is not None:
                heappush(heap, (rank, left))
    return num_merges


def _build_segment_counter(spec: dict) -> Memo:
    merges = (
        m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
    added_tokens = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_segment_tokens(segment: str) -> int:
        parts = special_pattern.split(segment)
        words = [word for part in parts for word, _ in pre_tokenize(part)]
        return (
            len(parts)
            - 1
            + sum(len(word) - count_merges(word, ranks) for word in words)
        )

    return Memo(
        lambda segments: pa.array(map(count_segment_tokens, segments)), pa.int32()
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more tokens than `limit`."""
    path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)
