"""Represent documents as sets of word shingles, sorted by ascending document frequency.

A shingle is a 56-bit hash. Its rank adds the log-scaled document frequency as the high byte, so
sorting by rank puts rare shingles first. Shingles that occur in only one document can never match,
so they count towards the set size but are not stored.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc

from settlebook.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    find_words,
    hash_slices,
    hash_words,
    to_list_array,
    concat_ranges,
    find_run_bounds,
    splitmix64_finalise,
    utf8_bytes,
)
from settlebook.llm.tasks import LARGE_CHUNK, iter_chunks, map_chunks
from settlebook.operators.skew import skew_join
from settlebook.runtime.scratch import materialize
from settlebook.runtime.sizing import hot_key_threshold, shuffle_partitions

_SHINGLE_BYTES, _RANK_BYTES = 7, 8
_PACKED_SCHEMA = "bucket long, keys binary, doc_ids binary"
_SHINGLES_PER_BUCKET = 2**20
_MOST_PACKS_PER_CHUNK = 2**13
_MAX_FREQUENCY = 127
_MAX_HOT_SHINGLES = 2**20
_SAMPLED_TEXTS_PER_HOT_SHINGLE = 20


def assign_set_ids(texts: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `set_id`, the smallest `doc_id` with the same shingle set.

    `texts` must have one row per id. A document with no shingles gets its own `set_id`.
    """

    def compute_set_digests(chunk: pa.RecordBatch) -> list:
        doc_idx, shingles = _extract_shingles(chunk["text"], width)
        sums = np.zeros((chunk.num_rows, 2), np.uint64)
        np.add.at(sums[:, 0], doc_idx, shingles)
        np.add.at(sums[:, 1], doc_idx, splitmix64_finalise(shingles))
        digests = to_binary_array(sums, np.arange(chunk.num_rows + 1))
        return [
            chunk["doc_id"],
            np.bincount(doc_idx, minlength=chunk.num_rows),
            digests,
        ]

    sets = materialize(
        map_chunks(
            texts, compute_set_digests, "doc_id long, n_shingles long, digest binary"
        )
    )
    set_ids = (
        sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    joined = skew_join(sets, materialize(set_ids), "digest", "left")
    return joined.select(
        "doc_id", "n_shingles", coalesce("set_id", "doc_id").alias("set_id")
    )


def rank_shared_shingles(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Return `set_id`, `size` and sorted `ranks` for each set in `members` with a shared shingle.

    Shingles are hash-partitioned into buckets of bounded size and counted there, then the shared
    ones are repartitioned by document. Both shuffles use packed binary rows with an id that
    compresses well, since one row per shingle would take several times the size of the corpus.
    """
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    min_buckets = max(
        total_shingles // _SHINGLES_PER_BUCKET, shuffle_partitions(texts.sparkSession)
    )
    coarse_buckets = min(min_buckets, _MOST_PACKS_PER_CHUNK)
    buckets = -(-min_buckets // coarse_buckets) * coarse_buckets

    def group_by_bucket(packed: DataFrame, size: int) -> GroupedData:
        # Splitting a chunk across too many buckets gives tiny packed rows, so use two stages.
        if buckets > coarse_buckets:
            coarse = packed.repartition("bucket").sortWithinPartitions("bucket")
            repack = partial(_repack, size=size, buckets=buckets)
            packed = map_chunks(coarse, repack, _PACKED_SCHEMA, LARGE_CHUNK)
        return packed.groupBy("bucket")

    def pack_sizes(chunk: pa.RecordBatch) -> list:
        columns = (column.to_numpy() for column in chunk.columns)
        return _pack(*columns, True, _RANK_BYTES, coarse_buckets).columns

    partition = partial(
        _partition_shingles,
        width=width,
        buckets=coarse_buckets,
        hot=_find_hot_shingles(texts, width),
    )
    bucketed = group_by_bucket(
        map_chunks(texts, partition, _PACKED_SCHEMA, LARGE_CHUNK), _SHINGLE_BYTES
    )
    ranked = group_by_bucket(
        bucketed.applyInArrow(
            lambda rows: _rank_bucket(rows, coarse_buckets), _PACKED_SCHEMA
        ),
        _RANK_BYTES,
    )
    sets = members.filter("doc_id = set_id").select("n_shingles", "set_id")
    sizes = group_by_bucket(
        map_chunks(sets, pack_sizes, _PACKED_SCHEMA, LARGE_CHUNK), _RANK_BYTES
    )
    return ranked.cogroup(sizes).applyInArrow(
        _assemble_sets, "set_id long, size long, ranks array<long>"
    )


def _find_hot_shingles(texts: DataFrame, width: int) -> pa.Array:
    """Sample for shingles that would skew their bucket. They rank last, so need no exact count."""

    def count_shingles(chunk: pa.RecordBatch) -> tuple:
        return np.unique(_extract_shingles(chunk["text"], width)[1], return_counts=True)

    threshold = hot_key_threshold(texts.sparkSession)
    min_hits = min(threshold, _SAMPLED_TEXTS_PER_HOT_SHINGLE)
    hot_shingles = (
        map_chunks(
            texts.sample(min_hits / threshold, seed=0),
            count_shingles,
            "shingle long, texts long",
        )
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .filter(col("texts") >= min_hits)
    )
    hot_shingles = materialize(hot_shingles)
    if hot_shingles.count() > _MAX_HOT_SHINGLES:
        hot_shingles = hot_shingles.orderBy(desc("texts")).limit(_MAX_HOT_SHINGLES)
    return hot_shingles.toArrow()["shingle"].combine_chunks().cast(pa.uint64())


def _partition_shingles(
    chunk: pa.RecordBatch, width: int, buckets: int, hot: pa.Array
) -> list:
    """Pack a chunk's shingles by bucket. Hot shingles are bucketed by document to avoid skew."""
    parts = [
        (subchunk["doc_id"], *_extract_shingles(subchunk["text"], width))
        for subchunk in iter_chunks([chunk])
    ]
    doc_ids = np.concatenate([ids.to_numpy()[doc_idx] for ids, doc_idx, _ in parts])
    shingles = np.concatenate([hashes for _, _, hashes in parts])
    is_hot = pc.is_in(shingles, hot).to_numpy(zero_copy_only=False)
    return _pack(
        shingles.view(np.int64), doc_ids, is_hot, _SHINGLE_BYTES, buckets
    ).columns


def _rank_bucket(bucket: pa.Table, buckets: int) -> pa.Table:
    """Count a bucket's shingles and pack the ranks of shared shingles by document."""
    shingles, doc_ids = _unpack(bucket, _SHINGLE_BYTES)
    if bucket["bucket"][0].as_py() < 0:
        log_freqs = np.full(len(shingles), _MAX_FREQUENCY)
    else:
        _, inverse, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        log_freqs = np.minimum(4 * np.log2(frequencies), _MAX_FREQUENCY).astype(
            np.int64
        )[inverse]
    shared_idx = np.flatnonzero(log_freqs)
    ranks = log_freqs[shared_idx] << (8 * _SHINGLE_BYTES) | shingles[shared_idx]
    return pa.table(_pack(ranks, doc_ids[shared_idx], True, _RANK_BYTES, buckets))


def _assemble_sets(ranked: pa.Table, sized: pa.Table) -> pa.Table:
    """Group a bucket's ranks into sorted sets, dropping documents that duplicate another's set."""
    (ranks, doc_ids), (sizes, set_ids) = _unpack(ranked, _RANK_BYTES), _unpack(
        sized, _RANK_BYTES
    )
    set_idx = pc.index_in(doc_ids, pa.array(set_ids)).fill_null(-1).to_numpy()
    order = np.lexsort([ranks, set_idx])[np.count_nonzero(set_idx < 0) :]
    bounds = find_run_bounds(set_idx[order])
    matched_idx = set_idx[order[bounds[:-1]]]
    columns = [
        set_ids[matched_idx],
        sizes[matched_idx],
        to_list_array(ranks[order], bounds),
    ]
    return pa.table(columns, ["set_id", "size", "ranks"])


def _repack(chunk: pa.RecordBatch, size: int, buckets: int) -> list:
    counts = pc.binary_length(chunk["keys"]).to_numpy() // size
    by_document = np.repeat(chunk["bucket"].to_numpy() < 0, counts)
    return _pack(*_unpack(pa.table(chunk), size), by_document, size, buckets).columns


def _pack(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    by_document: np.ndarray | bool,
    size: int,
    buckets: int,
) -> pa.RecordBatch:
    """Return one row per bucket, with the low `size` bytes of its keys and their document ids.

    Keys are bucketed by their own hash or, where `by_document` is set, by the hash of their
    document id. Buckets assigned by document have negative ids.
    """
    bucket_ids = splitmix64_finalise(
        np.where(by_document, doc_ids, keys).view(np.uint64)
    ) % np.uint64(buckets)
    # Downcast to the narrowest dtype to speed up the sort.
    bucket_ids = bucket_ids.astype(np.min_scalar_type(-buckets))
    bucket_ids = np.where(by_document, ~bucket_ids, bucket_ids)
    order = np.argsort(bucket_ids, kind="stable")
    bounds = find_run_bounds(bucket_ids[order])
    low_bytes = keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
    packed = {
        "keys": to_binary_array(low_bytes, bounds),
        "doc_ids": to_binary_array(doc_ids[order], bounds),
    }
    columns = {name: column.cast(pa.binary()) for name, column in packed.items()}
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64), **columns}
    )


def _unpack(bucket: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    keys, doc_ids = (
        utf8_bytes(bucket[name].combine_chunks())[0] for name in ("keys", "doc_ids")
    )
    padded = np.pad(keys.reshape(-1, size), [(0, 0), (0, 8 - size)])
    return padded.view("<i8").ravel(), doc_ids.view(np.int64)


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and shingles, deduplicated within each text."""
    words = find_words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    doc_idx = np.repeat(np.arange(len(texts)), counts)
    starts = concat_ranges(words.bounds[:-1], counts)
    hashes = hash_slices(
        hash_words(words), starts, starts + np.minimum(lengths, width)[doc_idx]
    )
    shingles = hashes >> np.uint64(64 - 8 * _SHINGLE_BYTES)
    for start, end in pairwise(counts_to_bounds(counts).tolist()):
        shingles[start:end].sort()
    distinct_idx = find_run_bounds(doc_idx, shingles)[:-1]
    return doc_idx[distinct_idx], shingles[distinct_idx]
