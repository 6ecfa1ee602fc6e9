"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Documents are hash-partitioned into shards, and each shard is packed in one streaming pass with a
fixed number of open sequences. See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best is
Better than First" (2001). Token ids are stored as little-endian uint32 values in a binary column.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from settlebook.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    concat_ranges,
    utf8_bytes,
)
from settlebook.llm.documents import drop_null_ids, read_documents, select_texts
from settlebook.llm.encoding import SegmentEncoder, narrowest_id_type
from settlebook.llm.tasks import LARGE_CHUNK, iter_chunks, map_chunks, cache_per_worker
from settlebook.llm.tokenizing import (
    ArrayMemo,
    split_segments,
    read_byte_level_bpe,
    resolve_tokenizer_path,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SEQUENCE_BITS = 32
# Each shard is one shuffle partition. Once this cap is reached, the shard size grows instead.
_MAX_SHARDS = 2**15


class BestFitPacker:
    """Online bin packer that assigns each item to the open bin with the tightest fit.

    Bit n of a bitmask is set when an open bin has n free slots, so the best fit is the lowest set
    bit at or above the item's length. When too many bins are open, the fullest is closed.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._vacancies = open_bins
        self._bins_by_space: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if self._spaces >> length:
            free_space = self._least_space(length)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            if not self._vacancies:
                self._take(self._least_space(0))
            self._put(free_space - length, bin_id)
        return bin_id, self._capacity - free_space

    def _least_space(self, min_space: int) -> int:
        fit_mask = self._spaces >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        self._vacancies += 1
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        return bins.pop()

    def _put(self, free_space: int, bin_id: int) -> None:
        self._bins_by_space[free_space].append(bin_id)
        self._vacancies -= 1
        self._spaces |= 1 << free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
    documents_per_shard: int = 16384,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack into sequences of `capacity` tokens.

    A document is split only if it is longer than a sequence; every piece is then full-length,
    except possibly the first. Returns one row per piece with `doc_id`, `piece`, `start`, `length`,
    `token_ids`, `copy`, `sequence_id` and `offset`. A null or empty text yields only `end_id`.
    Duplicate rows are all packed, numbered from 0 by `copy`; rows with a null id are dropped. Ties
    are broken by `doc_id`, so the packing does not depend on how the input is partitioned.
    """
    if min(capacity, open_bins, documents_per_shard) < 1:
        raise ValueError(
            "the capacity and the numbers of bins and documents must be positive"
        )
    spec = read_byte_level_bpe(tokenizer_path)
    # Shuffle and sort token ids in the narrowest dtype that fits, then upcast after packing.
    id_type = narrowest_id_type(spec, end_id)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        for batch in iter_chunks(batches):
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = batch["shard"].to_numpy() << _SEQUENCE_BITS | bin_ids
            pieces = _with_wide_ids(batch.drop_columns("shard"), id_type)
            packed = pieces.append_column("sequence_id", sequence_ids)
            yield packed.append_column("offset", pa.array(offsets))

    texts = select_texts(drop_null_ids(docs))
    num_docs = max(texts.count(), 1)
    num_shards = min(-(-num_docs // documents_per_shard), _MAX_SHARDS)
    # Process pieces in hash buckets sized to fit the open bins, longest first within each. This
    # wastes far less space than a random order. Copies of a document go in separate passes.
    bucket = pmod(xxhash64("doc_id"), lit(-(-num_docs // (num_shards * open_bins))))
    copy_idx = (
        row_number().over(Window.partitionBy("doc_id", "piece").orderBy("token_ids"))
        - 1
    )
    return (
        _tokenize_into_pieces(texts, spec, id_type, capacity, end_id)
        .repartition(num_shards, "doc_id")
        .withColumn("copy", copy_idx)
        .sortWithinPartitions("copy", bucket, desc("length"), "doc_id", "piece")
        .withColumn("shard", spark_partition_id().cast("long"))
        .mapInArrow(
            pack_shard, f"{_PIECE_SCHEMA}, copy int, sequence_id long, offset long"
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids` and piece `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def _tokenize_into_pieces(
    texts: DataFrame, spec: str, id_type: str, capacity: int, end_id: int
) -> DataFrame:
    get_encoder = cache_per_worker(
        texts.sparkSession,
        lambda: ArrayMemo(SegmentEncoder(spec, id_type), pa.binary()),
    )

    def tokenize_and_split(chunk: pa.RecordBatch) -> list:
        segments = split_segments(chunk["text"])
        data, bounds = utf8_bytes(get_encoder()(segments.distinct).take(segments.codes))
        bounds = bounds[segments.bounds] // np.dtype(id_type).itemsize
        ids = np.insert(data.view(id_type), bounds[1:], end_id)
        sizes = np.diff(bounds) + 1

        counts = -(-sizes // capacity)
        doc_idx = np.repeat(np.arange(len(sizes)), counts)
        piece_idx = concat_ranges(0 * counts, counts)
        ends = sizes[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        token_ids = to_binary_array(ids, counts_to_bounds(lengths))
        return [
            chunk["doc_id"].take(doc_idx),
            piece_idx,
            ends - lengths,
            lengths,
            token_ids,
        ]

    return map_chunks(texts, tokenize_and_split, _PIECE_SCHEMA, LARGE_CHUNK)


def _with_wide_ids(pieces: pa.RecordBatch, id_type: str) -> pa.RecordBatch:
    data, _ = utf8_bytes(pieces["token_ids"])
    ids = to_binary_array(
        data.view(id_type).astype("<u4"), counts_to_bounds(pieces["length"].to_numpy())
    )
    field = pieces.field("token_ids")
    return pieces.set_column(
        pieces.column_names.index(field.name), field, ids.cast(field.type)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return each piece with a checksum."""
    path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_documents(read_documents(spark, data_dir), path)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
