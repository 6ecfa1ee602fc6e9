"""Tests for sequence packing: lossless token round trips and parity with a naive best-fit packer."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from settlebook.llm.documents import read_documents
from settlebook.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows


def assert_gapless(pieces_df, capacity: int) -> int:
    """Assert that pieces are contiguous from offset 0 and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(pieces_df, "sequence_id", "offset", "length")
    ):
        assert (
            offset == sequence_lengths[sequence_id] and 0 < length <= capacity - offset
        )
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("open_bins", [1, 3, 1000])
def test_bitset_packer_matches_linear_search_of_open_bins(open_bins):
    packer, free_spaces, bin_usage = BestFitPacker(100, open_bins), [], defaultdict(int)
    for length in random.Random(0).choices(range(1, 101), k=2000):
        space = min((free for free in free_spaces if free >= length), default=100)
        if space < 100:
            free_spaces.remove(space)
        if space > length:
            free_spaces = sorted(free_spaces)[len(free_spaces) == open_bins :] + [
                space - length
            ]
        bin_id, offset = packer.place(length)
        assert offset == 100 - space == bin_usage[bin_id]
        bin_usage[bin_id] += length


def test_tokens_round_trip_through_packed_sequences(spark, tokenizer_path, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "a  <|endoftext|> b",
        generate_text(0, 20_000),
        *[" a" * n for n in (63, 64, 127)],
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "without an id")]
    docs = with_conflicting_columns(table(spark, rows))
    pieces_df = pack_documents(
        docs, tokenizer_path, 64, open_bins=2, documents_per_shard=7
    ).cache()
    assert_gapless(pieces_df, 64)

    sequences = dict(
        collect_rows(assemble_sequences(pieces_df), "sequence_id", "token_ids")
    )
    restored = defaultdict(list)
    columns = ("doc_id", "copy", "piece", "start", "length", "sequence_id", "offset")
    for doc_id, copy, piece, start, length, sequence_id, offset in sorted(
        collect_rows(pieces_df, *columns)
    ):
        assert start == len(restored[doc_id, copy]) and (piece == 0 or length == 64)
        ids = np.frombuffer(sequences[sequence_id], "<u4")
        restored[doc_id, copy] += ids[offset : offset + length].tolist()
    expected = {(doc_id, 0): [*encode(text), 0] for doc_id, text in enumerate(texts)}
    assert restored == expected | {(3, 1): expected[3, 0]}
    pieces_df.unpersist()


def test_tie_breaking_is_independent_of_partitioning(spark, tokenizer_path):
    texts = [" a" * (i % 5) for i in range(80)]
    single_partition_df, multi_partition_df = (
        pack_documents(make_documents(spark, texts, n), tokenizer_path, 16)
        for n in (1, 4)
    )
    assert sorted(collect_rows(single_partition_df)) == sorted(
        collect_rows(multi_partition_df)
    )


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16])
def test_token_ids_are_uint32_regardless_of_intermediate_width(
    spark, tokenizer_path, encode, end_id
):
    pieces_df = pack_documents(
        table(spark, [(1, "two words")]), tokenizer_path, end_id=end_id
    )
    [(token_ids,)] = collect_rows(pieces_df, "token_ids")
    assert np.frombuffer(token_ids, "<u4").tolist() == [*encode("two words"), end_id]


def test_empty_table_returns_no_pieces(spark, tokenizer_path):
    assert collect_rows(pack_documents(table(spark, []), tokenizer_path)) == []


def test_sample_packing_is_within_one_percent_of_optimal(spark, sample_dir, encode):
    texts = collect_rows(read_documents(spark, sample_dir), "doc_id", "text")
    token_ids = {doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts}
    pieces_df = packed_pieces(spark, sample_dir)
    actual = collect_rows(pieces_df, "doc_id", "start", "length", "ids_crc32")
    assert all(
        zlib.crc32(token_ids[i][start : start + n]) == crc
        for i, start, n, crc in actual
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row[2] for row in actual) == total_tokens
    assert assert_gapless(pieces_df, 2048) <= 1.01 * total_tokens / 2048
