"""Tests for token counts against the `tokenizers` library."""

import random

import pyarrow as pa
import pytest

from settlebook.llm import tokenizing
from settlebook.llm.documents import read_documents
from settlebook.llm.token_counts import (
    count_merges,
    count_tokens,
    document_token_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎  　",
    *[
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "'",
        "the",
        "aaaa",
        "é",
        "…",
        "の",
        "😀",
        "42",
        "٣",
        "!",
    ],
    *["<|endoftext|>", "<|endof"],
]


def test_counts_match_encoded_length(spark, tokenizer_path, encode):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    text_without_spaces = generate_text(1, 30_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        generate_text(0, 100_000),
        text_without_spaces,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "a")]
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows)), tokenizer_path
    )
    expected = [(i, len((text or "").encode()), len(encode(text))) for i, text in rows]
    assert_same_rows(collect_rows(counts_df), expected)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_full_cache_returns_correct_results(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 40)
    cache_misses = []

    def compute_lengths(segments: list[str]) -> pa.Array:
        cache_misses.extend(segments)
        return pa.array(map(len, segments))

    memo = tokenizing.Memo(compute_lengths, pa.int64())
    for segments in (["a", "bb"], ["c" * 9, "bb", "a"], ["a", "c" * 9], []):
        assert memo(pa.array(segments, pa.string())).to_pylist() == list(
            map(len, segments)
        )
    assert cache_misses == ["a", "bb", "c" * 9, "c" * 9]


def test_cache_handles_slot_collisions(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_SLOTS", 3)
    memo = tokenizing.Memo(lambda segments: pa.array(map(len, segments)), pa.int64())
    for lengths in (range(1, 20), range(40, 0, -1)):
        assert memo(pa.array(["a" * n for n in lengths])).to_pylist() == list(lengths)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        count_tokens(
            table(spark, []), tokenizing.resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_empty_table_returns_no_rows(spark, tokenizer_path):
    assert collect_rows(count_tokens(table(spark, []), tokenizer_path)) == []


def test_counts_sample_tokens_and_flags_long_documents(spark, sample_dir, encode):
    texts = collect_rows(read_documents(spark, sample_dir), "doc_id", "text")
    expected = [
        (i, len(text.encode()), n := len(encode(text)), n > 1024) for i, text in texts
    ]
    assert_same_rows(collect_rows(document_token_counts(spark, sample_dir)), expected)
