"""Tests for repeated passage removal against a brute-force sliding window search."""

import random

import pytest

from settlebook.llm.substrings import remove_repeated_passages, repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_in,
)
from tests.support.compare import assert_matches_spec, collect_rows


def find_duplicate_word_positions(
    texts: list[str | None], window: int
) -> list[set[int]]:
    seen, result = set(), []
    for words in map(words_in, texts):
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        starts = [pos for pos, ngram in enumerate(ngrams) if ngram in seen]
        result.append({pos + offset for pos in starts for offset in range(window)})
        seen.update(ngrams)
    return result


def assert_matches_brute_force(spark, texts, window=50, **options):
    docs = with_conflicting_columns(make_documents(spark, texts))
    actual = sorted(collect_rows(remove_repeated_passages(docs, window, **options)))
    for row, text, duplicate_positions in zip(
        actual, texts, find_duplicate_word_positions(texts, window), strict=True
    ):
        _, n_words, n_removed, spans, cleaned_text = row
        words = words_in(text)
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == sorted(duplicate_positions)
        assert (n_words, n_removed) == (len(words), len(duplicate_positions))
        assert words_in(cleaned_text) == [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]


def generate_overlapping_texts(count: int) -> list[str]:
    """Generate texts that combine random words with overlapping excerpts of one source text."""
    rng = random.Random(0)
    source = generate_text(0, 400).split()

    def make_passage() -> str:
        start = rng.randrange(350)
        suffix = generate_text(rng.getrandbits(30), rng.randrange(3))
        return " ".join(
            [*source[start : start + rng.choice([20, 49, 50, 51, 130])], suffix]
        )

    return [
        "\n".join(make_passage() for _ in range(rng.randrange(1, 4)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("blocks_per_anchor", [0, 6, 10_000])
def test_result_is_exact_regardless_of_blocks_per_anchor(
    spreading_spark, blocks_per_anchor
):
    assert_matches_brute_force(
        spreading_spark,
        generate_overlapping_texts(60),
        blocks_per_anchor=blocks_per_anchor,
    )


@pytest.mark.parametrize("window", [1, 13])
def test_handles_dense_matches_from_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, window)


def test_handles_edge_case_long_and_self_repeating_texts(spark):
    long_text = generate_text(1, 120_000)
    line = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{line} {line}",
        long_text,
        generate_text(3, 70) + long_text[-900:],
        long_text,
    ]
    assert_matches_brute_force(spark, texts)


def test_detects_window_spanning_factor_boundary(spark):
    words = generate_text(4, 70).split()
    assert_matches_brute_force(
        spark, [" ".join(part) for part in (words[:52], words[5:57], words)]
    )


def test_preserves_whitespace_and_text_of_duplicate_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, " keep\n\na b  c\nthis\t"), (None, "a b c")]
    cleaned_df = remove_repeated_passages(table(spark, rows), window=3)
    expected = [(1, "a b c"), (1, "a b c"), (2, " keep\n\nthis\t")]
    assert sorted(collect_rows(cleaned_df, "doc_id", "text")) == expected


def test_empty_table_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(table(spark, []))) == []


def test_query_matches_spec(default_spark, sample_dir):
    assert_matches_spec(
        repeated_passages(default_spark, sample_dir), "repeated_passages", sample_dir
    )
