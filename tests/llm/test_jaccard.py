"""Tests that validate the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from settlebook.llm import jaccard, shingles
from settlebook.llm.jaccard import (
    drop_near_duplicates,
    near_copies,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    folded,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_in,
)
from tests.support.compare import assert_matches_spec, assert_same_rows, collect_rows


def shingle_sets(texts: list[str | None], width: int) -> list[set]:
    return [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (words_in(folded(text)) for text in texts)
    ]


def brute_force_similar_pairs(sets: list[set], threshold: float) -> list[tuple]:
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]


def assert_classes_match_brute_force(spark, texts, width=5, threshold=0.75):
    sets, labels = shingle_sets(texts, width), list(range(len(texts)))
    for i, j, _ in brute_force_similar_pairs(sets, threshold):
        low, high = sorted([labels[i], labels[j]])
        labels = [low if label == high else label for label in labels]
    clusters = cluster_near_duplicates(
        with_conflicting_columns(make_documents(spark, texts)), width, threshold
    )
    assert sorted(collect_rows(clusters)) == list(
        zip(range(len(texts)), map(len, sets), labels)
    )


def generate_near_duplicates(count: int) -> list[str]:
    """Generate texts by small edits to a few seed texts, so many pairs are near the threshold."""
    rng = random.Random(0)
    texts = [
        generate_text(seed, length).split()
        for seed, length in enumerate([12, 40, 40, 90])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices("xyz", k=rng.randrange(3))
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


def test_clusters_match_brute_force(spark):
    assert_classes_match_brute_force(spark, generate_near_duplicates(300))


def test_clusters_are_exact_when_most_shingles_are_hot_keys(spreading_spark):
    assert_classes_match_brute_force(
        spreading_spark, generate_near_duplicates(60), width=2, threshold=0.9
    )


def test_clusters_are_exact_with_two_stage_shingle_partitioning(
    spreading_spark, monkeypatch
):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 100)
    monkeypatch.setattr(shingles, "_MOST_PACKS_PER_CHUNK", 4)
    assert_classes_match_brute_force(spreading_spark, generate_near_duplicates(40))


@pytest.mark.parametrize("width, threshold", [(5, 0.75), (1, 0.6)])
def test_finds_each_similar_pair_of_distinct_sets_once(spark, width, threshold):
    texts = generate_near_duplicates(150)
    sets = shingle_sets(texts, width)
    pairs, members = find_similar_pairs(make_documents(spark, texts), width, threshold)
    set_ids = [sets.index(shingles) for shingles in sets]
    assert sorted(collect_rows(members, "doc_id", "set_id")) == list(enumerate(set_ids))
    expected = [
        pair
        for pair in brute_force_similar_pairs(sets, threshold)
        if set(pair[:2]) <= set(set_ids)
    ]
    assert_same_rows(collect_rows(pairs), expected)


def test_handles_edge_cases_long_texts_and_pairs_at_threshold(spark):
    long_text = generate_text(1, 60_000)
    words = [f"w{i}" for i in range(8)]
    at_threshold = [" ".join(words), " ".join(words[:7])]
    below_threshold = ["a b c d e f g", "a b c d e f"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:-40_000],
        long_text[:200_000],
        *at_threshold,
        *below_threshold,
    ]
    assert_classes_match_brute_force(spark, texts)


def test_large_cluster_verifies_linear_number_of_pairs(spark, monkeypatch):
    rng = random.Random(0)
    base_words = generate_text(2, 200).split()
    pair_counts = []
    original_verify = jaccard._verify

    def verify_spy(pairs, index):
        pair_counts.append(pairs.count())
        return original_verify(pairs, index)

    def make_near_duplicate(doc_id: int) -> str:
        pos = rng.randrange(len(base_words))
        return " ".join([*base_words[:pos], str(doc_id), *base_words[pos + 1 :]])

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    clusters = cluster_near_duplicates(
        make_documents(spark, [make_near_duplicate(doc_id) for doc_id in range(1500)])
    )
    assert set(collect_rows(clusters, "component_id")) == {(0,)}
    assert sum(pair_counts) < 10 * 1500


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(3, 80)
    rows = [
        (4, text),
        (4, text),
        (9, f"{text} more"),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_rows(deduplicated, "doc_id")) == [(4,), (5,), (6,)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_near_duplicates(table(spark, []))) == []


def test_near_copies_matches_spec(default_spark, sample_dir):
    assert_matches_spec(
        near_copies(default_spark, sample_dir), "near_copies", sample_dir
    )
