"""Tests for the masked language model: probabilities, gradients and held-out scoring."""

import math
import random

import numpy as np
import pytest

from settlebook.llm import window_network as network
from settlebook.llm.pseudo_likelihood import (
    document_likelihoods,
    fit_masked_model,
    score_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows


def generate_predictable_phrases(seed: int, num_phrases: int) -> list[str]:
    """Generate synthetic three-word phrases in which each word determines the other two."""
    phrase_ids = random.Random(seed).choices(range(20), k=num_phrases)
    return [
        f"{prefix}{phrase_id}"
        for phrase_id in phrase_ids
        for prefix in ("ka", "lo", "mi")
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        " ".join(generate_predictable_phrases(seed, 1000)) for seed in range(150)
    ] + EDGE_CASE_TEXTS
    return fit_masked_model(
        with_conflicting_columns(make_documents(spark, texts, 2)), averagings=2
    )


def compute_perplexities(spark, model, *texts: list[str]) -> list[float]:
    scored_df = score_documents(
        make_documents(spark, [" ".join(words) for words in texts]), model
    )
    return [
        value
        for _, value in sorted(collect_rows(scored_df, "doc_id", "pseudo_perplexity"))
    ]


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unknown_words(
    spark, model
):
    words = generate_predictable_phrases(999, 100)
    shuffled = random.Random(0).sample(words, len(words))
    unknown = [f"z{i}" for i in range(50)]
    original_ppl, shuffled_ppl, unknown_ppl = compute_perplexities(
        spark, model, words, shuffled, unknown
    )
    assert original_ppl < 3 and shuffled_ppl > 60 and unknown_ppl > 60


def test_corruption_at_end_of_long_text_increases_perplexity(spark, model):
    words = generate_predictable_phrases(5, 40_000)
    original_ppl, corrupted_ppl = compute_perplexities(
        spark, model, words, words[:-9] + sorted(words[-9:])
    )
    assert corrupted_ppl > original_ppl


def test_edge_case_scores_are_defined_and_independent_of_partitioning(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "Ka1, lo1!")]
    single_partition_rows, multi_partition_rows = (
        collect_rows(score_documents(table(spark, rows, n), model)) for n in (1, 4)
    )
    scores = {row[0]: row[1:] for row in single_partition_rows}
    assert len(single_partition_rows) == len(rows) and scores[None][0] == 4
    assert scores[0] == scores[1] == scores[2] == (0, 0.0, None)
    assert all(
        row[1:3] == pytest.approx(scores[row[0]][:2], rel=1e-4)
        for row in multi_partition_rows
    )


def test_empty_table_returns_untrained_model_and_no_scores(spark):
    empty_df = table(spark, [])
    untrained = fit_masked_model(empty_df, averagings=1)
    assert collect_rows(score_documents(empty_df, untrained)) == []
    assert compute_perplexities(spark, untrained, ["word"]) == [
        pytest.approx(network.NUM_SYMBOLS, rel=1e-3)
    ]


def test_out_of_vocabulary_tokens_share_remaining_probability_mass(spark):
    docs = make_documents(spark, ["a a a a b b c d"])
    unigram = fit_masked_model(docs, vocabulary_size=2, epochs=0)
    assert np.exp(unigram.vocabulary.log_shares) == pytest.approx([1, 1, 1 / 3])


def test_out_of_vocabulary_tokens_are_scored_by_frequency(spark):
    docs = make_documents(
        spark, ["a " * 9 + "b " * 8, "often " * 4 + "twice", "often twice once"]
    )
    unigram = fit_masked_model(docs, vocabulary_size=2, epochs=0)
    often_ppl, twice_ppl, once_ppl = compute_perplexities(
        spark, unigram, ["often"], ["twice"], ["once"]
    )
    assert [once_ppl / often_ppl, once_ppl / twice_ppl] == pytest.approx(
        [5, 2], rel=1e-4
    )


def test_rare_tokens_are_scored_per_row_for_duplicate_ids(spark):
    counts = {"a": 9000, "b": 5000, "c": 3000, "d": 2, "e": 1}
    corpus = make_documents(spark, [f"{token} " * n for token, n in counts.items()])
    unigram = fit_masked_model(corpus, vocabulary_size=1, epochs=0)
    rows = [
        (1, "b a b c"),
        (1, "b a b c"),
        (1, "d e"),
        (None, "c"),
        (None, "new d d"),
        (2, "a"),
    ]
    total = sum(counts.values()) + 0.1 * network.NUM_SYMBOLS
    log_likelihoods = [
        sum(math.log(counts.get(t, 1) / total) for t in text.split())
        for _, text in rows
    ]
    actual = collect_rows(
        score_documents(table(spark, rows), unigram), "log_likelihood", "doc_id"
    )
    expected = sorted(zip(log_likelihoods, (doc_id for doc_id, _ in rows)))
    assert sorted(actual) == [
        (pytest.approx(value, abs=1e-3), i) for value, i in expected
    ]


def test_sample_documents_have_finite_scores(spark, sample_root):
    scores = collect_rows(document_likelihoods(spark, str(sample_root / "sf0.001")))
    assert len(scores) == len({row[0] for row in scores}) > 0
    assert all(
        math.isfinite(log_likelihood) and log_likelihood < 0 < num_tokens
        for _, num_tokens, log_likelihood, _ in scores
    )


@pytest.fixture
def parameters():
    initial_params = network.init_parameters(
        np.ones(network.NUM_SYMBOLS), seed=0
    ).astype(np.float64)
    return initial_params + np.random.default_rng(1).normal(0, 0.3, len(initial_params))


def test_predictions_sum_to_one_and_use_left_and_right_context(parameters):
    def predict(context: list[int]) -> np.ndarray:
        contexts = np.tile(context, (network.NUM_SYMBOLS, 1))
        return np.exp(
            network.log_probabilities(
                parameters, contexts, np.arange(network.NUM_SYMBOLS)
            )
        )

    probs = predict([1, 2, 3, 4])
    assert probs.sum() == pytest.approx(1)
    assert not np.allclose(probs, predict([9, 2, 3, 4]))
    assert not np.allclose(probs, predict([1, 2, 3, 9]))


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(2)
    batch = rng.integers(30, size=(50, 2 * network.CONTEXT_RADIUS)), rng.integers(
        network.NUM_SYMBOLS, size=50
    )
    delta = 1e-7 * rng.normal(size=len(parameters))
    loss_plus, loss_minus = (
        -network.log_probabilities(parameters + d, *batch).mean()
        for d in (delta, -delta)
    )
    directional_derivative = network.gradient(parameters, *batch) @ delta
    assert directional_derivative == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-4
    )
