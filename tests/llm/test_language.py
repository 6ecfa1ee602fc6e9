"""Tests for language identification on held-out texts and for the FTRL classifier."""

import random
import zlib

import numpy as np
import pytest

from settlebook.llm.documents import read_documents
from settlebook.llm.ftrl import Ftrl, SparseRows, fit_temperature, logits, softmax
from settlebook.llm.language import (
    document_languages,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows

LANGUAGES = list(SYLLABLES) * 30
LABELLED_DOCS = [
    (i, generate_text(i, 30, language), language)
    for i, language in enumerate(LANGUAGES)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "north"),
        (901, "123", "digits"),
        (902, generate_text(0, 9), None),
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, LABELLED_DOCS + invalid_rows))
    )


def test_identifies_unseen_texts_of_any_length(spark, model):
    cases = [
        (language, num_words) for language in SYLLABLES for num_words in (4, 50, 30_000)
    ]
    texts = [
        generate_text(1000 + num_words, num_words, language)
        for language, num_words in cases
    ]
    predictions = sorted(
        collect_rows(identify_languages(make_documents(spark, texts), model))
    )
    assert model.languages == sorted(SYLLABLES)
    assert [language for _, language, _ in predictions] == [
        language for language, _ in cases
    ]
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = (
        generate_text(1, 3, "south")
        + " "
        + "." * 100_000
        + " "
        + generate_text(2, 500, "east")
    )
    assert collect_rows(
        identify_languages(make_documents(spark, [text]), model), "lang_pred"
    ) == [("east",)]


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! ²"),
        (3, generate_text(5, 20)),
        (3, generate_text(5, 20)),
        (None, "7"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    predictions = collect_rows(identify_languages(docs, model))
    assert {row for row in predictions if row[1] == "und"} == {
        (i, "und", 0.0) for i in (0, 1, 2, None)
    }
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns and collect_rows(
        identified_df, "doc_id"
    ) == [(3,), (3,)]


def test_predictions_are_independent_of_partitioning(spark, model):
    single_partition_df, multi_partition_df = (
        identify_languages(make_documents(spark, EDGE_CASE_TEXTS, n), model)
        for n in (1, 5)
    )
    assert sorted(collect_rows(single_partition_df)) == sorted(
        collect_rows(multi_partition_df)
    )


def test_capped_training_sample_includes_rare_languages(spark):
    majority_rows = [(1000 + i, generate_text(i, 10), "north") for i in range(600)]
    model = fit_language_model(
        table(spark, LABELLED_DOCS + majority_rows), max_training_rows=45
    )
    texts = [generate_text(7, 40, language) for language in SYLLABLES]
    predictions = sorted(
        collect_rows(identify_languages(make_documents(spark, texts), model))
    )
    assert [language for _, language, _ in predictions] == list(SYLLABLES)


@pytest.mark.parametrize(
    "count, largest, others", [(10, 11_000, 1000), (16, 9000, 500)]
)
def test_learns_imbalanced_languages_when_input_exceeds_training_cap(
    spark, count, largest, others
):
    def make_text(seed: int, language: int) -> str:
        # Each synthetic language has its own eight-letter alphabet.
        letters = [chr(0x4E00 + 8 * language + i) for i in range(8)]
        return "".join(random.Random(seed).choices([*letters, " "], k=40))

    labels = [0] * largest + list(range(1, count)) * others
    rows = [(i, make_text(i, n), str(n)) for i, n in enumerate(labels)]
    model = fit_language_model(table(spark, rows))
    held_out_df = make_documents(spark, [make_text(10**6, n) for n in range(count)])
    predictions = sorted(
        collect_rows(identify_languages(held_out_df, model), "doc_id", "lang_pred")
    )
    assert predictions == [(n, str(n)) for n in range(count)]
    assert drop_unidentified(held_out_df, model).count() == count


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, "words", None)], [(1, "und", 0.0)]),
        ([(1, "words", "north")], [(1, "north", 1.0)]),
    ],
)
def test_handles_zero_or_one_label(spark, rows, expected):
    docs = table(spark, rows)
    assert collect_rows(identify_languages(docs, fit_language_model(docs))) == expected


def test_held_out_sample_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = dict(collect_rows(read_documents(spark, sample_dir), "doc_id", "lang"))
    predictions = collect_rows(document_languages(spark, sample_dir))
    assert len(predictions) == len(labels)
    assert all(
        held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, held_out, _, _ in predictions
    )
    correct, scores = zip(
        *(
            (language == labels[i], score)
            for i, held_out, language, score in predictions
            if held_out
        )
    )
    assert np.mean(correct) > 0.97 and abs(np.mean(scores) - np.mean(correct)) < 0.03


def test_stronger_l1_penalty_keeps_only_informative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=300)
    features = np.column_stack([labels, rng.integers(2, 200, size=300)]).ravel()
    rows = SparseRows(features, np.ones(600, np.float32), np.arange(0, 601, 2))
    without_l1, with_l1 = (
        Ftrl(l1=l1).fit(rows, labels, np.arange(300), (200, 2)) for l1 in (0, 3)
    )
    assert np.count_nonzero(without_l1.slots) > 100 and list(
        np.flatnonzero(with_l1.slots)
    ) == [0, 1]
    assert (logits(with_l1, rows).argmax(axis=1) == labels).all()


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 6, (5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(scores / 3)])
    assert fit_temperature(scores, labels) == pytest.approx(3, rel=0.1)
