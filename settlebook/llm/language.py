"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The classifier is then fitted on a
bounded sample of them, and applied to whole texts without any shuffle.
"""

import math
import string
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, create_map, lit, pmod, xxhash64

from settlebook.llm.arrays import (
    counts_to_bounds,
    to_list_array,
    find_run_bounds,
    utf8_bytes,
)
from settlebook.llm.documents import read_documents, select_texts, sanitized_text
from settlebook.llm.ftrl import (
    Ftrl,
    LinearModel,
    SparseRows,
    fit_temperature,
    logits,
    softmax,
)
from settlebook.llm.tasks import limit_arrow_batch_size, iter_chunks, map_chunks

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_LANGUAGES = 1000
_CALIBRATION_SHARE = 0.2
# ASCII digits, punctuation and control characters carry no language signal, so map them to spaces.
_NON_LETTERS_TO_SPACES = bytes(
    b if b > 0x7F or chr(b) in string.ascii_letters else 0x20 for b in range(256)
)


class LanguageModel(NamedTuple):
    """A fitted language classifier. Its size depends on the number of languages, not the corpus."""

    languages: list[str]
    idf: np.ndarray | None = None
    classifier: LinearModel | None = None
    temperature: float = 1.0


def fit_language_model(
    docs: DataFrame, max_training_rows: int = 6000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, using labelled rows with at least one letter.

    Training uses at most `max_training_rows` whole texts, sampled by a hash of `doc_id` with an
    equal quota per language; 20% of each language's sample is held out for probability
    calibration. If there are no usable rows, the model has no languages.
    """
    labelled = select_texts(docs, "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\pL")
    )
    counts = dict(labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect())
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values; are they really languages?"
        )
    if not counts:
        return LanguageModel([])

    limit_arrow_batch_size(docs.sparkSession)
    languages = sorted(counts)
    idf = _compute_idf(labelled, sum(counts.values()))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            classifier, temperature = _train(
                pa.Table.from_batches(all_batches), languages, learner
            )
            arrays = {
                name: [array.tobytes()] for name, array in classifier._asdict().items()
            }
            yield pa.record_batch({**arrays, "temperature": [temperature]})

    # Train on the sample in a single task, so only the weights are collected to the driver.
    sample = _build_training_sample(labelled, counts, idf, max_training_rows).coalesce(
        1
    )
    fitted = sample.mapInArrow(
        train, "slots binary, weights binary, temperature double"
    ).first()
    if fitted is None:
        raise ValueError(
            f"a sample of at most {max_training_rows} rows is empty; allow more"
        )
    weights = np.frombuffer(fitted.weights, np.float32).reshape(len(languages), -1)
    classifier = LinearModel(np.frombuffer(fitted.slots, np.int32), weights)
    return LanguageModel(languages, idf, classifier, fitted.temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and its probability `score`.

    A text that is null or has no letters gets 'und' and 0, as do all texts if the model has no
    languages. Ties are broken by language name. Duplicate rows and null ids are preserved.
    """
    return docs.select("doc_id", _prediction_column(model).alias("best")).select(
        "doc_id", "best.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score`, preserving all columns."""
    # Undetermined texts score 0 and are dropped even when `min_score` is 0.
    return docs.filter(_prediction_column(model).score >= max(min_score, math.ulp(0)))


def _prediction_column(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays([_predict(chunk["text"], model) for chunk in chunks])

    return predict_language(sanitized_text())


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        probs = softmax(
            logits(model.classifier, _tf_idf(texts, model.idf)) / model.temperature
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels[has_letter] = np.array(model.languages, object)[
            probs.argmax(axis=1)[has_letter]
        ]
        scores[has_letter] = probs.max(axis=1)[has_letter]
    return pa.StructArray.from_arrays(
        [pa.array(labels), pa.array(scores)], ["lang_pred", "score"]
    )


def _compute_idf(texts: DataFrame, n_docs: int) -> np.ndarray:
    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for chunk in iter_chunks(batches):
            counts += np.bincount(
                _count_ngrams(chunk["text"]).features, minlength=_NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    doc_counts = (
        texts.select("text")
        .mapInArrow(count_in_partition, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_frequencies = np.zeros(_NUM_FEATURES)
    doc_frequencies[doc_counts["feature"].to_numpy()] = doc_counts["texts"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _build_training_sample(
    labelled: DataFrame, counts: Mapping[str, int], idf: np.ndarray, max_rows: int
) -> DataFrame:
    """Build a stratified sample of vectors and labels, with a deterministic shuffle key `turn`."""

    def vectorise(chunk: pa.RecordBatch) -> list:
        rows = _tf_idf(chunk["text"], idf)
        vectors = to_list_array(rows.features, rows.bounds), to_list_array(
            rows.values, rows.bounds
        )
        return [chunk["place"], chunk["turn"], chunk["lang"], *vectors]

    count = create_map(*(lit(item) for pair in counts.items() for item in pair))[
        col("lang")
    ]
    # Approximate each row's rank within its language, so the limit trims all languages equally.
    approx_rank = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52 * count
    # Sampled rows have smaller hashes in larger languages, so the shuffle key needs its own hash.
    shuffle_key = xxhash64(lit("turn"), "doc_id")
    ranked = labelled.withColumns({"place": approx_rank, "turn": shuffle_key})
    sampled = ranked.filter(col("place") < max_rows / len(counts))
    schema = "place double, turn long, lang string, features array<int>, weights array<float>"
    return map_chunks(sampled, vectorise, schema).orderBy("place").limit(max_rows)


def _train(
    sample: pa.Table, languages: list[str], learner: Ftrl
) -> tuple[LinearModel, float]:
    """Fit a classifier on a stratified training split and its temperature on the held-out rows."""
    features, values = (
        sample[name].combine_chunks() for name in ("features", "weights")
    )
    bounds = counts_to_bounds(features.value_lengths().to_numpy())
    rows = SparseRows(
        features.flatten().to_numpy(), values.flatten().to_numpy(), bounds
    )
    labels = np.array(
        [languages.index(name) for name in sample["lang"].to_pylist()], np.int64
    )
    order = np.argsort(sample["turn"].to_numpy())
    is_held_out = np.zeros(len(order), bool)
    for label in range(len(languages)):
        class_idx = np.flatnonzero(labels[order] == label)
        is_held_out[class_idx[: int(len(class_idx) * _CALIBRATION_SHARE)]] = True
    held_out_idx = order[is_held_out]
    train_idx = order[~is_held_out]
    classifier = learner.fit(rows, labels, train_idx, (_NUM_FEATURES, len(languages)))
    return classifier, fit_temperature(
        logits(classifier, rows)[held_out_idx], labels[held_out_idx]
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors, with sublinear TF so repeated words do not dominate."""
    features, counts, bounds = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(np.add.reduceat(values**2, bounds[:-1]))
    return SparseRows(features, values / np.repeat(norms, np.diff(bounds)), bounds)


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams in each lower-cased, space-padded text."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    letters = utf8_bytes(padded)[0].tobytes().translate(_NON_LETTERS_TO_SPACES).decode()
    code_points = np.frombuffer(letters.encode("utf-32-le"), "<u4")
    # Pack the row index and feature id into one key, so a single sort counts n-grams for all texts.
    key_dtype = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    row_start_keys = np.arange(len(texts) + 1, dtype=key_dtype) << _FEATURE_BITS
    row_keys = np.repeat(row_start_keys[:-1], pc.utf8_length(padded).to_numpy())

    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        in_same_text = row_keys[offset:] == row_keys[: len(hashes)]
        keys.append(
            (row_keys[offset:] | (hashes >> (32 - _FEATURE_BITS)))[in_same_text]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    run_bounds = find_run_bounds(sorted_keys)
    unique_keys = sorted_keys[run_bounds[:-1]]
    features = (unique_keys & (_NUM_FEATURES - 1)).astype(np.int32)
    return SparseRows(
        features, np.diff(run_bounds), np.searchsorted(unique_keys, row_start_keys)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% `held_out` split."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
