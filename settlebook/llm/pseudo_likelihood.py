"""Score documents by masked pseudo-likelihood: the probability of each token given its context.

Tokens are lower-cased words and single punctuation marks. The `window_network` model operates on
symbols (token classes): the most frequent tokens each have their own, and the rest share symbols.
A token's probability is its symbol's probability times P(token | symbol), estimated from corpus
counts. Each task holds these conditional probabilities for a bounded vocabulary; those of
out-of-vocabulary (OOV) tokens come from a join with the token counts.

Both counting and training cover every token of every document. Each task trains a replica of the
network on its partition, and the replicas are averaged (McMahan et al., "Communication-Efficient
Learning of Deep Networks from Decentralized Data", 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    exp,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from settlebook.llm.arrays import find_words, hash_words, to_list_array, find_run_bounds
from settlebook.llm.documents import read_documents, select_texts
from settlebook.llm.tasks import LARGE_CHUNK, iter_chunks, map_chunks
from settlebook.llm.window_network import (
    CONTEXT_RADIUS,
    NUM_SYMBOLS,
    Adam,
    gradient,
    init_parameters,
    log_probabilities,
)
from settlebook.runtime.scratch import materialize

_SHARED_SYMBOLS = 46
_OWN_SYMBOLS = NUM_SYMBOLS - _SHARED_SYMBOLS - 2
# Reserved symbols for OOV tokens and for padding at document boundaries.
_UNKNOWN, _VOID = NUM_SYMBOLS - 2, NUM_SYMBOLS - 1
_TOKENS_PER_STEP = 4000


class Vocabulary(NamedTuple):
    """Token hashes with their symbols and log P(token | symbol).

    The last entry is the fallback for OOV tokens, with the probability of a single occurrence.
    """

    tokens: pd.Index
    symbols: np.ndarray
    log_shares: np.ndarray


class MaskedModel(NamedTuple):
    """A trained model. Only `token_counts`, the materialized `n` per `token`, is unbounded."""

    vocabulary: Vocabulary
    parameters: np.ndarray
    token_counts: DataFrame


class _Windows(NamedTuple):
    owners: np.ndarray
    tokens: np.ndarray
    neighbours: np.ndarray
    targets: np.ndarray
    log_shares: np.ndarray


def fit_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 200_000,
    averagings: int = 4,
    epochs: int = 1,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> MaskedModel:
    """Train on all texts, averaging the per-task replicas `averagings` times per epoch.

    The weights depend slightly on how the documents are partitioned. If the corpus has no tokens,
    the network stays untrained and predicts a uniform distribution. The token counts are an
    intermediate result, so the model is valid until the application or the `scratch_scope` ends.
    """
    texts = select_texts(docs)
    token_counts = _count_tokens(texts)
    vocabulary, symbol_counts = _build_vocabulary(token_counts, vocabulary_size)
    model = MaskedModel(vocabulary, init_parameters(symbol_counts, seed), token_counts)
    for epoch in range(epochs):
        assigned_round = pmod(xxhash64("doc_id", lit(seed + epoch)), lit(averagings))
        for round_idx in range(averagings):
            model = _train(
                model, texts.where(assigned_round == round_idx), learning_rate
            )
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `pseudo_perplexity` for each input row.

    The log-likelihood is the sum of all tokens' conditional natural log-probabilities. A text that
    is null or has no tokens gets a log-likelihood of 0 and a null perplexity. Identical texts score
    the same up to rounding; duplicate rows and null ids are preserved. Unseen tokens are treated
    as having a count of 1.
    """
    vocabulary, parameters, token_counts = model

    def score_chunk(chunk: pa.RecordBatch) -> list:
        windows = _build_windows(chunk["text"], vocabulary)
        token_log_probs = windows.log_shares.copy()
        for minibatch in _steps(windows):
            examples = windows.neighbours[minibatch], windows.targets[minibatch]
            token_log_probs[minibatch] += log_probabilities(parameters, *examples)
        counts = np.bincount(windows.owners, minlength=chunk.num_rows)
        sums = np.bincount(windows.owners, token_log_probs, chunk.num_rows)
        return [
            chunk["doc_id"],
            counts,
            sums,
            *_count_oov_tokens(windows, chunk.num_rows),
        ]

    schema = (
        "doc_id long, n_tokens long, base double, token array<long>, times array<long>"
    )
    base_scores = map_chunks(select_texts(docs), score_chunk, schema)
    # Ids may be duplicated or null, so add a surrogate key and materialize to keep it stable.
    keyed_scores = materialize(
        base_scores.withColumn("row", monotonically_increasing_id())
    )
    # `base` assumes a count of 1 for each OOV token. A token seen n times is n times as likely.
    oov_corrections = (
        keyed_scores.select("row", inline(arrays_zip("token", "times")))
        .join(token_counts.where(col("n") > 1), "token")
        .groupBy("row")
        .agg(F.sum(col("times") * log("n")).alias("gain"))
    )
    total = (col("base") + coalesce("gain", lit(0.0))).alias("log_likelihood")
    scores = keyed_scores.join(oov_corrections, "row", "left").select(
        "doc_id", "n_tokens", total
    )
    mean_log_prob = try_divide("log_likelihood", "n_tokens")
    return scores.withColumn("pseudo_perplexity", exp(-mean_log_prob))


def _count_oov_tokens(windows: _Windows, num_texts: int) -> tuple[pa.Array, pa.Array]:
    """Return the distinct OOV tokens of each text and their counts within that text."""
    oov_idx = np.flatnonzero(windows.targets == _UNKNOWN)
    oov_idx = oov_idx[np.lexsort((windows.tokens[oov_idx], windows.owners[oov_idx]))]
    run_bounds = find_run_bounds(windows.owners[oov_idx], windows.tokens[oov_idx])
    first_idx = oov_idx[run_bounds[:-1]]
    bounds = np.searchsorted(windows.owners[first_idx], np.arange(num_texts + 1))
    return to_list_array(windows.tokens[first_idx], bounds), to_list_array(
        np.diff(run_bounds), bounds
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct `token` in the corpus with its occurrence count `n`."""

    def count_chunk(chunk: pa.RecordBatch) -> tuple:
        hashes = [_tokenize(subchunk["text"])[0] for subchunk in iter_chunks([chunk])]
        return np.unique(np.concatenate(hashes), return_counts=True)

    partial_counts = map_chunks(
        texts, count_chunk, "token long, occurrences long", LARGE_CHUNK
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("occurrences").alias("n"))
    )


def _build_vocabulary(
    token_counts: DataFrame, size: int
) -> tuple[Vocabulary, np.ndarray]:
    """Return a vocabulary of the `size` most frequent tokens, and each symbol's corpus count."""
    # Derive a frequency cutoff from the histogram of token counts. Without this prefilter,
    # every task would send its own top `size` tokens to a single node.
    histogram = (
        token_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    freqs = histogram["n"].to_numpy()
    tokens_per_freq = histogram["count"].to_numpy()
    cutoff = freqs[np.cumsum(tokens_per_freq) - tokens_per_freq >= size].max(initial=0)
    candidates = token_counts.where(col("n") > int(cutoff))
    top_tokens = candidates.orderBy(desc("n"), "token").limit(size).toArrow()

    top_counts = top_tokens["n"].to_numpy()
    oov_count = freqs @ tokens_per_freq - top_counts.sum()
    ranks = np.arange(len(top_counts))
    shared_symbols = _OWN_SYMBOLS + ranks % _SHARED_SYMBOLS
    symbols = np.append(np.where(ranks < _OWN_SYMBOLS, ranks, shared_symbols), _UNKNOWN)
    symbol_counts = np.bincount(symbols, np.append(top_counts, oov_count), NUM_SYMBOLS)
    # Add one to the OOV count to reserve probability mass for an unseen token.
    conditional_probs = np.append(
        top_counts / symbol_counts[symbols[:-1]], 1 / (oov_count + 1)
    )
    tokens = pd.Index(top_tokens["token"].to_numpy())
    return Vocabulary(tokens, symbols, np.log(conditional_probs)), symbol_counts


def _train(model: MaskedModel, texts: DataFrame, learning_rate: float) -> MaskedModel:
    """Train for one pass over the texts and average the task updates, weighted by token count."""
    vocabulary = model.vocabulary
    initial_parameters = model.parameters

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = initial_parameters.copy()
        num_tokens = 0
        optimiser = Adam(parameters, learning_rate)
        for chunk in iter_chunks(batches):
            windows = _build_windows(chunk["text"], vocabulary)
            num_tokens += len(windows.targets)
            for minibatch in _steps(windows):
                examples = windows.neighbours[minibatch], windows.targets[minibatch]
                optimiser.step(gradient(parameters, *examples))
        update = num_tokens * np.append(parameters - initial_parameters, 1).astype(
            np.float32
        )
        yield pa.record_batch({"vote": [update.tobytes()]})

    updates = texts.mapInArrow(train_partition, "vote binary").rdd
    weighted_sum = updates.map(
        lambda row: np.frombuffer(row.vote, np.float32)
    ).treeAggregate(np.zeros(1, np.float32), np.add, np.add, depth=3)
    if not weighted_sum[-1]:
        return model
    return model._replace(
        parameters=initial_parameters + weighted_sum[:-1] / weighted_sum[-1]
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(pc.utf8_lower(texts), punctuation_apart=True)
    return hash_words(words).view(np.int64), np.diff(words.bounds)


def _build_windows(texts: pa.Array, vocabulary: Vocabulary) -> _Windows:
    """Build a context window around every token, padded at document boundaries."""
    tokens, counts = _tokenize(texts)
    vocab_idx = vocabulary.tokens.get_indexer(tokens)
    doc_idx = np.repeat(np.arange(len(texts)), counts)
    positions = np.arange(len(tokens)) + CONTEXT_RADIUS * (doc_idx + 1)
    padded = np.full(len(tokens) + CONTEXT_RADIUS * (len(texts) + 1), _VOID)
    padded[positions] = targets = vocabulary.symbols[vocab_idx]
    shifted = [
        padded[positions + shift]
        for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
        if shift
    ]
    neighbours = np.stack(shifted, axis=1)
    return _Windows(
        doc_idx, tokens, neighbours, targets, vocabulary.log_shares[vocab_idx]
    )


def _steps(windows: _Windows) -> list[slice]:
    """Split the windows into minibatch slices, strided so that each mixes many documents."""
    num_steps = -(-len(windows.targets) // _TOKENS_PER_STEP)
    return [slice(start, None, num_steps) for start in range(num_steps)]


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the full corpus and score every document with it."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, fit_masked_model(docs))
