"""Tests comparing the vectorized text helpers with plain Python equivalents."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm.arrays import find_words, hash_slices, hash_words
from settlebook.llm.tasks import iter_chunks
from tests.llm.corpora import words_in

TEXTS = st.lists(st.text("ab é\n\t\x00 😀", max_size=60), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_split_per_text_and_hashed_without_collisions(texts):
    spans = find_words(pa.array(["skipped", *texts])[1:])
    words = [
        bytes(spans.data[start:end]).decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    assert [words[start:end] for start, end in pairwise(spans.bounds)] == list(
        map(words_in, texts)
    )
    hashes = hash_words(spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_find_words_optionally_splits_punctuation():
    spans = find_words(pa.array(["a,b?! c."]), punctuation_apart=True)
    words = [
        bytes(spans.data[start:end]) for start, end in zip(spans.starts, spans.ends)
    ]
    assert words == [b"a", b",", b"b", b"?", b"!", b"c", b"."]


def test_ngram_hashes_depend_on_content_not_position():
    words = np.random.default_rng(0).choice(["a", "b"], 3000).tolist()
    starts = np.arange(len(words) - 9)
    hashes = hash_slices(
        hash_words(find_words(pa.array([" ".join(words)]))), starts, starts + 10
    )
    ngrams = [tuple(words[start : start + 10]) for start in starts]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes)))
        < len(ngrams)
    )


def test_chunks_preserve_row_order_and_only_single_rows_exceed_size_limit():
    texts = ["x" * length for length in (5, 900, 0, 40, 40, 40, 7)]
    chunks = list(
        iter_chunks(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": []})], 100
        )
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert all(chunk.num_rows == 1 or 0 < chunk.nbytes <= 100 for chunk in chunks)
