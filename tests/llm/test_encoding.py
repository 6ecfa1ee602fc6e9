"""Tests comparing vectorized encoding with the `tokenizers` library. All texts are synthetic."""

import json
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from settlebook.llm.encoding import SegmentEncoder, narrowest_id_type
from settlebook.llm.tokenizing import read_byte_level_bpe

FRAGMENTS = [
    *"aaelst  \n\t\r.,-'0127éß日本я٣²\x00\x1c\x85\xa0́ 　🙂",
    *("'s", "'ll", "'RE", "the", "ing", "<|endoftext|>", "<|end", "=" * 31, "a" * 32),
]


@pytest.fixture(scope="module")
def spec(tokenizer_path) -> str:
    return read_byte_level_bpe(tokenizer_path)


def generate_random_texts(fragments, count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]


def encode_segments(encoder: SegmentEncoder, segments: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encoder(pa.array(segments)).to_pylist()
    ]


def test_token_ids_match_reference_for_arbitrary_characters(spec, encode):
    sampled_chars = [
        chr(codepoint)
        for codepoint in range(0, 0x32000, 7)
        if not 0xD800 <= codepoint < 0xE000
    ]
    runs = [char * length for char in "a 0-" for length in range(1, 70)]
    segments = [
        *generate_random_texts(FRAGMENTS, 20_000),
        *generate_random_texts(sampled_chars, 5000),
        *runs,
    ]
    assert encode_segments(SegmentEncoder(spec, "<u2"), segments) == list(
        map(encode, segments)
    )


def test_unseen_words_are_not_tokenized_individually(spec, encode, monkeypatch):
    encoder = SegmentEncoder(spec, "<u2")
    tokenizer_spy = Mock(wraps=encoder._tokenizer)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer_spy)
    segments = [
        *(f" {word}," for word in generate_random_texts("etaoinshrдомé", 5000)),
        " it's",
    ]
    assert encode_segments(encoder, segments) == list(map(encode, segments))
    assert [call.args[0] for call in tokenizer_spy.encode.call_args_list] == [[" it's"]]


def test_token_ids_match_reference_with_missing_bytes_and_duplicate_merges(spec):
    tokens = ["a", "b", "c", "ab", "bc", "abc", "aa"]
    merges = ["ab c", "a b", "b c", "a b", "a a"]
    config = json.loads(spec) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    small_spec = json.dumps(config)
    segments = generate_random_texts("aabbccd", 2000)
    expected = [
        encoding.ids
        for encoding in map(Tokenizer.from_str(small_spec).encode, segments)
    ]
    assert encode_segments(SegmentEncoder(small_spec, "<u2"), segments) == expected


def test_uses_uint16_only_if_all_ids_fit(spec):
    assert [narrowest_id_type(spec, end_id) for end_id in (0, 2**16)] == ["<u2", "<u4"]
