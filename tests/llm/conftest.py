"""Reference tokenizer fixtures for the token counting and packing tests."""

import pytest
from tokenizers import Tokenizer

from settlebook.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """The path to a byte-level BPE tokenizer file."""
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """A function that encodes a whole text to token IDs directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
