"""Tokenizer fixtures for the LLM tests."""

import pytest
from tokenizers import Tokenizer

from reelmart.llm.queries import BYTE_TOKENIZER
from reelmart.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a function that encodes a full text into reference token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
