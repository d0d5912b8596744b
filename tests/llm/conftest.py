"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from tabflow.llm.tokenizer import Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path())


@pytest.fixture(scope="session")
def tokenizer():
    """Return a plain ``tokenizers.Tokenizer`` as the reference for encoding and decoding."""
    return Tokenizer.from_file(resolve_tokenizer_path())
