"""Shared Hypothesis settings and tokenizer fixtures for the corpus operator tests."""

import os

import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from loanloom.llm.queries import load_training_vocabulary

# Make generated examples deterministic, and disable timing checks that flake on a busy machine.
settings.register_profile(
    "corpus",
    max_examples=500,
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return load_training_vocabulary(tokenizer_dir)


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a reference encoder that gets a whole text's token ids directly from `tokenizers`."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
