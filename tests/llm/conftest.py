"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
import tokenizers
from hypothesis import settings

from ordermill.llm.queries import VOCABULARY_FILE, default_tokenizer
from ordermill.llm.tokens.tokenizer import Tokenizer

# Disable the per-example deadline, since the first call may load a library or a vocabulary.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def tokenizer(session) -> Tokenizer:
    """Return the byte-level tokenizer used by the operators."""
    return default_tokenizer(session)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that passes a whole text to the ``tokenizers`` library."""
    path = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
