from __future__ import annotations

import os

import pytest

from wrackline.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to a folder with a tiktoken vocabulary")
    return Vocabulary()
