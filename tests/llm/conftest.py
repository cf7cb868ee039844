import os
from pathlib import Path

import pytest
import tokenizers

from ratewright.llm.bpe import DEFAULT_VOCABULARY, Tokenizer


@pytest.fixture(scope="session")
def vocabularies():
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        pytest.fail(
            f"set TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}", pytrace=False
        )
    return Path(tokenizer_dir)


@pytest.fixture(scope="session")
def tokenizer(vocabularies):
    return Tokenizer.load(vocabularies / DEFAULT_VOCABULARY)


@pytest.fixture(scope="session")
def standard(vocabularies):
    """Reference tokenizer from the ``tokenizers`` library, loaded with the same vocabulary."""
    return tokenizers.Tokenizer.from_file(str(vocabularies / DEFAULT_VOCABULARY))
