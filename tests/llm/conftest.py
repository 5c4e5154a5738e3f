import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tributary.llm.tokens import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that converts a text to token ids without chunking it."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus(tables) -> str:
    """Return the path of the sample corpus with nulls, falling back to the standard one."""
    return str(tables / "odd" if (tables / "odd").exists() else tables / "sf0.01")
