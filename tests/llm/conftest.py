import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from matflow.llm.queries import TRAINING_VOCABULARY
from matflow.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TRAINING_VOCABULARY)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that tokenizes a whole text directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TRAINING_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
