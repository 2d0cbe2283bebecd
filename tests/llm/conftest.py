import os

import pytest
import tokenizers

from winnowry.llm.tokenizer import DEFAULT_TOKENIZER_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def true_ids():
    """Return a function that encodes text to reference token ids using the ``tokenizers`` library directly."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
