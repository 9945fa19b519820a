import pytest

from junctura.llm.jobs import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
