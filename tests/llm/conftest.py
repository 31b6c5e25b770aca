import pytest

from ledgerflow.llm.bpe import tokenizer_json


@pytest.fixture(scope="session")
def spec():
    return tokenizer_json()
