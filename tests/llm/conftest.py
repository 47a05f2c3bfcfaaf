import os

import pytest

from fleetodds.llm.segments import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the vocabulary files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir):
    return tokenizer_path("byte_bpe_50k.json", tokenizer_dir)


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir):
    return tokenizer_path("word_bpe_49k.json", tokenizer_dir)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan
