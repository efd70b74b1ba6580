"""Document and tokenizer fixtures for the training-data operator tests."""

import os

import pytest


@pytest.fixture(scope="session")
def documents(table):
    return lambda *rows: table("doc_id long, text string", *rows).repartition(3)


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizers.", pytrace=False
        )
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
