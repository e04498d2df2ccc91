import os

import pytest

from dockwatch.llm.queries import tokenizer_definition


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_definition("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_definition("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty and long texts, ties, repeated rows and clashing names."""
    rows = [
        (1, None, "x", 7), (2, "", None, 7), (3, " \n\t ", "x", 7), (4, "one", "x", None),
        (5, "The first line is long enough.\nshort\n" * 3, "x", 1), (None, "no id at all", "y", 2),
        (7, "same row here, twice over", "z", 3), (7, "same row here, twice over", "z", 3),
        (8, "naïve café  日本語 🎉   <|endoftext|> don't\r\n stop", "x", 0), (9, "x" * 30_000, "x", 0),
        (10, "word and other words " * 3_000, "x", 0),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, part int")
