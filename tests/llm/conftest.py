import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, blanks, repeats, a long text and columns named like results."""
    base = "The quick brown fox jumps over the lazy dog while seven wizards brew a potion of old red wine."
    long = " ".join(f"word{i} and" for i in range(20_000)) + "."
    rows = [(1, base), (2, base), (2, base), (3, None), (4, ""), (5, " \n\t "), (6, long), (None, "no id here"),
            (7, "a b c"), (8, "Ünïcode 中文 😀 text\x00with odd\x1ccharacters")]
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in rows],
                                 "doc_id long, text string, shard string, Quality double")
