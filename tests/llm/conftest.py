import os

import pytest

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")


def vocabulary(name: str) -> str:
    path = os.path.join(VOCABULARIES, name)
    if not os.path.isfile(path):
        pytest.skip("TOKENIZER_DIR has no such vocabulary")
    return path


@pytest.fixture(scope="session")
def word_vocabulary():
    return vocabulary("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_vocabulary():
    return vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and long texts, repeated rows and columns named like results."""
    long = " ".join(f"word{k % 977}" for k in range(20_000))
    rows = [(1, "One two three four five six seven eight.", "a"), (1, "One two three four five six seven eight.", "a"),
            (2, None, None), (3, "", "b"), (4, long, None), (5, long, "c"), (None, "no id here", "d"), (None, None, None),
            (6, "é" * 300 + "\n\n", "e"), (7, "   \n \t", "f"), (8, "12 apples\n12 apples", "g")]
    return spark.createDataFrame([(*r, 0.5, 7) for r in rows], "doc_id long, text string, shard string, score double, key int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
