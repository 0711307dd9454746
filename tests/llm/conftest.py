import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, blanks, copies, a very long text, and columns named like results."""
    long = " ".join(f"word{i % 977}" for i in range(40_000))
    texts = [None, "", "   ", "one", "One  two\n", "one two ", long, "é ñ 日本 😀  x", "a b c d e f g h", "a b c d e f g h", "  q　 r 's don't"]
    rows = [(k, text, None if k % 4 == 3 else f"s{k % 3}", -1, -1.0) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, score double")
