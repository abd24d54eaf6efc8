import os

import pytest

from starmart.llm import pieces

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: ordinary prose, nulls, blanks, a copy, markup, a very long text.
ODD_TEXTS = [
    "The quick brown fox jumps over the lazy dog while the sun sets behind the old mill.",
    "The quick brown fox jumps over the lazy dog while the sun sets behind the old mill.",
    "", None, "   \n\t ", "1234 5678 !!! ???", "één straat, größe, señor, garçon 日本語 😀",
    "a", "word " * 3000, "x" * 5000, "| - | - |\n| - | - |\n", "Zażółć gęślą jaźń\u0000▁end",
]


@pytest.fixture()
def odd_docs(spark):
    """Odd documents, with null metadata and columns that operators might use themselves."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "web", None if t is None else len(t))
            for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows + rows[:2], DOC_SCHEMA)
    return docs.selectExpr("*", "1 AS score", "'x' AS key", "2 AS n", "'y' AS label", "array(1) AS found", "3 AS fp")


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


@pytest.fixture(scope="session")
def model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no tokenizer files")
    return pieces.read_model()
