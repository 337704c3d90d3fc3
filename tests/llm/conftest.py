import re

import pytest


def lower_words(text):
    """Runs of letters and digits with ASCII capitals in lower case."""
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, wordless, very long, repeated, with unusual characters."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "a b c d e"), (5, "a b c d e"), (5, "another text of five"),
            (None, "without an id"), (6, "x" * 100_000), (7, "word " * 20_000), (8, "Über ß 中文 \U0001f600 é ▁▁ \x00")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """``odd_texts`` with a column whose name the operators add themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "mine") for i, t in odd_texts],
                                 "doc_id long, text string, lang string, source string, n_words string")
