import os

import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Builds documents from texts, with a column whose name an operator also uses."""

    def build(texts, sources=None):
        data = [(k, text, (sources or {}).get(k, "s"), 7) for k, text in enumerate(texts)]
        return spark.createDataFrame(data, "doc_id long, text string, source string, n_words long")

    return build


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Null, empty and blank texts, odd characters, repeated rows and one very long text. All made up.
ODD = [
    None,
    "",
    " \n\t ",
    "one",
    "Two words",
    "Zwei Wörter  mit   Lücken\n\n und Zeilen ",
    "a b c d e f a b c d e f",
    "a b c d e f a b c d e f",
    "emoji 🎉 é <|x|> it's 100% *ok* | yes\r\nline",
    "The quick brown fox jumps over the lazy dog again and again",
    "the Quick brown fox jumps over the lazy dog again and again",
    " ".join(f"word{k % 977}" for k in range(60_000)),
]


@pytest.fixture(scope="session")
def odd(rows):
    return rows(ODD)
